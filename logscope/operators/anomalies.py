"""Error-rate spikes, judged against a baseline learned from past traffic.

The stored log supplies the baseline: for every status code and UTC hour of the day, the
share of requests that end in the error. A live minute is compared with what that share
would give for its own number of requests, so more traffic alone is no spike, and a few
errors among few requests are weighed as the weak evidence they are.

Both sides are reduced to counts before they meet, and the baseline has at most 24 rows
per code, so it is broadcast with a known bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.functions.grammar import clf_event_time, floor_to_seconds, lenient_code, lenient_time_text
from logscope.operators.parse import computed_once

#: Status codes of a failing shop: missing pages, faults and overload.
SPIKE_CODES = ("404", "500", "503")

#: An hour's own share counts half once it has so many requests; until then the code's overall share leads.
HALF_HOUR = 1000


def _counts(lines: DataFrame, seconds: int, codes: Sequence[str], value: str) -> DataFrame:
    """Requests and errors per code in each interval of ``seconds``: ``start, code, requests, count``."""
    read = computed_once(lines.select(value), text=lenient_time_text(value), code=lenient_code(value))
    events = computed_once(read, time=clf_event_time("text"))
    per_interval = (
        events.groupBy(floor_to_seconds("time", seconds).alias("start"))
        .agg(F.count("time").alias("requests"), *(F.count_if((F.col("code") == c) & F.col("time").isNotNull()).alias(c) for c in codes))
        .where("requests > 0")
    )
    stacked = F.inline(F.array(*(F.struct(F.lit(c).alias("code"), F.col(c).alias("count")) for c in codes)))
    return per_interval.select("start", "requests", stacked)


def _hour_of_day(start: str) -> Column:
    return F.floor(F.pmod(F.unix_seconds(start), F.lit(86400)) / 3600).alias("hour")


def error_baseline(history: DataFrame, codes: Sequence[str] = SPIKE_CODES, value: str = "value") -> DataFrame:
    """The usual share of each error among all requests, by UTC hour of the day: ``code, hour, baseline_rate``.

    All 24 hours have a row per code. An hour with little traffic leans on the code's share at all hours.
    """
    hourly = _counts(history, 3600, codes, value).groupBy("code", _hour_of_day("start")).agg(
        F.sum("count").alias("count"), F.sum("requests").alias("requests")
    )
    by_code = hourly.groupBy("code").agg(
        (F.sum("count") / F.sum("requests")).alias("overall"),
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("count", "requests")))).alias("hours"),
    )
    every_hour = F.explode(F.sequence(*(F.lit(h).cast("long") for h in (0, 23)))).alias("hour")
    own = F.try_element_at("hours", F.col("hour"))
    count, requests = (F.coalesce(own[c], F.lit(0)) for c in ("count", "requests"))
    rate = (count + F.col("overall") * HALF_HOUR) / (requests + HALF_HOUR)
    return by_code.select("*", every_hour).select("code", "hour", rate.alias("baseline_rate"))


def error_spikes(
    live: DataFrame, history: DataFrame, codes: Sequence[str] = SPIKE_CODES, chance: float = 1e-6, value: str = "value"
) -> DataFrame:
    """Live minutes with more errors of a code than its baseline rate can explain.

    A minute is flagged if so many errors, at that rate and with its number of requests,
    would come about by chance at most once in ``1 / chance`` minutes. ``surprise`` is
    the natural logarithm of that number, by Chernoff's bound for rare events. An error
    that the history never had, or any error without a history, is expected half a
    time per ``HALF_HOUR`` requests.
    """
    minutes = _counts(live, 60, codes, value).where("count > 0").select("*", _hour_of_day("start"))
    joined = minutes.join(F.broadcast(error_baseline(history, codes, value)), ["code", "hour"], "left")
    rate = F.greatest(F.coalesce("baseline_rate", F.lit(0.0)), F.lit(0.5 / HALF_HOUR))
    expected = rate * F.col("requests")
    surprise = F.when(F.col("count") > expected, F.col("count") * F.log(F.col("count") / expected) - F.col("count") + expected)
    scored = joined.select(
        F.col("start").alias("start_time"),
        (F.col("start") + F.expr("INTERVAL 1 MINUTE")).alias("end_time"),
        "code",
        "count",
        "requests",
        (F.col("count") / F.col("requests")).alias("error_rate"),
        rate.alias("baseline_rate"),
        F.coalesce(surprise, F.lit(0.0)).alias("surprise"),
    )
    return scored.where(F.col("surprise") >= -F.log(F.lit(chance)))
