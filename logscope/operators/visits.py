"""What visitors do one request after another: neighbouring requests, funnels, returns.

Requests are parsed by the strict grammar and keep their client's exact address. One
client, such as an uptime probe, may send a third of all requests, so nothing here
gathers a client's requests in one task: they are either reduced first to what a day can
hold, or cut into slices whose borders are bridged by a small table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.grammar import STRICT_CLF
from logscope.operators.parse import computed_once, parse_clf
from logscope.session import checkpoint_root

def page_of(url: Column) -> Column:
    """The address without its query string."""
    return F.substring_index(url, "?", 1)


def under(page: Column, folder: str) -> Column:
    """Whether ``page`` is ``folder`` or lies in it."""
    return (page == folder) | page.startswith(f"{folder}/")


def timed_requests(lines: DataFrame, keep: tuple[str, ...] = (), **columns: Column) -> DataFrame:
    """Valid requests with a readable time: the parsed fields, ``t`` (epoch seconds), ``day`` and ``columns``.

    Each of these is computed once per line, whatever is filtered on later.
    """
    timed = computed_once(parse_clf(lines, keep=keep), t=F.unix_seconds("event_time"), **columns).where("t is not null")
    return timed.withColumn("day", F.date_from_unix_date(F.floor(F.col("t") / 86400).cast("int")))


def with_previous(rows: DataFrame, group: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``previous``: ``columns`` of the row before it in its ``group``, or null.

    Rows are cut into slices of equal size along ``group`` and ``order``, so a large
    group spans many. Within a slice the row before is at hand; a slice's first row of
    a group finds it in a table with the last row of each group and slice.
    """
    checkpoint_root(rows.sparkSession)
    # Written down, since the numbers of the slices must not change between the two uses.
    sliced = rows.repartitionByRange(group, *order).withColumn("__slice", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("__slice", group).orderBy(*order)
    local = sliced.withColumn("__inside", F.lag(F.struct(*columns)).over(inside))
    lasts = sliced.groupBy("__slice", group).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("__last"))
    earlier = Window.partitionBy(group).orderBy("__slice")
    borders = lasts.select("__slice", group, F.lag("__last").over(earlier).alias("__before"))
    joined = local.join(borders, ["__slice", group])
    return joined.select(*rows.columns, F.coalesce("__inside", "__before").alias("previous"))


def page_transitions(lines: DataFrame, folder: str = "/catalogue/", gap_seconds: int = 1800) -> DataFrame:
    """How often clients go from one page in ``folder`` to the next: ``from_page, to_page, count``.

    Successful GET requests count, in order of time, then file and line; a pause of more
    than ``gap_seconds`` ends a visit. Lines of a file that was shipped twice count once.
    """
    fits = (F.col("method") == "GET") & (F.col("code") < 400) & page_of(F.col("url")).startswith(folder)
    requests = timed_requests(lines, ("file_name", "line_no"), page=F.when(fits, page_of(F.col("url"))))
    opened = requests.where("page is not null").select("ip", "t", "file_name", "line_no", "page")
    opened = opened.dropDuplicates(["file_name", "line_no"])
    steps = with_previous(opened, "ip", ["t", "file_name", "line_no"], ["t", "page"])
    near = steps.where(F.col("t") - F.col("previous.t") <= gap_seconds)
    return near.groupBy(F.col("previous.page").alias("from_page"), F.col("page").alias("to_page")).count()


#: The way to an order, by page.
SHOP_STAGES = {
    "viewed": lambda page: page.startswith("/catalogue/"),
    "carted": lambda page: under(page, "/panier"),
    "paying": lambda page: page == "/commande/paiement",
    "ordered": lambda page: page == "/commande/confirmation",
}


def funnel(lines: DataFrame, stages: Mapping = SHOP_STAGES) -> DataFrame:
    """Clients that reach each stage on each UTC day: ``day`` and a column per stage.

    A client reaches a stage if successful requests for it and all earlier stages
    follow each other, two within the same second in any order. Days without a client
    at the first stage have no row.

    Log times are whole seconds, so a client's day comes down to at most 86,400 times per
    stage, whatever its number of requests.
    """
    names = list(stages)
    requests = timed_requests(lines, page=F.when(F.col("code") < 400, page_of(F.col("url"))))
    staged = requests.select("ip", "day", "t", *(of(F.col("page")).alias(name) for name, of in stages.items()))
    times = staged.where(F.greatest(*names)).groupBy("day", "ip").agg(
        F.min(F.when(F.col(names[0]), F.col("t"))).alias("reached_0"),
        *(F.collect_set(F.when(F.col(name), F.col("t"))).alias(name) for name in names[1:]),
    )
    for i, name in enumerate(names[1:], 1):
        before = F.col(f"reached_{i - 1}")
        times = times.withColumn(f"reached_{i}", F.array_min(F.filter(name, lambda t: t >= before)))
    counts = [F.count(f"reached_{i}").alias(name) for i, name in enumerate(names)]
    return times.where("reached_0 is not null").groupBy("day").agg(*counts)


def retention(lines: DataFrame) -> DataFrame:
    """Clients by the UTC day they were first seen and each day they were seen: ``first_day, day, clients``."""
    days = timed_requests(lines).groupBy("ip").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    return days.select("first_day", F.explode("days").alias("day")).groupBy("first_day", "day").agg(F.count("*").alias("clients"))


#: A combined-format line: a strict one, with the referer and the agent in quotes.
COMBINED = STRICT_CLF.removesuffix(r"\z") + r' "([^"]*)" "([^"]*)"\z'


def broken_links(lines: DataFrame, code: int = 404, value: str = "value") -> DataFrame:
    """Which pages link to addresses answered with ``code``: ``url, referer, count``.

    Read from combined-format lines, which name the page that a visitor came from.
    Every line counts, repeated ones too; those without a referer are left out.
    """
    text = F.make_valid_utf8(value)
    # The referer comes last, as only it may hold a line feed.
    found = computed_once(lines.select(value), packed=F.regexp_replace(text, COMBINED, "$8\n$6\n$10"))
    parts = found.where(F.col("packed") != text).select(F.split("packed", "\n", 3).alias("parts"))
    kept = parts.where((F.col("parts")[0] == str(code)) & ~F.col("parts")[2].isin("", "-"))
    return kept.groupBy(F.col("parts")[1].alias("url"), F.col("parts")[2].alias("referer")).count()
