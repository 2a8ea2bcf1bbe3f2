"""Clients that behave like programs: what they ask for is no visitor's mix of requests.

The typical mix is learned from the log itself, as the average over clients of the share
of each section of the site. Each client counts once, so a busy program does not shift it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.operators.counts import count_valid_by
from logscope.session import checkpoint_root


def programs(lines: DataFrame, divergence: float = 1.0) -> DataFrame:
    """Clients whose requests differ from the typical mix: ``ip, requests, divergence``.

    ``divergence`` is the relative entropy between the client's mix and the typical one,
    in nats per request, less what chance alone gives a client with so few requests. A
    section is the first folder of an address. The default asks for a mix that makes
    each request, on average, 2.7 times less likely for a visitor.
    """
    section = F.regexp_extract("url", r"^[^/?]*/?([^/?]*)", 1)
    checkpoint_root(lines.sparkSession)
    counts = count_valid_by(lines, {"ip": F.col("ip"), "section": section}).checkpoint()
    totals = counts.groupBy("ip").agg(F.sum("count").alias("requests"))
    shares = counts.join(totals, "ip")
    clients = max(1, totals.count())
    typical = shares.groupBy("section").agg((F.sum(F.col("count") / F.col("requests")) / clients).alias("usual"))
    # Sections that matter: as many equally frequent ones would be as hard to guess.
    sections = math.exp(-(typical.agg(F.sum(F.col("usual") * F.log("usual"))).first()[0] or 0.0))
    # Twice the entropy of n requests spreads like a chi-square; four deviations above its mean.
    free = max(0.0, sections - 1)
    chance = (free + 4 * math.sqrt(2 * free)) / 2
    surprise = F.sum(F.col("count") * F.log(F.col("count") / (F.col("requests") * F.col("usual"))))
    judged = shares.join(typical, "section").groupBy("ip", "requests").agg(surprise.alias("surprise"))
    found = judged.select("ip", "requests", ((F.col("surprise") - chance) / F.col("requests")).alias("divergence"))
    return found.where(F.col("divergence") >= divergence)
