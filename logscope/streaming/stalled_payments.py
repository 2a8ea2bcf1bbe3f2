"""Visitors who reach payment and get no order confirmation in time, kept current while the feed arrives.

Lines may come in any order and hours late, so nothing is decided for good. Three
versioned tables lie in the target folder: ``seen`` (seconds in which a client paid, got a
confirmation or an error), ``open`` (payments without a confirmation within the gap) and
``clock`` (the latest time of any request). A micro-batch works out again the hours that
it touches and the hour before them; a confirmation that comes late thus takes its
payment off the list. Resent lines and repeated micro-batches change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logscope.operators.outcomes import GAP_SECONDS, with_next
from logscope.operators.visits import page_of, timed_requests
from logscope.sinks import VersionedTable
from logscope.streaming.checkpoints import checkpoint_location
from logscope.streaming.runner import start_stream

SIGNS = ("paying", "confirmed", "error")
SCHEMAS = {
    "seen": "ip string, t long, paying boolean, confirmed boolean, error boolean",
    "open": "ip string, paying_at timestamp, had_error boolean",
    "clock": "t long",
}


def _tables(spark: SparkSession, target: str) -> dict[str, VersionedTable]:
    return {name: VersionedTable(spark, f"{target}/{name}", StructType.fromDDL(ddl)) for name, ddl in SCHEMAS.items()}


def payment_signs(lines: DataFrame) -> DataFrame:
    """What matters of the requests, by client and second; one row without a client has the latest ``t`` of all others."""
    page = page_of(F.col("url"))
    signs = timed_requests(
        lines,
        paying=page == "/commande/paiement",
        confirmed=(page == "/commande/confirmation") & (F.col("code") < 400),
        error=F.col("code").isin(404, 500),
    )
    matters = F.greatest(*SIGNS)
    second = F.struct(F.when(matters, F.col("ip")).alias("ip"), F.when(matters, F.col("t")).alias("t"))
    grouped = signs.groupBy(second.alias("second")).agg(F.max("t").alias("latest"), *(F.bool_or(s).alias(s) for s in SIGNS))
    return grouped.select("second.ip", "latest", *SIGNS).withColumnRenamed("latest", "t")


def unconfirmed(seen: DataFrame) -> DataFrame:
    """Payments without a confirmation from then to 30 minutes later: ``ip, t, had_error``."""
    confirmed = with_next(seen, wanted=F.col("confirmed")).withColumnRenamed("next", "order")
    both = with_next(confirmed, wanted=F.col("error"))
    return both.where("paying and not confirmed and order is null").select(
        "ip", "t", (F.col("error") | F.col("next").isNotNull()).alias("had_error")
    )


def keep_payments(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that keeps the tables in ``target`` current."""
    tables: dict[str, VersionedTable] = {}
    hour = F.floor(F.col("t") / 3600)

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.update({} if tables else _tables(batch.sparkSession, target))
        new = payment_signs(batch).persist()
        try:
            latest = new.agg(F.max("t").alias("t")).unionByName(tables["clock"].read()).agg(F.max("t").alias("t"))
            moments = new.where("ip is not null")
            touched = {r[0] for r in moments.select(hour).distinct().collect()}  # one number per hour, no rows
            if touched:
                parts = [str(h) for h in touched]
                merged = moments.unionByName(tables["seen"].read(parts)).groupBy("ip", "t")
                tables["seen"].replace_parts(merged.agg(*(F.bool_or(s).alias(s) for s in SIGNS)), hour, parts)
                redone = touched | {h - 1 for h in touched}
                around = tables["seen"].read([str(h) for h in redone | {h + 1 for h in redone}])
                found = unconfirmed(around).where(hour.isin(*redone))
                paid = found.select("ip", F.timestamp_seconds("t").alias("paying_at"), "had_error")
                by_hour = F.floor(F.unix_seconds("paying_at") / 3600)
                tables["open"].replace_parts(paid, by_hour, [str(h) for h in redone])
            tables["clock"].replace(latest.where("t is not null"))
        finally:
            new.unpersist()

    return write


def read_stalled(spark: SparkSession, target: str) -> DataFrame:
    """Payments that have waited their 30 minutes in vain: ``ip, paying_at, had_error``."""
    tables = _tables(spark, target)
    latest = tables["clock"].read().agg(F.max("t")).first()[0]
    due = F.lit(None) if latest is None else F.lit(latest - GAP_SECONDS)
    return tables["open"].read().where(F.unix_seconds("paying_at") <= due)


def start_stalled_payments(lines: DataFrame, target: str, checkpoint_base: str, once: bool = False) -> StreamingQuery:
    """Starts keeping the list in ``target``; a new target needs a new checkpoint folder."""
    spark = lines.sparkSession
    writer = lines.select("value").writeStream.foreachBatch(keep_payments(target))
    writer = writer.option("checkpointLocation", checkpoint_location(spark, checkpoint_base))
    return start_stream(writer, once=once, spark=spark)
