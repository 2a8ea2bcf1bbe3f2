"""Result sinks: overwrite, reset, keyed upsert and console display.

The default format is Parquet at a path. Any other Spark data source works
through ``fmt`` and ``options``; for MongoDB, pass ``fmt="mongodb"`` and
``options={"collection": name}`` (the connector must be on the classpath).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logscope.functions.literals import literal_rows
from logscope.sinks.versions import VersionedTable


def overwrite(df: DataFrame, path: str | None = None, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replaces the whole result table with ``df``."""
    writer = df.write.format(fmt).mode("overwrite").options(**(options or {}))
    writer.save(path) if path is not None else writer.save()


def reset(
    spark: SparkSession, schema: StructType | str, path: str | None = None, fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Empties the result table by overwriting it with no rows of its real schema.

    The overwrite is static, so every earlier row goes, whatever partition it
    was in.
    """
    overwrite(literal_rows(spark, [], schema), path, fmt, options)


def mongodb_upsert_options(collection: str, keys: Sequence[str]) -> dict:
    """Connector options that make an append replace documents with equal ``keys``."""
    return {"collection": collection, "operationType": "replace", "idFieldList": ",".join(keys)}


def upsert(
    batch: DataFrame, path: str | None, keys: Sequence[str], fmt: str = "parquet", options: dict | None = None,
    table: VersionedTable | None = None,
) -> None:
    """Inserts ``batch`` rows, replacing stored rows with the same ``keys``.

    For a keyed store (``fmt="mongodb"``) this is one append in replace mode. For
    files it makes a new version of the table at ``path``, split by the UTC hour of
    ``start_time``: only the hours that the batch touches are read and written again,
    so the work per micro-batch stays bounded however long a stream runs. Running the
    same batch twice gives the same table. Pass the same ``table`` for each batch of a
    stream, so that it can clear away the versions it has replaced.
    """
    if fmt != "parquet":
        opts = dict(options or {})
        if fmt == "mongodb":
            opts.update(mongodb_upsert_options(opts.get("collection", ""), keys))
        writer = batch.write.format(fmt).mode("append").options(**opts)
        writer.save(path) if path is not None else writer.save()
        return
    table = table or VersionedTable(batch.sparkSession, path, batch.schema)
    table.upsert(batch, keys, F.floor(F.unix_seconds("start_time") / 3600))


def reset_upserted(
    spark: SparkSession, schema: StructType, path: str | None, fmt: str = "parquet", options: dict | None = None
) -> None:
    """Empties an upserted table; the files of earlier versions stay."""
    if fmt != "parquet":
        reset(spark, schema, path, fmt, options)
        return
    VersionedTable(spark, path, schema).replace(literal_rows(spark, [], schema))


def read_upserted(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest version of an upserted Parquet table."""
    return VersionedTable(spark, path, schema).read()


def show_sorted(df: DataFrame, *order, n: int = 1000) -> None:
    """Prints ``df`` sorted by ``order``, untruncated; by default as many rows as there are three-digit codes."""
    df.orderBy(*order).show(n, truncate=False)
