"""Small constant tables built from literals, evaluated entirely in the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_rows(spark: SparkSession, rows: Iterable[Sequence], schema: StructType) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema``, made of literal expressions.

    Unlike ``createDataFrame`` on a Python list, the plan has no Python
    deserialisation step, so it stays inside whole-stage code. Meant for
    small, bounded tables such as lookups or a top-k result.
    """
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
        for row in rows
    ]
    if not structs:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.range(1).select(F.inline(F.array(*structs)))
