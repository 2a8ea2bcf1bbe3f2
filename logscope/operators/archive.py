"""One clean table of requests from all logs, loaded bit by bit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logscope.functions.grammar import utc_date
from logscope.operators.parse import with_strict_fields
from logscope.session import checkpoint_root
from logscope.sinks import VersionedTable

LINE = ["source", "file_name", "line_no"]
REQUESTS = (
    "source string, file_name string, line_no bigint, ip string, logname string, user string, method string, "
    "url string, protocol string, code int, size bigint, event_time timestamp, day date"
)
REJECTED = "source string, file_name string, line_no bigint, value string"


def archive(spark: SparkSession, folder: str) -> tuple[VersionedTable, VersionedTable]:
    """The archive at ``folder``: its requests, split by day, and the lines set aside, split by source."""
    tables = {"requests": REQUESTS, "rejected": REJECTED}
    return tuple(VersionedTable(spark, f"{folder}/{name}", StructType.fromDDL(ddl)) for name, ddl in tables.items())


def load(lines: DataFrame, folder: str) -> None:
    """Adds those of ``lines`` that the archive at ``folder`` doesn't have yet.

    A line is known by ``source``, ``file_name`` and ``line_no``; copies of it are
    loaded once. Lines that the strict grammar rejects are set aside unchanged. The
    archive itself is the record of what is loaded, so a load that was lost half-way is
    made good by running it again.
    """
    spark = lines.sparkSession
    requests, rejected = archive(spark, folder)
    files = lines.select("source", "file_name").distinct()
    # Only the keys of files that come again are compared.
    known = requests.read().select(LINE).unionByName(rejected.read().select(LINE)).join(files, ["source", "file_name"], "left_semi")
    new = lines.select(*LINE, "value").dropDuplicates(LINE).join(known, LINE, "left_anti")
    checkpoint_root(spark)
    parsed = with_strict_fields(new).withColumn("day", utc_date("event_time")).checkpoint()
    valid = F.col("code").isNotNull()
    for table, rows, part in ((requests, parsed.where(valid), "day"), (rejected, parsed.where(~valid), "source")):
        if not rows.isEmpty():
            table.append(rows, F.col(part))
