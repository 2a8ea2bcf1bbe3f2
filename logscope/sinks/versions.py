"""Result tables that change in one step.

Rows are only ever written to new folders. A small version file then lists, for each
part of the table (an hour, a day), the folders that hold it, and publishing this file
is what changes the table: readers see the old version or the new one, and a job lost
on the way leaves the old one whole. A part that does not change is not touched.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logscope.functions.literals import literal_rows

#: Name of the column that splits the files, and what Spark calls a folder of nulls.
PART, NO_PART = "__part", "__HIVE_DEFAULT_PARTITION__"

#: Superseded versions that readers may still be using.
KEPT_VERSIONS = 20

Parts = dict[str, list[str]]


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as that system's object."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


class VersionedTable:
    """A Parquet table at ``path`` with one writer at a time.

    The writer removes what it has itself written and replaced, some versions later.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.written: list[str] = []
        self.replaced: list[tuple[int, str]] = []

    def latest(self) -> tuple[int, Parts]:
        """Number and parts of the newest version; 0 and none before the first."""
        fs, folder = file_system(self.spark, f"{self.path}/versions")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, {}
        stream = fs.open(file_system(self.spark, self._version(number))[1])
        try:
            return number, json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """The newest version's rows; only the files of ``parts`` are read, if given."""
        known = self.latest()[1]
        return self._rows(known if parts is None else {p: known[p] for p in parts if p in known})

    def replace(self, rows: DataFrame, part: Column | None = None) -> None:
        """Makes ``rows`` the whole table."""
        self._write(rows, part, {})

    def append(self, rows: DataFrame, part: Column | None = None) -> None:
        """Adds ``rows``, all or none."""
        self._write(rows, part, self.latest()[1])

    def replace_parts(self, rows: DataFrame, part: Column, parts: Sequence[str]) -> None:
        """Makes ``rows``, which all belong to ``parts``, the whole of these parts; others stay as they are."""
        self._write(rows, part, {p: folders for p, folders in self.latest()[1].items() if p not in parts})

    def upsert(self, rows: DataFrame, keys: Sequence[str], part: Column) -> None:
        """Adds ``rows`` in place of those with the same ``keys``, which lie in the same ``part``."""
        named = F.coalesce(part.cast("string"), F.lit(NO_PART))
        touched = {r[0] for r in rows.select(named).distinct().collect()}  # one value per part, no rows
        known = self.latest()[1]
        old = self._rows({p: folders for p, folders in known.items() if p in touched})
        kept = old.join(rows.select(*keys), list(keys), "left_anti")
        self._write(kept.unionByName(rows), part, {p: folders for p, folders in known.items() if p not in touched})

    def _rows(self, parts: Parts) -> DataFrame:
        folders = [f"{self.path}/data/{folder}/{PART}={p}" for p, of in parts.items() for folder in of]
        if not folders:
            return literal_rows(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(self, rows: DataFrame, part: Column | None, others: Parts) -> None:
        number, before = self.latest()
        name = uuid.uuid4().hex
        folder = f"{self.path}/data/{name}"
        columns = self.schema.fieldNames()
        keyed = rows.select(*columns, (F.lit(0) if part is None else part).alias(PART))
        keyed.hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
        self.written.append(name)
        fs, place = file_system(self.spark, folder)
        found = [s.getPath().getName().partition("=") for s in fs.listStatus(place)]
        parts = {**others, **{value: [*others.get(value, []), name] for key, _, value in found if key == PART}}
        self._publish(number + 1, parts)
        self._clean(number + 1, before, parts)

    def _publish(self, number: int, parts: Parts) -> None:
        fs, final = file_system(self.spark, self._version(number))
        draft = file_system(self.spark, f"{self.path}/versions/draft-{uuid.uuid4().hex}")[1]
        out = fs.create(draft)
        out.write(bytearray(json.dumps(parts).encode()))
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"{self.path} has another writer: version {number} exists")

    def _clean(self, number: int, before: Parts, parts: Parts) -> None:
        used = {folder for of in parts.values() for folder in of}
        gone = {folder for of in before.values() for folder in of} - used
        self.replaced += [(number, f"{self.path}/data/{folder}") for folder in gone & set(self.written)]
        self.written = [folder for folder in self.written if folder in used]
        self.replaced.append((number + 1, self._version(number)))
        while self.replaced and self.replaced[0][0] <= number - KEPT_VERSIONS:
            fs, place = file_system(self.spark, self.replaced.pop(0)[1])
            fs.delete(place, True)

    def _version(self, number: int) -> str:
        return f"{self.path}/versions/{number:09d}"
