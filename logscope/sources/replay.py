"""A stored table as the input of a stream, in a given order and at a limited rate.

The table is written once, sorted over all its files; each file gets a modification
time one second after the one before, and a file stream takes them by time. The
stream reads a fixed share of the files in each micro-batch, so a single running query
works through the table in as many micro-batches however large it is.
"""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logscope.sinks.versions import file_system

#: Micro-batches that a table is dealt to.
MICRO_BATCHES = 8


class Recording:
    """A table ready to be fed to streams from ``folder``, which must be new.

    ``release`` makes files visible to the stream: all of them, or a part first so that
    a job can be stopped and resumed in between.
    """

    def __init__(self, table: DataFrame, order: Sequence[str], folder: str, micro_batches: int = MICRO_BATCHES):
        self.spark: SparkSession = table.sparkSession
        self.schema = table.schema
        self.folder = folder
        self.per_batch = math.ceil(int(self.spark.conf.get("spark.sql.shuffle.partitions")) / micro_batches)
        ranged = table.repartitionByRange(self.per_batch * micro_batches, *order)
        ranged.sortWithinPartitions(*order).write.parquet(f"{folder}/recorded")
        fs, recorded = file_system(self.spark, f"{folder}/recorded")
        fs.mkdirs(file_system(self.spark, f"{folder}/landing")[1])
        # Spark numbers the files by partition, so their names follow the order.
        self.waiting = sorted(n for s in fs.listStatus(recorded) if (n := s.getPath().getName()).startswith("part-"))
        self.clock = int(time.time() * 1000) - 1000 * len(self.waiting)

    def release(self, share: float = 1.0) -> None:
        """Moves this share of the waiting files, rounded up, to where the stream reads them."""
        count = math.ceil(len(self.waiting) * share)
        for name in self.waiting[:count]:
            fs, source = file_system(self.spark, f"{self.folder}/recorded/{name}")
            self.clock += 1000
            fs.setTimes(source, self.clock, -1)
            fs.rename(source, file_system(self.spark, f"{self.folder}/landing/{name}")[1])
        self.waiting = self.waiting[count:]

    def stream(self) -> DataFrame:
        """The released rows as a stream, micro-batch after micro-batch in the recorded order."""
        reader = self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", self.per_batch)
        return reader.parquet(f"{self.folder}/landing")
