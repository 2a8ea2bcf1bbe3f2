"""Checkpoint folders that can be reset without deleting anything.

A stream keeps its progress in ``<base>/gen-NNNNNN``. Resuming uses the
newest generation; a reset starts the next one, so earlier progress is left
in place (and can be removed by whoever owns the folder) while the stream
starts from scratch together with its emptied target.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from logscope.sinks.versions import file_system

_PREFIX = "gen-"


def generations(spark: SparkSession, base: str) -> list[int]:
    """Existing generation numbers under ``base``, ascending."""
    fs, hbase = file_system(spark, base)
    if not fs.exists(hbase):
        return []
    found = []
    for status in fs.listStatus(hbase):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def checkpoint_location(spark: SparkSession, base: str, reset: bool = False) -> str:
    """Folder for the stream's checkpoint: the newest generation, or a new one on reset."""
    gens = generations(spark, base)
    if gens and not reset:
        number = gens[-1]
    else:
        number = (gens[-1] + 1) if gens else 1
    return f"{base.rstrip('/')}/{_PREFIX}{number:06d}"
