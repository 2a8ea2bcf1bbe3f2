"""Where results go: overwrite, reset, keyed upsert and console display."""

from logscope.sinks.writers import (
    mongodb_upsert_options,
    overwrite,
    read_upserted,
    reset,
    reset_upserted,
    show_sorted,
    upsert,
)
from logscope.sinks.versions import VersionedTable

__all__ = ["VersionedTable", "mongodb_upsert_options", "overwrite", "read_upserted", "reset", "reset_upserted", "show_sorted", "upsert"]
