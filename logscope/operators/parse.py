"""Parsing operators: raw lines in, typed records or rejected lines out.

All of them are narrow transformations (no shuffle) made of Spark
expressions, so they work on batch and streaming DataFrames alike and fuse
into the scan's whole-stage code.

Regex matching dominates the cost of every job, so each line is matched as
few times as possible. Two optimizer habits work against that and are
countered here:

- Spark does not share a subexpression between a CASE condition and its
  branch, so the packed strict groups are computed in a projection of their
  own and unpacked in the next one.
- Catalyst pushes a filter below the projection that computes the filter's
  column and inlines the expression there, so a regex used by both a filter
  and the output would run twice. ``computed_once`` produces such columns
  through a one-row generator, which a filter on them cannot be pushed below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.functions.grammar import (
    clf_event_time,
    has_timestamp_shape,
    is_strict_valid,
    lenient_code,
    lenient_event_time,
    packed_fields,
    second_of_day as second_of_day_expr,
    strict_code,
    strict_size,
    unpack_fields,
)

PARSED_COLUMNS = (
    "ip", "logname", "user", "timestamp", "method", "url", "protocol", "code", "size", "event_time",
)
ERROR_CODES = ("404", "500")
PARTS = "__clf_parts"


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row even if later filtered on.

    The columns come out of ``inline`` over a one-element array, which yields
    exactly one row per input row and stays inside whole-stage code.
    """
    named = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*named))))


def with_parts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``__clf_parts``: the nine strict groups, or NULL when the line is not valid."""
    packed = lines.withColumn("__clf_packed", packed_fields(F.col(value)))
    return packed.withColumn(PARTS, unpack_fields("__clf_packed", value)).drop("__clf_packed")


def _fields(p: Column) -> list[Column]:
    return [
        p[0].alias("ip"),
        p[1].alias("logname"),
        p[2].alias("user"),
        F.concat(F.lit("["), p[3], F.lit("]")).alias("timestamp"),
        p[4].alias("method"),
        p[5].alias("url"),
        p[6].alias("protocol"),
        strict_code(p).alias("code"),
        strict_size(p).alias("size"),
        clf_event_time(p[3]).alias("event_time"),
    ]


def with_strict_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds the strict fields to every line; they are NULL on lines that do not match.

    Columns added: ``ip, logname, user, timestamp`` (time text with its
    brackets, as in the line), ``method, url, protocol``, ``code int``,
    ``size bigint`` (NULL for ``-``) and ``event_time timestamp``. ``code`` is
    never NULL on a valid line, so ``code IS NULL`` marks a rejected one; an
    aggregate can count only valid lines (``count_if``) instead of filtering.
    """
    parts = with_parts(lines, value)
    return parts.select(*lines.columns, *_fields(F.col(PARTS)))


def parse_clf(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed request records from the lines that match the strict grammar.

    One row per valid line (repeated lines stay repeated); invalid lines are
    dropped. ``keep`` names input columns to carry along, e.g. ``file_name``.
    """
    packed = computed_once(lines.select(*keep, value), __clf_packed=packed_fields(F.col(value)))
    matched = packed.where(F.col("__clf_packed") != F.make_valid_utf8(value))
    parts = matched.select(*keep, F.split("__clf_packed", "\n").alias(PARTS))
    return parts.select(*keep, *_fields(F.col(PARTS)))


def valid_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines that match the strict grammar, unchanged."""
    return lines.where(is_strict_valid(F.col(value)))


def malformed_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines the strict grammar rejects, unchanged (empty lines included).

    A quarantine for inspection: nothing is trimmed or re-encoded, so a line
    can be traced back to its file and position.
    """
    return lines.where(~is_strict_valid(F.col(value)))


def status_events(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Event time and status code of every line, by the lenient grammar.

    ``code`` is the three-digit text of the first ``[time] "..." ddd`` in the
    line (``4040`` reads ``404``) or ``""`` without a match; ``event_time`` is
    NULL when absent or misshapen. Combined-format lines and lower-case
    methods still yield a code.
    """
    return lines.select(
        *keep,
        lenient_event_time(F.col(value)).alias("event_time"),
        lenient_code(F.col(value)).alias("code"),
    )


def error_events(
    lines: DataFrame, value: str = "value", keep: tuple[str, ...] = (), codes=ERROR_CODES
) -> DataFrame:
    """Lenient status events whose code is one of ``codes`` (404 and 500 by default).

    The code is extracted once per line and filtered on; only the lines that
    pass pay for reading the time. Both come out of one-row generators, so a
    later filter on ``event_time`` cannot be pushed ahead of the code filter.
    """
    coded = computed_once(lines.select(*keep, value), code=lenient_code(F.col(value)))
    errors = coded.where(F.col("code").isin(*codes))
    timed = computed_once(errors, event_time=lenient_event_time(F.col(value)))
    return timed.select(*keep, "event_time", "code")


def grammar_mismatches(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines on which the strict and the lenient grammar disagree about the status.

    ``strict_code`` is the valid line's code as text (NULL when invalid),
    ``lenient_code`` the lenient code (``""`` without a match); NULL and ``""``
    count as the same answer.
    """
    parts = with_parts(lines.select(*keep, value), value)
    codes = computed_once(
        parts, strict_code=F.col(PARTS)[7], lenient_code=lenient_code(F.col(value))
    )
    same = F.coalesce(F.col("strict_code"), F.lit("")) == F.col("lenient_code")
    return codes.where(~same).select(*keep, "strict_code", "lenient_code")


def second_of_day(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Wall-clock second of day written in each line (NULL without a well-shaped time)."""
    return lines.select(*keep, second_of_day_expr(F.col(value)).alias("second_of_day"))


def misshapen_timestamps(
    lines: DataFrame, value: str = "value", strict: bool = False, describe=("file_name", "line_no")
) -> DataFrame:
    """Lines without a well-shaped ``[dd/Mmm/yyyy:HH:mm:ss +zzzz]`` timestamp.

    A replay paces lines by their clock, so it must reject these. With
    ``strict=True`` the returned DataFrame fails when evaluated, naming the
    first offending line it meets, instead of returning rows.
    """
    bad = lines.where(~has_timestamp_shape(F.col(value)))
    if not strict:
        return bad
    where = F.concat_ws(":", *[F.col(c).cast("string") for c in describe if c in lines.columns])
    message = F.concat(F.lit("misshapen timestamp in line "), where, F.lit(": "), F.col(value))
    # In the filter, so that no later selection of columns can prune the error.
    return bad.where(F.raise_error(message).cast("boolean"))
