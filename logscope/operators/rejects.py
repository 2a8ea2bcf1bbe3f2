"""Why lines are rejected: the field at which they leave the strict grammar, and what stands there instead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.grammar import ANY, NON_SPACE
from logscope.operators.parse import computed_once, malformed_lines

#: The fields of a line in order, each with its pattern and what separates it from the next.
FIELDS = {
    "ip": rf"{NON_SPACE}+ ",
    "logname": rf"{NON_SPACE}+ ",
    "user": rf"{NON_SPACE}+ ",
    "time": rf"\[{ANY}*?\] ",
    "method": r'"[A-Z]+ ',
    "url": rf"{NON_SPACE}+ ",
    "protocol": rf'{NON_SPACE}+" ',
    "code": r"[0-9]{3} ",
    "size": r"(?:[0-9]+|-)(?![^ ])",
}


def shape_of(text: Column) -> Column:
    """Text with its words, numbers and addresses as ``x`` and other characters in runs: ``"GET`` gives ``"x``."""
    for pattern, sign in ((r"[^\x00-\x7F]+", "é"), (r"[\x00-\x08\x0E-\x1F\x7F]+", "␀"), ("[A-Za-z0-9][A-Za-z0-9./:?&=_%+-]*", "x")):
        text = F.regexp_replace(text, pattern, sign)
    return text


def malformed_patterns(lines: DataFrame, value: str = "value", min_share: float = 0.05) -> DataFrame:
    """Rejected lines by pattern: ``field, shape, lines, example``.

    ``field`` is the first that doesn't fit (``end``: something follows the size), and
    ``shape`` the form of what stands in its place, up to the next space. Shapes with less
    than ``min_share`` of a field's rejected lines are counted together, with a null
    ``shape``. ``example`` is the smallest such line by code point.
    """
    line = F.col("line")
    field, rest, before = F.lit("end"), F.regexp_replace(line, "^" + "".join(FIELDS.values()), ""), "^" + "".join(FIELDS.values())
    for name, pattern in reversed(FIELDS.items()):
        fits = line.rlike(before)
        before = before.removesuffix(pattern)
        field = F.when(fits, field).otherwise(name)
        rest = F.when(fits, rest).otherwise(F.regexp_replace(line, before, "") if before != "^" else line)
    rejected = malformed_lines(lines, value).select(F.make_valid_utf8(value).alias("line"))
    # What follows the size begins with the space that should not be there.
    placed = computed_once(rejected, field=field, shape=shape_of(F.regexp_extract(rest, "^ ?[^ ]*", 0)))
    shapes = placed.groupBy("field", "shape").agg(F.count("*").alias("lines"), F.min("line").alias("example"))
    common = F.col("lines") >= min_share * F.sum("lines").over(Window.partitionBy("field"))
    named = shapes.withColumn("common", common).withColumn("shape", F.when(F.col("common"), F.col("shape")))
    return named.groupBy("field", "shape").agg(F.sum("lines").alias("lines"), F.min("example").alias("example"))
