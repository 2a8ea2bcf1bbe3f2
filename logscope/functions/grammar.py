"""The two log-line grammars and the column expressions that apply them.

Batch reports use the *strict* grammar: the whole line must be one Common Log
Format request, ``ip logname user [time] "METHOD url protocol" code size``.
Live error counting uses the *lenient* grammar, which only looks for the first
``[time] "..." ddd`` anywhere in the line, so Combined Log Format lines,
lower-case methods and four-digit statuses still yield a code.

Character classes are spelled out rather than written as ``\\S`` or ``\\d``:
white space is exactly space, tab, LF, CR, VT and FF, digits are ASCII 0-9,
and "any character" is anything but LF. That makes Java's regex engine (used
by Spark), RE2 (used by DuckDB) and Python's ``re`` agree on every line.

Every function here returns a ``Column`` built from Spark's own expressions,
so parsing runs inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not ASCII white space (space, tab, LF, CR, VT, FF).
NON_SPACE = r"[^ \t\n\r\x0B\f]"
# Any character but a line feed.
ANY = r"[^\n]"
DIGIT = r"[0-9]"

# Strict Common Log Format, anchored at both ends. Groups, in order:
# ip, logname, user, time (inside the brackets), method, url, protocol, code, size.
STRICT_CLF = (
    rf"^({NON_SPACE}+) ({NON_SPACE}+) ({NON_SPACE}+) \[({ANY}*?)\] "
    rf'"([A-Z]+) ({NON_SPACE}+) ({NON_SPACE}+)" ({DIGIT}{{3}}) ({DIGIT}+|-)\z'
)
STRICT_FIELDS = ("ip", "logname", "user", "time", "method", "url", "protocol", "code", "size")

# Lenient status event: the first "[time] "request" ddd" anywhere in the line.
# Group 1 is the time text, group 2 the three status digits.
LENIENT_STATUS = rf'\[({ANY}*?)\] "{ANY}*?" ({DIGIT}{{3}})'

# A well-shaped bracketed timestamp, e.g. [02/Feb/2025:15:19:50 +0000]; either
# offset sign. Groups 1-3 are hour, minute and second as written.
TIMESTAMP_SHAPE = (
    rf"\[{DIGIT}{{2}}/[A-Za-z]{{3}}/{DIGIT}{{4}}:({DIGIT}{{2}}):({DIGIT}{{2}}):({DIGIT}{{2}}) "
    rf"[+-]{DIGIT}{{4}}\]"
)

# Pattern of the text inside the brackets: day, English month, year, clock, offset.
CLF_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Separator used to pack the strict groups into one string. No group can
# contain a line feed, so it can never be confused with field content.
_SEP = "\n"
_PACKED = _SEP.join(f"${i}" for i in range(1, len(STRICT_FIELDS) + 1))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def packed_fields(value: Column | str) -> Column:
    """The nine strict groups joined by line feeds, or the line unchanged when it does not match.

    The line is matched once: ``regexp_replace`` rewrites a valid line into
    its groups and leaves any other line as it is, but for bytes that are not
    UTF-8: those become replacement characters. A valid line never
    contains a line feed and its packed form always does, so the two differ
    exactly when the line matched. See ``unpack_fields``.
    """
    return F.regexp_replace(F.make_valid_utf8(_col(value)), STRICT_CLF, _PACKED)


def unpack_fields(packed: Column | str, value: Column | str) -> Column:
    """Array of the nine strict groups, or NULL when the line did not match."""
    p = _col(packed)
    return F.when(p != F.make_valid_utf8(_col(value)), F.split(p, _SEP))


def is_strict_valid(value: Column | str) -> Column:
    """True when the whole line is one strict Common Log Format request."""
    return F.coalesce(_col(value).rlike(STRICT_CLF), F.lit(False))


def clf_event_time(time_text: Column | str) -> Column:
    """Instant written as ``dd/Mmm/yyyy:HH:mm:ss +hhmm`` (offset applied); NULL otherwise.

    Parsing is strict: one-digit days, month names in other languages, missing
    offsets, impossible dates and empty text all give NULL instead of failing.
    """
    text = _col(time_text)
    # The format alone would also take other cases of the month and longer years.
    shaped = text.rlike(r"^[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z")
    return F.when(shaped, F.try_to_timestamp(text, F.lit(CLF_TIME_FORMAT)))


def strict_code(parts: Column) -> Column:
    """The status of a strictly parsed line as an integer."""
    return parts[7].cast("int")


def strict_size(parts: Column) -> Column:
    """Response size as a long; NULL for ``-`` (and for sizes beyond a long)."""
    return F.when(parts[8] != "-", parts[8].try_cast("long"))


def lenient_code(value: Column | str) -> Column:
    """Three status digits of the first lenient match, or ``""`` without one."""
    return F.regexp_extract(_col(value), LENIENT_STATUS, 2)


def lenient_time_text(value: Column | str) -> Column:
    """Bracket text of the first lenient match, or ``""`` without one."""
    return F.regexp_extract(_col(value), LENIENT_STATUS, 1)


def lenient_event_time(value: Column | str) -> Column:
    """Event time of the first lenient match; NULL when absent or misshapen."""
    return clf_event_time(lenient_time_text(value))


def second_of_day(value: Column | str) -> Column:
    """Wall-clock ``h*3600 + m*60 + s`` of the first well-shaped timestamp.

    Date and offset are ignored, as a replay paces lines by the clock they were
    written with. NULL when the line has no well-shaped timestamp.
    """
    stamp = F.regexp_substr(_col(value), F.lit(TIMESTAMP_SHAPE))
    # Fixed layout of a match: [dd/Mmm/yyyy:HH:mm:ss +zzzz]
    hh = F.substring(stamp, 14, 2).cast("int")
    mm = F.substring(stamp, 17, 2).cast("int")
    ss = F.substring(stamp, 20, 2).cast("int")
    return hh * 3600 + mm * 60 + ss


def has_timestamp_shape(value: Column | str) -> Column:
    """True when the line holds a well-shaped bracketed timestamp anywhere."""
    return F.coalesce(_col(value).rlike(TIMESTAMP_SHAPE), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding an instant."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))
