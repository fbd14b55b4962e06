"""Column expressions that read an access-log line.

A line is accepted when the whole text (no line breaks) is: anything, ``": "``,
a ``yy-MM-dd HH:mm:ss`` stamp, ``" uri["``, the URI up to the first ``]``,
``"]"``, anything.  The leading part is greedy, so the last stamp-and-URI that
fits wins.  The stamp is local time at a fixed UTC offset; the URI is read as
the path of ``http://h<uri>`` under RFC 2396 (``java.net.URI``, which Spark's
``parse_url`` uses), percent-decoded as UTF-8 with ``+`` kept, and a leading
``//`` then loses both slashes.

All of it is built from JVM-side built-ins, so it runs inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-line pattern: greedy prefix, ": ", the stamp (group 1), " uri[", the URI
# up to the first "]" (group 2), "]", any rest.  "." stops at line breaks, and
# \A...\z anchor the whole text (a "$" would accept a trailing newline).
LINE_PATTERN = r"\A.*: (\d{2}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) uri\[(.*?)\].*\z"

# The stamp's layout and its zone offset from UTC.
STAMP_FORMAT = "yy-MM-dd HH:mm:ssXXX"
DEFAULT_OFFSET = "+08:00"

# Host prepended to the URI so it parses as an absolute http URI.
URI_BASE = "http://h"

# Marker put in front of the extracted fields; a matched line always changes.
_MARK = "\u0000"
_STAMP_LEN = 17

STATUS_OK = "ok"
STATUS_NO_MATCH = "no_match"
STATUS_BAD_TIME = "bad_time"
STATUS_BAD_URI = "bad_uri"


# The request duration in milliseconds that trace lines carry as ``ms=<digits>``;
# the greedy prefix takes the last one on the line.
LATENCY_PATTERN = r"\A.*\bms=(\d+)\b"


def latency_ms(raw) -> Column:
    """The last ``ms=<digits>`` value of a line as an integer, or null when there is none."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.regexp_extract(c, LATENCY_PATTERN, 1).try_cast("bigint")


# What follows the "]" that ends the parsed URI.
AFTER_URI_PATTERN = r"\A.*: \d{2}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} uri\[.*?\](.*)\z"
STATUS_PATTERN = r"\A.*? status=([^ ]*)"


def http_status(raw) -> Column:
    """The line's first ``status=`` field behind the URI as an integer from 100 to 599, else null."""
    c = F.col(raw) if isinstance(raw, str) else raw
    value = F.regexp_extract(F.regexp_extract(c, AFTER_URI_PATTERN, 1), STATUS_PATTERN, 1)
    return F.when(value.rlike(r"\A[1-5][0-9][0-9]\z"), value.cast("int"))


def decode_utf8(col) -> Column:
    """Bytes to text as UTF-8, each invalid sequence replaced by U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def line_fields(raw: Column) -> Column:
    """One regex pass over the line: ``\\0`` + stamp + URI when it matches, else the line."""
    return F.regexp_replace(raw, F.lit(LINE_PATTERN), F.lit(_MARK + "$1$2"))


def line_matched(raw: Column, fields: Column) -> Column:
    """True when the line fits the pattern (``fields`` differs from the line)."""
    return F.coalesce(raw != fields, F.lit(False))


def stamp_of(fields: Column) -> Column:
    return F.substring(fields, 2, _STAMP_LEN)


def uri_of(fields: Column) -> Column:
    return F.substr(fields, F.lit(_STAMP_LEN + 2))


def stamp_to_ts(stamp: Column, offset: str = DEFAULT_OFFSET) -> Column:
    """Local stamp at ``offset`` to an instant; impossible calendar times give null."""
    return F.try_to_timestamp(F.concat(stamp, F.lit(offset)), F.lit(STAMP_FORMAT))


def raw_uri_path(uri: Column) -> Column:
    """Still-encoded path of the URI, or null when the URI breaks RFC 2396."""
    return F.try_parse_url(F.concat(F.lit(URI_BASE), uri), F.lit("PATH"))


def decode_path(raw_path: Column) -> Column:
    """Percent-decode a path as UTF-8 keeping ``+``, then drop a leading ``//``."""
    decoded = F.try_url_decode(F.replace(raw_path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, F.lit("^//"), F.lit(""))
