"""Whitespace handling and the title keys that link feeds keyed by game name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace by trimming and key building: space, tab,
# line feed, carriage return, vertical tab and form feed. A no-break space is not
# whitespace here.
WHITESPACE = " \t\n\r\x0b\x0c"
_WS_RUN = r"[ \t\n\r\x0B\f]+"


def trim_whitespace(c: Column) -> Column:
    """Remove leading and trailing whitespace (``F.trim`` removes spaces only)."""
    return F.btrim(c, F.lit(WHITESPACE))


def strict_title_key(c: Column) -> Column:
    """Title trimmed and lower-cased; inner whitespace kept as it is."""
    return F.lower(trim_whitespace(c))


def collapsed_title_key(c: Column) -> Column:
    """Title with every whitespace run collapsed to one space, trimmed, lower-cased."""
    return F.lower(trim_whitespace(F.regexp_replace(c, _WS_RUN, " ")))


def literal_pattern_title_key(c: Column) -> Column:
    """The games overview's title key.

    A backslash followed by one or more letters ``s`` becomes one space; real
    whitespace runs are not collapsed. The overview matches titles this way, so
    titles that differ only in inner spacing do not match there.
    """
    return F.lower(trim_whitespace(F.regexp_replace(c, r"\\s+", " ")))
