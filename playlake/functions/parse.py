"""Typed reads of raw text: dates, numbers, flags and JSON lists.

Two kinds of reader exist. *Safe* readers give NULL for text they cannot read,
and the cleaning jobs drop such rows. *Strict* readers (``strict``) stop the job
when a row that survives the filters holds unreadable text. Strict reads are
always wrapped so that they are evaluated only for kept rows, whatever order the
optimizer gives the filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions.keys import trim_whitespace

_ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DISPLAY_DATE = r"^[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}\z"
_SIGNED_WHOLE = r"^[+-]?[0-9]+\z"
_MINUS_WHOLE = r"^-?[0-9]+\z"
# A plain decimal number: casts would also take "5d", "NaN", "0x1p3" and padding.
_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_JSON_WS = r"[ \t\n\r]*+"
_JSON_INT = r"-?+(?:0|[1-9][0-9]*+)"
# A JSON array of integer literals, surrounding whitespace allowed. Possessive
# quantifiers keep the match linear and free of deep backtracking.
_INT_ARRAY = rf"^{_JSON_WS}\[{_JSON_WS}(?:{_JSON_INT}(?:{_JSON_WS},{_JSON_WS}{_JSON_INT})*+)?+{_JSON_WS}\]{_JSON_WS}\z"
# One flat JSON array: no nesting, no objects, nothing after the closing bracket;
# brackets inside strings are allowed. Possessive quantifiers keep long lists
# (thousands of elements) linear.
_FLAT_ARRAY = r'^\[(?:[^\[\]{}"]++|"(?:[^"\\]++|\\.)*+")*+\]\z'
# Standard JSON only: Spark's reader would otherwise accept single-quoted strings.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strict(parsed: Column, raw: Column, what: str, keep: Column | None = None) -> Column:
    """``parsed``, failing the job where ``raw`` is not NULL but did not parse.

    With ``keep``, the check runs only on rows where ``keep`` holds, so bad text
    in rows that a filter drops never stops the job.
    """
    checked = F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unreadable {what}: "), raw)),
    ).otherwise(parsed)
    return checked if keep is None else F.when(keep, checked)


def kept_and_readable(keep: Column, *values: tuple[Column, Column, str]) -> Column:
    """``keep`` as a row filter that also reads the strict ``values`` (parsed, raw, name) of kept rows.

    Text that does not parse stops the job even when the query never uses that
    column: unused columns are pruned from a projection, a filter is not. The
    raw values must not be NULL in kept rows.
    """
    readable = F.lit(True)
    for parsed, raw, what in values:
        readable = readable & strict(parsed, raw, what).isNotNull()
    return keep & F.when(keep, readable).otherwise(F.lit(False))


def iso_date(c: Column) -> Column:
    """Date from ``yyyy-m-d`` text (surrounding whitespace allowed); NULL otherwise.

    Text with a time part, a bare year or an impossible day gives NULL.
    """
    t = trim_whitespace(c)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-M-d"))


def display_date(c: Column) -> Column:
    """Date from text like ``3 Feb, 2021``; NULL for anything else."""
    return F.when(c.rlike(_DISPLAY_DATE), F.try_to_date(c, "d MMM, yyyy"))


def is_whole_number(c: Column, allow_plus: bool = True) -> Column:
    """True for digits with an optional sign (a leading plus only when ``allow_plus``)."""
    return c.rlike(_SIGNED_WHOLE if allow_plus else _MINUS_WHOLE)


def whole_number(c: Column, dtype: str) -> Column:
    """Whole-number text as the integer type ``dtype``; NULL for other text or beyond its range."""
    return F.when(is_whole_number(c), c.try_cast(dtype))


def number(c: Column) -> Column:
    """Decimal-number text as a double; NULL for any other text."""
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def epoch_seconds(c: Column) -> Column:
    """Whole-number text within 64 bits as a long; NULL otherwise."""
    return whole_number(c, "bigint")


def epoch_to_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone; NULL beyond the range of dates.

    Doubles are exact enough here: they tell all seconds apart whose day is a valid date.
    """
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).try_cast("int"))


def vote_within_cap(c: Column, cap: int = 1000, allow_plus: bool = True) -> Column:
    """True when the raw vote text is a whole number no greater than ``cap``.

    The test is on the raw text, so a thousands comma fails it, and so does a
    number beyond 64 bits and a missing vote. The answer is never NULL.
    """
    return is_whole_number(c, allow_plus) & F.coalesce(c.try_cast("bigint") <= F.lit(cap), F.lit(False))


def grouped_number(c: Column) -> Column:
    """Text with every comma removed, read as a double; NULL if not a number."""
    return number(F.translate(c, ",", ""))


def flag(c: Column) -> Column:
    """Boolean from true/false/t/f/1/0 in any case; NULL for other text."""
    low = F.lower(c)
    return F.when(low.isin("true", "t", "1"), F.lit(True)).when(
        low.isin("false", "f", "0"), F.lit(False)
    )


def label_to_boolean(c: Column, yes: str, no: str) -> Column:
    """Maps a recommendation label to a boolean after trimming and lower-casing."""
    low = F.lower(trim_whitespace(c))
    return F.when(low == yes, F.lit(True)).when(low == no, F.lit(False))


def json_list(text: Column) -> Column:
    """Parse one flat JSON array into ``array<string>``; NULL if it is not one.

    Strings, numbers and true/false become text, JSON null becomes NULL.
    """
    t = trim_whitespace(text)
    return F.when(t.rlike(_FLAT_ARRAY), F.from_json(t, "array<string>", _STRICT_JSON))


def quoted_list(text: Column) -> Column:
    """List text in either quote style: every ``'`` becomes ``"`` before parsing.

    An element that contains an apostrophe therefore breaks the parse.
    """
    return json_list(F.translate(text, "'", '"'))


def mixed_quoted_list(text: Column) -> Column:
    """Text that starts with ``["`` is parsed as it is; anything else as ``quoted_list``."""
    t = trim_whitespace(text)
    return F.when(t.startswith('["'), json_list(t)).otherwise(quoted_list(t))


def id_list(text: Column) -> Column:
    """A JSON array of 32-bit integers, as their decimal text; NULL if it is not one.

    Elements must be JSON integer literals (no fraction, exponent, quotes or
    leading zeros). The text is checked against that grammar, split on commas
    and cast as a whole array; an element beyond 32 bits casts to NULL, which
    the joined text reveals. All of it runs in generated code, much cheaper
    than a general JSON parse for lists thousands of elements long.
    """
    stripped = F.regexp_replace(text, r"[\[\] \t\n\r]", "")
    ints = F.split(stripped, ",").try_cast("array<int>")
    texts = ints.cast("array<string>")
    in_range = ~F.array_join(texts, ",", "N").contains("N")
    return F.when(
        text.rlike(_INT_ARRAY),
        F.when(stripped == "", F.array().cast("array<string>")).when(in_range, texts),
    )


def strip_boilerplate(c: Column) -> Column:
    """Remove a leading ``About This Game`` heading, one line feed and any tabs."""
    return F.regexp_replace(c, r"^About This Game\n\t*", "")
