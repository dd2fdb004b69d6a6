"""Column expressions used by the cleaning jobs and marts.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from playlake.functions.keys import (
    WHITESPACE,
    collapsed_title_key,
    literal_pattern_title_key,
    strict_title_key,
    trim_whitespace,
)
from playlake.functions.measures import (
    PRICE_BANDS,
    hash_shard,
    minutes_to_hours,
    price_band,
    safe_ratio,
)
from playlake.functions.parse import (
    display_date,
    epoch_seconds,
    epoch_to_date,
    flag,
    grouped_number,
    id_list,
    iso_date,
    is_whole_number,
    kept_and_readable,
    json_list,
    label_to_boolean,
    mixed_quoted_list,
    number,
    quoted_list,
    strict,
    strip_boilerplate,
    vote_within_cap,
    whole_number,
)

__all__ = [
    "WHITESPACE", "collapsed_title_key", "literal_pattern_title_key", "strict_title_key",
    "trim_whitespace", "PRICE_BANDS", "hash_shard", "minutes_to_hours", "price_band",
    "safe_ratio", "display_date", "epoch_seconds", "epoch_to_date",
    "flag", "grouped_number", "id_list", "iso_date", "is_whole_number", "json_list", "kept_and_readable",
    "label_to_boolean", "mixed_quoted_list", "number", "quoted_list", "strict", "strip_boilerplate",
    "vote_within_cap", "whole_number",
]
