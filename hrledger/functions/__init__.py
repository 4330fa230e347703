"""Column expressions shared by the feed loaders, the history merge and the reports.

Every function returns a built-in Spark ``Column``; none of them runs Python
per row, so they stay inside whole-stage code generation.
"""

from hrledger.functions.scalars import (
    age_rank_desc,
    compact_whitespace,
    is_active_flag,
    is_null_token,
    name_day,
    null_tokens_to_null,
    parse_feed_timestamp,
    parse_identity_date,
    parse_int32,
    previous_midnight,
    usable,
    utc_time,
)

__all__ = [
    "age_rank_desc",
    "compact_whitespace",
    "is_active_flag",
    "is_null_token",
    "name_day",
    "null_tokens_to_null",
    "parse_feed_timestamp",
    "parse_identity_date",
    "parse_int32",
    "previous_midnight",
    "usable",
    "utc_time",
]
