"""Column expressions for cleaning and conforming raw values.

All are built-in Spark expressions, so they run inside whole-stage codegen with
no Python in the hot path.
"""

from martkit.functions.cleaning import (
    MISSING,
    content_key,
    day_ordinal,
    first_and_last_name,
    first_and_second_name,
    list_tokens,
    match_text,
    month_number,
    release_date,
    sentinel_to_long,
)

__all__ = [
    "MISSING", "content_key", "day_ordinal", "first_and_last_name", "first_and_second_name",
    "list_tokens", "match_text", "month_number", "release_date", "sentinel_to_long",
]
