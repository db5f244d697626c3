"""Column expressions used across the package."""

from tillroll.functions.columns import (
    business_key,
    date_key,
    json_ids,
    key_date,
    null_tokens,
    strict_flag,
    to_fixed,
    to_id,
    us_date,
)

__all__ = [
    "business_key", "date_key", "json_ids", "key_date", "null_tokens",
    "strict_flag", "to_fixed", "to_id", "us_date",
]
