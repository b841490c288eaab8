"""Column expressions for raw text fields."""

from basketworks.functions.columns import (
    DIGITS, array_to_string, composite_key, day_gap, digits_to_int, is_digits, is_int32,
    numeric_id, safe_ratio, signed_digits_to_int, space_tokens, split_key, strip_white_space,
    trim_white_space,
)

__all__ = [
    "DIGITS", "array_to_string", "composite_key", "day_gap", "digits_to_int", "is_digits",
    "is_int32", "numeric_id", "safe_ratio", "signed_digits_to_int", "space_tokens", "split_key",
    "strip_white_space", "trim_white_space",
]
