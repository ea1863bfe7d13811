"""Column expressions shared by the jobs. All are built-in Spark functions."""

from banqueteer.functions.parsing import (
    blank_to_null,
    digits_of,
    digits_overflow_int,
    parse_bool,
    parse_date,
    parse_decimal,
    slug,
    valid_bool_text,
    valid_date_text,
    valid_decimal_text,
    whole_number_int,
)
from banqueteer.functions.tiers import (
    canonical_adjust_type,
    code_tier,
    readme_tier,
    tier_from_rank,
    tier_rank,
)

__all__ = [
    "blank_to_null",
    "canonical_adjust_type",
    "code_tier",
    "digits_of",
    "digits_overflow_int",
    "parse_bool",
    "parse_date",
    "parse_decimal",
    "readme_tier",
    "slug",
    "tier_from_rank",
    "tier_rank",
    "valid_bool_text",
    "valid_date_text",
    "valid_decimal_text",
    "whole_number_int",
]
