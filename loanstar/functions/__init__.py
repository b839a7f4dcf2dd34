"""Column expressions: text tidying, guarded casts, keys and loan measures."""

from loanstar.functions.casting import cast_failure, guarded_date, looks_like_iso_date, to_decimal, to_int
from loanstar.functions.measures import (
    age_in_years,
    arrears_bucket_name,
    arrears_buckets,
    as_date,
    balance_at_risk_ratio,
    default_status,
    gender_label,
    map_category,
    observation_cutoff,
    par_ratio,
    round_decimal,
    safe_divide,
    sum_or_zero,
    surrogate_key,
    utc_date,
    year_month,
)
from loanstar.functions.text import is_blank, normalize_code, snake_case_name, title_case, to_text, trim_text

__all__ = [
    "age_in_years",
    "arrears_bucket_name",
    "arrears_buckets",
    "as_date",
    "balance_at_risk_ratio",
    "cast_failure",
    "default_status",
    "gender_label",
    "guarded_date",
    "is_blank",
    "looks_like_iso_date",
    "map_category",
    "normalize_code",
    "observation_cutoff",
    "par_ratio",
    "round_decimal",
    "safe_divide",
    "snake_case_name",
    "sum_or_zero",
    "surrogate_key",
    "title_case",
    "to_decimal",
    "to_int",
    "to_text",
    "trim_text",
    "utc_date",
    "year_month",
]
