"""Column-level helpers built from built-in Spark SQL functions."""

from shoplake.functions.columns import (
    as_of_date,
    drop_date_of,
    email_domain,
    exact_ratio_round,
    month_start,
    rows_equal,
    strip_whitespace,
    title_case,
)
