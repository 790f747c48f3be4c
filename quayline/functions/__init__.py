"""Native Spark column helpers: rounding, clamping, bins, parsing, flags, p-values."""

from quayline.functions.columns import (
    NUMBER_PATTERN,
    bin_left_closed,
    bin_right_closed,
    clamp,
    indicator,
    map_values,
    nan_to_null,
    not_equal_or_missing,
    parse_date,
    remove_text,
    round_half_even,
    strip_whitespace,
    to_number,
    yes_flag,
)
from quayline.functions.tdist import pearson_p, regularized_beta, t_two_sided_p

__all__ = [
    "NUMBER_PATTERN",
    "bin_left_closed",
    "bin_right_closed",
    "clamp",
    "indicator",
    "map_values",
    "nan_to_null",
    "not_equal_or_missing",
    "parse_date",
    "pearson_p",
    "regularized_beta",
    "remove_text",
    "round_half_even",
    "strip_whitespace",
    "t_two_sided_p",
    "to_number",
    "yes_flag",
]
