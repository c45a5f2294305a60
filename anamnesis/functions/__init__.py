"""Column expressions used across the jobs; all are native Spark expressions."""

from anamnesis.functions.numeric import (
    argmax,
    band,
    band_label,
    binarize,
    format_percent,
    keyed_uniform,
    percent,
    sigmoid,
    value_range,
)
from anamnesis.functions.text import (
    column_slug,
    fold_case,
    parent_slug,
    parse_list,
    slug,
    split_token,
)

__all__ = [
    "argmax", "band", "band_label", "binarize", "format_percent", "keyed_uniform", "percent",
    "sigmoid", "value_range", "column_slug", "fold_case", "parent_slug", "parse_list", "slug",
    "split_token",
]
