"""Numeric expressions: bands, percentages, logits, cutoffs and keyed randomness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(c, width: int) -> Column:
    """Left-closed band start: floor(c / width) * width, so every value has a band."""
    return (F.floor(_col(c) / F.lit(width)) * F.lit(width)).cast("int")


def band_label(lo, width: int, style: str = "interval") -> Column:
    """Band label: 'interval' gives '[0, 5)', 'inclusive' gives '0-9', 'dash' gives '0-5'."""
    lo = _col(lo)
    if style == "interval":
        return F.format_string("[%d, %d)", lo, lo + F.lit(width))
    if style == "inclusive":
        return F.format_string("%d-%d", lo, lo + F.lit(width - 1))
    if style == "dash":
        return F.format_string("%d-%d", lo, lo + F.lit(width))
    raise ValueError(f"unknown band label style {style!r}")


def percent(n, total, digits: int = 2) -> Column:
    """100 * n / total rounded half-to-even; null when total is zero."""
    return F.bround(F.try_divide(_col(n).cast("double") * F.lit(100.0), _col(total)), digits)


def format_percent(c, digits: int = 2) -> Column:
    """A percentage as text with a fixed number of decimals, such as '12.30%'."""
    return F.format_string(f"%.{digits}f%%", F.bround(_col(c), digits))


def sigmoid(z) -> Column:
    """Logit to probability."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(z)))


def binarize(p, cutoff) -> Column:
    """1 when p >= cutoff, else 0."""
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    return (_col(p) >= cut).cast("int")


def argmax(a) -> Column:
    """0-based index of the first maximum of an array."""
    arr = _col(a)
    return (F.array_position(arr, F.array_max(arr)) - F.lit(1)).cast("int")


def value_range(lo: int, hi: int, step: int = 1) -> Column:
    """Array lo, lo + step, ..., hi."""
    return F.sequence(F.lit(lo), F.lit(hi), F.lit(step))


def keyed_uniform(key, seed: int, salt: str) -> Column:
    """A reproducible uniform draw in [0, 1) decided by (salt, seed, key) alone.

    The first 8 hex digits of md5('salt:seed:key') divided by 2^32: the same on
    every partitioning and on every rerun, and independent across salts.
    """
    text = F.concat(F.lit(f"{salt}:{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
