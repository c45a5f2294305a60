"""String and list expressions for catalogue keys, evidence lists and column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between an evidence name and its value inside one evidence token.
TOKEN_SEPARATOR = "_@_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c, upper: bool = True) -> Column:
    """Upper-case codes and question texts, lower-case names."""
    return F.upper(_col(c)) if upper else F.lower(_col(c))


def slug(c) -> Column:
    """Condition key slug: spaces become underscores, then lower case."""
    return F.lower(F.translate(_col(c), " ", "_"))


def parent_slug(c) -> Column:
    """Parent-question slug: ', ' and then spaces to '_', edge white space trimmed, lower case."""
    replaced = F.replace(F.replace(_col(c), F.lit(", "), F.lit("_")), F.lit(" "), F.lit("_"))
    trimmed = F.regexp_replace(replaced, r"^\s+|\s+$", "")
    return F.lower(trimmed)


def column_slug(c) -> Column:
    """Column name of a question: spaces to '_', '.' and '?' deleted, lower case."""
    return F.lower(F.translate(_col(c), " .?", "_"))


def parse_list(c) -> Column:
    """A Python-style list literal of strings as an array.

    Every '[', ']' and apostrophe is deleted and the rest split on ', '.
    An empty list gives an empty array; null stays null.
    """
    cleaned = F.translate(_col(c), "[]'", "")
    return F.when(cleaned == "", F.array().cast("array<string>")).otherwise(F.split(cleaned, ", "))


def split_token(c) -> Column:
    """An evidence token as struct(name, value).

    ``name_@_value`` splits at the first separator; a bare name has value '1'.
    """
    token = _col(c)
    parts = F.split(token, TOKEN_SEPARATOR, 2)
    has_value = F.contains(token, F.lit(TOKEN_SEPARATOR))
    return F.struct(
        F.when(has_value, F.get(parts, 0)).otherwise(token).alias("name"),
        F.when(has_value, F.get(parts, 1)).otherwise(F.lit("1")).alias("value"),
    )
