"""String normalization limited to ASCII characters, so results are locale-independent."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, translate


def trim_ascii(text: Column) -> Column:
    """Strip spaces, tabs and line breaks from both ends."""
    return btrim(text, lit(whitespace))


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only strings. The result is never null."""
    return text.isNull() | ~text.rlike(r"\S")


def upper_ascii(text: Column) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)


def lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def column_named(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping any dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))
