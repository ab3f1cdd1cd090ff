"""Text predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL, empty, or made only of spaces (a tab is not a space).

    Spark's ``trim`` strips only the space character, which is exactly this rule.
    """
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def not_blank(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))
