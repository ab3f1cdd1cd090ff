"""Parsing money text and summing money exactly."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tidemark.functions.text import _col

# A signed decimal numeral with an optional exponent: '12', '-0.50', '1e3', '2.5E4'.
# Rejects 'n/a', 'NaN', 'Infinity', '$40.00', '1,250.00', '12.5.0' and Spark's
# own lenient forms such as '5d'.
NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The stricter well-formed balance: optional '-', digits, optional '.digits'.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Money is summed as a decimal with six places, so totals do not depend on the order rows
# are added in (double sums do). Amounts of 1e20 or more do not fit and are summed as doubles.
MONEY_SUM_TYPE = DecimalType(26, 6)


def parse_number(c: Column | str) -> Column:
    """The value of a trimmed, finite decimal numeral as double; NULL otherwise."""
    t = F.trim(_col(c))
    value = t.try_cast("double")
    # the shape test runs once; a numeral too large for a double becomes infinite and is rejected
    return F.when(t.rlike(NUMERAL), F.when(F.abs(value) < F.lit(float("inf")), value))


def parse_decimal(c: Column | str, precision: int = 15, scale: int = 2) -> Column:
    """The numeral rounded half up to ``scale`` places; NULL if not a numeral or too large."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMERAL), t.try_cast(DecimalType(precision, scale)))


def is_plain_decimal(c: Column | str) -> Column:
    """Whether the trimmed text is an optional '-', digits and an optional fraction."""
    return F.trim(_col(c)).rlike(PLAIN_DECIMAL)


def money_total(c: Column | str) -> Column:
    """Sum of non-NULL amounts that can be added up further without loss: see ``add_totals`` and ``total_value``."""
    exact = _col(c).try_cast(MONEY_SUM_TYPE)
    huge = F.sum(F.when(exact.isNull(), _col(c).cast("double")))
    return F.struct(F.sum(exact).alias("exact"), huge.alias("huge"))


def add_totals(c: Column | str, over: Callable[[Column], Column] = lambda total: total) -> Column:
    """Sum of totals that ``money_total`` gave; ``over`` may turn each sum into a window function."""
    total = _col(c)
    return F.struct(over(F.sum(total["exact"])).alias("exact"), over(F.sum(total["huge"])).alias("huge"))


def total_value(total: Column) -> Column:
    """A total as double; NULL when it has no amounts."""
    exact = total["exact"].cast("double")
    return F.coalesce(exact + total["huge"], exact, total["huge"])


def money_sum(c: Column | str) -> Column:
    """Sum of non-NULL amounts, exact below 1e20, as double; NULL when there are none."""
    return total_value(money_total(c))


def money_avg(c: Column | str) -> Column:
    """``money_sum`` divided by the number of non-NULL amounts."""
    return F.try_divide(money_sum(c), F.count(_col(c)))
