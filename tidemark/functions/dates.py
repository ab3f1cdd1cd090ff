"""Parsing date text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import _col

# Exactly yyyy-MM-dd. Spark's cast alone would also take '2024-1-5', '2024' or a
# trailing time, so the shape is checked first and the cast rejects '2023-02-30'.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(c: Column | str) -> Column:
    """The date of trimmed yyyy-MM-dd text naming a real calendar day; NULL otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(c), "month")
