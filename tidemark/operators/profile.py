"""Profiling the raw extracts before cleaning.

Each entity is profiled in one pass: a single aggregation computes every count,
so the table is scanned once however many measures are asked for. Lists of
offending values are grouped (map-side combined) before any join, so a key that
repeats on millions of rows costs one row per task in the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, StringType

from tidemark.functions import is_blank, is_plain_decimal, is_valid_type, parse_date, parse_number
from tidemark.functions import sqltext as q
from tidemark.operators.transactions import as_of_literal

TRANSACTION_COLUMNS = ("transaction_id", "account_id", "transaction_date", "transaction_type", "amount")


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def as_rows(df: DataFrame, names: list[str], label: str, value: str, **constants: str) -> DataFrame:
    """Turn a one-row frame of counts into one row per measure (an unpivot)."""
    cells = F.array(*[F.struct(F.lit(n).alias(label), F.col(n).cast("long").alias(value)) for n in names])
    consts = [F.lit(v).alias(k) for k, v in constants.items()]
    return df.select(*consts, F.inline(cells))


def profile_customers(raw: DataFrame) -> DataFrame:
    """Completeness and uniqueness of the raw customer extract, one row."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("customer_id").alias("unique_customer_ids"),
        _count_if(is_blank("customer_id")).alias("missing_customer_id"),
        _count_if(is_blank("customer_name")).alias("missing_customer_name"),
        _count_if(is_blank("city")).alias("missing_city"),
        _count_if(is_blank("segment")).alias("missing_segment"),
    )


def profile_accounts(raw: DataFrame) -> DataFrame:
    """Completeness, uniqueness and balance validity of the raw account extract, one row."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("account_id").alias("unique_account_ids"),
        _count_if(is_blank("account_id")).alias("missing_account_id"),
        _count_if(is_blank("customer_id")).alias("missing_customer_id"),
        _count_if(is_blank("balance")).alias("null_balance"),
        _count_if(parse_number("balance") < 0).alias("negative_balance"),
    )


def profile_transactions(raw: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Completeness, uniqueness, validity and timeliness of raw transactions, one row."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("transaction_id").alias("unique_transaction_ids"),
        _count_if(is_blank("account_id")).alias("missing_account_id"),
        _count_if(F.col("transaction_type").isNotNull() & ~is_valid_type("transaction_type")).alias(
            "invalid_transaction_type"
        ),
        _count_if(parse_number("amount") <= 0).alias("invalid_amount_rows"),
        _count_if(parse_date("transaction_date") > as_of_literal(as_of)).alias("future_transactions"),
    )


def raw_quality_profile(
    raw_customers: DataFrame, raw_accounts: DataFrame, raw_txn: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """All three profiles as (entity, measure, value) rows."""
    parts = [
        ("customers", profile_customers(raw_customers)),
        ("accounts", profile_accounts(raw_accounts)),
        ("transactions", profile_transactions(raw_txn, as_of)),
    ]
    frames = [as_rows(df, df.columns, "measure", "value", entity=name) for name, df in parts]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def repeated_values(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Non-NULL values of ``column`` on more than one row, with their row count, largest first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
        .orderBy(F.desc(count_name), column)
    )


def duplicate_customers(raw: DataFrame) -> DataFrame:
    return repeated_values(raw, "customer_id", "occurrences")


def duplicate_transactions(raw: DataFrame) -> DataFrame:
    return repeated_values(raw, "transaction_id", "occurrences")


def malformed_balances(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL balance texts that are not plain decimals, with their row count."""
    return (
        raw.where(F.col("balance").isNotNull() & ~is_plain_decimal("balance"))
        .groupBy("balance")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .orderBy(F.desc("occurrences"), "balance")
    )


def raw_type_distribution(raw: DataFrame) -> DataFrame:
    """Rows per exact type text, invalid and NULL types included, largest first."""
    return (
        raw.groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.desc("row_count"), F.asc_nulls_first("transaction_type"))
    )


def amount_profile(raw: DataFrame) -> DataFrame:
    """Rows with an amount at most 0, and the range of all parseable amounts."""
    amount = parse_number("amount")
    return raw.agg(
        _count_if(amount <= 0).alias("invalid_amount_rows"),
        F.min(amount).alias("minimum_amount"),
        F.max(amount).alias("maximum_amount"),
    )


def missing_account_ids(raw: DataFrame) -> DataFrame:
    return raw.agg(_count_if(is_blank("account_id")).alias("missing_account_id"))


def future_transactions(raw: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return raw.agg(_count_if(parse_date("transaction_date") > as_of_literal(as_of)).alias("future_transactions"))


def invalid_type_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose non-NULL type is not one of the valid types, by type then id."""
    return (
        raw.select(*TRANSACTION_COLUMNS)
        .where(F.col("transaction_type").isNotNull() & ~is_valid_type("transaction_type"))
        .orderBy("transaction_type", "transaction_id")
    )


def invalid_amount_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose amount parses to at most 0, smallest first; amount stays text."""
    return (
        raw.select(*TRANSACTION_COLUMNS)
        .where(F.coalesce(parse_number("amount") <= 0, F.lit(False)))
        .orderBy(parse_number("amount"), "transaction_id")
    )


def orphan_refs(child: DataFrame, parent: DataFrame, key: str, count_name: str) -> DataFrame:
    """Non-blank child key texts matching no parent key exactly, with child row counts.

    The child side is grouped first (map-side combined), so the anti join sees one
    row per key and no key is hot.
    """
    per_key = child.where(~is_blank(key)).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    # ids compress so well that Spark takes millions of them for a table to broadcast
    parents = parent.select(key).where(~is_blank(key)).hint("merge")
    return per_key.join(parents, key, "left_anti").orderBy(F.desc(count_name), key)


def orphan_customer_refs(raw_accounts: DataFrame, raw_customers: DataFrame) -> DataFrame:
    return orphan_refs(raw_accounts, raw_customers, "customer_id", "account_count")


def orphan_account_refs(raw_txn: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    return orphan_refs(raw_txn, raw_accounts, "account_id", "transaction_count")


# Types the clean layer expects for raw text columns; every other column is text.
EXPECTED_TYPES: dict[str, DataType] = {
    "balance": DoubleType(),
    "amount": DoubleType(),
    "transaction_date": DateType(),
}


def _fails(column: str, expected: DataType) -> F.Column:
    c = F.col(column)
    if isinstance(expected, DoubleType):
        return c.isNotNull() & parse_number(c).isNull()
    if isinstance(expected, DateType):
        return c.isNotNull() & parse_date(c).isNull()
    return F.lit(False)


def type_conversion_check(tables: dict[str, DataFrame], expected: dict[str, DataType] | None = None) -> DataFrame:
    """Per raw column: expected type, stored type and values that will not convert.

    ``expected`` maps column names to the type the next layer needs (default: the
    clean layer's money and date columns); other columns are expected as text.
    """
    expected = EXPECTED_TYPES if expected is None else expected
    frames = []
    for name, df in tables.items():
        counts = df.agg(*[_count_if(_fails(f.name, expected.get(f.name, StringType()))).alias(f.name) for f in df.schema.fields])
        cells = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(expected.get(f.name, StringType()).simpleString()).alias("expected_type"),
                    F.lit(f.dataType.simpleString()).alias("actual_type"),
                    F.col(f.name).cast("long").alias("failed_conversions"),
                )
                for f in df.schema.fields
            ]
        )
        frames.append(counts.select(F.lit(name).alias("table_name"), F.inline(cells)))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named frame."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def quarantine_summary(quarantines: dict[str, DataFrame]) -> DataFrame:
    """(entity, quarantine_reason, row_count) over quarantine tables, largest first per entity."""
    parts = [
        df.groupBy("quarantine_reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(entity).alias("entity"), "quarantine_reason", "row_count")
        for entity, df in quarantines.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("entity", F.desc("row_count"), "quarantine_reason")


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """Up to n unchanged rows of a layer; ordered first if ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


# Reference statements (DuckDB) over the raw extracts, used by tests.

PROFILE_CUSTOMERS_SQL = f"""
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT customer_id) AS unique_customer_ids,
       {q.count_if(q.blank('customer_id'))} AS missing_customer_id,
       {q.count_if(q.blank('customer_name'))} AS missing_customer_name,
       {q.count_if(q.blank('city'))} AS missing_city,
       {q.count_if(q.blank('segment'))} AS missing_segment
FROM customers_raw"""

PROFILE_ACCOUNTS_SQL = f"""
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT account_id) AS unique_account_ids,
       {q.count_if(q.blank('account_id'))} AS missing_account_id,
       {q.count_if(q.blank('customer_id'))} AS missing_customer_id,
       {q.count_if(q.blank('balance'))} AS null_balance,
       {q.count_if(q.num('balance') + ' < 0')} AS negative_balance
FROM accounts_raw"""

PROFILE_TRANSACTIONS_SQL = f"""
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT transaction_id) AS unique_transaction_ids,
       {q.count_if(q.blank('account_id'))} AS missing_account_id,
       {q.count_if(f"transaction_type IS NOT NULL AND transaction_type NOT IN {q.TYPES}")} AS invalid_transaction_type,
       {q.count_if(q.num('amount') + ' <= 0')} AS invalid_amount_rows,
       {q.count_if(q.dt('transaction_date') + ' > ' + q.AS_OF)} AS future_transactions
FROM transactions_raw"""


def _unpivot_sql(source: str, entity: str, names: list[str]) -> str:
    parts = [f"SELECT '{entity}' AS entity, '{n}' AS measure, CAST({n} AS BIGINT) AS value FROM p" for n in names]
    return f"(WITH p AS ({source}) " + " UNION ALL ".join(parts) + ")"


RAW_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    [
        _unpivot_sql(PROFILE_CUSTOMERS_SQL, "customers", ["total_rows", "unique_customer_ids", "missing_customer_id", "missing_customer_name", "missing_city", "missing_segment"]),
        _unpivot_sql(PROFILE_ACCOUNTS_SQL, "accounts", ["total_rows", "unique_account_ids", "missing_account_id", "missing_customer_id", "null_balance", "negative_balance"]),
        _unpivot_sql(PROFILE_TRANSACTIONS_SQL, "transactions", ["total_rows", "unique_transaction_ids", "missing_account_id", "invalid_transaction_type", "invalid_amount_rows", "future_transactions"]),
    ]
)

DUPLICATE_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(*) AS occurrences FROM customers_raw
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, COUNT(*) AS occurrences FROM transactions_raw
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1"""

MALFORMED_BALANCES_SQL = r"""
SELECT balance, COUNT(*) AS occurrences FROM accounts_raw
WHERE balance IS NOT NULL AND NOT regexp_full_match(trim(balance), '-?[0-9]+(\.[0-9]+)?')
GROUP BY balance"""

RAW_TYPE_DISTRIBUTION_SQL = """
SELECT transaction_type, COUNT(*) AS row_count FROM transactions_raw GROUP BY transaction_type"""

AMOUNT_PROFILE_SQL = f"""
SELECT {q.count_if(q.num('amount') + ' <= 0')} AS invalid_amount_rows,
       MIN({q.num('amount')}) AS minimum_amount, MAX({q.num('amount')}) AS maximum_amount
FROM transactions_raw"""

INVALID_TYPE_ROWS_SQL = f"""
SELECT transaction_id, account_id, transaction_date, transaction_type, amount FROM transactions_raw
WHERE transaction_type IS NOT NULL AND transaction_type NOT IN {q.TYPES}"""

INVALID_AMOUNT_ROWS_SQL = f"""
SELECT transaction_id, account_id, transaction_date, transaction_type, amount FROM transactions_raw
WHERE {q.num('amount')} <= 0"""

ORPHAN_CUSTOMER_REFS_SQL = f"""
SELECT customer_id, COUNT(*) AS account_count FROM accounts_raw
WHERE {q.filled('customer_id')}
  AND customer_id NOT IN (SELECT customer_id FROM customers_raw WHERE customer_id IS NOT NULL)
GROUP BY customer_id"""

ORPHAN_ACCOUNT_REFS_SQL = f"""
SELECT account_id, COUNT(*) AS transaction_count FROM transactions_raw
WHERE {q.filled('account_id')}
  AND account_id NOT IN (SELECT account_id FROM accounts_raw WHERE account_id IS NOT NULL)
GROUP BY account_id"""


def _conversion_rows(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        expected = EXPECTED_TYPES.get(c, StringType()).simpleString()
        if expected == "double":
            fails = q.count_if(f"{c} IS NOT NULL AND {q.num(c)} IS NULL")
        elif expected == "date":
            fails = q.count_if(f"{c} IS NOT NULL AND {q.dt(c)} IS NULL")
        else:
            fails = q.count_if("FALSE")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{expected}' AS expected_type, "
            f"'string' AS actual_type, {fails} AS failed_conversions FROM {table}"
        )
    return " UNION ALL ".join(parts)


TYPE_CONVERSION_CHECK_SQL = " UNION ALL ".join(
    [
        _conversion_rows("customers_raw", ["customer_id", "customer_name", "city", "segment"]),
        _conversion_rows("accounts_raw", ["account_id", "customer_id", "account_type", "balance", "status"]),
        _conversion_rows("transactions_raw", list(TRANSACTION_COLUMNS)),
    ]
)
