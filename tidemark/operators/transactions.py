"""Transaction rules: quarantine, clean layer, rejection audit and normalisation.

A raw transaction is clean when its id is filled in and occurs on exactly one raw
row, its account is filled in and is exactly a clean account's id, the type is one
of the three valid types, the amount parses to more than 0, and the date is a real
yyyy-MM-dd day not after ``as_of``. Quarantine checks a fixed list of reasons in
order against the *raw* account extract; the audit continues that list so every
rejected row has a reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import is_blank, is_valid_type, not_blank, parse_date, parse_number
from tidemark.functions import sqltext as q
from tidemark.operators import accounts
from tidemark.operators.keys import ROWS, drop_keys, flag_keys, heavy_keys, hot_keys, keep_keys, key_counts
from tidemark.schemas import TRANSACTION_COLUMNS

ID = "transaction_id"
ACCOUNT = "account_id"
DEFAULT_AS_OF = dt.date(2026, 6, 30)


def as_of_literal(as_of: dt.date | str | None) -> Column:
    """The as-of date as a literal column (default 2026-06-30; ISO text accepted)."""
    value = as_of or DEFAULT_AS_OF
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def quarantine_reason(account_known: Column, as_of: dt.date | str | None = None) -> Column:
    """First applicable reason; ``account_known`` says the account id exists in raw accounts."""
    return (
        F.when(is_blank("account_id"), "MISSING_ACCOUNT_ID")
        .when(F.col("transaction_type").isNotNull() & ~is_valid_type("transaction_type"), "INVALID_TRANSACTION_TYPE")
        .when(is_blank("amount"), "MISSING_AMOUNT")
        .when(parse_number("amount") <= 0, "INVALID_AMOUNT")
        .when(parse_date("transaction_date") > as_of_literal(as_of), "FUTURE_TRANSACTION_DATE")
        .when(~account_known, "ORPHAN_ACCOUNT_ID")
    )


def is_valid_row(as_of: dt.date | str | None = None) -> Column:
    """Row-level part of the clean rule (everything but uniqueness and the account check)."""
    rule = (
        not_blank("transaction_id")
        & not_blank("account_id")
        & is_valid_type("transaction_type")
        & (parse_number("amount") > 0)
        & (parse_date("transaction_date") <= as_of_literal(as_of))
    )
    return F.coalesce(rule, F.lit(False))


def clean_projection(df: DataFrame) -> DataFrame:
    return df.select(
        "transaction_id",
        "account_id",
        parse_date("transaction_date").alias("transaction_date"),
        "transaction_type",
        parse_number("amount").alias("amount"),
    )


def with_account_flags(
    raw_txn: DataFrame, account_keys: DataFrame, account_counts: DataFrame | None = None
) -> DataFrame:
    """Raw transactions plus ``_account_known`` and ``_account_clean``; one row out per row in.

    With ``account_counts`` (rows per account id of ``raw_txn``), transactions are joined only to the account
    ids that are unknown or not clean, which are few in most extracts.
    """
    keys = account_keys.select(ACCOUNT, F.lit(True).alias("_account_known"), "_account_clean")
    txn = raw_txn.select(*TRANSACTION_COLUMNS)
    if account_counts is None:
        hot, unmatched = heavy_keys(txn, ACCOUNT), F.lit(False)
    else:
        hot, unmatched = hot_keys(account_counts, ACCOUNT), F.col(ACCOUNT).isNotNull()
        used = account_counts.select(ACCOUNT).where(F.col(ACCOUNT).isNotNull())
        keys = used.join(keys, ACCOUNT, "left").na.fill(False).where(~F.col("_account_clean"))
    joined = flag_keys(txn, keys, ACCOUNT, hot)
    return joined.select(
        *TRANSACTION_COLUMNS,
        F.coalesce(F.col("_account_known"), unmatched).alias("_account_known"),
        F.coalesce(F.col("_account_clean"), unmatched).alias("_account_clean"),
    )


def quarantine_transactions(
    raw_txn: DataFrame,
    raw_accounts: DataFrame,
    as_of: dt.date | str | None = None,
    account_counts: DataFrame | None = None,
) -> DataFrame:
    """Rows matching a reason, first reason each, raw text kept. ``account_counts``: see ``with_account_flags``."""
    return quarantine_against_keys(raw_txn, raw_account_ids(raw_accounts), as_of, account_counts)


def raw_account_ids(raw_accounts: DataFrame) -> DataFrame:
    """Distinct non-NULL account ids of the raw account extract."""
    return raw_accounts.select(ACCOUNT).where(F.col(ACCOUNT).isNotNull()).distinct()


def quarantine_against_keys(
    raw_txn: DataFrame,
    account_ids: DataFrame,
    as_of: dt.date | str | None = None,
    account_counts: DataFrame | None = None,
) -> DataFrame:
    """Quarantine with the known account ids given as a (possibly stored) key table."""
    # only whether an account is known matters here
    keys = account_ids.select(ACCOUNT).withColumn("_account_clean", F.lit(True))
    flagged = with_account_flags(raw_txn, keys, account_counts)
    return flagged.select(
        *TRANSACTION_COLUMNS,
        quarantine_reason(F.col("_account_known"), as_of).alias("quarantine_reason"),
    ).where(F.col("quarantine_reason").isNotNull())


def clean_transactions(
    raw_txn: DataFrame,
    raw_accounts: DataFrame,
    raw_customers: DataFrame,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """The clean transaction layer; date and amount parsed, ids and type as raw text.

    Repeated ids are counted over all raw rows. The set of repeated ids is
    normally tiny and, after a size check, broadcast, so removing repeats does not
    shuffle the transactions; a large set is joined by shuffle with its hot ids
    dropped map-side first. The clean account check is a semi join that is
    broadcast when the account key table is small and salted on hot accounts
    otherwise, so a settlement account never lands in a single task.
    """
    clean_ids = accounts.account_keys(raw_accounts, raw_customers).where(F.col("_account_clean")).select(ACCOUNT)
    return clean_transactions_of_accounts(raw_txn, clean_ids, as_of)


def clean_transactions_of_accounts(
    raw_txn: DataFrame,
    account_ids: DataFrame,
    as_of: dt.date | str | None = None,
    received: DataFrame | None = None,
    account_counts: DataFrame | None = None,
) -> DataFrame:
    """Clean rows whose account id is in ``account_ids`` (e.g. a stored clean account table).

    Where ``raw_txn`` is only a part of the rows ``received``, repeated ids are counted over all of these.
    With ``account_counts`` (rows per account id of ``raw_txn``), only rows of accounts that are not clean are looked up.
    """
    clean_ids = account_ids.select(ACCOUNT).where(F.col(ACCOUNT).isNotNull()).distinct()
    counts = key_counts((raw_txn if received is None else received).select(ID), ID)
    repeated = counts.where(F.col(ROWS) > 1)
    valid = raw_txn.select(*TRANSACTION_COLUMNS).where(is_valid_row(as_of))
    unique = drop_keys(valid, repeated, ID, hot_keys(counts, ID))
    # Hot accounts are counted on the raw key column alone: raw counts bound the
    # valid rows' counts from above, and the scan reads one column with no parsing.
    hot = heavy_keys(raw_txn.select(ACCOUNT), ACCOUNT)
    kept = keep_keys(unique, clean_ids, ACCOUNT, hot, account_counts)
    return clean_projection(kept)


def classify_transactions(
    raw_txn: DataFrame,
    raw_accounts: DataFrame,
    raw_customers: DataFrame,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Raw rows with account flags, ``_repeated`` (id on several raw rows), ``_is_clean`` and ``_quarantine_reason``."""
    flagged = with_account_flags(raw_txn, accounts.account_keys(raw_accounts, raw_customers))
    counts = key_counts(raw_txn.select(ID), ID).where(F.col(ID).isNotNull())
    repeated = counts.where(F.col(ROWS) > 1).select(ID, F.lit(True).alias("_repeated"))
    joined = flag_keys(flagged, repeated, ID, hot_keys(counts, ID))
    joined = joined.withColumn("_repeated", F.coalesce(F.col("_repeated"), F.lit(False)))
    return joined.withColumn(
        "_is_clean", is_valid_row(as_of) & ~F.col("_repeated") & F.col("_account_clean")
    ).withColumn("_quarantine_reason", quarantine_reason(F.col("_account_known"), as_of))


def judge_rejected(
    raw_txn: DataFrame,
    raw_accounts: DataFrame,
    raw_customers: DataFrame,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Every raw row that is not clean, with ``rejection_reason``, ``_repeated`` and ``_account_clean``."""
    rows = classify_transactions(raw_txn, raw_accounts, raw_customers, as_of).where(~F.col("_is_clean"))
    reason = F.coalesce(
        F.col("_quarantine_reason"),
        F.when(is_blank("transaction_id"), "MISSING_TRANSACTION_ID"),
        F.when(F.col("_repeated"), "DUPLICATE_TRANSACTION_ID"),
        F.when(F.col("transaction_type").isNull(), "MISSING_TRANSACTION_TYPE"),
        F.when(parse_number("amount").isNull(), "MALFORMED_AMOUNT"),
        F.when(parse_date("transaction_date").isNull(), "MALFORMED_DATE"),
        F.lit("REJECTED_ACCOUNT"),
    )
    return rows.select(*TRANSACTION_COLUMNS, reason.alias("rejection_reason"), "_repeated", "_account_clean")


def transaction_rejection_audit(
    raw_txn: DataFrame,
    raw_accounts: DataFrame,
    raw_customers: DataFrame,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Every raw row that is not clean, with exactly one reason."""
    return judge_rejected(raw_txn, raw_accounts, raw_customers, as_of).select(*TRANSACTION_COLUMNS, "rejection_reason")


def normalize_transactions(clean: DataFrame) -> DataFrame:
    """Trim ids and type; add integer ``transaction_year`` and ``transaction_month``."""
    return clean.select(
        F.trim("transaction_id").alias("transaction_id"),
        F.trim("account_id").alias("account_id"),
        "transaction_date",
        F.trim("transaction_type").alias("transaction_type"),
        "amount",
        F.year("transaction_date").alias("transaction_year"),
        F.month("transaction_date").alias("transaction_month"),
    )


# Reference statements (DuckDB) over the raw extracts, used by tests.

QUARANTINE_TRANSACTIONS_SQL = f"""
SELECT * FROM (
    SELECT transaction_id, account_id, transaction_date, transaction_type, amount,
           {q.quarantine_reason_sql()["transactions"]} AS quarantine_reason
    FROM transactions_raw
) WHERE quarantine_reason IS NOT NULL"""

CLEAN_TRANSACTIONS_SQL = f"WITH {q.clean_ctes()} SELECT * FROM clean_transactions"

TRANSACTION_REJECTION_AUDIT_SQL = f"""
WITH {q.clean_ctes()}
SELECT transaction_id, account_id, transaction_date, transaction_type, amount,
       COALESCE({q.quarantine_reason_sql()["transactions"]},
                CASE WHEN {q.blank('transaction_id')} THEN 'MISSING_TRANSACTION_ID'
                     WHEN transaction_id IN (SELECT transaction_id FROM repeated_ids) THEN 'DUPLICATE_TRANSACTION_ID'
                     WHEN transaction_type IS NULL THEN 'MISSING_TRANSACTION_TYPE'
                     WHEN {q.num('amount')} IS NULL THEN 'MALFORMED_AMOUNT'
                     WHEN {q.dt('transaction_date')} IS NULL THEN 'MALFORMED_DATE'
                     ELSE 'REJECTED_ACCOUNT' END) AS rejection_reason
FROM transactions_raw
WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM clean_transactions)"""
