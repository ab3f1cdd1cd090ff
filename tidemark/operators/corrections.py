"""Mending rejected transactions that are only badly written, and adding them to the clean layer once.

Only a field that breaks its clean rule is corrected, and only in ways that leave no doubt about what was meant:
white space at both ends, the case of a type, slashes in a year-first date, a dollar
sign and thousands commas. Ids are never guessed, and repeated ids stay rejected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import VALID_TYPES, is_valid_type, not_blank, parse_date, parse_number
from tidemark.functions import sqltext as q
from tidemark.operators import transactions
from tidemark.operators.keys import heavy_keys, keep_keys
from tidemark.schemas import TRANSACTION_COLUMNS

_SPACE = " \t\r\n"
_SLASH_DATE = r"^([0-9]{4})/([0-9]{2})/([0-9]{2})\z"
_THOUSANDS = r"^([+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?)\z"


def _stripped(column: str) -> Column:
    return F.btrim(F.col(column), F.lit(_SPACE))


def corrected_type() -> Column:
    """The transaction type, in its right spelling if only white space or the case of A-Z differ."""
    text = F.translate(_stripped("transaction_type"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    right = F.coalesce(*[F.when(text == name.lower(), name) for name in VALID_TYPES])
    return F.when(is_valid_type("transaction_type"), F.col("transaction_type")).otherwise(right)


def corrected_date() -> Column:
    return F.coalesce(parse_date("transaction_date"), parse_date(F.regexp_replace(_stripped("transaction_date"), _SLASH_DATE, "$1-$2-$3")))


def corrected_amount() -> Column:
    text = F.regexp_replace(_stripped("amount"), r"^\$", "")
    text = F.when(text.rlike(_THOUSANDS), F.replace(text, F.lit(","), F.lit(""))).otherwise(text)
    return F.coalesce(parse_number("amount"), parse_number(text))


def correct_rejected(rejected: DataFrame, clean_accounts: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The rows of ``judge_rejected`` that meet every clean rule once corrected.

    Columns are those of the clean layer, the received values as ``raw_...``, and the ``rejection_reason``.
    """
    rows = rejected.where(not_blank("transaction_id") & ~F.col("_repeated")).select(
        *[F.col(c).alias(f"raw_{c}") for c in TRANSACTION_COLUMNS],
        "rejection_reason",
        "transaction_id",
        F.when(F.col("_account_clean"), F.col("account_id")).otherwise(_stripped("account_id")).alias("account_id"),
        corrected_date().alias("transaction_date"),
        corrected_type().alias("transaction_type"),
        corrected_amount().alias("amount"),
    )
    valid = rows.where(
        F.col("transaction_type").isNotNull()
        & (F.col("amount") > 0)
        & (F.col("transaction_date") <= transactions.as_of_literal(as_of))
        & not_blank("account_id")
    )
    accounts = clean_accounts.select("account_id").distinct()
    return keep_keys(valid, accounts, "account_id", heavy_keys(valid, "account_id"))


def missing_from(rows: DataFrame, layer: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Those of the few ``rows`` whose key the large ``layer`` lacks; the layer is read for its keys only."""
    keys = layer.select(key)
    present = keep_keys(keys, rows.select(key), key, heavy_keys(keys, key))
    return rows.join(present.distinct(), key, "left_anti").select(*rows.columns)


# Reference statement (DuckDB) over the raw extracts, used by tests.

_STRIP = "trim({}, E' \\t\\r\\n')"
_AMOUNT = f"regexp_replace({_STRIP.format('amount')}, '^\\$', '')"

CORRECTED_TRANSACTIONS_SQL = f"""
WITH {q.clean_ctes()},
fixed AS (
    SELECT transaction_id,
           CASE WHEN account_id IN (SELECT account_id FROM clean_accounts) THEN account_id
                ELSE {_STRIP.format('account_id')} END AS account_id,
           COALESCE({q.dt('transaction_date')},
                    CASE WHEN regexp_full_match({_STRIP.format('transaction_date')}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
                         THEN TRY_CAST(replace({_STRIP.format('transaction_date')}, '/', '-') AS DATE) END) AS transaction_date,
           CASE lower({_STRIP.format('transaction_type')}) WHEN 'deposit' THEN 'Deposit' WHEN 'withdrawal' THEN 'Withdrawal'
                WHEN 'transfer' THEN 'Transfer' END AS transaction_type,
           COALESCE({q.num('amount')},
                    CASE WHEN regexp_full_match({_AMOUNT}, '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]*)?')
                         THEN {q.num(f"replace({_AMOUNT}, ',', '')")} ELSE {q.num(_AMOUNT)} END) AS amount
    FROM transactions_raw
    WHERE {q.filled('transaction_id')} AND transaction_id NOT IN (SELECT transaction_id FROM repeated_ids)
      AND transaction_id NOT IN (SELECT transaction_id FROM clean_transactions)
)
SELECT * FROM fixed
WHERE transaction_type IS NOT NULL AND amount > 0 AND transaction_date <= {q.AS_OF}
  AND account_id IN (SELECT account_id FROM clean_accounts)"""
