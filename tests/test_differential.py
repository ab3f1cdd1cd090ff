"""Randomised extracts: Spark rules and the reference statements agree row for row.

All extracts here are generated for the test from small pools of tricky values.
"""

from __future__ import annotations

import duckdb
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import as_bag
from tidemark.operators import accounts, customers, transactions
from tidemark.schemas import RAW_ACCOUNTS, RAW_CUSTOMERS, RAW_TRANSACTIONS

IDS_C = [None, "", " ", "C1", "C2", "C3", "C1 ", "C9"]
IDS_A = [None, "", "A1", "A2", "A3", "A1 ", "A_X"]
IDS_T = [None, "", "  ", "T1", "T2", "T3", "T4", "T5", "T6"]
TEXT = [None, "", " ", "x", " y ", "\t"]
BALANCES = [None, "", " ", "0", "-0.01", "10.00", " 5 ", "1e3", "n/a", "NaN", "1,250.00", "-5"]
AMOUNTS = [None, "", "0", "-0", "0.01", "12.50", " 250.00", "1e3", "$40.00", "12.5.0", "-100.00", "Infinity"]
DATES = [None, "", "2026-06-30", "2026-07-01", "2024-02-29", "2023-02-30", "not-a-date", " 2024-01-05 ", "2024/01/05"]
TYPES = [None, "", "Deposit", "Withdrawal", "Transfer", "deposit", " Deposit", "Refund"]

customer_rows = st.lists(st.tuples(*(st.sampled_from(p) for p in (IDS_C, TEXT, TEXT, TEXT))), min_size=1, max_size=25)
account_rows = st.lists(
    st.tuples(st.sampled_from(IDS_A), st.sampled_from(IDS_C), st.sampled_from(TEXT), st.sampled_from(BALANCES), st.sampled_from(TEXT)),
    min_size=1,
    max_size=25,
)
transaction_rows = st.lists(
    st.tuples(st.sampled_from(IDS_T), st.sampled_from(IDS_A), st.sampled_from(DATES), st.sampled_from(TYPES), st.sampled_from(AMOUNTS)),
    min_size=1,
    max_size=40,
)


def _duck(c, a, t):
    con = duckdb.connect()
    for name, rows, schema in (("customers_raw", c, RAW_CUSTOMERS), ("accounts_raw", a, RAW_ACCOUNTS), ("transactions_raw", t, RAW_TRANSACTIONS)):
        frame = pd.DataFrame(rows, columns=schema.names, dtype=object)
        con.register(f"{name}_frame", frame)
        casts = ", ".join(f"CAST({n} AS VARCHAR) AS {n}" for n in schema.names)
        con.execute(f"CREATE VIEW {name} AS SELECT {casts} FROM {name}_frame")
    return con


@settings(max_examples=6, deadline=None)
@given(customer_rows, account_rows, transaction_rows)
def test_rules_agree_with_reference_statements(spark, c_rows, a_rows, t_rows):
    c = spark.createDataFrame(c_rows, RAW_CUSTOMERS)
    a = spark.createDataFrame(a_rows, RAW_ACCOUNTS)
    t = spark.createDataFrame(t_rows, RAW_TRANSACTIONS)
    con = _duck(c_rows, a_rows, t_rows)
    cases = [
        (customers.quarantine_customers(c), customers.QUARANTINE_CUSTOMERS_SQL),
        (customers.clean_customers(c), customers.CLEAN_CUSTOMERS_SQL),
        (customers.customer_rejection_audit(c), customers.CUSTOMER_REJECTION_AUDIT_SQL),
        (accounts.quarantine_accounts(a, c), accounts.QUARANTINE_ACCOUNTS_SQL),
        (accounts.clean_accounts(a, c), accounts.CLEAN_ACCOUNTS_SQL),
        (accounts.account_rejection_audit(a, c), accounts.ACCOUNT_REJECTION_AUDIT_SQL),
        (transactions.quarantine_transactions(t, a), transactions.QUARANTINE_TRANSACTIONS_SQL),
        (transactions.clean_transactions(t, a, c), transactions.CLEAN_TRANSACTIONS_SQL),
        (transactions.transaction_rejection_audit(t, a, c), transactions.TRANSACTION_REJECTION_AUDIT_SQL),
    ]
    for df, sql in cases:
        assert as_bag(df.collect()) == as_bag(con.execute(sql).fetchall()), sql[:60]
    assert transactions.clean_transactions(t, a, c).count() + transactions.transaction_rejection_audit(t, a, c).count() == len(t_rows)
