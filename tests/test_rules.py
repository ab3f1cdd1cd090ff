"""Edge rows for every reason code, precedence and threshold of the quality rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import accounts, customers, mart, transactions
from tidemark.schemas import RAW_ACCOUNTS, RAW_CUSTOMERS, RAW_TRANSACTIONS

AS_OF = dt.date(2026, 6, 30)


def cust(spark, rows):
    return spark.createDataFrame(rows, RAW_CUSTOMERS)


def acct(spark, rows):
    return spark.createDataFrame(rows, RAW_ACCOUNTS)


def txn(spark, rows):
    return spark.createDataFrame(rows, RAW_TRANSACTIONS)


BASE_CUSTOMERS = [("C1", "Ann", "Oslo", "Basic"), ("C2", "Bo", "Rome", "Premium")]
BASE_ACCOUNTS = [("A1", "C1", "Checking", "100.00", "Active"), ("A2", "C2", "Savings", "5.00", "Active")]


def reasons(df, column="quarantine_reason"):
    pairs = [(r[0], r[1]) for r in df.select(df.columns[0], column).collect()]
    return sorted(pairs, key=lambda p: (p[0] is None, p[0] or "", p[1] or ""))


def test_customer_reason_precedence(spark):
    raw = cust(
        spark,
        [
            ("C1", "", "", "Basic"),  # blank name and city: the name wins
            ("C2", "Bo", "   ", "Basic"),  # city of spaces only
            ("C3", "Cy", "Oslo", "\t"),  # a tab is not a space: not blank
            (None, "Di", "Oslo", "Basic"),
            ("C5", "Ed", "Oslo", None),
        ],
    )
    got = reasons(customers.quarantine_customers(raw))
    assert got == [("C1", "MISSING_CUSTOMER_NAME"), ("C2", "MISSING_CITY"), ("C5", "MISSING_SEGMENT"), (None, "MISSING_CUSTOMER_ID")]


def test_repeated_customer_ids_are_neither_clean_nor_quarantined(spark):
    raw = cust(spark, BASE_CUSTOMERS + [("C1", "Ann UPDATED", "Oslo", "Premium")])
    clean = [r.customer_id for r in customers.clean_customers(raw).collect()]
    assert clean == ["C2"]
    assert customers.quarantine_customers(raw).count() == 0
    audit = reasons(customers.customer_rejection_audit(raw), "rejection_reason")
    assert audit == [("C1", "DUPLICATE_CUSTOMER_ID"), ("C1", "DUPLICATE_CUSTOMER_ID")]
    # their accounts are not clean either
    assert [r.account_id for r in accounts.clean_accounts(acct(spark, BASE_ACCOUNTS), raw).collect()] == ["A2"]


def test_two_null_customer_ids_do_not_empty_the_clean_table(spark):
    raw = cust(spark, BASE_CUSTOMERS + [(None, "X", "Oslo", "Basic"), (None, "Y", "Oslo", "Basic")])
    assert sorted(r.customer_id for r in customers.clean_customers(raw).collect()) == ["C1", "C2"]
    assert customers.quarantine_customers(raw).count() == 2


def test_clean_customers_trim_fields_but_keep_the_id(spark):
    raw = cust(spark, [(" C9 ", "  Ann  ", " Oslo", "Basic ")])
    row = customers.clean_customers(raw).first()
    assert (row.customer_id, row.customer_name, row.city, row.segment) == (" C9 ", "Ann", "Oslo", "Basic")


@pytest.mark.parametrize(
    "balance, clean, reason",
    [
        ("0", True, None),
        ("-0.01", False, "NEGATIVE_BALANCE"),
        ("n/a", False, None),
        ("1e3", True, None),
        (" 12.50 ", True, None),
        ("", False, "MISSING_BALANCE"),
        ("NaN", False, None),
        ("1,250.00", False, None),
    ],
)
def test_balance_rules(spark, balance, clean, reason):
    raw_c = cust(spark, BASE_CUSTOMERS)
    raw_a = acct(spark, [("A9", "C1", "Loan", balance, "Active")])
    assert (accounts.clean_accounts(raw_a, raw_c).count() == 1) is clean
    got = accounts.quarantine_accounts(raw_a, raw_c).collect()
    assert (got[0].quarantine_reason if got else None) == reason


def test_account_audit_reasons(spark):
    raw_c = cust(spark, BASE_CUSTOMERS + [("C1", "dup", "Oslo", "Basic"), ("C3", "", "Oslo", "Basic")])
    raw_a = acct(
        spark,
        [
            ("A1", "C1", "Checking", "10.00", "Active"),  # owner repeated: rejected customer
            ("A3", "C3", "Checking", "10.00", "Active"),  # owner incomplete: rejected customer
            ("A4", "C2", "Checking", "n/a", "Active"),  # malformed balance
            ("A5", "C_NONE", "Checking", "10.00", "Active"),  # orphan
            ("A6", "C2", "Checking", "10.00", "Active"),  # clean
        ],
    )
    got = reasons(accounts.account_rejection_audit(raw_a, raw_c), "rejection_reason")
    assert got == [
        ("A1", "REJECTED_CUSTOMER"),
        ("A3", "REJECTED_CUSTOMER"),
        ("A4", "MALFORMED_BALANCE"),
        ("A5", "ORPHAN_CUSTOMER_ID"),
    ]


def test_quarantine_joins_never_multiply_rows(spark):
    raw_c = cust(spark, BASE_CUSTOMERS + [("C1", "Ann", "Oslo", "Basic")] * 5)
    raw_a = acct(spark, [("A1", "C1", "Checking", "-5.00", "Active")])
    assert accounts.quarantine_accounts(raw_a, raw_c).count() == 1


def test_two_valid_accounts_sharing_an_id_are_both_clean(spark):
    raw_c = cust(spark, BASE_CUSTOMERS)
    raw_a = acct(spark, [("A1", "C1", "Checking", "1.00", "Active"), ("A1", "C2", "Savings", "2.00", "Active")])
    assert accounts.clean_accounts(raw_a, raw_c).count() == 2


TXN_CASES = [
    # (id, account, date, type, amount) -> (clean?, quarantine reason, audit reason)
    (("T1", "A1", "2026-06-30", "Deposit", "0.01"), (True, None, None)),
    (("T2", "A1", "2026-07-01", "Deposit", "10.00"), (False, "FUTURE_TRANSACTION_DATE", "FUTURE_TRANSACTION_DATE")),
    (("T3", "A1", "not-a-date", "Deposit", "10.00"), (False, None, "MALFORMED_DATE")),
    (("T4", "A1", "2023-02-30", "Deposit", "10.00"), (False, None, "MALFORMED_DATE")),
    (("T5", "A1", "2024-01-05", "Deposit", "0"), (False, "INVALID_AMOUNT", "INVALID_AMOUNT")),
    (("T6", "A1", "2024-01-05", "deposit", "-5"), (False, "INVALID_TRANSACTION_TYPE", "INVALID_TRANSACTION_TYPE")),
    (("T7", "A1", "2024-01-05", " Deposit", "5"), (False, "INVALID_TRANSACTION_TYPE", "INVALID_TRANSACTION_TYPE")),
    (("T8", "A1", "2024-01-05", "", "5"), (False, "INVALID_TRANSACTION_TYPE", "INVALID_TRANSACTION_TYPE")),
    (("T9", "A1", "2024-01-05", None, "5"), (False, None, "MISSING_TRANSACTION_TYPE")),
    (("T10", "", "2024-01-05", "Deposit", "5"), (False, "MISSING_ACCOUNT_ID", "MISSING_ACCOUNT_ID")),
    (("T11", "A1", "2024-01-05", "Deposit", ""), (False, "MISSING_AMOUNT", "MISSING_AMOUNT")),
    (("T12", "A1", "2024-01-05", "Deposit", "$40.00"), (False, None, "MALFORMED_AMOUNT")),
    (("T13", "A_NONE", "2024-01-05", "Deposit", "5"), (False, "ORPHAN_ACCOUNT_ID", "ORPHAN_ACCOUNT_ID")),
    (("T14", "A1 ", "2024-01-05", "Deposit", "5"), (False, "ORPHAN_ACCOUNT_ID", "ORPHAN_ACCOUNT_ID")),
    (("", "A1", "2024-01-05", "Deposit", "5"), (False, None, "MISSING_TRANSACTION_ID")),
    (("T16", "A2", "2024-01-05", "Withdrawal", " 1e3"), (False, None, "REJECTED_ACCOUNT")),
    (("T17", "A1", "2024-01-05", "Transfer", "-0"), (False, "INVALID_AMOUNT", "INVALID_AMOUNT")),
]


def test_transaction_rules_row_by_row(spark):
    raw_c = cust(spark, BASE_CUSTOMERS)
    raw_a = acct(spark, [("A1", "C1", "Checking", "1.00", "Active"), ("A2", "C2", "Savings", "-1.00", "Active")])
    raw_t = txn(spark, [row for row, _ in TXN_CASES])
    clean = {r.transaction_id for r in transactions.clean_transactions(raw_t, raw_a, raw_c, AS_OF).collect()}
    quarantined = dict(reasons(transactions.quarantine_transactions(raw_t, raw_a, AS_OF)))
    audit = dict(reasons(transactions.transaction_rejection_audit(raw_t, raw_a, raw_c, AS_OF), "rejection_reason"))
    for row, (is_clean, q_reason, a_reason) in TXN_CASES:
        tid = row[0]
        assert (tid in clean) is is_clean, row
        assert quarantined.get(tid) == q_reason, row
        assert audit.get(tid) == a_reason, row


def test_duplicate_pair_with_one_bad_copy(spark):
    raw_c = cust(spark, BASE_CUSTOMERS)
    raw_a = acct(spark, BASE_ACCOUNTS)
    raw_t = txn(spark, [("T1", "A1", "2024-01-05", "Deposit", "5"), ("T1", "A1", "2024-01-05", "Deposit", "-5")])
    assert transactions.clean_transactions(raw_t, raw_a, raw_c, AS_OF).count() == 0
    assert reasons(transactions.quarantine_transactions(raw_t, raw_a, AS_OF)) == [("T1", "INVALID_AMOUNT")]
    audit = reasons(transactions.transaction_rejection_audit(raw_t, raw_a, raw_c, AS_OF), "rejection_reason")
    assert audit == [("T1", "DUPLICATE_TRANSACTION_ID"), ("T1", "INVALID_AMOUNT")]


def test_clean_values_are_parsed(spark):
    raw_c = cust(spark, BASE_CUSTOMERS)
    raw_a = acct(spark, BASE_ACCOUNTS)
    raw_t = txn(spark, [("T1", "A1", " 2024-01-05 ", "Deposit", "2.5E4")])
    row = transactions.clean_transactions(raw_t, raw_a, raw_c, AS_OF).first()
    assert row.transaction_date == dt.date(2024, 1, 5) and row.amount == 25000.0


def test_mart_bands_direction_and_net(spark):
    from tidemark.schemas import INTEGRATED

    rows = []
    for i, (amount, ttype) in enumerate(
        [(9999.99, "Deposit"), (10000.0, "Withdrawal"), (99999.99, "Transfer"), (100000.0, "Refund"), (None, "Deposit")]
    ):
        rows.append((f"T{i}", "A1", dt.date(2024, 2, 29), ttype, amount, 2024, 2, "C1", "x", 1.0, "y", "n", "c", "s"))
    m = mart.transaction_mart(spark.createDataFrame(rows, INTEGRATED)).orderBy("transaction_id").collect()
    assert [r.amount_category for r in m] == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH"]
    assert [r.transaction_direction for r in m] == ["CREDIT", "DEBIT", "TRANSFER", "UNKNOWN", "CREDIT"]
    assert [r.net_transaction_amount for r in m] == [9999.99, -10000.0, 0.0, 0.0, None]
    assert {(r.transaction_day, r.transaction_month_name, r.transaction_quarter) for r in m} == {(29, "Feb", 1)}
