"""What each defect costs: rejected transactions traced to the defect that began it.

A transaction may be rejected only because its account was, and the account because its owner
was. The causes are reduced to one short set per account id before they meet the transactions, so
repeated accounts and customers never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import add_totals, money_total, parse_number, total_value
from tidemark.functions import sqltext as q
from tidemark.operators import accounts, customers, transactions

ACCOUNT, CUSTOMER = "REJECTED_ACCOUNT", "REJECTED_CUSTOMER"


def _cause(entity: str) -> F.Column:
    return F.struct(F.lit(entity).alias("entity"), "rejection_reason")


def account_causes(rejected_accounts: DataFrame, rejected_customers: DataFrame) -> DataFrame:
    """``account_id`` and ``causes``: the defects of all rejected rows with that id, and of their owners where those are to blame."""
    own = rejected_accounts.where(F.col("rejection_reason") != CUSTOMER)
    inherited = rejected_accounts.where(F.col("rejection_reason") == CUSTOMER).select("account_id", "customer_id").distinct()
    owners = rejected_customers.groupBy("customer_id").agg(F.collect_set(_cause("customers")).alias("causes"))
    found = own.select("account_id", F.array(_cause("accounts")).alias("causes")).unionByName(
        inherited.join(owners, "customer_id").select("account_id", "causes")
    )
    return found.select("account_id", F.explode("causes").alias("cause")).groupBy("account_id").agg(
        F.collect_set("cause").alias("causes")
    )


def rejection_root_causes(rejected_txn: DataFrame, rejected_accounts: DataFrame, rejected_customers: DataFrame) -> DataFrame:
    """Transactions and money lost to each original defect: (entity, rejection_reason, transaction_count, lost_amount).

    The arguments are the three rejection audits. A transaction counts once under each of its causes.
    """
    amount = parse_number("amount")
    account = F.when(F.col("rejection_reason") == ACCOUNT, F.col("account_id"))
    lost = rejected_txn.groupBy("rejection_reason", account.alias("account_id")).agg(
        F.count(F.lit(1)).alias("n"), money_total(F.when(amount > 0, amount)).alias("lost")
    )
    # one join for all reasons: the audit behind ``lost`` is costly, and two branches would each run it again
    traced = lost.join(account_causes(rejected_accounts, rejected_customers), "account_id", "left")
    found = F.when(F.col("rejection_reason") == ACCOUNT, F.col("causes")).when(
        F.col("rejection_reason") != ACCOUNT, F.array(_cause("transactions"))
    )
    each = traced.select(F.explode(found).alias("cause"), "n", "lost")
    return each.groupBy("cause.entity", "cause.rejection_reason").agg(
        F.sum("n").alias("transaction_count"), F.coalesce(total_value(add_totals("lost")), F.lit(0.0)).alias("lost_amount")
    )


# Reference statement (DuckDB) over the raw extracts, used by tests.

REJECTION_ROOT_CAUSES_SQL = f"""
WITH t AS ({transactions.TRANSACTION_REJECTION_AUDIT_SQL}),
a AS ({accounts.ACCOUNT_REJECTION_AUDIT_SQL}),
c AS ({customers.CUSTOMER_REJECTION_AUDIT_SQL}),
numbered AS (SELECT *, row_number() OVER () AS row_id FROM t),
causes AS (
    SELECT row_id, amount, 'transactions' AS entity, rejection_reason FROM numbered WHERE rejection_reason <> '{ACCOUNT}'
    UNION
    SELECT row_id, n.amount, 'accounts', a.rejection_reason FROM numbered n JOIN a ON a.account_id = n.account_id
    WHERE n.rejection_reason = '{ACCOUNT}' AND a.rejection_reason <> '{CUSTOMER}'
    UNION
    SELECT row_id, n.amount, 'customers', c.rejection_reason
    FROM numbered n JOIN a ON a.account_id = n.account_id JOIN c ON c.customer_id = a.customer_id
    WHERE n.rejection_reason = '{ACCOUNT}' AND a.rejection_reason = '{CUSTOMER}'
)
SELECT entity, rejection_reason, COUNT(*) AS transaction_count,
       COALESCE(CAST(SUM(CASE WHEN {q.num('amount')} > 0 THEN CAST({q.num('amount')} AS DECIMAL(38,6)) END) AS DOUBLE), 0) AS lost_amount
FROM causes GROUP BY entity, rejection_reason"""
