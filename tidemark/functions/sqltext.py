"""The column rules written as DuckDB SQL text, for reference statements used in tests.

Each fragment states the same rule as its Spark counterpart in this package, so a
reference statement can recompute a job's result independently of Spark.
"""

AS_OF = "DATE '2026-06-30'"
TYPES = "('Deposit', 'Withdrawal', 'Transfer')"

_NUMERAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def blank(x: str) -> str:
    return f"({x} IS NULL OR trim({x}) = '')"


def filled(x: str) -> str:
    return f"({x} IS NOT NULL AND trim({x}) <> '')"


def num(x: str) -> str:
    """Trimmed finite decimal numeral as double, else NULL."""
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_NUMERAL}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def dt(x: str) -> str:
    """Trimmed yyyy-MM-dd text naming a real day, as a date, else NULL."""
    t = f"trim({x})"
    return f"(CASE WHEN regexp_full_match({t}, '{_ISO_DATE}') THEN TRY_CAST({t} AS DATE) END)"


def money_sum(x: str) -> str:
    return f"CAST(SUM(CAST({x} AS DECIMAL(38,2))) AS DOUBLE)"


def money_avg(x: str) -> str:
    return f"CAST(SUM(CAST({x} AS DECIMAL(38,2))) AS DOUBLE) / NULLIF(COUNT({x}), 0)"


def count_if(cond: str) -> str:
    return f"CAST(COALESCE(SUM(CASE WHEN {cond} THEN 1 ELSE 0 END), 0) AS BIGINT)"


def clean_ctes(as_of: str = AS_OF) -> str:
    """WITH-clause bodies defining clean_customers, clean_accounts and clean_transactions."""
    complete = " AND ".join(filled(c) for c in ("customer_id", "customer_name", "city", "segment"))
    return f"""
customer_keys AS (
    SELECT customer_id, COUNT(*) AS n, bool_or({complete}) AS complete
    FROM customers_raw WHERE customer_id IS NOT NULL GROUP BY customer_id
),
clean_customers AS (
    SELECT c.customer_id, trim(c.customer_name) AS customer_name, trim(c.city) AS city, trim(c.segment) AS segment
    FROM customers_raw c JOIN customer_keys k ON c.customer_id = k.customer_id
    WHERE k.n = 1 AND {complete.replace('customer_id', 'c.customer_id')}
),
clean_accounts AS (
    SELECT account_id, customer_id, account_type, {num('balance')} AS balance, status
    FROM accounts_raw
    WHERE {filled('account_id')} AND {filled('customer_id')} AND {filled('balance')} AND {num('balance')} >= 0
      AND customer_id IN (SELECT customer_id FROM customer_keys WHERE n = 1 AND complete)
),
repeated_ids AS (
    SELECT transaction_id FROM transactions_raw WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id HAVING COUNT(*) > 1
),
clean_transactions AS (
    SELECT transaction_id, account_id, {dt('transaction_date')} AS transaction_date, transaction_type,
           {num('amount')} AS amount
    FROM transactions_raw
    WHERE {filled('transaction_id')} AND {filled('account_id')} AND transaction_type IN {TYPES}
      AND {num('amount')} > 0 AND {dt('transaction_date')} <= {as_of}
      AND transaction_id NOT IN (SELECT transaction_id FROM repeated_ids)
      AND account_id IN (SELECT account_id FROM clean_accounts WHERE account_id IS NOT NULL)
)"""


def quarantine_reason_sql(as_of: str = AS_OF) -> dict[str, str]:
    """CASE expressions of the three quarantine reason chains."""
    return {
        "customers": f"""CASE WHEN {blank('customer_id')} THEN 'MISSING_CUSTOMER_ID'
            WHEN {blank('customer_name')} THEN 'MISSING_CUSTOMER_NAME'
            WHEN {blank('city')} THEN 'MISSING_CITY'
            WHEN {blank('segment')} THEN 'MISSING_SEGMENT' END""",
        "accounts": f"""CASE WHEN {blank('account_id')} THEN 'MISSING_ACCOUNT_ID'
            WHEN {blank('customer_id')} THEN 'MISSING_CUSTOMER_ID'
            WHEN {blank('balance')} THEN 'MISSING_BALANCE'
            WHEN {num('balance')} < 0 THEN 'NEGATIVE_BALANCE'
            WHEN customer_id NOT IN (SELECT customer_id FROM customers_raw WHERE customer_id IS NOT NULL)
                THEN 'ORPHAN_CUSTOMER_ID' END""",
        "transactions": f"""CASE WHEN {blank('account_id')} THEN 'MISSING_ACCOUNT_ID'
            WHEN transaction_type IS NOT NULL AND transaction_type NOT IN {TYPES} THEN 'INVALID_TRANSACTION_TYPE'
            WHEN {blank('amount')} THEN 'MISSING_AMOUNT'
            WHEN {num('amount')} <= 0 THEN 'INVALID_AMOUNT'
            WHEN {dt('transaction_date')} > {as_of} THEN 'FUTURE_TRANSACTION_DATE'
            WHEN account_id NOT IN (SELECT account_id FROM accounts_raw WHERE account_id IS NOT NULL)
                THEN 'ORPHAN_ACCOUNT_ID' END""",
    }


def mart_cte() -> str:
    """WITH-clause body defining ``mart`` from warehouse_transactions."""
    return """
mart AS (
    SELECT TRANSACTION_ID AS transaction_id, ACCOUNT_ID AS account_id, CUSTOMER_ID AS customer_id,
           CUSTOMER_NAME AS customer_name, TRANSACTION_DATE AS transaction_date,
           TRANSACTION_TYPE AS transaction_type, AMOUNT AS amount,
           CAST(TRANSACTION_YEAR AS INTEGER) AS transaction_year, CAST(TRANSACTION_MONTH AS INTEGER) AS transaction_month,
           CAST(day(TRANSACTION_DATE) AS INTEGER) AS transaction_day,
           strftime(TRANSACTION_DATE, '%b') AS transaction_month_name,
           CAST(quarter(TRANSACTION_DATE) AS INTEGER) AS transaction_quarter,
           CASE WHEN AMOUNT < 10000 THEN 'LOW' WHEN AMOUNT < 100000 THEN 'MEDIUM' ELSE 'HIGH' END AS amount_category,
           CASE TRANSACTION_TYPE WHEN 'Deposit' THEN 'CREDIT' WHEN 'Withdrawal' THEN 'DEBIT'
                WHEN 'Transfer' THEN 'TRANSFER' ELSE 'UNKNOWN' END AS transaction_direction,
           CAST(CASE TRANSACTION_TYPE WHEN 'Deposit' THEN AMOUNT WHEN 'Withdrawal' THEN -AMOUNT ELSE 0 END AS DOUBLE)
               AS net_transaction_amount
    FROM warehouse_transactions
)"""
