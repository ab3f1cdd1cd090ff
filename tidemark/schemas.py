"""Fixed schemas of every layer.

Raw extracts are all text, exactly as exported. Clean layers carry parsed money
(double) and dates; the warehouse copy uses the warehouse's upper-case names.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


CUSTOMER_COLUMNS = ("customer_id", "customer_name", "city", "segment")
ACCOUNT_COLUMNS = ("account_id", "customer_id", "account_type", "balance", "status")
TRANSACTION_COLUMNS = ("transaction_id", "account_id", "transaction_date", "transaction_type", "amount")

RAW_CUSTOMERS = _strings(*CUSTOMER_COLUMNS)
RAW_ACCOUNTS = _strings(*ACCOUNT_COLUMNS)
RAW_TRANSACTIONS = _strings(*TRANSACTION_COLUMNS)

RAW_SCHEMAS = {
    "customers_raw": RAW_CUSTOMERS,
    "accounts_raw": RAW_ACCOUNTS,
    "transactions_raw": RAW_TRANSACTIONS,
}

CLEAN_CUSTOMERS = RAW_CUSTOMERS
CLEAN_ACCOUNTS = StructType(
    [
        StructField("account_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("account_type", StringType()),
        StructField("balance", DoubleType()),
        StructField("status", StringType()),
    ]
)
CLEAN_TRANSACTIONS = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("account_id", StringType()),
        StructField("transaction_date", DateType()),
        StructField("transaction_type", StringType()),
        StructField("amount", DoubleType()),
    ]
)

# Typed landing: money as a two-decimal number.
TYPED_TRANSACTIONS = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("account_id", StringType()),
        StructField("transaction_date", StringType()),
        StructField("transaction_type", StringType()),
        StructField("amount", DecimalType(15, 2)),
    ]
)

# The 14-column integrated dataset, which is also the warehouse table's layout.
INTEGRATED = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("account_id", StringType()),
        StructField("transaction_date", DateType()),
        StructField("transaction_type", StringType()),
        StructField("amount", DoubleType()),
        StructField("transaction_year", IntegerType()),
        StructField("transaction_month", IntegerType()),
        StructField("customer_id", StringType()),
        StructField("account_type", StringType()),
        StructField("balance", DoubleType()),
        StructField("status", StringType()),
        StructField("customer_name", StringType()),
        StructField("city", StringType()),
        StructField("segment", StringType()),
    ]
)

WAREHOUSE = StructType([StructField(f.name.upper(), f.dataType, True) for f in INTEGRATED.fields])

MART_COLUMNS = (
    "transaction_id",
    "account_id",
    "customer_id",
    "customer_name",
    "transaction_date",
    "transaction_type",
    "amount",
    "transaction_year",
    "transaction_month",
    "transaction_day",
    "transaction_month_name",
    "transaction_quarter",
    "amount_category",
    "transaction_direction",
    "net_transaction_amount",
)
