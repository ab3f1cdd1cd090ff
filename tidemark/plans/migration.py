"""Migration jobs that store layers: raw load, quarantine, clean, partition, integrate, mart.

Each stored layer is a Parquet dataset under one run folder. Later stages read the
stored layers rather than recomputing earlier ones, which cuts the lineage and
lets a stopped run resume: a layer whose write committed (it has ``_SUCCESS``) is
not written again, and one that did not commit is rewritten from scratch.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import accounts, customers, integrate, mart, profile, transactions
from tidemark.operators.keys import ROWS, key_counts
from tidemark.session import run_folder
from tidemark.sources.sinks import read_month, read_partitioned, replace_table, write_parquet_verified, write_partitioned
from tidemark.sources.tables import read_raw, read_raw_tables
from tidemark.functions import money_sum
from tidemark.functions import sqltext as q

AsOf = dt.date | str | None
log = logging.getLogger(__name__)

RAW_TABLES = ("customers_raw", "accounts_raw", "transactions_raw")
LAYERS = (
    *RAW_TABLES,
    "customers_quarantine",
    "accounts_quarantine",
    "transactions_quarantine",
    "customers_clean",
    "accounts_clean",
    "transactions_clean",
    "transactions_partitioned",
    "integrated",
    "mart",
)
# Stores the rows that a function gives as a layer of some name, and returns them as stored.
Store = Callable[..., DataFrame]


def committed(spark: SparkSession, location: str) -> bool:
    """Whether a write to ``location`` has finished."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(location, "_SUCCESS"))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def stage(spark: SparkSession, df_factory, location: str, resume: bool = True, partition_by=None) -> DataFrame:
    """Store a layer unless a committed copy exists (when resuming); return the stored rows."""
    if not (resume and committed(spark, location)):
        df = df_factory()
        if partition_by == "year_month":
            write_partitioned(df, location)
        else:
            replace_table(df, location)
    return read_partitioned(spark, location) if partition_by == "year_month" else spark.read.parquet(location)


def run_identity(spark: SparkSession, folder: str, as_of: AsOf) -> str:
    """The as-of date and a digest of the raw extracts' files: path, size and time of change."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([os.path.join(folder, f"{name}.parquet") for name in RAW_TABLES])
        .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file"))
    )
    return f"{as_of} {files.agg(F.sum('file')).first()[0]}"


def _noted(spark: SparkSession, location: str) -> str | None:
    return spark.read.text(location).first()[0] if committed(spark, location) else None


def _note(spark: SparkSession, location: str, value: str) -> None:
    spark.range(1).select(F.lit(value).alias("value")).write.mode("overwrite").text(location)


def in_parallel(tasks: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent storing steps as concurrent Spark jobs; results by name.

    Only job submission runs in driver threads; every step's data stays on the
    executors. Independent layers then share the cluster instead of queueing.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def raw_extract_load(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Store the three raw extracts unchanged (all-text schema, full refresh); rows per table."""
    root = location or run_folder(spark, "raw_extract_load")
    stored = in_parallel(
        {name: (lambda n=name: replace_table(read_raw(spark, folder, n), os.path.join(root, n))) for name in RAW_TABLES}
    )
    return profile.row_counts({name: stored[name] for name in RAW_TABLES})


def quarantine_layers(c: DataFrame, a: DataFrame, t: DataFrame, as_of: AsOf) -> dict[str, DataFrame]:
    return {
        "customers": customers.quarantine_customers(c),
        "accounts": accounts.quarantine_accounts(a, c),
        "transactions": transactions.quarantine_transactions(t, a, as_of),
    }


def quarantine_run(spark: SparkSession, folder: str, as_of: AsOf = None, location: str | None = None) -> DataFrame:
    """Write the three quarantine tables (full refresh) and count rows per reason."""
    root = location or run_folder(spark, "quarantine_run")
    c, a, t = read_raw_tables(spark, folder)
    layers = quarantine_layers(c, a, t, as_of)
    stored = in_parallel(
        {
            entity: (lambda e=entity, df=df: replace_table(df, os.path.join(root, f"{e}_quarantine")))
            for entity, df in layers.items()
        }
    )
    return profile.quarantine_summary({entity: stored[entity] for entity in layers})


def build_clean_layers(
    spark: SparkSession, c: DataFrame, a: DataFrame, t: DataFrame, root: str, as_of: AsOf, resume: bool = False
) -> dict[str, DataFrame]:
    """Store clean customers, then accounts of stored clean customers, then their transactions."""
    return _clean_chain(c, a, t, as_of, lambda name, rows: stage(spark, rows, os.path.join(root, name), resume))


def _clean_chain(
    c: DataFrame, a: DataFrame, t: DataFrame, as_of: AsOf, store: Store, account_counts: DataFrame | None = None
) -> dict[str, DataFrame]:
    cc = store("customers_clean", lambda: customers.clean_customers(c))
    ca = store("accounts_clean", lambda: accounts.clean_accounts_of_owners(a, cc))
    ct = store(
        "transactions_clean",
        lambda: transactions.clean_transactions_of_accounts(t, ca, as_of, account_counts=account_counts),
    )
    return {"customers_clean": cc, "accounts_clean": ca, "transactions_clean": ct}


def orphan_count(clean_txn: DataFrame, clean_accounts: DataFrame) -> DataFrame:
    """Clean transactions whose account id matches no clean account (0 by construction)."""
    ids = clean_accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    orphans = clean_txn.select("account_id").groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"))
    return orphans.join(ids, "account_id", "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count")
    ).select(F.lit("orphan_transactions").alias("table_name"), "row_count")


def clean_run(spark: SparkSession, folder: str, as_of: AsOf = None, location: str | None = None) -> DataFrame:
    """Build the clean tables parents first, then count rows and orphan transactions."""
    root = location or run_folder(spark, "clean_run")
    c, a, t = read_raw_tables(spark, folder)
    layers = build_clean_layers(spark, c, a, t, root, as_of)
    counts = profile.row_counts(layers)
    return counts.unionByName(orphan_count(layers["transactions_clean"], layers["accounts_clean"]))


def _clean_txn(spark: SparkSession, folder: str, as_of: AsOf) -> DataFrame:
    c, a, t = read_raw_tables(spark, folder)
    return transactions.clean_transactions(t, a, c, as_of)


def partition_distribution(partitioned: DataFrame) -> DataFrame:
    """(year, month, transaction_count) for each stored partition, in calendar order."""
    return (
        partitioned.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "transaction_count")
        .orderBy("year", "month")
    )


def partitioned_transactions_write(
    spark: SparkSession, folder: str, as_of: AsOf = None, location: str | None = None
) -> DataFrame:
    """Write clean transactions by year and month (full refresh) and list partition sizes."""
    location = location or os.path.join(run_folder(spark, "partitioned_transactions_write"), "transactions")
    return partition_distribution(write_partitioned(_clean_txn(spark, folder, as_of), location))


def month_partition_summary(
    spark: SparkSession,
    folder: str,
    year: int = 2026,
    month: int = 1,
    as_of: AsOf = None,
    location: str | None = None,
) -> DataFrame:
    """Count and exact total of one month, read from its partition directory only."""
    location = location or os.path.join(run_folder(spark, "month_partition_summary"), "transactions")
    write_partitioned(_clean_txn(spark, folder, as_of), location)
    return partition_summary(spark, location, year, month)


def partition_summary(spark: SparkSession, location: str, year: int, month: int) -> DataFrame:
    return read_month(spark, location, year, month).agg(
        F.count(F.lit(1)).alias("transaction_count"), money_sum("amount").alias("total_amount")
    )


def integrated_parquet_write(
    spark: SparkSession, folder: str, as_of: AsOf = None, location: str | None = None
) -> DataFrame:
    """Normalise and join the clean tables, write the 14-column dataset, and read it back."""
    root = run_folder(spark, "integrated_parquet_write")
    location = location or os.path.join(root, "integrated")
    stored, rows, schema = write_parquet_verified(integrated_from_raw(spark, folder, root, as_of), location)
    log.info("integrated dataset at %s: %d rows, schema %s", location, rows, schema.simpleString())
    return stored


def integrated_from_raw(spark: SparkSession, folder: str, root: str, as_of: AsOf = None) -> DataFrame:
    """The integrated rows, built from clean layers stored under ``root`` first.

    Storing the clean tables (parents first) cuts the lineage: the join and its
    hot-key counts then scan stored files instead of re-running the cleaning rules.
    """
    c, a, t = read_raw_tables(spark, folder)
    layers = store_clean_layers(spark, c, a, t, root, as_of)
    return integrate.integrate(layers["transactions_clean"], layers["accounts_clean"], layers["customers_clean"])


def store_clean_layers(
    spark: SparkSession, c: DataFrame, a: DataFrame, t: DataFrame, root: str, as_of: AsOf
) -> dict[str, DataFrame]:
    """Store the three clean tables as concurrent jobs, each judging its parents from the raw extracts.

    Gives the same rows as the parents-first chain (a clean owner is exactly a
    customer id the customer rule keeps), without waiting on the parent's write.
    """
    return in_parallel(
        {
            "customers_clean": lambda: replace_table(customers.clean_customers(c), os.path.join(root, "customers_clean")),
            "accounts_clean": lambda: replace_table(accounts.clean_accounts(a, c), os.path.join(root, "accounts_clean")),
            "transactions_clean": lambda: replace_table(
                transactions.clean_transactions(t, a, c, as_of), os.path.join(root, "transactions_clean")
            ),
        }
    )


def repeated_parent_keys(clean_accounts: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Normalised parent keys found on more than one row: (entity, key, rows)."""
    accts = integrate.duplicated_keys(accounts.normalize_accounts(clean_accounts), "account_id")
    custs = integrate.duplicated_keys(customers.normalize_customers(clean_customers), "customer_id")
    return accts.select(F.lit("accounts").alias("entity"), F.col("account_id").alias("key"), "_rows").unionByName(
        custs.select(F.lit("customers").alias("entity"), F.col("customer_id").alias("key"), "_rows")
    )


def migration_end_to_end(
    spark: SparkSession, folder: str, as_of: AsOf = None, location: str | None = None, resume: bool = True
) -> DataFrame:
    """Run every stage from the raw extracts and report the row count of each stored layer.

    One ``as_of`` serves all stages. With ``resume``, a run that stopped keeps the layers that
    it committed when it is started again with the same ``as_of`` and unchanged extracts. In any
    other case, every layer is replaced. Repeated normalised parent keys are reported (logged and stored
    under ``repeated_parent_keys``) before integrating, since they multiply rows.
    """
    as_of = as_of or transactions.DEFAULT_AS_OF
    root = location or run_folder(spark, "migration_end_to_end")

    def at(name: str) -> str:
        return os.path.join(root, name)

    identity = run_identity(spark, folder, as_of)
    resume = resume and _noted(spark, at("_started")) == identity != _noted(spark, at("_finished"))
    if not resume:
        _note(spark, at("_started"), identity)
    layers = build_layers(
        spark, folder, as_of, lambda name, rows, partition_by=None: stage(spark, rows, at(name), resume, partition_by)
    )
    _note(spark, at("_finished"), identity)
    counts = profile.row_counts({name: layers[name] for name in LAYERS})
    return counts.withColumnRenamed("table_name", "layer")


def build_layers(spark: SparkSession, folder: str, as_of: AsOf, store: Store) -> dict[str, DataFrame]:
    """Build and store every layer from the raw extracts; independent ones as concurrent jobs."""
    layers: dict[str, DataFrame] = in_parallel(
        {n: (lambda n=n: store(n, lambda: read_raw(spark, folder, n))) for n in RAW_TABLES}
    )
    c, a, t = (layers[n] for n in RAW_TABLES)
    # counted once for all joins of transactions to accounts
    used = store("account_counts", lambda: key_counts(t.select("account_id"), "account_id"))
    # quarantine tables and the parents-first clean chain only depend on the raw layers
    second = in_parallel(
        {
            "customers_quarantine": lambda: store("customers_quarantine", lambda: customers.quarantine_customers(c)),
            "accounts_quarantine": lambda: store("accounts_quarantine", lambda: accounts.quarantine_accounts(a, c)),
            "transactions_quarantine": lambda: store(
                "transactions_quarantine", lambda: transactions.quarantine_transactions(t, a, as_of, used)
            ),
            "clean": lambda: _clean_chain(c, a, t, as_of, store, used),
        }
    )
    clean = second.pop("clean")
    layers.update(second)
    layers.update(clean)
    cc, ca, ct = layers["customers_clean"], layers["accounts_clean"], layers["transactions_clean"]
    repeats = store("repeated_parent_keys", lambda: repeated_parent_keys(ca, cc))
    repeated = repeats.count()
    if repeated:
        log.warning("%d normalised parent keys repeat; integrated rows multiply for them", repeated)
    trimmed = used.groupBy(F.trim("account_id").alias("account_id")).agg(F.sum(ROWS).alias(ROWS))
    third = in_parallel(
        {
            "transactions_partitioned": lambda: store("transactions_partitioned", lambda: ct, partition_by="year_month"),
            "integrated": lambda: store("integrated", lambda: integrate.integrate(ct, ca, cc, trimmed)),
        }
    )
    layers.update(third)
    layers["mart"] = store("mart", lambda: mart.transaction_mart(layers["integrated"]))
    return layers


# Reference statements (DuckDB) over the raw extracts, used by tests.

RAW_EXTRACT_LOAD_SQL = """
SELECT 'customers_raw' AS table_name, COUNT(*) AS row_count FROM customers_raw
UNION ALL SELECT 'accounts_raw', COUNT(*) FROM accounts_raw
UNION ALL SELECT 'transactions_raw', COUNT(*) FROM transactions_raw"""

QUARANTINE_RUN_SQL = f"""
WITH c AS ({customers.QUARANTINE_CUSTOMERS_SQL}),
     a AS ({accounts.QUARANTINE_ACCOUNTS_SQL}),
     t AS ({transactions.QUARANTINE_TRANSACTIONS_SQL})
SELECT 'customers' AS entity, quarantine_reason, COUNT(*) AS row_count FROM c GROUP BY quarantine_reason
UNION ALL SELECT 'accounts', quarantine_reason, COUNT(*) FROM a GROUP BY quarantine_reason
UNION ALL SELECT 'transactions', quarantine_reason, COUNT(*) FROM t GROUP BY quarantine_reason"""

CLEAN_RUN_SQL = f"""
WITH {q.clean_ctes()}
SELECT 'customers_clean' AS table_name, COUNT(*) AS row_count FROM clean_customers
UNION ALL SELECT 'accounts_clean', COUNT(*) FROM clean_accounts
UNION ALL SELECT 'transactions_clean', COUNT(*) FROM clean_transactions
UNION ALL SELECT 'orphan_transactions', COUNT(*) FROM clean_transactions
    WHERE account_id NOT IN (SELECT account_id FROM clean_accounts WHERE account_id IS NOT NULL)"""

PARTITIONED_TRANSACTIONS_WRITE_SQL = f"""
WITH {q.clean_ctes()}
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       COUNT(*) AS transaction_count
FROM clean_transactions GROUP BY 1, 2"""

MONTH_PARTITION_SUMMARY_SQL = f"""
WITH {q.clean_ctes()}
SELECT COUNT(*) AS transaction_count, {q.money_sum('amount')} AS total_amount
FROM clean_transactions WHERE year(transaction_date) = 2026 AND month(transaction_date) = 1"""

INTEGRATED_CTE = f"""{q.clean_ctes()},
nt AS (
    SELECT trim(transaction_id) AS transaction_id, trim(account_id) AS account_id, transaction_date,
           trim(transaction_type) AS transaction_type, amount,
           CAST(year(transaction_date) AS INTEGER) AS transaction_year,
           CAST(month(transaction_date) AS INTEGER) AS transaction_month
    FROM clean_transactions
),
na AS (
    SELECT trim(account_id) AS account_id, trim(customer_id) AS customer_id, trim(account_type) AS account_type,
           balance, trim(status) AS status
    FROM clean_accounts
),
nc AS (
    SELECT trim(customer_id) AS customer_id, trim(customer_name) AS customer_name, trim(city) AS city,
           trim(segment) AS segment
    FROM clean_customers
),
integrated AS (
    SELECT nt.transaction_id, nt.account_id, nt.transaction_date, nt.transaction_type, nt.amount,
           nt.transaction_year, nt.transaction_month, na.customer_id, na.account_type, na.balance, na.status,
           nc.customer_name, nc.city, nc.segment
    FROM nt LEFT JOIN na ON nt.account_id = na.account_id LEFT JOIN nc ON na.customer_id = nc.customer_id
)"""

INTEGRATED_PARQUET_WRITE_SQL = f"WITH {INTEGRATED_CTE} SELECT * FROM integrated"

MIGRATION_END_TO_END_SQL = f"""
WITH {INTEGRATED_CTE},
qc AS ({customers.QUARANTINE_CUSTOMERS_SQL}),
qa AS ({accounts.QUARANTINE_ACCOUNTS_SQL}),
qt AS ({transactions.QUARANTINE_TRANSACTIONS_SQL})
SELECT 'customers_raw' AS layer, COUNT(*) AS row_count FROM customers_raw
UNION ALL SELECT 'accounts_raw', COUNT(*) FROM accounts_raw
UNION ALL SELECT 'transactions_raw', COUNT(*) FROM transactions_raw
UNION ALL SELECT 'customers_quarantine', COUNT(*) FROM qc
UNION ALL SELECT 'accounts_quarantine', COUNT(*) FROM qa
UNION ALL SELECT 'transactions_quarantine', COUNT(*) FROM qt
UNION ALL SELECT 'customers_clean', COUNT(*) FROM clean_customers
UNION ALL SELECT 'accounts_clean', COUNT(*) FROM clean_accounts
UNION ALL SELECT 'transactions_clean', COUNT(*) FROM clean_transactions
UNION ALL SELECT 'transactions_partitioned', COUNT(*) FROM clean_transactions
UNION ALL SELECT 'integrated', COUNT(*) FROM integrated
UNION ALL SELECT 'mart', COUNT(*) FROM integrated"""


def transaction_accounts(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Clean transactions joined to their clean account (left outer, 11 columns), from stored clean layers."""
    root = run_folder(spark, "transaction_accounts")
    c, a, t = read_raw_tables(spark, folder)
    layers = store_clean_layers(spark, c, a, t, root, as_of)
    return integrate.transaction_accounts(
        transactions.normalize_transactions(layers["transactions_clean"]),
        accounts.normalize_accounts(layers["accounts_clean"]),
    )


def clean_orphan_count(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Post-clean integrity check: clean transactions without a clean account (0 by construction)."""
    root = run_folder(spark, "clean_orphan_count")
    c, a, t = read_raw_tables(spark, folder)
    layers = build_clean_layers(spark, c, a, t, root, as_of)
    return orphan_count(layers["transactions_clean"], layers["accounts_clean"]).select(
        F.col("row_count").alias("orphan_transactions")
    )


TRANSACTION_ACCOUNTS_SQL = f"""
WITH {INTEGRATED_CTE}
SELECT nt.transaction_id, nt.account_id, nt.transaction_date, nt.transaction_type, nt.amount,
       nt.transaction_year, nt.transaction_month, na.customer_id, na.account_type, na.balance, na.status
FROM nt LEFT JOIN na ON nt.account_id = na.account_id"""

CLEAN_ORPHAN_COUNT_SQL = f"""
WITH {q.clean_ctes()}
SELECT COUNT(*) AS orphan_transactions FROM clean_transactions
WHERE account_id NOT IN (SELECT account_id FROM clean_accounts WHERE account_id IS NOT NULL)"""
