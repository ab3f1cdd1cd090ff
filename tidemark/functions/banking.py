"""Banking vocabulary: transaction types, amount bands and money direction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import _col

# The three valid transaction types, compared exactly (case and spaces matter).
VALID_TYPES = ("Deposit", "Withdrawal", "Transfer")

# Amount bands: below 10,000 is LOW, below 100,000 MEDIUM, anything else HIGH.
AMOUNT_MEDIUM = 10000
AMOUNT_HIGH = 100000


def is_valid_type(c: Column | str) -> Column:
    return _col(c).isin(*VALID_TYPES)


def amount_category(amount: Column | str, medium: float = AMOUNT_MEDIUM, high: float = AMOUNT_HIGH) -> Column:
    """LOW / MEDIUM / HIGH; a NULL amount falls through to HIGH."""
    a = _col(amount)
    return F.when(a < medium, "LOW").when(a < high, "MEDIUM").otherwise("HIGH")


def direction(transaction_type: Column | str) -> Column:
    """CREDIT for deposits, DEBIT for withdrawals, TRANSFER for transfers, else UNKNOWN."""
    t = _col(transaction_type)
    return (
        F.when(t == "Deposit", "CREDIT")
        .when(t == "Withdrawal", "DEBIT")
        .when(t == "Transfer", "TRANSFER")
        .otherwise("UNKNOWN")
    )


def net_amount(transaction_type: Column | str, amount: Column | str) -> Column:
    """Signed amount: +amount for deposits, -amount for withdrawals, 0 for anything else."""
    t, a = _col(transaction_type), _col(amount)
    return (
        F.when(t == "Deposit", a)
        .when(t == "Withdrawal", -a)
        .otherwise(F.lit(0.0))
        .cast("double")
    )
