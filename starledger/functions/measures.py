"""Sales measures and decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reports round to cents; intermediate results keep the fact table's four decimal places.
MONEY = "decimal(14,2)"
EXACT_MONEY = "decimal(28,4)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def count_lines() -> Column:
    """Count invoice lines, including duplicates."""
    return F.count("*").alias("lines")


def count_distinct_invoices() -> Column:
    """Return the exact distinct invoice count, which is not additive across groups."""
    return F.count_distinct("invoice_id").alias("invoices")


def units() -> Column:
    """Sum the quantity sold, net of refunds; null if there are no non-null quantities."""
    return F.sum("quantity").alias("units")


def amount(where: Column | None = None) -> Column:
    """Sum line totals exactly, optionally filtered by ``where``; null if none are non-null.

    Spark sums high-precision decimals with BigDecimal, which nearly doubles the cost of aggregating
    the fact table. Splitting each value into tens and a low-precision remainder gives the same
    exact sum using 64-bit integers.
    """
    total = F.col("line_total") if where is None else F.when(where, F.col("line_total"))
    under_ten = total.try_cast("decimal(5,4)")
    tens = F.when(under_ten.isNull(), F.call_function("div", total, F.lit(10)))
    remainder = F.coalesce(under_ten, (total % 10).cast("decimal(5,4)")).cast(
        "decimal(8,4)"
    )
    exact_total = F.zeroifnull(F.sum(tens)).cast("decimal(20,0)") * 10 + F.sum(
        remainder
    )
    return exact_total.cast(EXACT_MONEY).alias("amount")


def is_purchase() -> Column:
    """Match lines with a non-null customer key and a positive quantity."""
    return F.col("customer_key").isNotNull() & (F.col("quantity") > 0)


def round_money(total: Column | str) -> Column:
    """Round a final total to cents using HALF_UP (ties away from zero).

    Overflow raises an error regardless of the session's ANSI mode.
    """
    total = _to_column(total)
    error_msg = F.concat(F.lit(f"amount overflows {MONEY}: "), total.cast("string"))
    return F.when(
        total.isNotNull(), F.coalesce(total.try_cast(MONEY), F.raise_error(error_msg))
    )


def round_money_sql(total: str) -> str:
    """Return the SQL equivalent of :func:`round_money` for a SQL expression."""
    error_sql = (
        f"raise_error(concat('amount overflows {MONEY}: ', CAST({total} AS string)))"
    )
    return f"if({total} IS NULL, NULL, coalesce(try_cast({total} AS {MONEY}), {error_sql}))"


def exact_sum(amounts: Column | str) -> Column:
    """Sum subtotals without widening their decimal type."""
    return F.sum(amounts).cast(EXACT_MONEY)


def zero_if_null(total: Column | str) -> Column:
    """Return the unrounded amount, replacing null with zero."""
    return F.coalesce(_to_column(total), F.lit(0)).cast(EXACT_MONEY)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null if ``divisor`` is zero."""
    return F.try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def single_value_or_null(values: Column | str) -> Column:
    """Return the group's only distinct non-null value, or null if it has none or several."""
    return F.when(F.min(values) == F.max(values), F.min(values))


def has_multiple_values(values: Column | str) -> Column:
    """Return whether the group has more than one distinct non-null value."""
    return ~F.min(values).eqNullSafe(F.max(values))
