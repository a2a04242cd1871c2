"""Column expressions reused across operators; all are native Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment(value: dt.datetime) -> Column:
    """A zoneless timestamp, the same in every session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0 (NULL counts as not holding)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def indicator(predicate: Column) -> Column:
    """1.0 when the predicate holds, else 0.0, for weighted sums in doubles."""
    return F.when(predicate, F.lit(1.0)).otherwise(F.lit(0.0))


def weighted_sum(terms: list[tuple[float, Column]]) -> Column:
    """w1*[p1] + w2*[p2] + ... added left to right in doubles."""
    total = None
    for weight, value in terms:
        part = F.lit(float(weight)) * value
        total = part if total is None else total + part
    return total


def ratio(numerator: Column, denominator: Column, zero: float | None = 0.0) -> Column:
    """numerator / denominator as a double; ``zero`` when the denominator is 0 or NULL."""
    value = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return value if zero is None else F.coalesce(value, F.lit(float(zero)))


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero, as Spark's ``round`` does for doubles."""
    return F.round(value, places)


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def model_band(score: Column, high: float = 0.35, medium: float = 0.30) -> Column:
    return (F.when(score >= high, "High").when(score >= medium, "Medium").otherwise("Low"))


def dashboard_band(score: Column) -> Column:
    return (F.when(score >= 0.7, "Critical").when(score >= 0.5, "High")
            .when(score >= 0.3, "Medium").otherwise("Low"))


def profile_band(score: Column) -> Column:
    return (F.when(score >= 0.5, "Critical").when(score >= 0.3, "High")
            .when(score >= 0.1, "Medium").otherwise("Low"))


def stored_band(score: Column) -> Column:
    return F.when(score >= 0.7, "High").when(score >= 0.5, "Medium").otherwise("Low")


def priority_rank(priority: Column) -> Column:
    """Critical 1, High 2, Medium 3, Low 4, anything else (NULL included) 5."""
    return (F.when(priority == "Critical", 1).when(priority == "High", 2)
            .when(priority == "Medium", 3).when(priority == "Low", 4).otherwise(5))


# Largest side broadcast by ``small_side``; anything bigger is left to Spark's own join choice.
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df, max_rows: int = BROADCAST_MAX_ROWS):
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The count stops after ``max_rows + 1`` rows, so the check stays cheap even
    when the table turns out to be large; then adaptive execution picks the
    join strategy from runtime sizes instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
