"""Training metrics, computed with exact decimal arithmetic so that results do not depend on partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from liftledger.model.tables import KG, PERCENT

TOTAL_KG_TYPE = DecimalType(38, 2)


def volume(
    sets: str = "series_realizadas",
    repetitions: str = "repeticiones_realizadas",
    weight: str = "peso_utilizado",
) -> Column:
    """Compute sets * repetitions * weight, in a type wide enough that stored values cannot overflow it."""
    return F.col(sets).cast("bigint") * F.col(repetitions) * F.col(weight)


def total_kg(load: Column | str) -> Column:
    """Sum a load column, returning 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(load)).cast(TOTAL_KG_TYPE)


def is_completed() -> Column:
    """Return whether a record meets its prescribed sets and repetitions."""
    return (F.col("series_realizadas") >= F.col("series_objetivo")) & (
        F.col("repeticiones_realizadas") >= F.col("repeticiones_objetivo")
    )


def qualifies_for_increase() -> Column:
    """Return whether a record was completed with at least the prescribed repetitions in reserve (RIR)."""
    return is_completed() & (F.col("rir_promedio") >= F.col("rir_objetivo"))


def next_progression_weight(weight: Column, percentage: Column) -> Column:
    """Compute the next weight in a progression, rounded half up to two decimal places.

    Returns null if the weight is not positive, would not increase, or would reach 10,000.
    """
    next_weight = (weight * (percentage + 100) * F.lit(Decimal("0.01"))).try_cast(KG)
    return F.when((weight > 0) & (next_weight > weight), next_weight)


def exact_ratio(total: Column, count: Column, result_type: DecimalType) -> Column:
    """Compute ``total / count``, rounded half away from zero. Returns null if ``count`` is 0 or on overflow.

    Spark's decimal division keeps six decimal places and can round 0.0049999 to 0.005. Truncating to one
    digit beyond the result scale avoids this double rounding.
    """
    scale_factor = 10 ** (result_type.scale + 1)
    in_range = F.abs(total) < count.cast("decimal(20,0)") * 10 ** (
        result_type.precision - result_type.scale
    )
    truncated = F.call_function("div", total * scale_factor, count)
    return F.when(
        in_range, (truncated * F.lit(1 / Decimal(scale_factor))).try_cast(result_type)
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, or null if ``total`` is 0."""
    return exact_ratio(part * 100, total, PERCENT)
