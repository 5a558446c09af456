"""Exact integer arithmetic and score formulas."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt, when


def share_in_thousandths(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` rounded half up to three decimals, or 0 if ``denominator`` is 0.

    Rounding uses integer arithmetic, so a tie such as 1/16 never depends on its floating-point representation.
    """
    return expr(
        f"if({denominator} > 0, ({numerator} * 2000 + {denominator}) div ({denominator} * 2), 0) / 1000"
    )


def wilson_lower_bound(successes: Column, failures: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson confidence interval for the success rate."""
    up = successes.cast("double")
    down = failures.cast("double")
    trials = up + down
    lower_bound = (up + z * z / 2 - z * sqrt(up * down / trials + z * z / 4)) / (
        trials + z * z
    )
    return when(successes > 0, lower_bound).otherwise(0.0)
