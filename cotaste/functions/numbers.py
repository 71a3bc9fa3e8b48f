"""Deterministic arithmetic that does not depend on summation order.

Rounding can amplify floating-point error into a difference of 0.01, which can then drop a row at a threshold.
Ratings are therefore summed as integer thousandths, which doubles add and multiply exactly below 2**53.
Division happens once, at the end.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

THOUSAND = 1000.0

_DIGIT_BASE = 2.0**40
_FRACTION_DIGITS = 3


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def to_thousandths(value: Column) -> Column:
    """Scale a value by 1000. The result is an exact integer if the value has at most three decimal places."""
    scaled = value * THOUSAND
    rounded = F.rint(scaled)
    return F.when(rounded / THOUSAND == value, rounded).otherwise(scaled)


def to_hundredths(score: Column) -> Column:
    """Convert a score with two decimal places to integer hundredths."""
    return F.rint(score * 100)


def divide_to_two_decimals(
    numerator_thousandths: Column, denominator: Column
) -> Column:
    """Divide a numerator given in thousandths and round half-even to two decimal places."""
    return F.rint(F.try_divide(numerator_thousandths, denominator * 10.0)) / 100


def fraction_sort_keys(numerator: Column, denominator: Column) -> list[Column]:
    """Return sort keys that exactly order non-negative fractions of integers below 2**53.

    Distinct fractions can round to the same double, so the keys are the digits of a long division instead.
    The division is exact because the floating-point remainder is exact.
    """
    dividend = numerator.cast("double")
    divisor = denominator.cast("double")
    digits = []
    for _ in range(1 + _FRACTION_DIGITS):
        remainder = dividend % divisor
        digits.append(F.rint((dividend - remainder) / divisor))
        dividend = remainder * _DIGIT_BASE
    return digits


def fraction_sort_keys_numpy(
    numerators: np.ndarray, denominators: np.ndarray
) -> list[np.ndarray]:
    """Compute `fraction_sort_keys` for NumPy arrays inside a task."""
    dividends, digits = numerators.astype(float), []
    for _ in range(1 + _FRACTION_DIGITS):
        remainders = np.fmod(dividends, denominators)
        digits.append(np.rint((dividends - remainders) / denominators))
        dividends = remainders * _DIGIT_BASE
    return digits


def hashed_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / 2.0**53
