"""Mean, standard deviation and z-scores of counts, computed from exact integer sums.

A floating-point standard deviation depends on row order, so a count exactly two standard
deviations above the mean would trigger alerts nondeterministically. Given n counts with sum S
and sum of squares Q, the z-score of a count x satisfies

    z^2 = (n x - S)^2 (n - 1) / (n (n Q - S^2))

The numerator and denominator are both integers, so threshold comparisons are exact.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import floor, sqrt, try_divide

from upkeep.functions.measures import safe_divide

# Products of counts can overflow 64 bits; products of this decimal type widen to 38 digits.
_WIDE_DECIMAL = "decimal(19,0)"


def square(count: Column) -> Column:
    """Square a count using decimal arithmetic to avoid overflow."""
    return count.cast(_WIDE_DECIMAL) * count


class Baseline:
    """Statistics for a sample of counts, derived from its size, sum and sum of squares."""

    def __init__(self, sample_size: Column, total: Column, squares: Column):
        self._size = sample_size
        self._total = total
        self._degrees = sample_size - 1
        self._scatter = sample_size * squares - square(total)

    def mean(self) -> Column:
        """Return the unrounded mean."""
        return try_divide(self._total, self._size)

    def stddev(self) -> Column:
        """Return the sample standard deviation: exactly 0 for equal counts, null if n is 1."""
        return sqrt(
            try_divide(self._scatter.cast("double"), self._size * self._degrees)
        )

    def deviation(self, count: Column) -> Column:
        """Return ``count`` minus the mean, rounded to two decimal places."""
        return safe_divide(
            self._excess(count).cast(_WIDE_DECIMAL), self._size, "decimal(18,2)"
        )

    def is_spike(self, count: Column, z_threshold: float) -> Column:
        """Flag counts above the mean with z >= ``z_threshold``; false if the variance is zero."""
        threshold_sq = Fraction(str(z_threshold)) ** 2
        numerator, denominator = self._z_squared(count)
        return (
            (self._excess(count) > 0)
            & (
                numerator * threshold_sq.denominator
                >= denominator * threshold_sq.numerator
            )
            & (self._scatter > 0)
        )

    def z_score(self, count: Column) -> Column:
        """Return the absolute z-score of ``count``, intended for counts above the mean."""
        numerator, denominator = self._z_squared(count)
        return sqrt(try_divide(numerator.cast("double"), denominator))

    def rounded_z_score(self, count: Column) -> Column:
        """Round `z_score` to two decimals. Scaling before ``sqrt`` keeps ties like 2.475 exact."""
        numerator, denominator = self._z_squared(count)
        scaled_z = sqrt(try_divide(numerator.cast("double") * 10_000, denominator))
        return (floor(scaled_z + 0.5) / 100).cast("decimal(8,2)")

    def _excess(self, count: Column) -> Column:
        return self._size * count - self._total

    def _z_squared(self, count: Column) -> tuple[Column, Column]:
        return square(self._excess(count)) * self._degrees, self._size * self._scatter
