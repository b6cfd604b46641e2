"""Equal-width bins for histograms and binned facets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspark.errors import CellError


@dataclass(frozen=True)
class Bins:
    """`count` bins of width `step`, starting at `first * step`.

    The width is stored as an exact fraction to avoid floating-point error in the bin edges, e.g.
    0.30000000000000004 instead of 0.3.
    """

    step: Fraction
    first: int
    count: int

    @classmethod
    def of_width(cls, low: float, high: float, step: float | Fraction) -> Bins:
        """Cover `low` to `high` with the fewest bins (at least one) aligned to multiples of `step`."""
        if not step > 0:
            raise CellError("The width of a bin must be positive")
        step = _to_decimal_fraction(step)
        first = math.floor(_to_decimal_fraction(low) / step)
        return cls(
            step, first, max(1, math.ceil(_to_decimal_fraction(high) / step) - first)
        )

    @classmethod
    def at_most(cls, low: float, high: float, max_bins: int) -> Bins:
        """Create bins 1, 2 or 5 times a power of ten wide, so `max_bins` widths span the range."""
        if max_bins < 1:
            raise CellError("At least one bin must be allowed")
        span = (
            _to_decimal_fraction(high) - _to_decimal_fraction(low)
            or abs(_to_decimal_fraction(low))
            or Fraction(1)
        )
        step = Fraction(10) ** (
            math.floor(math.log10(span) + 0.5) - math.ceil(math.log10(max_bins))
        )
        while span > step * max_bins:
            step *= 10
        for divisor in (5, 2):
            if span * divisor <= step * max_bins:
                step /= divisor
        return cls.of_width(low, high, step)

    def number(self, value: Column) -> Column:
        """Return the 0-based bin index of a finite double. All bins but the last are right-open."""
        estimated_index = F.floor(value / float(self.step) - float(self.first))
        # Floating-point division can assign a value on a bin edge to the adjacent bin.
        too_high = value < self.start(estimated_index)
        too_low = value >= self.start(estimated_index + 1)
        bin_index = estimated_index - too_high.cast("int") + too_low.cast("int")
        return F.when(value.isNotNull(), F.least(bin_index, F.lit(self.count - 1)))

    def start(self, bin_index: Column) -> Column:
        """Return a bin's lower edge, which is also the previous bin's upper edge."""
        multiple = bin_index + float(self.first)
        return multiple * float(self.step.numerator) / float(self.step.denominator)

    def describe(self, bin_index: Column) -> Column:
        """Return a struct of `bin_no`, `bin_start` and `bin_end`."""
        edges = self.start(bin_index).alias("bin_start"), self.start(
            bin_index + 1
        ).alias("bin_end")
        return F.struct(bin_index.alias("bin_no"), *edges)


def _to_decimal_fraction(value: float | Fraction) -> Fraction:
    return Fraction(str(value))
