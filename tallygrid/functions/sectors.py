"""Sectors of 45 degrees around a point, and what in them makes a longer link needless.

If two others are less than 60 degrees apart as seen from a point, they are closer to each other
than the farther one is to the point. The nearer one *screens* the farther (Yao, 1982).

The tests take a box as its offsets ``left, right, below, above`` from the point, and work alike on
columns and on NumPy arrays.
"""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

Values = TypeVar("Values", Column, np.ndarray)

# From this far away, a screen saves more than rounding can hide, even across the whole plane.
_MIN_PRUNING_OFFSET = 2e-6

# Slopes that widen a sector by 11 degrees on each side. Every small, distant box that touches the
# sector lies within them, so a search ends even where points line up just outside its border.
_LOWEST_SLOPE, _HIGHEST_SLOPE = -0.2, 1.5


@dataclass(frozen=True)
class Sector:
    """A quarter of the half-plane to the right of a point, borders included."""

    is_steep: bool
    is_falling: bool

    def _mirrored(
        self, left: Values, right: Values, below: Values, above: Values
    ) -> tuple:
        """The box as it lies once the sector is mirrored onto that from 0 to 45 degrees."""
        if self.is_falling:
            below, above = -above, -below
        return (
            (below, above, left, right)
            if self.is_steep
            else (left, right, below, above)
        )

    def is_touched_by(self, *box: Values) -> Values:
        """Whether some of the box lies in the sector."""
        _, right, below, above = self._mirrored(*box)
        return (right >= 0) & (above >= 0) & (below <= right)

    def is_screened_by(self, *box: Values) -> Values:
        """Whether each point of the box screens all farther points of the sector."""
        left, _, below, above = self._mirrored(*box)
        is_aligned = (below >= left * _LOWEST_SLOPE) & (above <= left * _HIGHEST_SLOPE)
        return is_aligned & (left >= _MIN_PRUNING_OFFSET)


RIGHT_HALF_PLANE = tuple(
    Sector(is_steep, is_falling)
    for is_steep in (False, True)
    for is_falling in (False, True)
)
