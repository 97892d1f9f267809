"""Validation of user-supplied parameters, run before any Spark job starts."""

import math
from dataclasses import dataclass
from numbers import Integral

from pyspark.sql import Column

from tallygrid.functions.geometry import MIN_DISTANCE


class ParameterError(ValueError):
    """Raised when a parameter is outside its valid range."""


def check_count(name: str, value: int | Column, minimum: int = 1) -> None:
    """Require an integer of at least ``minimum``. Columns must be validated by the caller."""
    if isinstance(value, Column):
        return
    if isinstance(value, bool) or not isinstance(value, Integral) or value < minimum:
        raise ParameterError(
            f"{name} must be an integer of at least {minimum}, got {value!r}"
        )


def check_distance(distance: float | Column, smallest: float = MIN_DISTANCE) -> None:
    """Require a finite, positive distance of at least ``smallest``. Columns are not checked."""
    if isinstance(distance, Column):
        return
    if not 0 < distance < math.inf:
        raise ParameterError(f"distance must be finite and positive, got {distance!r}")
    if distance < smallest:
        raise ParameterError(
            f"distance must be at least {smallest} here, got {distance!r}"
        )


def check_outlier_rule(
    distance: float | Column,
    max_neighbors: int | Column,
    smallest: float = MIN_DISTANCE,
) -> None:
    check_distance(distance, smallest)
    check_count("max_neighbors", max_neighbors, minimum=0)


def check_fraction(name: str, value: float) -> None:
    if not 0 < value <= 1:
        raise ParameterError(f"{name} must satisfy 0 < {name} <= 1, got {value!r}")


def check_error_bound(phi: float, epsilon: float) -> None:
    if not 0 < epsilon < phi <= 1:
        raise ParameterError(
            f"need 0 < epsilon < phi <= 1, got epsilon={epsilon!r}, phi={phi!r}"
        )


def reservoir_size(phi: float) -> int:
    """Return the sample size at which an item with relative frequency ``phi`` is expected once."""
    check_fraction("phi", phi)
    return math.ceil(1 / phi)


@dataclass(frozen=True)
class FrequencyGoal:
    """Frequency threshold and error bounds for finding frequent items in a stream.

    An item is frequent if its relative frequency in the stream is at least ``phi``. An approximate
    method may also report items down to ``phi - epsilon``, and may miss a frequent one with
    probability ``delta``.
    """

    phi: float
    epsilon: float
    delta: float

    def __post_init__(self) -> None:
        check_error_bound(self.phi, self.epsilon)
        if not 0 < self.delta < 1:
            raise ParameterError(
                f"delta must satisfy 0 < delta < 1, got {self.delta!r}"
            )

    @property
    def sticky_size(self) -> int:
        """Upper bound on the expected number of counters that sticky sampling needs."""
        return math.ceil((1 / self.epsilon) * math.log(1 / (self.delta * self.phi)))
