"""Feature values, and distances between vectors held as ``array<double>``. These return SQL, to be nested."""

from __future__ import annotations

from collections.abc import Sequence

from reelkit.functions.expressions import double_literal, string_literal
from reelkit.functions.parsing import is_finite

YEAR_ORIGIN = 2000
YEARS_PER_RADIAN = 10


def encode_cyclic_year(
    year: str, origin: int = YEAR_ORIGIN, scale: float = YEARS_PER_RADIAN
) -> tuple[str, str]:
    """Encode a year as a (sine, cosine) pair, so that outlier years cannot dominate a distance."""
    angle = f"(double({year}) - {origin}) / {scale}"
    return f"sin({angle})", f"cos({angle})"


def one_hot(label: str, categories: Sequence[str]) -> list[str]:
    """One-hot encode a label with one indicator per category. Unknown labels encode as all zeros."""
    return [
        f"if({label} = {string_literal(category)}, 1D, 0D)" for category in categories
    ]


def standardize(value: str, mean: float, stddev: float) -> str:
    """Compute the z-score of a value, or zero if the standard deviation is zero."""
    return (
        f"({value} - {double_literal(mean)}) / {double_literal(stddev)}"
        if stddev
        else "0D"
    )


def assemble_vector(values: Sequence[str]) -> str:
    """Assemble values into an ``array<double>`` vector."""
    return f"CAST(array({', '.join(values)}) AS array<double>)"


def squared_distance(left: str, right: str) -> str:
    """Compute the squared Euclidean distance between two vectors of equal length."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap)"


def dot_product(left: str, right: str) -> str:
    """Compute the dot product of two vectors of equal length."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"


def is_valid_vector(vector: str, dimension: int) -> str:
    """Check that a vector has exactly ``dimension`` elements, all finite."""
    return f"size({vector}) = {dimension} AND forall({vector}, value -> {is_finite('value')})"
