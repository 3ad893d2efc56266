"""Vector arithmetic on fixed-length array columns.

The expressions are unrolled per element. This allows whole-stage code generation and partial
aggregation of sums, neither of which applies to higher-order array functions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_repeat, col, concat, expr, lit


def dot(left: str, right: str, length: int) -> Column:
    """The dot product of two ``array<double>`` columns; null if either is null."""
    return expr(
        " + ".join(f"{left}[{j}] * {right}[{j}]" for j in range(length)) or "0D"
    )


def vector_sum(column: str, length: int, weight: str = "1") -> Column:
    """Aggregate: the element-wise sum of ``column`` times ``weight``, as ``array<double>``."""
    sums = ", ".join(f"sum(double({column}[{j}]) * {weight})" for j in range(length))
    return expr(f"array({sums})").cast("array<double>")


def divided(column: str, divisor: str, length: int) -> Column:
    """Divide each element of ``column`` by the ``divisor`` column."""
    return expr(
        f"array({', '.join(f'{column}[{j}] / {divisor}' for j in range(length))})"
    ).cast("array<double>")


def zero_vector(length: int) -> Column:
    """An ``array<double>`` of zeros."""
    return array_repeat(lit(0.0), length)


def user_vector() -> Column:
    """Combine a user's ``factors`` and ``bias`` into a vector whose dot product with an item vector is the score."""
    return _extend_factors(col("bias"), lit(1.0))


def item_vector() -> Column:
    """Combine an item's ``factors`` and ``bias`` into a vector; the counterpart of :func:`user_vector`."""
    return _extend_factors(lit(1.0), col("bias"))


def _extend_factors(*bias_terms: Column) -> Column:
    return concat(col("factors").cast("array<double>"), array(*bias_terms)).alias(
        "vector"
    )
