"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def to_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_match(conditions: Sequence[Column], values: Sequence) -> Column:
    """Return the value for the first true condition; `values` ends with one extra default value."""
    *case_values, default = values
    cases = [
        F.when(cond, value) for cond, value in zip(conditions, case_values, strict=True)
    ]
    return F.coalesce(*cases, F.lit(default))


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    # Avoid `array_compact` because it disables whole-stage code generation.
    cases = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    names = F.array_remove(F.array(*cases), "")
    return F.when(any_of(conditions.values()), names).otherwise(F.array())


def sequence_from_one(count: ColumnLike) -> Column:
    """Return an array of the integers from 1 through `count`.

    The array is empty when `count` is less than 1, whereas `sequence` would count down.
    """
    count = to_column(count)
    return F.when(count >= 1, F.sequence(F.lit(1), count)).otherwise(F.array())


def power_of_two_bucket(count_col: str) -> Column:
    """Return the lower bound of a count's power-of-two bucket: 0, 1, 2, 4, 8 and so on."""
    return F.expr(
        f"if({count_col} = 0, 0L, shiftleft(1L, length(bin({count_col})) - 1))"
    )


def literal_structs(rows: Sequence[Sequence], fields: str) -> Column:
    """Build an array of literal structs to explode parameter rows without a cross join."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{fields}>") for row in rows]
    return F.array(*structs)
