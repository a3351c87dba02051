"""Helpers for working with array columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, get, lit, transform


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it.

    Inside a higher-order function, Spark re-evaluates an expression for each element and reference.
    """
    return transform(array(expr), func)[0]


def find_positions(target_names: Sequence[str], names: Column) -> Column:
    """Return the zero-based index of each target's first match in ``names``, or -1 if absent."""
    return transform(
        lit(list(target_names)),
        lambda name: (array_position(names, name) - 1).cast("int"),
    )


def pick(fields: Column, indices: Column) -> Column:
    """Select the fields at the given indices, with null for any out-of-range index."""
    return transform(indices, lambda index: get(fields, index))
