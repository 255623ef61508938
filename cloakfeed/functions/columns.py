"""Column helpers, mostly for avoiding repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(col: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(col)``, evaluating ``col`` once regardless of how often ``func`` references it."""
    return F.get(F.transform(F.array(col), func), 0)


def explode_non_null(col: Column) -> Column:
    """Project ``col`` in a ``select`` and drop rows where it is null. A filter would evaluate it twice."""
    return F.explode(F.array_compact(F.array(col)))


def array_or_empty(col: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(col, F.array())
