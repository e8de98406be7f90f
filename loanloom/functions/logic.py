"""Predicates with explicit null handling."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return true if no column is null. Unlike ``dropna``, supports Parquet predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def holds(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)
