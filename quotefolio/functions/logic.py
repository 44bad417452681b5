"""Helpers for building and combining boolean column expressions."""

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, coalesce, col, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return functools.reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return functools.reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return whether all of the columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def is_not_true(condition: Column) -> Column:
    """Return whether ``condition`` is false or null, matching the rows a SQL DELETE would keep."""
    return ~coalesce(condition, lit(False))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that evaluate to true."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_remove(array(*[name.otherwise("") for name in names]), "")
