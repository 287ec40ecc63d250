"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import array, create_map, lit, transform, try_element_at


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, regardless of how often ``body`` references it.

    Spark's subexpression elimination does not apply inside lambdas or across ``when`` branches.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant ``mapping``, returning null if it is missing."""
    literals = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*literals), key)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(add, columns)
