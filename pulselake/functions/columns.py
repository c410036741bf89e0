"""Small general-purpose column helpers."""

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    lit,
    transform,
    try_element_at,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` reuses it."""
    return transform(array(value), lambda x: func(x))[0]


def lookup(mapping: Mapping, key: Column) -> Column:
    """Look up ``key`` in a mapping of literals; return null if it is missing."""
    literal_map = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return try_element_at(literal_map, key)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def array_or_empty(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())
