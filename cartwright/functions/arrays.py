"""Array functions that Spark does not provide."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Otherwise the optimiser may inline the expression into a lambda that references it, where
    it would be re-evaluated for every element.
    """
    return get(transform(array(value), lambda x: func(x)), 0)


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""
    highest_bit = log2(size(sorted_values) + 1).cast("int")

    def advance_search(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_values, candidate - 1) < value, candidate).otherwise(
            count
        )

    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), advance_search)
