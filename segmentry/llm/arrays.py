"""Array expressions whose cost stays close to linear on very long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    An expression that a lambda refers to would otherwise be computed again for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running result of an associative function over an array, in log2(n) doubling steps."""

    def step(so_far: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            so_far,
            lambda x, i: when(i >= stride, combine(so_far[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        powers = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(powers, items, step)

    return let_bind(values, scan)
