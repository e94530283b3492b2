"""Column helpers shared by the operators that run wholly on Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def after(items: Column, places: int) -> Column:
    """An array without its first ``places`` items."""
    return F.slice(items, places + 1, F.greatest(F.size(items), F.lit(1)))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Item i is the items 0 to i of an integer array, combined from left to right.

    Appending copies an array each time. So stretches of about the square root of the length are
    combined first, and then each is combined with all before it."""
    def combined(items: Column) -> Column:
        def add(done: Column, item: Column) -> Column:
            return F.array_append(done, F.coalesce(combine(F.get(done, F.size(done) - 1), item), item))
        return F.aggregate(items, F.array().cast("array<int>"), add)

    def in_stretches(items: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(items))).cast("int")
        starts = F.sequence(F.lit(1), F.size(items), width)
        return let(F.transform(starts, lambda start: combined(F.slice(items, start, width))), lambda parts: let(
            combined(F.transform(parts, lambda part: F.element_at(part, -1))), lambda totals: F.flatten(F.transform(
                parts, lambda part, i: F.transform(part, lambda item: F.coalesce(combine(F.get(totals, i - 1), item), item))))))
    return let(values, lambda items: F.when(F.size(items) > 0, in_stretches(items)).otherwise(items))
