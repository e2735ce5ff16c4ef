"""Building blocks for array expressions that must stay linear in the length of a text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row. Inside a lambda it would be computed per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """The array of 0 up to `count` - 1, which is empty for a count of 0."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def chunks(values: Column, size: int) -> Column:
    """The array cut into arrays of `size` elements; the last may be shorter."""

    def cut(whole: Column) -> Column:
        count = F.ceil(F.size(whole) / size).cast("int")
        return F.transform(
            indices(count), lambda index: F.slice(whole, index * size + 1, size)
        )

    return let(values, cut)


def cumulative_sum(values: Column) -> Column:
    """The sum of each element and all those before it.

    Appending copies an array, so the sums are taken within short runs and then across the runs' totals.
    """

    def add_carries(runs: Column) -> Column:
        ends = _chunk_cumulative_sum(
            F.transform(runs, lambda run: F.element_at(run, -1))
        )
        return F.flatten(F.zip_with(runs, ends, _offset_chunk_totals))

    return let(
        F.transform(chunks(values, _CHUNK_SIZE), _chunk_cumulative_sum), add_carries
    )


def _chunk_cumulative_sum(values: Column) -> Column:
    totals = F.aggregate(
        values,
        F.array(F.lit(0)).cast("array<long>"),
        lambda sums, value: F.array_append(sums, F.element_at(sums, -1) + value),
    )
    return F.filter(totals, lambda _, index: index > 0)


def _offset_chunk_totals(run: Column, end: Column) -> Column:
    return F.transform(run, lambda total: total + end - F.element_at(run, -1))
