"""Expressions over numeric arrays: class probabilities, stacked features and fixed-length sequences."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_mean(values: Column) -> Column:
    """Return the mean of an array's elements."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value), F.size(values)
    )


def arg_max(values: Column, tolerance: float = 0.0) -> Column:
    """Return the zero-based index of the first element within ``tolerance`` of the maximum."""
    if tolerance:
        position = F.array_position(
            F.transform(values, lambda value: value >= F.array_max(values) - tolerance),
            True,
        )
    else:
        position = F.array_position(values, F.array_max(values))
    return (position - 1).cast("int")


def argmax_class(probs: Column, classes: Sequence[int]) -> Column:
    """Return the class with the highest probability. Ties resolve to the first class."""
    return F.get(F.lit(list(classes)), arg_max(probs))


def is_probability_array(values: Column) -> Column:
    """Check that every element is in [0, 1]. Never true if any element is null or NaN."""
    return F.forall(values, lambda value: value.between(0, 1))


def aggregate_elementwise(
    agg_func: Callable[[Column], Column], values: Column, max_length: int
) -> Column:
    """Aggregate a group's equal-length arrays element-wise, with map-side partial aggregation."""
    aggregated = F.array(
        *(agg_func(F.get(values, index)) for index in range(max_length))
    )
    return F.slice(aggregated, 1, F.max(F.size(values)))


def soft_vote(probs: Sequence[Column]) -> Column:
    """Average several models' probability arrays element-wise within a row, using equal weights."""
    return F.transform(
        probs[0],
        lambda _, i: reduce(
            operator.add, (F.get(model_probs, i) for model_probs in probs)
        )
        / len(probs),
    )


def to_tensor(values: Column, steps: int, channels: int) -> Column:
    """Reshape a flat row-major ``(steps, channels)`` array into a channels-first nested float array."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(channels - 1)),
        lambda channel: F.array(
            *(
                F.get(values, channel + step * channels).cast("float")
                for step in range(steps)
            )
        ),
    )


def pad_to(values: Column, length: int, pad_value: int | float) -> Column:
    """Right-pad the array to ``length`` elements with ``pad_value``."""
    return F.concat(values, F.array_repeat(F.lit(pad_value), length - F.size(values)))


def one_hot(index: Column, length: int) -> Column:
    """One-hot encode a zero-based ``index`` as an array of size ``length``. A null index yields all zeros."""
    encoded = F.concat(
        F.array_repeat(F.lit(0), index),
        F.lit([1]),
        F.array_repeat(F.lit(0), length - 1 - index),
    )
    return F.coalesce(encoded, F.array_repeat(F.lit(0), length))
