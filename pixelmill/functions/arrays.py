"""Column expressions for numbers and flat numeric arrays."""

import json
import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    from_json,
    get,
    lit,
    sort_array,
    transform,
    when,
)

# Sentinel value that is not expected to occur in pixel data.
_NULL_PROBE_VALUE = -(2**31)


def constant(value: list | dict, schema: str) -> Column:
    """Build a nested constant from a single literal, which is much cheaper to plan than one literal per element."""
    return from_json(lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often a lambda inside ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Null, NaN and infinite values return false."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def all_finite(values: Column) -> Column:
    """Check whether a float array is non-empty and contains only finite elements.

    ``array_contains`` returns null if there is no match and the array contains a null. This lets the check
    run as three code-generated loops instead of one interpreted lambda call per element.
    """
    no_null_or_nan = ~array_contains(values, lit(math.nan).cast("float"))
    no_infinity = (array_min(values) > -math.inf) & (array_max(values) < math.inf)
    return coalesce(no_null_or_nan & no_infinity, lit(False))


def has_null(values: Column) -> Column:
    """Check whether an integer array contains a null, using only expressions that support codegen.

    A single search rules out nulls for almost every row. Only the remaining arrays are sorted, nulls first.
    """
    is_null_free = ~array_contains(values, _NULL_PROBE_VALUE)
    return when(is_null_free, False).otherwise(get(sort_array(values), 0).isNull())


def integer_sum(values: Column) -> Column:
    """Sum the non-null elements. Return 0 if there are none, or null for a null array."""
    zero = lit(0).cast("bigint")
    return aggregate(values, zero, lambda acc, x: acc + coalesce(x, zero))


def one_hot(label: Column, n_classes: int) -> Column:
    """One-hot encode a label. Return all zeros for an out-of-range label, or null for a null label."""
    return when(
        label.isNotNull(), array(*((label == k).cast("int") for k in range(n_classes)))
    )


def interleave(planes: Column, n_pixels: int, n_channels: int) -> Column:
    """Convert a flat array from planar (channels-first) to interleaved (channels-last) layout."""
    source_indices = [
        channel * n_pixels + pixel
        for pixel in range(n_pixels)
        for channel in range(n_channels)
    ]
    return transform(
        constant(source_indices, "array<int>"), lambda index: get(planes, index)
    )


def scale(values: Column, divisor: float) -> Column:
    """Divide each element by ``divisor`` and cast it to a single-precision float."""
    return transform(values, lambda x: (x / divisor).cast("float"))
