"""A rank and a 32-bit number packed into one 64-bit integer, so "keep the best row" is a hash aggregate.

Spark hash-aggregates only fixed-width buffers; `max(struct(...))` falls back to a sort-based
aggregate that sorts every row. The maximum of a packed number combines map-side, and a hot key
costs one buffer per task.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_BITS = 33
_LOW = (1 << _BITS) - 1     # the lower part: 0 for a missing number, else 1 to _GREATEST
_GREATEST = 1 << 32
_SHIFT = (1 << 31) + 1


def rank_then_int(rank: Column, value: Column) -> Column:
    """Code whose maximum is the greatest rank (below 2^30), then the greatest value, null values last."""
    return F.shiftleft(rank.cast("bigint"), _BITS) + F.coalesce(value.cast("bigint") + F.lit(_SHIFT), F.lit(0))


def smallest_first(code: Column) -> Column:
    """Code whose minimum is the smallest rank, then the greatest value; applied again, it gives the code back."""
    return code + F.lit(_GREATEST) - 2 * code.bitwiseAND(F.lit(_LOW))


def unpacked(code: Column) -> tuple[Column, Column]:
    """(rank, value) of a `rank_then_int` code."""
    low = code.bitwiseAND(F.lit(_LOW))
    return F.shiftright(code, _BITS).cast("int"), F.when(low > 0, low - F.lit(_SHIFT)).cast("int")
