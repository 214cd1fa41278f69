"""Array and text expressions whose time grows about in proportion to their input.

An expression that a lambda refers to from outside runs again for every element, and
appending to an array copies it. The functions here avoid both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_BITS = 10


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each element of ``values`` merged with all those before it.

    ``merge(before, own)`` is associative and takes null for ``before`` where nothing
    comes before. Each step merges elements twice as far apart as the last one, so an
    array of n elements takes about n log n merges.
    """
    distances = F.array(*(F.lit(1 << k) for k in range(31)))

    def merged(array: Column) -> Column:
        return F.aggregate(
            F.filter(distances, lambda d: d < F.size(array)),
            array,
            lambda done, d: F.transform(done, lambda own, i: merge(F.get(done, i - d), own)),
        )

    return computed_once(values, merged)


def running_sum(values: Column) -> Column:
    """Sums of ``values`` (without nulls) up to and including each element."""
    return running(values, lambda before, own: own + F.coalesce(before, F.lit(0)))


def cut(text: Column, ranges: Column) -> Column:
    """The stretches of ``text`` from ``start`` up to, not including, ``end`` of each range, in code points.

    Finding a position means counting from the start of a string, so the text is
    first split into blocks and each stretch is cut from the blocks that it touches.
    """
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << _BLOCK_BITS}}}+"), F.lit(0))

    def stretch(blocks: Column, r: Column) -> Column:
        first = F.shiftright(r["start"], _BLOCK_BITS)
        touched = F.slice(blocks, first + 1, F.shiftright(r["end"], _BLOCK_BITS) - first + 1)
        skipped = r["start"] - F.shiftleft(first, _BLOCK_BITS)
        return F.substring(F.array_join(touched, ""), skipped + 1, r["end"] - r["start"])

    return computed_once(blocks, lambda b: F.transform(ranges, lambda r: stretch(b, r)))
