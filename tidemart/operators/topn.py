"""Keep one row per key, chosen by an explicit, total ordering.

Implemented as a ranking window limited to rank one: Spark applies that limit in
every task before the shuffle, so each task forwards at most one row per key, and
a key that holds a large share of all rows never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.columns import quote


@dataclass(frozen=True)
class SortKey:
    """One component of an ordering."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def asc(column: str, nulls_last: bool = True) -> SortKey:
    return SortKey(column, descending=False, nulls_last=nulls_last)


def desc(column: str, nulls_last: bool = True) -> SortKey:
    return SortKey(column, descending=True, nulls_last=nulls_last)


def _order_by(key: SortKey) -> Column:
    column = F.col(quote(key.column))
    if key.descending:
        return column.desc_nulls_last() if key.nulls_last else column.desc_nulls_first()
    return column.asc_nulls_last() if key.nulls_last else column.asc_nulls_first()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[SortKey]) -> DataFrame:
    """One row per distinct ``keys`` value: the first row under ``order``.

    NULL key values form one group, as in ``GROUP BY``. Rows that tie on every
    ordering column may be returned in either order, so the ordering should make
    ties exact copies. Output columns keep the input's names and order.

    Columns that the caller never uses are pruned from the scan, and the result
    stays known to be hash-partitioned by ``keys``, so a following join or
    aggregation on them needs no further shuffle.
    """
    ranked = Window.partitionBy(*keys).orderBy(*[_order_by(key) for key in order])
    return df.withColumn("_place", F.row_number().over(ranked)).where("_place = 1").drop("_place")
