"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column

from tidemart.functions.columns import quote, sql

# Text that stands for a NULL key part, so that NULL and '' hash differently.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*names: str, alias: str | None = None) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``; NULL parts become a marker.

    Every part is made non-NULL first, because ``concat_ws`` would otherwise skip
    it and ``(a, NULL)`` would collide with ``(a)``.
    """
    parts = ", ".join(
        f"coalesce(CAST({quote(n)} AS STRING), '{NULL_KEY_PART}')" for n in names
    )
    return sql(f"md5(concat_ws('-', {parts}))", alias)
