"""Spellings that mean one city, so that figures by city can be put together."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemart.functions.columns import sql
from tidemart.session import stage_parquet


@F.pandas_udf(StringType())
def plain_city(names: pd.Series) -> pd.Series:
    """Names in lower case, without accents, outer blanks and repeated inner blanks."""

    def plain(name: str) -> str:
        letters = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return " ".join(part for part in letters.lower().split(" ") if part)

    return names.map(plain, na_action="ignore")


def _same_city(prefixes: DataFrame) -> DataFrame:
    """Pairs ``state, a, b`` of plain forms one letter apart that share half of one's zip prefixes.

    Only forms that share a prefix are compared, so nothing is matched across a whole state.
    """
    held = prefixes.groupBy("state", "plain").agg(F.count("prefix").alias("n"))
    a, b = (prefixes.select("state", "prefix", F.col("plain").alias(name)) for name in "ab")
    near = a.join(b, ["state", "prefix"]).where("a < b AND levenshtein(a, b, 1) = 1")
    shared = near.groupBy("state", "a", "b").agg(F.count("*").alias("shared"))
    for name in "ab":
        shared = shared.join(held.withColumnsRenamed({"plain": name, "n": f"n_{name}"}), ["state", name])
    return shared.where("2 * shared >= least(n_a, n_b)").select("state", "a", "b")


def _groups(forms: DataFrame, links: DataFrame) -> DataFrame:
    """``state, plain, city``: the first plain form that a chain of links reaches from each one."""
    both = stage_parquet(links.union(links.select("state", "b", "a")), "city-links")
    groups, before = forms.select("state", "plain", F.col("plain").alias("city")), None
    while True:
        reached = both.join(groups.select("state", F.col("plain").alias("b"), "city"), ["state", "b"])
        lowest = reached.groupBy("state", F.col("a").alias("plain")).agg(F.min("city").alias("_lower"))
        moved = groups.join(lowest, ["state", "plain"], "left").select(
            "state", "plain", sql("least(city, _lower)", "city"), sql("_lower < city", "_moved")
        )
        groups = stage_parquet(moved, "city-groups")
        if groups.where("_moved").isEmpty():
            return groups.drop("_moved")


def city_spelling_variants(places: DataFrame) -> DataFrame:
    """``state, city, total_rows, city_name`` for every spelling in ``places`` (``state, city, prefix``).

    Spellings with the same plain form mean one city. So do plain forms one
    inserted, deleted or replaced letter apart, if at least half of the zip prefixes
    of one also occur with the other; this carries over from pair to pair. The city
    is named after its most frequent plain form, ties going to the first in order.
    """
    known = places.where("state IS NOT NULL AND city IS NOT NULL")
    spelled = known.groupBy("state", "city", "prefix").agg(F.count("*").alias("n"))
    spelled = stage_parquet(spelled.withColumn("plain", plain_city("city")), "city-spellings")
    forms = spelled.groupBy("state", "plain").agg(F.sum("n").alias("n"))
    prefixes = spelled.where("prefix IS NOT NULL").select("state", "plain", "prefix").distinct()
    groups = _groups(forms, _same_city(prefixes))
    named = groups.join(forms, ["state", "plain"]).groupBy("state", F.col("city").alias("_group")).agg(
        sql("min_by(plain, struct(-n, plain))", "city_name")
    )
    cities = groups.withColumnRenamed("city", "_group").join(named, ["state", "_group"]).select("state", "plain", "city_name")
    counted = spelled.groupBy("state", "city", "plain").agg(F.sum("n").alias("total_rows"))
    return counted.join(cities, ["state", "plain"]).select("state", "city", "total_rows", "city_name")
