"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix takes it. Of all rates that meet
the token targets, entropy balancing picks those closest to taking everything
once, each word counting alike. They have the form ``exp(sum of multipliers of
the document's constraints)``, and the multipliers solve a convex dual problem.
Newton iterations solve it; each is one distributed pass over tokens that were
pre-aggregated by constraint. Rates are then rounded to whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemart.llm.storage import read_table, stage
from tidemart.llm.words import BLANK

MAX_COPIES = 3
#: Documents of a source that are rounded together so that it meets its target.
RESERVE = 500


def word_count(text: str | Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANK}]+")), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], max_copies: float = MAX_COPIES) -> list[float]:
    """Shares of the total size in proportion to ``weights``, none above ``max_copies`` times its size.

    What a source cannot take is shared out again among the others by weight.
    """
    size, weight = np.array(sizes, float), np.array(weights, float)
    target, free = np.zeros(len(size)), size > 0
    while free.any():
        share = (size.sum() - target[~free].sum()) * np.where(free, weight, 0) / weight[free].sum()
        above = free & (share > max_copies * size)
        if not above.any():
            target[free] = share[free]
            break
        target[above] = max_copies * size[above]
        free &= ~above
    return target.tolist()


def balance(tokens: DataFrame, dimensions: list[str], targets: list[dict], tolerance: float = 1e-9) -> list[dict]:
    """Multipliers per value of each dimension that make the tilted tokens meet ``targets``.

    ``tokens`` has the ``dimensions`` and ``size``; ``targets`` has a token target
    for every value of each dimension (positive, and of equal sum per dimension).
    A Newton iteration needs the tilted tokens of each value (the gradient) and of
    each pair of values of two dimensions (the Hessian); both are aggregated by
    Spark, so what reaches the driver depends on the number of values alone.
    """
    names = [(d, v) for d, target in enumerate(targets) for v in target]
    place = {name: i for i, name in enumerate(names)}
    goal = np.array([targets[d][v] for d, v in names], float)
    multipliers = np.zeros(len(names))
    for _ in range(100):
        tilt = F.lit(0.0)
        for d, column in enumerate(dimensions):
            of = {v: float(multipliers[place[d, v]]) for v in targets[d]}
            tilt = tilt + value_of(F.col(column), of)
        cells = tokens.groupBy(*dimensions).agg(F.sum(F.col("size") * F.exp(tilt)).alias("tokens"))
        hessian = np.zeros((len(names), len(names)))
        for row in cells.collect():
            own = [place[d, row[c]] for d, c in enumerate(dimensions) if (d, row[c]) in place]
            hessian[np.ix_(own, own)] += row["tokens"]
        gap = goal - np.diag(hessian)
        if np.abs(gap).max(initial=0) <= tolerance * goal.max(initial=1):
            break
        step = np.linalg.lstsq(hessian, gap, rcond=None)[0]
        multipliers += np.clip(step, -1, 1)
    return [{v: float(multipliers[place[d, v]]) for v in target} for d, target in enumerate(targets)]


def value_of(column: Column, table: dict) -> Column:
    """What ``table`` has for the value in ``column``, else 0; null is a value like any other."""
    known = {v: float(x) for v, x in table.items() if v is not None}
    found = F.lit(0.0)
    if known:
        entries = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
        found = F.coalesce(F.element_at(entries, column), F.lit(0.0))
    return F.when(column.isNull(), F.lit(float(table.get(None, 0.0)))).otherwise(found)


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the reserved documents of one source so that they also make up its ``gap``.

    From the largest down, a document gets its extra copy if over half of it is
    owed; what is then owed or overdrawn passes on to the smaller ones.
    """
    rows = rows.sort_values(["size", "position"], ascending=[False, True])
    owed, extra = float(rows["gap"].iloc[0]), []
    for size, part in zip(rows["size"], rows["part"]):
        owed += size * part
        extra.append(int(part > 0 and owed > size / 2))
        owed -= size * extra[-1]
    return rows.assign(copies=rows["whole"] + extra)[["doc_id", "text_key", "source", "size", "copies"]]


def _round_longest(rows: pd.DataFrame, max_copies: int) -> pd.DataFrame:
    """Whole copies of the longest documents of one source, from the largest down.

    What rounding owes or overdraws passes on to the smaller ones. As long as the
    rest of the source can make up its target, no document is rounded beyond that.
    """
    rows = rows.sort_values(["size", "text_key", "doc_id"], ascending=[False, True, True])
    target, rest = float(rows["target"].iloc[0]), float(rows["source_size"].iloc[0])
    owed, copies = 0.0, []
    for size, rate in zip(rows["size"], rows["rate"]):
        rest -= size
        whole = math.floor(rate + 1e-9)
        owed += size * (rate - whole)
        n = whole + int(rate - whole > 1e-6 and owed > size / 2)
        fewest = math.ceil((target - max_copies * rest) / size - 1e-6)
        most = math.floor(target / size + 1e-6)
        if fewest <= most:
            n = min(max(n, fewest), most)
        else:
            short, over = target - most * size - max_copies * rest, fewest * size - target
            n = most if short <= over else fewest
        n = min(max(n, 0), max_copies)
        owed -= size * (n - whole)
        target -= size * n
        copies.append(n)
    return rows.assign(copies=copies)[["doc_id", "text_key", "source", "size", "copies"]]


def round_rates(rated: DataFrame) -> DataFrame:
    """Whole ``copies`` in place of ``rate`` (columns ``doc_id, text_key, source, size, rate, words``).

    Copies are the rate rounded down or up. A hash decides for most documents,
    which over many of them keeps a source's tokens close to its target; about
    ``RESERVE`` documents of each source, the longer the likelier, then make up the
    difference. ``words`` is the size of all the source's rows. Reruns agree.
    """
    whole = F.floor(F.col("rate") + 1e-9)
    part = F.col("rate") - whole
    unit = float(1 << 30)
    keys = ["doc_id", "text_key", "source", "size"]
    rows = rated.select(
        *keys,
        "words",
        whole.alias("whole"),
        F.when(part > 1e-6, part).otherwise(0.0).alias("part"),
        F.xxhash64("text_key", "doc_id").alias("position"),
        (F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(1 << 30)) / unit).alias("draw"),
    )
    reserved = F.pmod("position", F.lit(1 << 30)) / unit * F.col("words") < RESERVE * F.col("size")
    copies = F.col("whole") + (F.col("draw") < F.col("part")).cast("long")
    drawn = rows.where(~reserved).withColumn("copies", copies)
    owed = F.col("size") * (F.col("whole") + F.col("part") - F.col("copies"))
    gaps = drawn.groupBy(F.col("source").alias("_source")).agg(F.sum(owed).alias("gap"))
    settled = (
        rows.where(reserved)
        .join(gaps, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select(*keys, "whole", "part", "position", F.coalesce("gap", F.lit(0.0)).alias("gap"))
        .groupBy("source")
        .applyInPandas(_settle, drawn.select(*keys, "copies").schema)
    )
    return drawn.select(*keys, "copies").union(settled)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = MAX_COPIES) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs``.

    Columns ``doc_id, text_key, source, size`` (words), ``source_size, target``
    (tokens of its source before and in the mix) and ``copies``, at most
    ``max_copies``. The mix is as large as the input. Sources, in order of their
    names with null last, take ``weights`` in turn. Texts without words have size
    0 and are taken once. The longest documents of a source are rounded first, and
    its others are then taken at the rate that its target still asks for. The list
    of sources passes through the Spark driver, their documents do not.
    ``text_key`` is a hash that, with the id, leads back to the text.
    """
    sized = stage(
        docs.select(
            "doc_id", F.xxhash64("text").alias("text_key"), F.col("source").cast("string"), word_count("text").alias("size")
        ),
        "document-sizes",
    )
    tokens = stage(sized.groupBy("source").agg(F.sum("size").alias("size")), "source-sizes")
    sizes = sorted(((r["source"], r["size"]) for r in tokens.collect()), key=lambda x: (x[0] is None, x[0] or ""))
    shares = [weights[i % len(weights)] for i in range(len(sizes))]
    target = dict(zip((s for s, _ in sizes), capped_targets([n for _, n in sizes], shares, max_copies)))
    (multipliers,) = balance(tokens, ["source"], [{s: t for s, t in target.items() if t > 0}])
    rates = {s: min(math.exp(multipliers.get(s, 0.0)), max_copies) for s, _ in sizes}
    words, source = dict(sizes), F.col("source")
    long = F.col("size") * RESERVE > value_of(source, words)
    longest = stage(
        sized.where(long)
        .select(
            "*",
            value_of(source, rates).alias("rate"),
            value_of(source, words).alias("source_size"),
            value_of(source, target).alias("target"),
        )
        .groupBy("source")
        .applyInPandas(lambda rows: _round_longest(rows, max_copies), StructType([*sized.schema.fields, StructField("copies", LongType())])),
        "longest-documents",
    )
    rounded = longest.groupBy("source").agg(F.sum("size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    for row in rounded.collect():
        words[row["source"]] -= row["size"]
        if words[row["source"]]:
            rate = (target[row["source"]] - row["taken"]) / words[row["source"]]
            rates[row["source"]] = min(max(rate, 0.0), max_copies)
    others = sized.where(~long).select("*", value_of(source, rates).alias("rate"), value_of(source, words).alias("words"))
    mixed = round_rates(others).union(longest)
    return mixed.select(
        "doc_id",
        "text_key",
        "source",
        "size",
        value_of(F.col("source"), dict(sizes)).cast("long").alias("source_size"),
        value_of(F.col("source"), target).alias("target"),
        F.when(F.col("size") == 0, 1).otherwise(F.col("copies")).alias("copies"),
    )


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    mixed = mix_sources(read_table(spark, source_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def take_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, numbered by ``copy``.

    If the documents have a column of that name, the number is called ``mix_copy``.
    """
    mixed = mix_sources(docs).where("copies > 0").dropDuplicates(["doc_id", "text_key"])
    taken = mixed.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("copies").alias("_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    numbers = F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))
    name = "mix_copy" if "copy" in docs.columns else "copy"
    return docs.join(taken, same).select(*(F.col(f"`{c}`") for c in docs.columns), numbers.alias(name))
