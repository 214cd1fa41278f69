"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has bit ``i`` set if over half of its shingle hashes
have it set, so texts that share most shingles differ in few bits. Documents
with equal fingerprints are one point. The points are dealt into shards by a
vantage-point tree over a sample of them; each point also visits every shard
that its search ball overlaps, where a local tree finds its exact neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.components import connected_components
from tidemart.llm.storage import read_table, stage
from tidemart.llm.vantage_tree import VantageTree, pairs_within
from tidemart.llm.words import split_words

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats counted; 0 without words."""
    joined, starts, ends = split_words((text or b"").lower())
    if not len(starts):
        return 0
    n = max(len(starts) - shingle_words + 1, 1)
    last = ends[-n:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bounds = zip(starts[at : min(n, at + (1 << 16))].tolist(), last[at : at + (1 << 16)].tolist())
        hashes = np.array([digest(joined[i:j], _SEED) for i, j in bounds], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def add_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Columns ``id_col, point`` (the fingerprint as a signed long) of every row.

    A-Z are lower-cased; null and blank texts get 0. Texts shorter than a shingle
    are one shingle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1).cast(pa.binary())]
            signed = pa.array(np.array(points, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], names=[id_col, "point"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, point long")


def _forest(a: np.ndarray, b: np.ndarray, parent: dict[int, int]) -> list[tuple[int, int]]:
    """The pairs that join two trees of ``parent`` so far; the others add no connection."""

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        rx, ry = root(x), root(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)
            kept.append((x, y))
    return kept


def link_points(points: DataFrame, max_bits: int = MAX_BITS, sample: int = 50_000, shard_size: int = 4096) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``point`` values at most ``max_bits`` apart.

    Of the links found in a shard only a spanning forest is returned: it connects
    the same points and is never larger than the shard. The shards' tree is built
    on about ``sample`` points in the Spark driver.
    """
    total = points.count()
    share = min(1.0, sample / max(total, 1))
    drawn = points.where(F.pmod(F.xxhash64("point"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    values = drawn.toPandas()["point"].to_numpy(np.int64).view(np.uint64)
    tree = VantageTree.build(np.sort(values), max(8, int(shard_size * share)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(own), 2048):
                part = own[at : at + 2048]
                home = np.empty(len(part), np.int64)
                index, leaf = tree.route(part)
                home[index] = leaf
                index, leaf = tree.route(part, max_bits)
                columns = [leaf, part[index].view(np.int64), leaf == home[index]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shard", "point", "home"])

    def match(shard: pd.DataFrame) -> pd.DataFrame:
        values = shard["point"].to_numpy(np.int64).view(np.uint64)
        members = values[shard["home"].to_numpy(bool)]
        links, parent = [], {}
        for q, p in pairs_within(members, values, max_bits):
            a, b = values[q], members[p]
            links += _forest(a[a < b], b[a < b], parent)
        signed = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": signed[:, 0], "b": signed[:, 1]})

    visits = points.select("point").mapInArrow(deal, "shard long, point long, home boolean")
    return visits.groupBy("shard").applyInPandas(match, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Columns ``id_col, fingerprint, component_id``, one row per row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` the smallest id
    that a chain of links of at most ``max_bits`` differing bits reaches, the
    document itself included.
    """
    prints = stage(add_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    points = stage(prints.groupBy("point").agg(F.min(id_col).alias("first_id")), "fingerprint-points")
    found = connected_components(link_points(points, max_bits))
    groups = points.join(found, points["point"] == found["node"], "left").select(
        "point", "first_id", F.coalesce("component", "point").alias("component")
    )
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest, "component").select("point", "component_id")
    return prints.join(named, "point").select(
        id_col, F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each near-duplicate group; rows without id stay."""
    found = near_duplicates(docs)
    return docs.join(found.where("doc_id > component_id").select("doc_id"), "doc_id", "left_anti")
