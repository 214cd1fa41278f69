"""Removing lines that many documents share, with an index that documents can enter and leave.

The index has two parts. A table counts, for every different line, the documents
that hold it. Cuckoo filters, one per shard of the lines, hold the lines found in
enough documents. Adding or deleting documents changes the counts and inserts or
removes just the lines that cross the limit, so deleting a batch undoes adding it.

To clean texts, the filters are handed to all tasks and pick out the few lines
that may be frequent; the counts then decide. Filters take a bounded part of a
task's memory. Lines of shards beyond that go to the counts unfiltered, which costs
time and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.cuckoo import CuckooFilter
from tidemart.llm.storage import read_table, stage

MIN_DOCS = 10
SHARD_LINES = 1 << 16
BUCKETS = 1 << 15
FILTER_BYTES = 64 << 20
_KEY = ["high", "low"]


def normal_lines(text: bytes | None) -> list[bytes]:
    """The lines of ``text`` without blanks at both ends and with A-Z in lower case."""
    return [line.strip() for line in (text or b"").lower().split(b"\n")]


def _hashes(lines: list[bytes]) -> np.ndarray:
    """Two 64-bit halves of a 128-bit hash per line."""
    digests = b"".join([xxhash.xxh3_128_digest(line) for line in lines])
    return np.frombuffer(digests, "<i8").reshape(-1, 2)


def _document_lines(batch: pa.RecordBatch, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and hashes of the different lines, but for empty ones, of each text."""
    rows, lines = [], []
    for i, text in enumerate(batch[text_col].cast(pa.binary())):
        own = set(normal_lines(text.as_py())) - {b""}
        rows.append(np.full(len(own), i))
        lines += own
    return np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64), _hashes(lines)


def _shard_of(high: np.ndarray, shards: int) -> np.ndarray:
    return high & (shards - 1)


@dataclass(frozen=True)
class LineIndex:
    """``counts`` (``high, low, docs``) and ``filters`` (``shard, data``) of the lines of some documents.

    A line is known by a 128-bit hash. It is frequent if at least ``min_docs`` rows hold it.
    """

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int = MIN_DOCS) -> LineIndex:
        """An index without documents."""
        counts = spark.createDataFrame([], "high long, low long, docs long")
        return cls(counts, spark.createDataFrame([], "shard long, data binary"), 1, min_docs)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> LineIndex:
        """The index that :meth:`write` stored in ``folder``."""
        shards, min_docs = spark.read.parquet(f"{folder}/settings").first()
        return cls(spark.read.parquet(f"{folder}/counts"), spark.read.parquet(f"{folder}/filters"), shards, min_docs)

    def write(self, folder: str) -> None:
        """Store the index in ``folder``, which must not hold one yet."""
        self.counts.write.parquet(f"{folder}/counts")
        self.filters.write.parquet(f"{folder}/filters")
        settings = self.counts.sparkSession.createDataFrame([(self.shards, self.min_docs)], "shards long, min_docs long")
        settings.write.parquet(f"{folder}/settings")

    def add(self, docs: DataFrame, text_col: str = "text") -> LineIndex:
        """The index with ``docs`` added; every row counts as a document."""
        return self._change(docs, text_col, 1)

    def remove(self, docs: DataFrame, text_col: str = "text") -> LineIndex:
        """The index without ``docs``, which must have been added before."""
        return self._change(docs, text_col, -1)

    def _change(self, docs: DataFrame, text_col: str, sign: int) -> LineIndex:
        def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = _document_lines(batch, text_col)[1]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[:, 0]), pa.array(hashes[:, 1])], names=_KEY)

        changed = docs.select(text_col).mapInArrow(lines, "high long, low long").withColumn("docs", F.lit(sign))
        both = changed.withColumn("before", F.lit(0)).unionByName(self.counts.withColumn("before", F.col("docs")))
        merged = stage(both.groupBy(*_KEY).agg(F.sum("docs").alias("docs"), F.sum("before").alias("before")), "line-counts")
        counts = merged.where("docs > 0").drop("before")
        now, then = F.col("docs") >= self.min_docs, F.col("before") >= self.min_docs
        shards = self.shards
        while shards * SHARD_LINES < (frequent := counts.where(now).count()):
            shards *= 2
        if shards == self.shards:
            filters, crossing = self.filters, merged.where(now != then).select(*_KEY, now.alias("enters"))
        else:
            filters = self.filters.where("false")
            crossing = merged.where(now).select(*_KEY, F.lit(True).alias("enters"))
        return LineIndex(counts, _updated(filters, crossing, shards), shards, self.min_docs)

    def frequent_lines(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Columns ``id_col, high, low``: the different frequent lines of each document."""
        loaded = min(self.shards, max(1, FILTER_BYTES // (BUCKETS * 8)))
        data = {r["shard"]: bytes(r["data"]) for r in self.filters.where(F.col("shard") < loaded).toLocalIterator()}
        shards, kind = self.shards, docs.schema[id_col].dataType.simpleString()

        def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {shard: CuckooFilter.of_bytes(d, BUCKETS) for shard, d in data.items()}
            for batch in batches:
                rows, hashes = _document_lines(batch, text_col)
                shard = _shard_of(hashes[:, 0], shards)
                maybe = shard >= loaded
                for i, held in filters.items():
                    here = np.flatnonzero(shard == i)
                    maybe[here] = held.contains(hashes[here, 1])
                ids = batch[id_col].take(pa.array(rows[maybe]))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(hashes[maybe, 0]), pa.array(hashes[maybe, 1])], names=[id_col, *_KEY]
                )

        maybe = docs.select(id_col, text_col).mapInArrow(candidates, f"`{id_col}` {kind}, high long, low long")
        return maybe.join(self.counts.where(F.col("docs") >= self.min_docs).select(*_KEY), _KEY)

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Columns ``id_col, text_col, n_lines, n_dropped``: texts without their frequent lines.

        Lines are divided by line feeds and compared without blanks at both ends and
        in lower case; what stays is unchanged. Blank lines always stay. A null text
        counts as empty, which is one blank line. Repeated rows and rows without id stay.
        """
        named = self.frequent_lines(docs, id_col, text_col).groupBy(F.col(id_col).alias("_id"))
        found = named.agg(F.collect_set("high").alias("_frequent"))
        rows = docs.select(id_col, text_col).join(found, F.col(id_col).eqNullSafe(F.col("_id")), "left").drop("_id")
        kind = docs.schema[id_col].dataType.simpleString()

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept, before, dropped = [], [], []
                for text, frequent in zip(batch[text_col].cast(pa.binary()), batch["_frequent"]):
                    lines = (text.as_py() or b"").split(b"\n")
                    before.append(len(lines))
                    if frequent.is_valid:
                        normal = normal_lines(text.as_py())
                        gone = np.isin(_hashes(normal)[:, 0], frequent.values.to_numpy())
                        lines = [line for line, n, g in zip(lines, normal, gone.tolist()) if not (g and n)]
                    kept.append(b"\n".join(lines))
                    dropped.append(before[-1] - len(lines))
                texts = pa.array(kept, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch[id_col], texts, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                    names=[id_col, text_col, "n_lines", "n_dropped"],
                )

        return rows.mapInArrow(cut, f"`{id_col}` {kind}, `{text_col}` string, n_lines long, n_dropped long")


def _updated(filters: DataFrame, crossing: DataFrame, shards: int) -> DataFrame:
    """``filters`` after the lines of ``crossing`` entered or left them, one task per shard."""

    def update(old: pa.Table, lines: pa.Table) -> pa.Table:
        held = CuckooFilter.of_bytes(old["data"][0].as_py() if len(old) else None, BUCKETS)
        low, enters = lines["low"].to_numpy(), lines["enters"].to_numpy()
        held.remove(low[~enters])
        held.insert(low[enters])
        shard = old["shard"] if len(old) else lines["shard"].slice(0, 1)
        return pa.table({"shard": shard, "data": pa.array([held.to_bytes()], pa.binary())})

    dealt = crossing.withColumn("shard", F.col("high").bitwiseAND(F.lit(shards - 1)))
    both = filters.groupBy("shard").cogroup(dealt.groupBy("shard"))
    return stage(both.applyInArrow(update, "shard long, data binary"), "line-filters")


def documents_without_frequent_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of the text left, for every document."""
    docs = read_table(spark, source_dir, "documents")
    cleaned = LineIndex.empty(spark).add(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
