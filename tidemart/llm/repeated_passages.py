"""Removing passages that an earlier document already holds.

Every window of consecutive words contains its smallest phrase, the one of its
word n-grams whose hash is lowest. Windows with equal words have the same one, so
only phrases that occur in several documents can belong to a repeated window.
Those phrases are compiled into Aho-Corasick automata, one per shard, and all
documents are streamed through each to locate every occurrence. The windows around
them are then compared exactly; neighbours with one phrase travel as a single run,
and only runs that differ around the same phrase are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import open_store, read_table, stage
from tidemart.llm.word_codes import sequence_hashes, sliding_min, window_hashes, word_codes
from tidemart.llm.words import distinct

WINDOW_WORDS = 50
PHRASE_WORDS = 8
_NONE = np.uint64(2**64 - 1)


def _symbols(codes: np.ndarray) -> np.ndarray:
    """One of 64 ASCII characters per word: an automaton's step searches a node's children one by one."""
    return (codes >> np.uint64(58)).astype(np.uint8) + np.uint8(ord("0"))


def smallest_phrases(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest phrase of every window, each once: hashes and rows of symbols."""
    phrases = window_hashes(codes, PHRASE_WORDS)
    smallest = distinct(sliding_min(phrases, window - PHRASE_WORDS + 1))
    order = np.argsort(phrases)
    at = order[np.searchsorted(phrases, smallest, sorter=order)]
    return smallest, _symbols(codes)[at[:, None] + np.arange(PHRASE_WORDS)]


def repeated_phrases(docs: DataFrame, window: int) -> DataFrame:
    """Column ``symbols``: the smallest phrases of windows that at least two documents share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = (word_codes(t.as_py()) for t in batch.column(0).cast(pa.binary()))
            found = [smallest_phrases(c, window) for c in codes if len(c) >= window]
            if found:
                hashes, symbols = (np.concatenate(c) for c in zip(*found))
                offsets = np.arange(len(hashes) + 1, dtype=np.int32) * PHRASE_WORDS
                symbols = pa.StringArray.from_buffers(len(hashes), pa.py_buffer(offsets), pa.py_buffer(symbols.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), symbols], names=["phrase", "symbols"]
                )

    phrases = docs.select("text").mapInArrow(run, "phrase long, symbols string")
    return phrases.groupBy("phrase", "symbols").count().where("count > 1").select("symbols")


@lru_cache(maxsize=1)
def _automaton(path: str) -> ahocorasick.Automaton:
    """The automaton of one file of phrases; a Python worker keeps the one it used last."""
    store, name = open_store(path)
    with store.open_input_file(name) as file:
        phrases = pq.read_table(file)["symbols"].to_pylist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases:
        automaton.add_word(phrase)
    automaton.make_automaton()
    return automaton


def _runs(codes: np.ndarray, automaton: ahocorasick.Automaton, window: int) -> tuple[np.ndarray, ...] | None:
    """Runs of windows with one located smallest phrase: first windows, lengths, phrases and all window hashes."""
    # An automaton without phrases cannot be searched.
    ends = [end for end, _ in automaton.iter(_symbols(codes).tobytes().decode())] if len(automaton) else []
    if not ends:
        return None
    phrases, width = window_hashes(codes, PHRASE_WORDS), window - PHRASE_WORDS + 1
    located = np.full(len(phrases), _NONE)
    at = np.array(ends) - PHRASE_WORDS + 1
    located[at] = phrases[at]
    smallest = sliding_min(phrases, width)
    hits = np.flatnonzero(sliding_min(located, width) == smallest)
    if not len(hits):
        return None
    new = np.append(True, (np.diff(hits) > 1) | (smallest[hits][1:] != smallest[hits][:-1]))
    cuts = np.flatnonzero(new)
    return hits[cuts], np.diff(np.append(cuts, len(hits))), smallest[hits[cuts]], window_hashes(codes, window)[hits]


def locate_runs(docs: DataFrame, phrases: DataFrame, window: int) -> DataFrame:
    """Windows around the phrases: ``doc_id, text_key, phrase, run, start, windows``.

    ``windows`` has the hashes of neighbouring windows from word ``start`` on whose
    smallest phrase is ``phrase``; ``run`` is the hash of all their words.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_key long, phrase long, run long, start int, windows array<long>"

    def locate(path: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(path)
            for batch in batches:
                rows, found = [], []
                for row, text in enumerate(batch.column(2).cast(pa.binary())):
                    codes = word_codes(text.as_py())
                    if len(codes) >= window and (runs := _runs(codes, automaton, window)):
                        first, length, phrase, windows = runs
                        words = sequence_hashes(codes, first, first + length + window - 1)
                        rows.append(np.full(len(first), row))
                        found.append((first, length, phrase, words, windows))
                if found:
                    first, length, phrase, words, windows = (np.concatenate(c) for c in zip(*found))
                    row = pa.array(np.concatenate(rows))
                    offsets = pa.array(np.append(0, np.cumsum(length)), pa.int32())
                    columns = [
                        batch.column(0).take(row),
                        batch.column(1).take(row),
                        pa.array(phrase.view(np.int64)),
                        pa.array(words.view(np.int64)),
                        pa.array(first, pa.int32()),
                        pa.ListArray.from_arrays(offsets, pa.array(windows.view(np.int64))),
                    ]
                    yield pa.RecordBatch.from_arrays(
                        columns, names=["doc_id", "text_key", "phrase", "run", "start", "windows"]
                    )

        texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        return texts.mapInArrow(run, schema)

    shards = [locate(path) for path in phrases.inputFiles()]
    return reduce(DataFrame.union, shards) if shards else docs.sparkSession.createDataFrame([], schema)


def repeated_windows(runs: DataFrame) -> DataFrame:
    """Per document the windows that a smaller ``doc_id`` also has: ``doc_id, text_key, spans``.

    A span is a range of window starts. A run that a smaller document has too is
    repeated as a whole. Of the others, the first of their kind, each window is
    looked for among the runs with the same phrase.
    """
    firsts = stage(runs.groupBy("phrase", "run").agg(F.min("doc_id").alias("first_doc"), F.first("windows").alias("windows")), "first-runs")
    differing = firsts.groupBy("phrase").agg(F.min("run").alias("low"), F.max("run").alias("high")).where("low < high")
    windows = firsts.join(differing.select("phrase"), "phrase", "left_semi").select(
        "phrase", "run", "first_doc", F.posexplode("windows").alias("place", "window")
    )
    earliest = windows.groupBy("phrase", "window").agg(F.min("first_doc").alias("earliest"))
    inner = (
        windows.join(earliest, ["phrase", "window"]).where("first_doc > earliest")
        .groupBy("phrase", "run").agg(F.collect_list("place").alias("places"))
    )
    known = firsts.select("phrase", "run", "first_doc").join(inner, ["phrase", "run"], "left")
    placed = runs.select("doc_id", "text_key", "phrase", "run", "start", F.size("windows").alias("length"))
    whole = F.array(F.struct(F.col("start").alias("first"), (F.col("start") + F.col("length")).alias("end")))
    single = F.transform(
        "places", lambda p: F.struct((F.col("start") + p).alias("first"), (F.col("start") + p + 1).alias("end"))
    )
    spans = F.when(F.col("doc_id") > F.col("first_doc"), whole).otherwise(single)
    found = placed.join(known, ["phrase", "run"]).select("doc_id", "text_key", spans.alias("spans"))
    return found.where("spans is not null").groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, phrases_per_shard: int = 500_000) -> DataFrame:
    """Texts without the words of any ``window``-word passage that a smaller ``doc_id`` has too.

    Returns ``doc_id, n_words, n_removed, text`` for every row of ``docs``, the kept
    words joined by one space. Null texts have no words, and rows without id neither
    lose words nor take them from others. Passages are judged on the texts as they
    come in. ``window`` must be at least ``PHRASE_WORDS``.
    """
    phrases = stage(repeated_phrases(docs.where("doc_id is not null"), window), "repeated-phrases")
    shards = stage(phrases.repartition(max(1, -(-phrases.count() // phrases_per_shard))), "phrase-shards")
    repeated = repeated_windows(stage(locate_runs(docs, shards, window), "phrase-runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                if spans.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, spans.values.field("first").to_numpy(), 1)
                    np.add.at(edges, spans.values.field("end").to_numpy() + window - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        keyed.join(repeated, ["doc_id", "text_key"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(remove, f"doc_id {id_type}, n_words long, n_removed long, text string")
    )


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts of every document and a digest of the text that stays."""
    kept = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
