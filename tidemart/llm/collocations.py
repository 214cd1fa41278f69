"""Phrases of two and three words that occur together more often than chance.

All counts come from a weighted graph. Its nodes are pairs of adjacent words, its
edges the three-word phrases that lead from one pair to the next, and only edges
are counted in the texts. A pair's count is the sum of its outgoing edges, plus the
times it ended a piece of text or stood before a rare word. Runs of nodes with one
way in and one way out are compacted to the fixed wording they stand for.

Words have short codes while the graph is built. A word that is too rare for any
phrase needs none, which leaves out most of the different edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.ranking import number_rows
from tidemart.llm.storage import read_table, stage

MIN_COUNT = 10
INSIDE_PERCENT = 50
FIRST = 2000
NO_LANGUAGE = "und"
SHORT_CODES = 1 << 20
COMMON_WORDS = 1024
SPREAD = 64
BLOCK_BYTES = 1 << 23

_BETWEEN_PIECES = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_BETWEEN_PIECES + b"\t", b"." * len(_BETWEEN_PIECES) + b" ")
_HASHED = -(1 << 63)
_EDGE = ["a", "b", "c"]


def _words(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.DictionaryArray]]:
    """Language and words of the texts in a batch, in blocks; a full stop stands between pieces."""
    langs = pc.fill_null(batch["lang"], NO_LANGUAGE)
    for lang in pc.unique(langs).to_pylist():
        texts = batch["text"].filter(pc.equal(langs, lang)).drop_null().cast(pa.binary()).to_pylist()
        joined, at = b".".join(texts).lower().translate(_PLAIN), 0
        while at < len(joined):
            end = joined.find(b".", at + BLOCK_BYTES) + 1 or len(joined)
            words = joined[at:end].replace(b".", b" . ").split()
            yield lang, pa.array([*words, b"."], pa.binary()).dictionary_encode()
            at = end


def count_words(docs: DataFrame) -> DataFrame:
    """Columns ``lang, word, n``; ``docs`` has ``lang, text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words in _words(batch):
                n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                real = pc.not_equal(words.dictionary, b".")
                text = words.dictionary.filter(real).cast(pa.string())
                columns = [pa.array([lang] * len(text), pa.string()), text, pa.array(n).filter(real)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _with_codes(words: DataFrame, short_codes: int) -> DataFrame:
    """``words`` with a ``code`` of their own: from 1 by falling count, beyond ``short_codes`` a hash."""
    placed = number_rows(words.withColumn("one", F.lit(1)).withColumn("rest", -F.col("n")), "one", "rest", "lang", "word")
    hashed = F.xxhash64("lang", "word").bitwiseOR(F.lit(_HASHED))
    code = F.when(F.col("place") < short_codes, F.col("place") + 1).otherwise(hashed)
    return placed.select("lang", "word", "n", code.alias("code"))


def _graph(docs: DataFrame, words: DataFrame, min_count: int, short_codes: int) -> DataFrame:
    """Columns ``a, b, c, n``: edges, and nodes with ``c`` = 0, found ``min_count`` times or more.

    A node's edges lie in one task, but for pairs of very common words: their
    edges are spread over ``SPREAD`` parts, which are added up afterwards.
    """
    short = words.where("code > 0").select("lang", "word", "code").toArrow()
    coded = {
        lang: (part["word"].cast(pa.binary()).combine_chunks(), part["code"].to_numpy())
        for lang in pc.unique(short["lang"]).to_pylist()
        for part in [short.filter(pc.equal(short["lang"], lang))]
    }
    all_short = words.where("code < 0").isEmpty()

    def codes_of(lang: str, words: pa.Array) -> np.ndarray:
        known, codes = coded.get(lang, (pa.array([], pa.binary()), np.zeros(0, np.int64)))
        at = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy()
        found = np.append(codes, 0)[at]
        if not all_short:
            seed = xxhash.xxh64_intdigest(lang.encode(), seed=42)
            outside = np.flatnonzero(found == 0)
            hashes = [xxhash.xxh64_intdigest(words[i].as_py(), seed=seed) | 1 << 63 for i in outside.tolist()]
            found[outside] = np.array(hashes, np.uint64).view(np.int64)
        found[pc.equal(words, b".").to_numpy(zero_copy_only=False)] = 0
        return found

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, found in _words(batch):
                code = np.append(codes_of(lang, found.dictionary)[found.indices.to_numpy()], 0)
                a, b, c = code[:-2], code[1:-1], code[2:]
                node = (a != 0) & (b != 0)
                same = pa.table([a[node], b[node], c[node]], names=_EDGE).group_by(_EDGE, use_threads=False)
                yield from same.aggregate([([], "count_all")]).rename_columns([*_EDGE, "n"]).to_batches()

    common = F.greatest("a", "b").between(1, COMMON_WORDS) & (F.least("a", "b") > 0)
    part = F.when(common, F.pmod("c", F.lit(SPREAD))).otherwise(0)
    found = docs.select("lang", "text").mapInArrow(edges, "a long, b long, c long, n long").withColumn("part", part)
    counted = found.repartition("a", "b", "part").groupBy(*_EDGE, "part").agg(F.sum("n").alias("n"))
    # Every edge adds to its node; those found often enough stay edges too.
    frequent = F.when((F.col("c") != 0) & (F.col("n") >= min_count), F.array(F.lit(0).cast("long"), "c"))
    both = counted.withColumn("c", F.explode(F.coalesce(frequent, F.array(F.lit(0).cast("long")))))
    summed = both.groupBy("a", "b", "part", "c").agg(F.sum("n").alias("n")).where(f"part > 0 or n >= {min_count} or a <= {COMMON_WORDS}")
    return stage(summed.groupBy(*_EDGE).agg(F.sum("n").alias("n")).where(f"n >= {min_count}"), "phrase-graph")


def fixed_wordings(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Columns ``edge, first, place``: the compacted path of each edge, by its first edge, and its place in that.

    Two edges belong together if the node between them occurs just as often as both,
    so that nothing else leads in or out. Reaching twice as far back in every round,
    the number of rounds grows with the logarithm of the longest path.
    """
    edge = F.struct(*_EDGE).alias("edge")
    ends = edges.select(edge, "n", "b", "c")
    begins = edges.select(F.struct(*_EDGE).alias("next"), F.col("n").alias("next_n"), F.col("a").alias("b"), F.col("b").alias("c"))
    between = nodes.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("node_n"))
    links = ends.join(between.join(begins, ["b", "c"]).where("node_n = next_n"), ["b", "c"]).where("n = node_n")
    paths = stage(links.select(F.col("next").alias("edge"), F.col("edge").alias("first"), F.lit(1).alias("place")), "paths")
    reached = None
    while (now := paths.agg(F.sum("place")).first()[0]) != reached:
        reached = now
        back = paths.select(F.col("edge").alias("first"), F.col("first").alias("_first"), F.col("place").alias("_place"))
        joined = paths.join(back, "first", "left")
        paths = stage(
            joined.select(
                "edge", F.coalesce("_first", "first").alias("first"), (F.col("place") + F.coalesce("_place", F.lit(0))).alias("place")
            ),
            "paths",
        )
    heads = paths.select(F.col("first").alias("edge"), "first", F.lit(0).alias("place")).distinct()
    return paths.unionByName(heads)


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a² / (left right)) in exact arithmetic."""
    wide = [c.cast("decimal(19,0)") for c in (a, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide[0] * wide[0], wide[1] * wide[2])


def find_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    inside_percent: int = INSIDE_PERCENT,
    first: int = FIRST,
    short_codes: int = SHORT_CODES,
) -> DataFrame:
    """The ``first`` best phrases of each language in ``docs`` (``lang, text``).

    Returns ``lang, rank, phrase, a, l, r, n, score, wording``: the phrase's count,
    those of its two parts, the language's words, and the score, which is the lower
    one where a phrase can be cut in two ways. ``wording`` is the longest text around
    the phrase that always occurs whole, often the phrase itself. Phrases stay within
    pieces of text divided by punctuation and line breaks. A phrase is left out if a
    longer one makes up ``inside_percent`` of its occurrences. Null texts are empty,
    and a null language is ``und``. Codes for the ``short_codes`` most frequent words
    go to every task; the others are counted under their hashes.
    """
    counted = stage(count_words(docs), "words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    words = stage(_with_codes(counted.where(f"n >= {min_count}"), short_codes), "coded-words")
    graph = _graph(docs, words, min_count, short_codes)
    nodes, edges = graph.where("c = 0").drop("c"), graph.where("c <> 0 ")

    def word(name: str) -> DataFrame:
        return words.select(F.col("code").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))

    longer = edges.select("a", "b", "n").union(edges.select("b", "c", "n")).groupBy("a", "b").agg(F.max("n").alias("longer"))
    pairs = nodes.join(longer, ["a", "b"], "left").where(
        f"longer is null or 100 * longer < {inside_percent} * n"
    ).join(word("a"), "a").join(word("b"), "b")
    pairs = pairs.select(
        "a", F.lit(None).cast("long").alias("c"), "b", "n", F.concat_ws(" ", "a_word", "b_word").alias("phrase"),
        F.struct(_score(F.col("n"), F.col("a_n"), F.col("b_n")).alias("score"), F.lit(1).alias("k"),
                 F.col("a_n").alias("l"), F.col("b_n").alias("r")).alias("cut"),
    )
    head = nodes.withColumnRenamed("n", "ab_n")
    tail = nodes.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("bc_n"))
    triples = edges.join(head, ["a", "b"]).join(tail, ["b", "c"]).join(word("a"), "a").join(word("b"), "b").join(word("c"), "c")
    cuts = [("a_n", "bc_n"), ("ab_n", "c_n")]
    triples = triples.select(
        "a", "c", "b", "n", F.concat_ws(" ", "a_word", "b_word", "c_word").alias("phrase"),
        F.least(*[
            F.struct(_score(F.col("n"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
            for k, (l, r) in enumerate(cuts, 1)
        ]).alias("cut"),
    )
    scored = pairs.unionByName(triples).join(words.select("lang", F.col("code").alias("a")), "a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    top = stage(scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first), "phrases")

    paths = stage(fixed_wordings(edges, nodes), "fixed-wordings")
    held = top.where("c is not null").select("lang", "rank", F.struct(*_EDGE).alias("edge")).join(paths, "edge")
    parts = paths.withColumn("code", F.when(F.col("place") > 0, F.array("edge.c")).otherwise(F.array("edge.a", "edge.b", "edge.c")))
    parts = parts.join(held.select("first").distinct(), "first").select("first", "place", F.posexplode("code").alias("at", "code"))
    texts = parts.join(words.select("code", "word"), "code").groupBy("first").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("place", "at", "word")))["word"], " ").alias("wording")
    )
    wordings = held.join(texts, "first").select("lang", "rank", "wording")
    named = top.withColumnRenamed("n", "count").join(totals, "lang").join(wordings, ["lang", "rank"], "left")
    return named.select(
        "lang", "rank", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score",
        F.coalesce("wording", "phrase").alias("wording"),
    )


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best phrases of each language in ``documents``."""
    return find_collocations(read_table(spark, source_dir, "documents"))
