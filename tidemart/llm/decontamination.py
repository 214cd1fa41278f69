"""Finding benchmark items that leaked into documents.

The items form a BM25 inverted index. Every document is cut into overlapping
passages, each of which is a query against it. Items are kept in blocks, and the
index knows each term's highest contribution per block (block-max WAND): only
where a passage's terms could together reach the threshold are a block's postings
read and its items scored. What scores high enough is then compared word by word
with the item's question and answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tidemart.llm.storage import read_table
from tidemart.llm.words import distinct

SHINGLE_WORDS = 5
#: Words that may lie between a question and an answer too short for a shingle.
ANSWER_REACH = 16
#: Letters and marks of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no space between words.
_UNSPACED = (
    "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3"
    "\u3005-\u3007\u3041-\u309a\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
_ONE_UNSPACED = re.compile(f"[{_UNSPACED}]")
_SPACED_WORD = re.compile(r"\w+")
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
_BLOCK_ITEMS = 4


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation; single characters in scripts without spaces."""
    text = (text or "").lower()
    spaced = text.isascii() or not _ONE_UNSPACED.search(text)
    return (_SPACED_WORD if spaced else _WORD).findall(text)


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words before and in an item's last line or, in a single line, its last sentence."""
    lines = text.strip().rpartition("\n")
    head, tail = (lines[0], lines[2]) if lines[0] else re.match(r"(.*[.?!]\s+)?(.*)", text.strip(), re.S).groups()
    head, tail = words_of(head), words_of(tail)
    return (head, tail) if head else (tail, [])


@dataclass(frozen=True)
class WordStatistics:
    """What BM25 needs to know about all items of a benchmark that are long enough for a shingle."""

    items: int
    mean_length: float
    frequency: Counter

    @classmethod
    def of(cls, texts: Iterable[str]) -> WordStatistics:
        """Count the items, their words and the items that hold each word."""
        items, words, frequency = 0, 0, Counter()
        for text in texts:
            own = [w for part in question_and_answer(text) for w in part]
            if len(own) >= SHINGLE_WORDS:
                items, words = items + 1, words + len(own)
                frequency.update(set(own))
        return cls(items, words / max(items, 1), frequency)


@dataclass(frozen=True)
class ItemIndex:
    """Postings of a block of benchmark items; contributions are shares of an item's own score."""

    ids: list[int]
    parts: list[tuple[list[str], list[str]]]
    terms: dict[str, int]
    postings: np.ndarray
    block_max: np.ndarray
    stride: int
    short: dict[tuple[str, ...], list[int]]

    @classmethod
    def build(
        cls, rows: list[tuple[int, str]], known: WordStatistics, bare_items: bool = True, k1: float = 1.2, b: float = 0.75
    ) -> ItemIndex:
        """Index ``(id, text)`` rows; items too short for a shingle are kept apart, as whole sequences.

        Those without an answer are left out unless ``bare_items``.
        """
        items = [(i, question_and_answer(text)) for i, text in sorted(set(rows))]
        short: dict[tuple[str, ...], list[int]] = {}
        for i, (q, a) in items:
            if 0 < len(q + a) < SHINGLE_WORDS and (a or bare_items):
                short.setdefault(tuple(q + a), []).append(i)
        items = [(i, (q, a)) for i, (q, a) in items if len(q + a) >= SHINGLE_WORDS]
        counts = [Counter(q + a) for _, (q, a) in items]
        terms = {t: i for i, t in enumerate(sorted({t for c in counts for t in c}))}
        lengths = np.array([c.total() for c in counts] or [1])
        blocks = -(-len(counts) // _BLOCK_ITEMS)
        postings = np.zeros((len(terms), blocks * _BLOCK_ITEMS), np.float32)
        for j, c in enumerate(counts):
            norm = k1 * (1 - b + b * lengths[j] / known.mean_length)
            weight = {
                t: np.log(1 + (known.items - known.frequency[t] + 0.5) / (known.frequency[t] + 0.5)) * n * (k1 + 1) / (n + norm)
                for t, n in c.items()
            }
            own = sum(weight.values())
            for t, w in weight.items():
                postings[terms[t], j] = w / own
        block_max = postings.reshape(len(terms), blocks, _BLOCK_ITEMS).max(axis=2)
        return cls(
            [i for i, _ in items], [p for _, p in items], terms, postings, block_max, max(64, int(lengths.max())), short
        )

    def short_items(self, words: list[str]) -> Iterator[int]:
        """Ids of the items too short for a shingle whose words stand in ``words`` in sequence."""
        for n in {len(sequence) for sequence in self.short}:
            for sequence in self.short.keys() & set(zip(*(words[i:] for i in range(n)))):
                yield from self.short[sequence]

    def search(self, words: list[str], threshold: float) -> Iterator[tuple[int, int, float]]:
        """``(item, first word, score)`` for every passage and item that reach ``threshold``.

        Passages are two strides long and start every stride. A stride is no
        shorter than the longest item, so some passage holds any occurrence whole.
        """
        coded = np.fromiter((self.terms.get(w, -1) for w in words), np.int64, len(words))
        known = np.flatnonzero(coded >= 0)
        if not len(known):
            return
        coded, half = coded[known], known // self.stride
        n = len(self.terms)
        keys = distinct(np.concatenate((half * n + coded, np.maximum(half - 1, 0) * n + coded)))
        passage, term = keys // n, keys % n
        cuts = np.flatnonzero(np.diff(passage, prepend=-1))
        for at in range(0, len(cuts), 256):
            first, last = cuts[at], cuts[at + 256] if at + 256 < len(cuts) else len(keys)
            bound = np.add.reduceat(self.block_max[term[first:last]], cuts[at : at + 256] - first)
            for p, block in zip(*np.nonzero(bound >= threshold)):
                low, high = cuts[at + p], cuts[at + p + 1] if at + p + 1 < len(cuts) else len(keys)
                items = slice(block * _BLOCK_ITEMS, (block + 1) * _BLOCK_ITEMS)
                scores = self.postings[term[low:high], items].sum(axis=0)
                for j in np.flatnonzero(scores >= threshold):
                    yield int(block * _BLOCK_ITEMS + j), int(passage[low] * self.stride), float(scores[j])

    def overlap(self, item: int, passage: list[str]) -> tuple[float, float, float]:
        """Shares of the question's, the answer's and all words that ``passage`` has too.

        Words count if they lie in a common shingle. An answer shorter than a
        shingle also counts if it stands as a whole near words of the question.
        """
        question, answer = self.parts[item]
        own, n = question + answer, SHINGLE_WORDS
        there = {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)}
        covered = np.zeros(len(own), bool)
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in there:
                covered[i : i + n] = True
        q, a = covered[: len(question)], covered[len(question) :]
        if 0 < len(a) < n and not covered.all():
            asked = _places(question, passage)
            if len(q) < n and asked.any():
                q[:] = True
            for i in range(len(passage) - len(a) + 1):
                end = i + len(a)
                if passage[i:end] == answer and not asked[i:end].any():
                    if asked[max(0, i - ANSWER_REACH) : end + ANSWER_REACH].any():
                        a[:] = True
                        break
        return float(q.mean()), float(a.mean()) if len(a) else 1.0, float(covered.mean())


def _places(question: list[str], passage: list[str]) -> np.ndarray:
    """Which words of ``passage`` lie in a shingle of ``question`` or, if it is shorter, in all of it."""
    n = min(SHINGLE_WORDS, len(question))
    shingles = {tuple(question[i : i + n]) for i in range(len(question) - n + 1)}
    found = np.zeros(len(passage), bool)
    for i in range(len(passage) - n + 1):
        if tuple(passage[i : i + n]) in shingles:
            found[i : i + n] = True
    return found


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.6,
    question_overlap: float = 0.8,
    answer_overlap: float = 0.5,
    item_overlap: float = 0.8,
    items_per_index: int = 1000,
    bare_items: bool = True,
) -> DataFrame:
    """One row per document and benchmark item that it holds, from whole texts.

    Columns ``doc_id, item_id, score`` (BM25 of the best passage as a share of the
    item's score against itself), ``question_overlap, answer_overlap``. A document
    counts if a passage scores ``threshold`` and has the given shares of the
    question's and the answer's words, or ``item_overlap`` of all the item's words.
    Words count in five-word shingles that both have in common; an answer of under
    five words also counts where it stands near the question.
    An item of under five words must stand in the text as a whole, word for word;
    with ``bare_items`` off, such items count only if they have question and answer.
    In scripts without spaces every character is a word. Null or empty texts match
    nothing, nor do items without words. A benchmark of over
    ``items_per_index`` items is searched in blocks of about that size, so no
    index that is sent to the executors grows beyond it. Word frequencies and mean
    length are those of the whole benchmark, so the blocks don't affect the scores.
    """
    schema = StructType(
        [
            StructField("doc_id", docs.schema["doc_id"].dataType),
            StructField("item_id", LongType()),
            *(StructField(c, DoubleType()) for c in ("score", "question_overlap", "answer_overlap")),
        ]
    )
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    known = WordStatistics.of(r["text"] for r in items.select("text").toLocalIterator())
    blocks = max(1, -(-items.count() // items_per_index))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex.build([tuple(r) for r in rows], known, bare_items))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            own = index.value
            for batch in batches:
                leaks = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    words = words_of(text.as_py())
                    best = {item_id: (1.0, 1.0, 1.0) for item_id in own.short_items(words)}
                    for item, start, score in own.search(words, threshold):
                        passage = words[start : start + 2 * own.stride + ANSWER_REACH]
                        q, a, whole = own.overlap(item, passage)
                        if (q >= question_overlap and a >= answer_overlap) or whole >= item_overlap:
                            best[own.ids[item]] = max(best.get(own.ids[item], (0.0,)), (score, q, a))
                    leaks += [(doc_id, item_id, *figures) for item_id, figures in best.items()]
                columns = list(zip(*leaks)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (batch.schema.types[0], pa.int64(), *[pa.float64()] * 3))],
                    names=schema.fieldNames(),
                )

        found.append(docs.select("doc_id", "text").mapInArrow(search, schema))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items that each document holds; documents without any have no row."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that hold no benchmark item.

    Items of under five words without an answer of their own are common wording and remove nothing.
    """
    leaks = find_leaks(docs, read_table(spark, source_dir, "benchmark"), bare_items=False)
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")
