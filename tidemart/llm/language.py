"""Language identification by prediction by partial matching.

For every language a tree of byte contexts (up to three bytes deep) is learned
from labelled texts. A context predicts the next byte from what followed it in
training; to a byte that it never saw it gives an escape probability, which is
shared out by the next shorter context. With the counts frozen, the code length
of a text under a language is a sum of fixed costs of the byte sequences in it. Only
sequences seen in training have a cost of their own, so the tables are sparse and a
language's contexts don't depend on how many other languages there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemart.llm.storage import read_table

DEPTH = 3
UNDETERMINED = "und"
_BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Frozen statistics, as costs in bits that add up to code lengths.

    ``pairs[previous * 256 + byte]`` is the cost per language of a byte after one
    other. What longer contexts change about it is listed by feature (see
    :func:`_features`): feature ``keys[i]`` has the entries from ``starts[i]`` up to
    ``starts[i + 1]``, each the number of a language and a cost.
    """

    languages: list[str]
    pairs: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    language: np.ndarray
    cost: np.ndarray

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that ``text`` takes under each language, all bytes counted."""
        total = np.zeros(len(self.languages))
        padded = np.frombuffer(b" " * DEPTH + text.lower(), np.uint8)
        for at in range(0, len(text), _BLOCK):
            grams, n = np.unique(_grams(padded[at : at + _BLOCK + DEPTH]), return_counts=True)
            total += n @ self.pairs[grams & 0xFFFF]
            features = np.concatenate(_features(grams))
            place = np.minimum(np.searchsorted(self.keys, features), len(self.keys) - 1)
            known = self.keys[place] == features
            first, weight = self.starts[place[known]], np.tile(n, 4)[known]
            size = self.starts[place[known] + 1] - first
            entry = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            total += np.bincount(
                self.language[entry], self.cost[entry] * np.repeat(weight, size), minlength=len(self.languages)
            )
        return total


def _grams(padded: np.ndarray) -> np.ndarray:
    """Every four consecutive bytes as one number, the first byte highest."""
    b = padded.astype(np.int64)
    return (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]


def _features(grams: np.ndarray) -> list[np.ndarray]:
    """Keys of what may have a cost in four bytes: contexts of two and three bytes, and these with the next byte."""
    parts = [(grams >> 8) & 0xFFFF, grams & 0xFFFFFF, grams >> 8, grams]
    return [part | (kind << 32) for kind, part in enumerate(parts)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to counts of four-byte sequences per language."""
    for batch in batches:
        by_language: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            by_language.setdefault(lang, []).append(text)
        for lang, texts in by_language.items():
            codes = []
            for text in texts:
                codes.append(_grams(np.frombuffer(b" " * DEPTH + text.lower(), np.uint8)))
            grams, n = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams), pa.array(n)],
                names=["lang", "gram", "n"],
            )


def _predict(grams: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of the last byte of ``grams`` (sorted, seen ``n`` times), and their contexts' escape factors.

    A context with ``n`` observations of ``d`` different bytes escapes with
    probability ``d / (n + d)``; the shorter context, which gives the seen bytes the
    probabilities ``shorter``, shares that out among the bytes not seen here. So a
    byte not seen has the shorter context's probability times the escape factor.
    """
    contexts, of = np.unique(grams >> 8, return_inverse=True)
    total, different = np.bincount(of, n), np.bincount(of)
    unseen = np.maximum(1 - np.bincount(of, shorter), 1e-12)
    return n / (total + different)[of], contexts, different / (total + different) / unseen


def _sum_by(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``keys``, sorted, and the sum of ``n`` for each."""
    different, of = np.unique(keys, return_inverse=True)
    return different, np.bincount(of, n)


def _language_costs(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One language's costs of byte pairs (all 65,536), then features and their costs."""
    known = np.full(256, 1 / 256)
    cost, features = None, []
    for length in range(1, DEPTH + 2):
        seen, times = _sum_by(grams & ((1 << 8 * length) - 1), n)
        if length <= 2:
            # Short contexts have a full table: all bytes after none, then after each byte.
            shorter = np.tile(known, 256 if length == 2 else 1)
            own, contexts, escape = _predict(seen, times, shorter[seen])
            factor = np.ones(len(shorter) // 256)
            factor[contexts] = escape
            known = shorter * np.repeat(factor, 256)
            known[seen] = own
            cost = -np.log2(known)
            below = cost
        else:
            place = seen & 0xFFFF if length == 3 else np.searchsorted(features[1][0], seen & 0xFFFFFF)
            own, contexts, escape = _predict(seen, times, np.exp2(-below[place]))
            escape_cost, own_cost = -np.log2(escape), -np.log2(own)
            change = own_cost - below[place] - escape_cost[np.searchsorted(contexts, seen >> 8)]
            features += [(contexts, escape_cost), (seen, change)]
            below = own_cost
    keys = np.concatenate([part | (kind << 32) for kind, (part, _) in enumerate(features)])
    return cost, keys, np.concatenate([c for _, c in features])


def build_model(grams) -> LanguageModel:
    """Compile counts (columns ``lang``, ``gram``, ``n``) into a :class:`LanguageModel`."""
    languages, pairs, keys, costs = [], [], [], []
    for name, own in grams.sort_values("lang").groupby("lang"):
        pair, key, cost = _language_costs(own["gram"].to_numpy(np.int64), own["n"].to_numpy(np.float64))
        languages.append(name)
        pairs.append(pair)
        keys.append(key)
        costs.append(cost)
    number = np.repeat(np.arange(len(keys), dtype=np.int32), [len(k) for k in keys])
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    different, starts = np.unique(every[order], return_index=True)
    return LanguageModel(
        languages,
        np.stack(pairs, axis=1),
        different,
        np.append(starts, len(every)),
        number[order],
        np.concatenate(costs)[order],
    )


def learn_languages(
    labelled: DataFrame, texts_per_language: int = 1000, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel | None:
    """Learn a model from the rows of ``labelled`` that have a text and a language.

    About ``texts_per_language`` whole texts of each language are used (all of a
    smaller language), chosen by the hash of the text. The counts that reach the
    Spark driver are bounded by that sample. None if there is nothing to learn.
    """
    rows = labelled.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    ).where("lang is not null and text is not null and text <> ''")
    share = {r["lang"]: texts_per_language / r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return None
    keep = F.lit(False)
    position = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    for lang, fraction in share.items():
        keep = keep | ((F.col("lang") == lang) & (position < fraction))
    counts = rows.where(keep).mapInArrow(_count_grams, "lang string, gram long, n long")
    grams = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return build_model(grams) if len(grams) else None


def identify_languages(
    docs: DataFrame,
    model: LanguageModel | None,
    text_col: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The columns ``carry`` of every row, with ``lang_pred`` and ``score`` of its whole text.

    ``lang_pred`` is the language with the shortest code (ties: first by name)
    and ``score`` its posterior probability, all languages being equally likely
    beforehand. Texts that are null or have no letter, and all texts if there is
    no model, get ``und`` and score 0. Columns of ``carry`` with the name of a
    result are replaced by it.
    """
    carry = [c for c in carry if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column(0).cast(pa.binary()):
                if m is None or not text.is_valid:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                length = m.code_lengths(text.as_py())
                best = int(length.argmin())
                names.append(m.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(length[best] - length, -1000)).sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*carry, "lang_pred", "score"],
            )

    lettered = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias("_lettered_text")
    rows = docs.select(lettered, *carry)
    schema = StructType(
        [*rows.schema.fields[1:], StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    )
    return rows.mapInArrow(predict, schema)


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that the model never saw.
    """
    docs = read_table(spark, source_dir, "documents")
    model = learn_languages(docs.where(_fold(3) != 1))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out")
    return identify_languages(
        docs.select("doc_id", held_out, "text"), model, carry=("doc_id", "held_out")
    )


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents whose language can be told; the others (null, or no letter) go.

    A document without a language label gets the predicted one. If no document has
    a label to learn from, all with a letter stay and their language stays null.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = docs.toDF(*[f"own_{c}" for c in docs.columns])
    found = identify_languages(own, model, text_col="own_text", carry=own.columns)
    lang = F.coalesce("own_lang", "lang_pred")
    return found.where(F.col("lang_pred") != UNDETERMINED).select(
        *[(lang if c == "lang" else F.col(f"`own_{c}`")).alias(c) for c in docs.columns]
    )
