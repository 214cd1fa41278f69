"""Words in review comments that go with low or high scores."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import sql

TEXTS = ("review_comment_title", "review_comment_message")


def words_of(text: str | None) -> set[str]:
    """The different words of a text, runs of letters without accents and in lower case."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.category(c).startswith("M"))
    return set("".join(c if unicodedata.category(c).startswith("L") else " " for c in plain.lower()).split())


def review_word_effects(reviews: DataFrame) -> DataFrame:
    """``word, total_reviews, avg_review_score, score_difference`` for every word in scored reviews.

    A word counts once per review. ``score_difference`` compares the mean score of
    the reviews with the word with that of all others that have any words; it is NULL
    if there are none.
    """

    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [sorted(words_of(a) | words_of(b)) for a, b in zip(frame[TEXTS[0]], frame[TEXTS[1]])]
            yield pd.DataFrame({"review_score": frame["review_score"], "words": found})

    scored = reviews.where("review_score IS NOT NULL").select("review_score", *[F.coalesce(c, F.lit("")).alias(c) for c in TEXTS])
    # The empty word stands for each review as a whole.
    each = scored.mapInPandas(words, "review_score int, words array<string>").where("size(words) > 0").select(
        "review_score", sql("explode(array_append(words, ''))", "word")
    )
    counted = each.groupBy("word").agg(sql("count(1)", "n"), sql("sum(review_score)", "score"))
    everything = counted.where("word = ''")
    all_n, all_score = (everything.select(F.max(c)).scalar() for c in ("n", "score"))
    return counted.where("word <> ''").select("*", all_n.alias("all_n"), all_score.alias("all_score")).select(
        "word",
        sql("n", "total_reviews"),
        sql("score / n", "avg_review_score"),
        sql("score / n - try_divide(all_score - score, all_n - n)", "score_difference"),
    )
