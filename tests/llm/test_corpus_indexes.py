"""Phrases, frequent lines and the Merkle manifest on small made-up tables, against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemart.llm import collocations, merkle
from tidemart.llm.cuckoo import CuckooFilter
from tidemart.llm.line_dedup import LineIndex
from tidemart.llm.storage import new_shared_dir

# Column names that also occur inside the operators.
DOCS = "doc_id long, text string, lang string, n int, high string, place string"


def docs_of(spark, rows):
    return spark.createDataFrame([(*r, 7, "x", "y") for r in rows], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# -- phrases -----------------------------------------------------------------------


def phrases_by_hand(rows, min_count, first):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        longer = Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= min_count:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        scored = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= min_count and not (len(phrase) == 2 and 2 * longer[phrase] >= a):
                cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        n = sum(a for phrase, a in f.items() if len(phrase) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:first], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.fixture(scope="module")
def wordy_rows():
    rng = random.Random(5)
    common = ["of", "the", "Sea", "ß", "Éa", "x\x00y", "a"]
    fixed = "in no event shall the authors be liable"
    rows = [(i, " ".join(rng.choices(common, k=40)) + rng.choice([".", "\n", "; "]) + fixed, rng.choice(["en", None])) for i in range(60)]
    rows += [(100, None, "en"), (101, "", "de"), (102, " .\t,\r\n", None), (103, "the sea " * 5000, "en"), (103, "the sea", "en")]
    return rows


@pytest.mark.parametrize("short_codes", [1 << 20, 3])
def test_phrases_equal_a_count_of_everything(spark, wordy_rows, short_codes):
    found = collocations.find_collocations(docs_of(spark, wordy_rows), min_count=5, first=40, short_codes=short_codes)
    rows = found.collect()
    assert sorted(tuple(r)[:8] for r in rows) == phrases_by_hand(wordy_rows, 5, 40)
    wordings = {r["wording"] for r in rows if "event" in r["phrase"]}
    assert wordings == {"in no event shall the authors be liable"}


def test_phrases_of_empty_tables(spark):
    assert collocations.find_collocations(docs_of(spark, [])).count() == 0
    assert collocations.find_collocations(docs_of(spark, [(1, None, None), (2, "once only", "en")])).count() == 0


# -- lines -------------------------------------------------------------------------


def test_cuckoo_filter_finds_what_it_holds_and_forgets_the_rest():
    keys, many = np.split(np.random.default_rng(1).integers(-(1 << 63), (1 << 63) - 1, 150_000), [40_000])
    held = CuckooFilter.of_bytes(None, 1 << 14)
    held.insert(keys)
    assert held.contains(keys).all()
    held.remove(keys[:30_000])
    held = CuckooFilter.of_bytes(held.to_bytes(), 1 << 14)
    assert held.contains(keys[30_000:]).all() and held.contains(keys[:30_000]).mean() < 0.001
    with pytest.raises(ValueError):
        held.remove(keys[:30_000])
    with pytest.raises(ValueError):
        held.insert(many)


def clean_by_hand(rows, counted, min_docs):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    lines = lambda text: (text or "").split("\n")
    docs = Counter(k for _, text, _ in counted for k in {key(line) for line in lines(text)} if k)
    cleaned = []
    for i, text, _ in rows:
        kept = [line for line in lines(text) if docs[key(line)] < min_docs]
        cleaned.append((i, "\n".join(kept), len(lines(text)), len(lines(text)) - len(kept)))
    return sorted(cleaned, key=repr)


@pytest.fixture(scope="module")
def lined_rows():
    rng = random.Random(6)
    shared = ["Menu", " menu\t", "MENU", "É", "é", "", "  ", "Terms apply\r", "a\x1c"]
    rows = [(i, "\n".join(rng.choices(shared, k=4) + [f"line {i}"]), "en") for i in range(40)]
    return rows + [(50, None, None), (51, "", "en"), (None, "menu\nmine", "en"), (0, "menu\nother", "en"), (52, "menu\n" * 20_000 + "end", "en")]


def test_frequent_lines_go_and_deleting_documents_brings_them_back(spark, lined_rows, monkeypatch):
    monkeypatch.setattr("tidemart.llm.line_dedup.SHARD_LINES", 1)
    docs, more = docs_of(spark, lined_rows), lined_rows[:15]
    cleaned = lambda index: sorted((tuple(r) for r in index.clean(docs).collect()), key=repr)
    once = LineIndex.empty(spark, 16).add(docs)
    assert once.shards > 1
    assert cleaned(once) == clean_by_hand(lined_rows, lined_rows, 16)
    twice = once.add(docs_of(spark, more))
    assert cleaned(twice) == clean_by_hand(lined_rows, lined_rows + more, 16) != cleaned(once)
    folder = new_shared_dir(spark, "line-index") + "/index"
    twice.write(folder)
    back = LineIndex.read(spark, folder).remove(docs_of(spark, more))
    assert cleaned(back) == cleaned(once)
    assert sorted(back.counts.collect()) == sorted(once.counts.collect())


def test_lines_of_filters_that_do_not_fit_are_still_counted(spark, lined_rows, monkeypatch):
    monkeypatch.setattr("tidemart.llm.line_dedup.SHARD_LINES", 1)
    monkeypatch.setattr("tidemart.llm.line_dedup.FILTER_BYTES", 1)
    docs = docs_of(spark, lined_rows)
    cleaned = LineIndex.empty(spark, 12).add(docs).clean(docs)
    assert sorted((tuple(r) for r in cleaned.collect()), key=repr) == clean_by_hand(lined_rows, lined_rows, 12)
    assert LineIndex.empty(spark).add(docs.limit(0)).clean(docs.limit(0)).count() == 0


# -- manifest ----------------------------------------------------------------------


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_hand(nodes):
    """The root of ``nodes`` and for each the digests beside its way up, with their side."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            beside = nodes[k ^ 1] if k ^ 1 < len(nodes) else ""
            path.append((beside, "") if k % 2 else ("", beside))
        at = [k // 2 for k in at]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return (nodes or [None])[0], paths


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 3}, {"en": 600, "de": 257, None: 256, "é": 1, "fr": 65}])
def test_proofs_equal_a_tree_folded_by_hand(spark, sizes):
    rows = [(i // 2 if i < 20 else i, digest(str(lang), str(i // 4 if i < 20 else i)), lang) for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, leaf string, lang string").withColumns({"item": F.lit(1), "size": F.lit(2)})
    groups = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: sorted((i, d) for i, d, g in rows if g == lang) for lang in groups}
    trees = {lang: tree_by_hand([d for _, d in leaves[lang]]) for lang in groups}
    root, above = tree_by_hand([trees[lang][0] for lang in groups])
    want = [
        (*leaf, lang, 1, 2, trees[lang][0], root, path + up)
        for lang, up in zip(groups, above) for leaf, path in zip(leaves[lang], trees[lang][1])
    ]
    proved = merkle.prove_rows(table, "lang", "doc_id", "leaf")
    found = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], [tuple(s) for s in r[7]]) for r in proved.collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert proved.where(merkle.fold_path(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()


def test_leaf_digests_tell_nulls_from_texts(spark):
    rows = spark.createDataFrame([("é", None), (None, None), ("-", 12), ("", None)], "a string, b int")
    found = [r[0] for r in rows.select(merkle.leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [digest("2:é-"), digest("--"), digest("1:-2:12"), digest("0:-")]
    empty = rows.limit(0).withColumn("leaf", F.lit("x"))
    assert merkle.prove_rows(empty, "a", "b", "leaf").count() == 0
