"""Near duplicates, repeated passages and nearest neighbours against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemart.llm.cluster_tree import ClusterTree
from tidemart.llm.components import connected_components
from tidemart.llm.nearest import nearest_neighbours
from tidemart.llm.repeated_passages import remove_repeated_passages
from tidemart.llm.simhash import keep_one_of_each_group, near_duplicates
from tidemart.llm.storage import arrow_address
from tidemart.llm.vantage_tree import VantageTree, pairs_within

DOCS = "doc_id long, text string, lang string, source string, fingerprint string, spans string"


def docs_of(spark, texts):
    """Documents with two more columns, whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, "en", "web", "x", "y") for i, t in texts], DOCS)


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def plain_fingerprint(text):
    parts = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not parts:
        return 0
    shingles = [b" ".join(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for i in range(60):
        base = words(rng, 300)
        texts += [" ".join(base), " ".join(base[:-1] + ["End"]), " ".join(base).upper()]
    texts += [None, "", " \n\t", "one", "Two words", texts[0]]
    rows = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = near_duplicates(docs_of(spark, rows)).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in found} == {
        (i, f"{prints[i]:016x}", group[i]) for i in prints
    }
    kept = keep_one_of_each_group(spark, docs_of(spark, rows), "")
    assert {r["doc_id"] for r in kept.collect()} == set(group.values()) and kept.columns[0] == "doc_id"


def test_vantage_tree_finds_all_pairs():
    rng = np.random.default_rng(3)
    points = np.unique(rng.integers(0, 2**63, 3000, np.uint64) | np.uint64(0xFFFFF))
    points = np.unique(np.append(points, points[:500] ^ np.uint64(1 << 40) ^ np.uint64(1 << 3)))
    found = {(int(points[a]), int(points[b])) for q, p in pairs_within(points, points, 2) for a, b in zip(q, p)}
    near = np.bitwise_count(points[:, None] ^ points) <= 2
    assert {p for p in found if p[0] != p[1]} == {(int(points[a]), int(points[b])) for a, b in zip(*np.nonzero(near)) if a != b}
    assert len(VantageTree.build(points, 64).route(points)[0]) == len(points)


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    hub = [(100, i) for i in range(101, 160)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain + hub + [(9, 9)], "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_removal(rows, window):
    seen, kept = {}, {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        parts = (text or "").encode().split()
        for j in range(len(parts) - window + 1):
            seen.setdefault(tuple(parts[j : j + window]), i)
    for i, text in rows:
        parts = (text or "").encode().split()
        gone = set()
        for j in range(len(parts) - window + 1):
            if i is not None and seen[tuple(parts[j : j + window])] < i:
                gone.update(range(j, j + window))
        kept[i] = (len(parts), len(gone), b" ".join(w for j, w in enumerate(parts) if j not in gone).decode())
    return kept


@pytest.mark.parametrize("per_shard", [500_000, 20])
def test_repeated_passages_match_brute_force(spark, per_shard):
    rng, rows = random.Random(8), []
    shared = [words(rng, n) for n in (12, 13, 40, 200)]
    for i in range(60):
        text = words(rng, rng.randrange(80))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage) // 2)
            text += passage[cut:] + words(rng, rng.randrange(5))
        rows.append((i, " ".join(text)))
    rows += [(70, rows[3][1]), (71, "a " * 100), (72, "a " * 30), (73, None), (74, ""), (None, rows[3][1]), (75, "é x " * 20)]
    found = remove_repeated_passages(docs_of(spark, rows), window=12, phrases_per_shard=per_shard).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found} == plain_removal(rows, 12)


def test_repeated_passages_of_no_documents(spark):
    assert remove_repeated_passages(docs_of(spark, [])).count() == 0
    assert remove_repeated_passages(docs_of(spark, [(1, "short"), (1, "short")])).count() == 2


def test_long_texts_without_a_common_phrase_stay_whole(spark):
    rows = [(i, " ".join(f"{letter}{n}" for n in range(60))) for i, letter in enumerate("ab")]
    found = remove_repeated_passages(docs_of(spark, rows)).collect()
    assert {(r["doc_id"], r["n_removed"], r["text"]) for r in found} == {(i, 0, t) for i, t in rows}


def test_nearest_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 8))
    vectors = (centres[rng.integers(0, 20, 1500)] + rng.normal(scale=0.2, size=(1500, 8))) * rng.uniform(0.5, 2, (1500, 1))
    vectors[700:760] = vectors[5]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(2000, None, 1), (2001, [0.0] * 8, 1), (2002, [float("nan")] + [1.0] * 7, 1), (2003, [None] + [1.0] * 7, 1), (None, [1.0] * 8, 1)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>, score int")
    found = nearest_neighbours(table, table.where(F.col("vec_id") % 10 == 0), k=5, leaf_rows=50, block_rows=64).collect()
    exact = np.array([r[1] for r in rows], float)
    got, hits = {}, 0
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 1500, 10)) and {len(n) for n in got.values()} == {5}
    for query, near in got.items():
        scores = (exact * exact[query]).sum(axis=1)
        assert near == sorted(near, key=lambda n: (-n[1], n[0])) and all(scores[v] == s and v != query for v, s in near)
        scores[query] = -np.inf
        hits += len({v for v, _ in near} & set(np.lexsort((np.arange(1500), -scores))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(got)


def test_nearest_neighbours_of_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.5])], schema)
    found = nearest_neighbours(table, table.where("vec_id = 1")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 1.0), (1, 2, 3, 0.5)]
    empty = spark.createDataFrame([], schema)
    assert nearest_neighbours(empty, empty).count() == 0


def test_cluster_tree_lists_every_leaf_once():
    sample = np.random.default_rng(1).normal(size=(500, 4))
    tree = ClusterTree.build(sample, float(np.linalg.norm(sample, axis=1).max()), 20)
    leaves = list(tree.leaves_by_nearness(sample[0]))
    assert len(leaves) == len(set(leaves)) == sum(not len(c) for c in tree.children)
    assert set(tree.leaf_of(sample)) <= set(leaves)


def test_object_store_addresses_are_translated():
    names = {"s3a://bucket/a b": "s3://bucket/a b", "s3n://b/k": "s3://b/k", "hdfs://host/x": "hdfs://host/x", "file:/tmp/s3a": "file:/tmp/s3a"}
    assert {path: arrow_address(path) for path in names} == names
