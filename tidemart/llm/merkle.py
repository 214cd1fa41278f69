"""Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Leaves of a group are folded in pairs until one digest, the group's subroot, is
left; the subroots are folded likewise. The tree is stored as records that lead
from a digest to what was folded into it, eight levels of pairs in each, so that
few joins reach the leaves even of a very large table.

A proof comes from descending those records. A leaf's place, read in digits of
base 256 from the top, selects a child in each record; the pairs' unselected
members are collected on the way and put in reverse order at the end. Leaves with
the same leading digits share that part of their way, so a record near the root is
read once and not once per leaf. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.ranking import number_rows
from tidemart.llm.storage import read_table, stage

LEVELS = 8
FAN_OUT = 1 << LEVELS
PATH_TYPE = "array<struct<before: string, after: string>>"
ALTERED_EVERY = 7

_PAIRS = """transform(sequence(0, int((size({0}) - 1) div 2)), i ->
    sha2(concat({0}[2 * i], coalesce(get({0}, 2 * i + 1), '')), 256))"""
_FOLDED = f"""aggregate(array_repeat(0, int(if(size > {FAN_OUT}, {LEVELS}, if(size > 1, length(bin(size - 1)), 0)))),
    array(members.digest), (done, x) -> concat(done, array({_PAIRS.format("element_at(done, -1)")})))"""
_UNSELECTED = """transform(levels, (level, i) -> named_struct(
    'before', if(shiftright(digit, i) % 2 = 1, get(level, shiftright(digit, i) - 1), ''),
    'after', if(shiftright(digit, i) % 2 = 0, coalesce(get(level, shiftright(digit, i) + 1), ''), '')))"""


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in turn: ``-`` for null, else UTF-8 byte count, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the digests of ``path`` beside it."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of the digests of ``path``, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _build(leaves: DataFrame) -> list[DataFrame]:
    """Records from the leaves upwards, for ``leaves`` with ``grp, place, size, digest, item``.

    A record has the digests folded into it level by level; a group's last record
    is the one with ``size`` of at most ``FAN_OUT``, and its ``digest`` the subroot.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, records = leaves, []
    while True:
        member = F.struct("place", *[c for c in ("digest", "item") if c in nodes.columns])
        blocks = nodes.groupBy("grp", "size", F.expr(f"place div {FAN_OUT}").alias("block")).agg(
            F.sort_array(F.collect_list(member)).alias("members")
        )
        folded = blocks.withColumn("levels", F.expr(_FOLDED))
        columns = ["grp", "size", "block", F.expr("element_at(levels, -1)[0]").alias("digest")]
        columns.append(F.expr("slice(levels, 1, size(levels) - 1)").alias("levels"))
        columns += [F.col("members.item").alias("items")] if "item" in nodes.columns else []
        records.append(stage(folded.select(*columns), "digest-records"))
        if largest <= FAN_OUT:
            return records
        largest = -(-largest // FAN_OUT)
        nodes = records[-1].where(f"size > {FAN_OUT}").select(
            "grp", F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"), F.col("block").alias("place"), "digest"
        )


def _tops(records: list[DataFrame]) -> DataFrame:
    """Columns ``grp, digest, height``: each group's subroot and the records on the way down from it."""
    tops = [r.where(f"size <= {FAN_OUT}").select("grp", "digest", F.lit(i).alias("height")) for i, r in enumerate(records)]
    found = tops[0]
    for more in tops[1:]:
        found = found.union(more)
    return found


def _descend(records: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Columns ``item, leaf, path`` and those of ``tops`` for every leaf below ``tops``.

    ``tops`` has ``grp, digest, height, above`` with the digests unselected so far, topmost first.
    """
    carried = [c for c in tops.columns if c not in ("digest", "height", "above")]
    at = tops.where("false").withColumn("block", F.lit(0).cast("long")).drop("height")
    below = F.expr(f"concat(above, reverse({_UNSELECTED}))")
    for height in range(len(records) - 1, -1, -1):
        begin = tops.where(F.col("height") == height).withColumn("block", F.lit(0).cast("long")).drop("height")
        # Repeated rows can give equal digests; their records are equal too.
        store = records[height].groupBy("digest").agg(F.first("levels").alias("levels"))
        at = at.unionByName(begin).join(store, "digest", "left" if height == 0 else "inner")
        if height:
            at = at.withColumn("digit", F.explode(F.expr("sequence(0, size(levels[0]) - 1)"))).select(
                *carried, F.expr("levels[0][digit]").alias("digest"), below.alias("above"),
                F.expr(f"block * {FAN_OUT} + digit").alias("block"),
            )
    asked = records[0].select(F.col("grp").alias("_grp"), F.col("block").alias("_block"), "items")
    at = at.join(asked, F.col("grp").eqNullSafe(F.col("_grp")) & (F.col("block") == F.col("_block")))
    found = F.expr(f"""transform(items, (item, digit) -> named_struct('item', item,
        'leaf', coalesce(get(get(levels, 0), digit), digest), 'path', reverse(concat(above, reverse({_UNSELECTED})))))""")
    return at.select(*carried, F.explode(found).alias("_found")).select(*carried, "_found.*")


def prove_rows(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, each row's proof from its leaf to the root.

    ``digest`` names the column with the leaves' digests. Leaves ascend by ``order``
    within ``group``, then by digest; groups ascend too, null first. Repeated rows
    are leaves of their own. A single row is its own root and has an empty path.
    """
    item = F.struct(*[F.col(c) for c in rows.columns])
    keyed = rows.select(
        F.col(group).alias("grp"), F.col(order).alias("_order"), F.col(digest).alias("digest"), item.alias("item")
    )
    records = _build(number_rows(keyed, "grp", "_order", "digest").drop("_order"))
    subroots = _tops(records)
    one = F.lit(0).alias("grp")
    upper = _build(number_rows(subroots.select(one, "digest", F.struct("grp", "height").alias("item")), "grp", "item"))
    start = F.array().cast(PATH_TYPE)
    roots = _tops(upper).withColumn("root", F.col("digest")).withColumn("above", start)
    tops = _descend(upper, roots).select(
        "item.grp", "item.height", "root", F.col("leaf").alias("digest"), F.col("leaf").alias("subroot"),
        F.reverse("path").alias("above"),
    )
    return _descend(records, stage(tops, "subroots")).select("item.*", "subroot", "root", "path")


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of ``documents``, one subtree per language, checked against rows altered on purpose.

    ``folded_root`` is what a row's proof leads to after one was added to ``n_chars``
    of every seventh document (by checksum of the id); only those must fail.
    """
    docs = read_table(spark, source_dir, "documents")
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % ALTERED_EVERY == 0, F.lit(False))

    def leaf(n_chars: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaves = docs.select(
        "doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
        F.when(altered & F.col("n_chars").isNotNull(), leaf(F.col("n_chars") + 1)).alias("altered_leaf"),
    )
    proved = prove_rows(leaves, "lang", "doc_id", "leaf")
    folded = proved.withColumn("folded_root", fold_path(F.coalesce("altered_leaf", "leaf"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
