"""Finding secrets in documents and telling live credentials from copied examples.

Three kinds of span are always reported: values assigned to a name such as
``password``, cloud access keys and long hexadecimal strings. Other long mixed
strings are only candidates. For those the corpus decides: a value that turns up
under many owners, or in very many repositories of several, is a widely copied
example; one that stays with a few looks like a live credential and is reported too. All of it
runs as Spark expressions; positions count code points, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.arrays import computed_once, cut, running, running_sum
from tidemart.llm.storage import read_table, stage

#: Kind, pattern, the group that holds the secret, and what it must look like.
#: Access keys and hexadecimal runs extend as far as they can, so their least
#: length can stand in the pattern; an assigned value's cannot, as a short one
#: still uses up its text.
BASE_KINDS = [
    (
        "assign",
        r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        r"^.{12,}$",
    ),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, r"^"),
    ("hex", r"[0-9a-f]{16,}", 0, r"^"),
]
CANDIDATE_KIND = (
    "mixed",
    r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}",
    0,
    r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
)
_KINDS = [*BASE_KINDS, CANDIDATE_KIND]
_SPAN = "struct<start:int,kind:int,end:int,value:bigint>"


def _spans(text: Column, matches: Column, secrets: Column, kind: int) -> Column:
    """Spans of ``matches``: the text between them, split at the same pattern, gives the positions."""
    _, pattern, _, looks = _KINDS[kind]
    parts = F.zip_with(
        matches,
        F.arrays_zip(F.split(text, pattern, -1).alias("before"), secrets.alias("secret")),
        lambda m, p: F.struct(
            F.length(m).alias("length"),
            (F.length(p["before"]) + F.length(m)).alias("step"),
            F.when(p["secret"].rlike(looks), F.xxhash64(p["secret"])).alias("value"),
        ),
    )

    def placed(parts: Column) -> Column:
        return computed_once(
            running_sum(F.transform(parts, lambda p: p["step"])),
            lambda ends: F.transform(
                parts,
                lambda p, i: F.struct(
                    (F.get(ends, i) - p["length"]).alias("start"),
                    F.lit(kind).alias("kind"),
                    F.get(ends, i).alias("end"),
                    p["value"].alias("value"),
                ),
            ),
        )

    matched = F.filter(parts, lambda p: p["length"].isNotNull())
    spans = F.filter(computed_once(matched, placed), lambda s: s["value"].isNotNull())
    return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _candidates(docs: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """Per row its key, repository, owner and the spans of every kind, candidates included."""
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_key"),
        F.col(repository_col).cast("string").alias("repository"),
        F.col(owner_col).cast("string").alias("owner"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    found = rows.select(
        "*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"matches_{k}") for k, p, _, _ in _KINDS)
    )
    spans = []
    for i, (k, pattern, group, _) in enumerate(_KINDS):
        matches = F.col(f"matches_{k}")
        secrets = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else matches
        spans.append(_spans(F.col("text"), matches, secrets, i))
    return found.select("id", "text_key", "repository", "owner", F.concat(*spans).alias("spans"))


def _clear_spans(spans: Column) -> Column:
    """Base spans of ``spans`` (ordered by start and kind) and the live candidates that overlap none of them."""

    def base(span: Column) -> Column:
        return span["kind"] < len(BASE_KINDS)

    ends = F.transform(spans, lambda s: F.when(base(s), s["end"]).otherwise(F.lit(0)))
    starts = F.transform(F.reverse(spans), lambda s: F.when(base(s), s["start"]).otherwise(F.lit(2**31 - 1)))
    reach = F.struct(
        running(ends, lambda before, own: F.greatest(before, own)).alias("last_end"),
        F.reverse(running(starts, lambda before, own: F.least(before, own))).alias("next_start"),
    )

    def clear(reach: Column, span: Column, i: Column) -> Column:
        return (F.get(reach["last_end"], i) <= span["start"]) & (span["end"] <= F.get(reach["next_start"], i))

    return computed_once(
        reach, lambda r: F.filter(spans, lambda s, i: base(s) | (s["live"] & clear(r, s, i)))
    )


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    example_owners: int = 5,
    example_repositories: int = 100,
    example_share: float = 0.001,
) -> DataFrame:
    """Per row ``id, text_key, spans``: its secrets in order of start and kind.

    A span has ``start, kind`` (position in the list of kinds), ``end, value``
    (hash of the secret), ``owners, repositories`` (distinct ones in the corpus
    that hold the value) and ``live``. A value that stays with one owner is live,
    however often it is repeated. One that several owners hold is an example if at
    least ``example_owners`` owners or ``example_repositories`` repositories have it,
    and in a large corpus at least the part ``example_share`` of all owners or all
    repositories. Spans of the base kinds stay in any case, candidates only if live
    and clear of the base spans. Null texts count as empty, null owners as one owner;
    repeated rows get equal results. ``text_key`` is a hash that, with the id, leads
    back to the text.
    """
    rows = stage(_candidates(docs, id_col, text_col, repository_col, owner_col), "secret-candidates")
    each = rows.where(F.size("spans") > 0).select("*", F.explode("spans").alias("span")).select(
        "id", "text_key", "repository", "owner", "span"
    )
    held = each.groupBy(F.col("span.value").alias("value"), "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = held.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = by_owner.groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )
    least_owners = max(example_owners, example_share * rows.select("owner").distinct().count())
    least_repositories = max(example_repositories, example_share * rows.select("repository").distinct().count())
    widespread = (F.col("owners") >= least_owners) | (F.col("repositories") >= least_repositories)
    live = (F.col("owners") == 1) | ~widespread
    judged = each.join(spread, F.col("span.value") == F.col("value")).select(
        "id",
        "text_key",
        F.struct("span.*", "owners", "repositories", live.alias("live")).alias("span"),
    )
    per_row = judged.groupBy("id", "text_key").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    kept = per_row.select(
        F.col("id").alias("found_id"), F.col("text_key").alias("found_key"), _clear_spans(F.col("spans")).alias("spans")
    )
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    nothing = F.array().cast(kept.schema["spans"].dataType)
    return rows.drop("spans").join(kept, same, "left").select(
        "id", "text_key", F.coalesce("spans", nothing).alias("spans")
    )


def _joined(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k, *_ in _KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the number of base secrets by kind, their digest, all spans and how many look live."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
        for i, (kind, *_) in enumerate(BASE_KINDS)
    ]
    return found.select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def redact(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with each stretch covered by ``spans`` (ordered by start) replaced by ``mask``."""

    def between(ends: Column) -> Column:
        gaps = F.transform(
            spans, lambda s, i: F.struct(F.coalesce(F.get(ends, i - 1), F.lit(0)).alias("start"), s["start"].alias("end"))
        )
        last = F.struct(F.coalesce(F.array_max(ends), F.lit(0)).alias("start"), F.length(text).alias("end"))
        return F.concat(F.filter(gaps, lambda g: g["start"] <= g["end"]), F.array(last))

    ends = running(F.transform(spans, lambda s: s["end"]), lambda before, own: F.greatest(before, own))
    return F.array_join(cut(text, computed_once(ends, between)), mask)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with every secret found in their texts replaced by ``[secret]``."""
    found = find_secrets(docs).where(F.size("spans") > 0).dropDuplicates(["id", "text_key"])
    found = found.toDF("_found_id", "_found_key", "_found_spans")
    same = F.col("doc_id").eqNullSafe(F.col("_found_id")) & (F.xxhash64("text") == F.col("_found_key"))
    masked = redact(F.col("text"), F.col("_found_spans"), "[secret]")
    text = F.when(F.col("_found_spans").isNull(), F.col("text")).otherwise(masked).alias("text")
    return docs.join(found, same, "left").select(*(text if c == "text" else F.col(f"`{c}`") for c in docs.columns))
