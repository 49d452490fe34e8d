"""Secrets in texts, weighed by how many owners share them.

A credential that many unrelated owners or very many repositories carry is an example copied
from documentation; one that a few carry may be live.  Everything runs in Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourtally.llm.components import saved


@dataclass(frozen=True)
class Kind:
    """A form of secret: every leftmost match of ``pattern`` whose ``group`` has ``least`` characters."""

    name: str
    pattern: str
    group: int
    least: int


ASSIGN = Kind("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8)
ACCESS = Kind("access", "AKIA[A-Z0-9]{12,}", 0, 16)
HEX = Kind("hex", "[0-9a-f]{32,}", 0, 32)
BASE_KINDS = (ASSIGN, ACCESS, HEX)
#: Long mixed strings that no key word announces; only those of few owners count as secrets.
#: A web address is matched whole, so that no part of it is taken for a secret.
_LONG = "[A-Za-z0-9+/_-]{20,}"
LOOSE = Kind("owned", rf"https?://\S+|{_LONG}", 0, 20)
KINDS = (*BASE_KINDS, LOOSE)
#: Where letters of one case, of the other, and digits touch.
_TURNS = "(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]"
_UUID = "^(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"


def _looks_random(hit: Column) -> Column:
    """Whether a string changes between letters and digits too often for words, paths or serial numbers."""
    mixed = hit.rlike("[0-9]") & hit.rlike("[A-Za-z]") & ~hit.rlike("^https?://") & ~hit.rlike(_UUID)
    return mixed & (4 * F.regexp_count(hit, F.lit(_TURNS)) >= F.length(hit))


def _hits(text: Column, number: int, kind: Kind) -> Column:
    """The matches of one kind, each with the length of the text before it since the match before."""
    pattern = F.lit(kind.pattern)
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))
    return F.struct(F.lit(number).alias("kind"), pairs.alias("pairs"))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text: str = "text", repository: str = "doc_id",
                 owner: str = "source", shared_by: int = 3, copied_in: int = 10) -> DataFrame:
    """One row per span: row (a number per input row), id, text_hash, kind, start, end, copied.

    Positions are code points, the end exclusive.  Matches of the base kinds always count.
    Loose strings count if they look random, overlap no base span, stand in no web address
    and are not copied.  ``copied`` marks values that at least ``shared_by`` owners or ``copied_in``
    repositories hold; a repository whose owner is unknown counts as an owner too.  Rows
    without any span give one row with a null kind, so that every input row is present.
    """
    prefilter = "|".join([*(k.pattern for k in BASE_KINDS), _LONG])
    body = F.coalesce(F.col(text), F.lit(""))
    hits = F.when(body.rlike(prefilter), F.array(*[_hits(body, n, k) for n, k in enumerate(KINDS)]))
    scanned = saved(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
        F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"), hits.alias("hits"),
    ))
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    pieces = (
        scanned.where("hits is not null").select("row", "id", "repository", "owner", F.explode("hits").alias("h"))
        .select("row", "id", "repository", "owner", "h.kind", F.posexplode("h.pairs").alias("place", "p"))
        .select("row", "id", "repository", "owner", "kind", "place", "p.gap", "p.hit")
        .withColumn("end", F.sum(F.col("gap") + F.coalesce(F.length("hit"), F.lit(0))).over(so_far))
        .where("hit is not null")
    )
    secret, least = F.col("hit"), F.lit(0)
    for n, k in enumerate(KINDS):
        secret = F.when(F.col("kind") == n, F.regexp_extract("hit", k.pattern, k.group)).otherwise(secret)
        least = F.when(F.col("kind") == n, k.least).otherwise(least)
    found = (
        pieces.withColumn("secret", secret).where(F.length("secret") >= least)
        .where((F.col("kind") != len(BASE_KINDS)) | _looks_random(F.col("hit")))
        .select("row", "id", "repository", "owner", "kind", (F.col("end") - F.length("hit")).alias("start"), "end",
                F.sha2("secret", 256).alias("value"))
    )
    found = saved(found)
    holders = found.select("value", F.coalesce("owner", "repository").alias("owner"), "repository").distinct()
    copied = (F.count_distinct("owner") >= shared_by) | (F.count_distinct("repository") >= copied_in)
    carriers = holders.groupBy("value").agg(copied.alias("copied"))
    judged = found.join(carriers, "value")
    base = judged.where(F.col("kind") < len(BASE_KINDS))
    covered = base.select("row", F.col("start").alias("from"), F.col("end").alias("to"))
    loose = judged.where((F.col("kind") == len(BASE_KINDS)) & ~F.col("copied"))
    loose = loose.join(covered, (loose["row"] == covered["row"]) & (F.col("start") < F.col("to")) & (F.col("from") < F.col("end")), "left_anti")
    spans = base.unionByName(loose).select("row", "kind", "start", "end", "copied")
    return scanned.select("row", "id", "text_hash").join(spans, "row", "left")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text: str = "text", repository: str = "doc_id",
                  owner: str = "source", shared_by: int = 3, copied_in: int = 10) -> DataFrame:
    """One row per document: counts of the base kinds, a digest of their spans, all spans, and how many are copied."""
    spans = secret_spans(docs, id_col, text, repository, owner, shared_by, copied_in)
    label = F.element_at(F.array(*[F.lit(k.name) for k in KINDS]), F.col("kind") + 1)
    entry = F.struct("start", "kind", F.concat_ws(":", label, "start", "end").alias("span"))
    base = F.col("kind") < len(BASE_KINDS)
    counts = [F.count(F.when(F.col("kind") == n, 1)).alias(f"n_{k.name}") for n, k in enumerate(KINDS)]
    joined = lambda c: F.array_join(F.transform(F.array_sort(c), lambda s: s["span"]), ",")
    return (
        spans.groupBy("row", "id").agg(
            *counts, F.count(F.when(F.col("copied"), 1)).alias("n_copied"),
            F.collect_list(F.when(base, entry)).alias("base"), F.collect_list(F.when(F.col("kind").isNotNull(), entry)).alias("all"),
        )
        .select(F.col("id").alias(id_col), "n_assign", "n_access", "n_hex", F.sha2(joined("base"), 256).alias("base_sha256"),
                joined("all").alias("spans"), "n_owned", "n_copied")
    )


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text", repository: str = "doc_id",
                   owner: str = "source", shared_by: int = 3, instead: str = "[SECRET]", copied_in: int = 10) -> DataFrame:
    """The same rows and columns with every span of a secret replaced; all other text stays as it is.

    Spans that overlap give one replacement.  Null texts stay null.
    """
    spans = secret_spans(docs, id_col, text, repository, owner, shared_by, copied_in).where("kind is not null")
    found = spans.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans")
    )
    body, begin = F.col(text), F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(body, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        fresh = (span["start"] >= state["at"]) & ((span["start"] > 0) | (state["at"] == 0))
        done = F.when(fresh, F.concat(state["done"], before, F.lit(instead))).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("done"))

    rest = lambda state: F.concat(state["done"], F.substring(body, (state["at"] + 1).cast("int"), F.length(body)))
    clean = F.when(F.col("_spans").isNull(), body).otherwise(F.aggregate("_spans", begin, cut, rest))
    same = docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text]) == F.col("_hash"))
    return docs.join(found.hint("shuffle_hash"), same, "left").withColumn(text, clean).select(docs.columns)
