"""Credentials in documents, told apart by how many owners share them.

Three base patterns find assignments, cloud access keys and long hexadecimal
strings. A fourth finds long mixed tokens that no base pattern covers. The
hash of every found value is then counted over the whole corpus: a value that
many owners hold is a copied example, one that stays with a single owner looks
like a live credential. Base findings are always reported; a mixed token is
reported only while it looks live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
# Only tried where a run of token characters begins, so long runs cost no more than short ones.
MIXED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

BASE_KINDS = ["assign", "access", "hex"]


def _looks_random(token: Column) -> Column:
    return token.rlike("[a-z]") & token.rlike("[A-Z]") & (F.length(F.regexp_replace(token, "[^0-9]", "")) >= 3)


def _hits(kind: str, pattern: str, counts: Callable[[Column], Column]) -> Column:
    """A pattern's matches in order: their length, the length of the text before each, and a hash of the credential itself.

    ``counts`` says which matches are findings. The others are kept for their
    length, so that no match is looked for inside them.
    """
    hits = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    # What lies between the matches comes from splitting the text by the same pattern.
    before = F.slice(F.split("text", pattern, -1), 1, F.size(hits))

    def described(hit: Column, gap: Column) -> Column:
        secret = F.regexp_extract(hit, ASSIGN, 1) if kind == "assign" else hit
        return F.struct(
            F.lit(kind).alias("kind"),
            F.length(gap).alias("gap"),
            F.length(hit).alias("length"),
            counts(hit).alias("counts"),
            F.xxhash64(secret).alias("secret"),
        )

    return F.zip_with(hits, before, described)


def candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """One row per document with all matches as ``hits``, the base patterns' first."""
    rows = docs.select(
        "doc_id",
        F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    hits = F.concat(
        _hits("assign", ASSIGN, lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 1)) >= 12),
        _hits("access", ACCESS, lambda hit: F.length(hit) >= 18),
        _hits("hex", HEX, lambda hit: F.length(hit) >= 16),
        _hits("mixed", MIXED, _looks_random),
    )
    return rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", hits.alias("hits"))


def findings(found: DataFrame) -> DataFrame:
    """One row per finding with its ``start`` and ``end``, without mixed tokens that overlap a base finding.

    Lengths are added up and neighbours compared in windows over one document,
    so the work grows with its findings and not with their square.
    """
    each = found.select("row", "repository", "owner", F.posexplode("hits").alias("place", "hit")).select("row", "repository", "owner", "place", "hit.*")
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("place")).cast("int")
    spans = each.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where("counts")

    earlier = (Window.unboundedPreceding, -1)
    forwards = Window.partitionBy("row").orderBy("start", "place").rowsBetween(*earlier)
    backwards = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("place")).rowsBetween(*earlier)
    is_base = F.col("kind") != "mixed"
    near = spans.withColumns(
        {
            "base_before": F.max(F.when(is_base, F.col("end"))).over(forwards),
            "base_after": F.min(F.when(is_base, F.col("start"))).over(backwards),
        }
    )
    overlaps = F.coalesce(F.col("base_before") > F.col("start"), F.lit(False)) | F.coalesce(F.col("base_after") < F.col("end"), F.lit(False))
    return near.where(is_base | ~overlaps).select("row", "repository", "owner", "place", "kind", "start", "end", "secret")


def ownership(spans: DataFrame) -> DataFrame:
    """For each value's hash: how many repositories and how many owners hold it."""
    return (
        spans.select("repository", "owner", "secret")
        .distinct()
        .groupBy("secret", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("secret")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", copied_by: int = 3) -> DataFrame:
    """Spans of credentials per document: ``doc_id`` and ``secrets``.

    ``secrets`` holds structs of kind, start, end (code points, end exclusive),
    the numbers of owners and repositories that hold the value, and ``live``,
    which is false once ``copied_by`` owners hold it. A null text has no
    findings. Repeated rows each give a row. Rows without an owner count as one
    owner. Other columns of ``docs`` are ignored.
    """
    found = materialize(candidates(docs, repository, owner))
    spans = materialize(findings(found))
    judged = spans.join(ownership(spans), "secret").withColumn("live", F.col("owners") < copied_by)
    reported = judged.where(F.col("kind").isin(BASE_KINDS) | F.col("live"))
    in_order = F.sort_array(F.collect_list(F.struct("place", F.struct("kind", "start", "end", "owners", "repositories", "live").alias("secret"))))
    secrets = reported.groupBy("row").agg(in_order["secret"].alias("secrets"))
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return found.join(secrets, "row", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))
