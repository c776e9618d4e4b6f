"""The corpus operators as named queries over a folder of tables, with their production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import chat_format, mixing, packing, personal_data, quality_classifier, quality_rules, secrets, sharding, simhash, token_alignment, tokens, vector_search, web_archive, whitening
from ledgerline.llm.common import read_table, written
from ledgerline.session import materialize, shared_folder

# The one string that the byte-level vocabulary's own tokenizer turns into a single token wherever it stands.
CONTROL = "<|endoftext|>"
SHARDS = [f"shard-{number:02d}" for number in range(64)]


def ranks_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def _whole_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding without null or non-finite entries, in whole 64ths."""
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    return read_table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & usable).select("vec_id", whole.alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most like each twentieth vector, by inner products of whole numbers."""
    vectors = _whole_vectors(spark, folder)
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality_classifier.train(*quality_classifier.labelled_sample(docs, labels.where(~_held_out("doc_id"))))
    scored = docs.select("doc_id", quality_classifier.quality_of(spark, F.col("text"), model).alias("score"))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a mix that lifts small sources."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", F.length("text").alias("n_chars"))
    return mixing.mix_sources(docs, size="n_chars").select("document.doc_id", "document.source", "stream", "block", "slot", "place")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, out of 64, that holds each document."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), "doc_id", SHARDS)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and places of the base patterns, and all findings."""
    found, kinds = secrets.find_secrets(read_table(spark, folder, "documents")), secrets.BASE_KINDS
    order = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.lit(kinds), s["kind"]).alias("kind_place"), s["kind"].alias("kind"), s["end"].alias("end"))
    base = F.sort_array(F.transform(F.filter("secrets", lambda s: s["kind"].isin(kinds)), order))
    return found.select(
        "doc_id",
        *[_count(F.col("secrets"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.sort_array(F.transform("secrets", order))).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024 tokens."""
    pieces = materialize(tokens.token_pieces(read_table(spark, folder, "documents"), ranks_file(), control=CONTROL))
    summed = materialize(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packing.pack(summed)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 strongest principal components of the different ones, each scaled to unit variance."""
    vectors = _whole_vectors(spark, folder).withColumn("vector", F.transform("vector", lambda x: x + 1000000))
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], columns)
    explained = F.array(*map(F.lit, model.explained))
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"),
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the formatted text, and sum up what was read."""
    formatted = chat_format.format_conversations(turns)
    back = formatted.select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.learned_text(F.col("formatted"), F.col("loss")).alias("learned"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer cover each document, and how usual their pairs are."""
    found = token_alignment.align_documents(read_table(spark, folder, "documents"), ranks_file(), piece_model())
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    return token_alignment.count_links(materialize(found.withColumn("groups_sha256", digest).drop("groups")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page, written to archives and read back: size and digest of its payload, and which page holds it."""
    pages = web_archive.find_revisits(read_table(spark, folder, "pages"))
    archives = web_archive.write_archives(pages, f"{shared_folder(spark)}/web-archives-{uuid.uuid4().hex}", captured="2024-06-30T00:00:00Z")
    return web_archive.read_archives(archives).select(
        F.expr("try_cast(regexp_extract(record_id, '^urn:x-page:(.+)$', 1) as long)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr("try_cast(regexp_extract(refers_to, '^urn:x-page:(.+)$', 1) as long)").alias("refers_to"),
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places of the base patterns, and all findings."""
    found, kinds = personal_data.find_personal_data(read_table(spark, folder, "documents")), personal_data.BASE_KINDS
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document that near copies lead to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), words=4, bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document and whether the rules together keep it."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior"]
    return quality_rules.judge_quality(read_table(spark, folder, "documents")).select(*columns)
