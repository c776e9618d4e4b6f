"""From raw documents to packed training sequences, one written table per stage.

Documents that the quality classifier rejects go, one document of each group of
near copies stays, personal data is replaced, sources are mixed to their target
weights, and what is left is packed into sequences. Every stage but the last
returns the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import mixing, packing, personal_data, quality_classifier, simhash, tokens
from ledgerline.llm.common import read_table
from ledgerline.llm.queries import ranks_file
from ledgerline.session import materialize, shared_folder

# Below this probability of good quality a document goes.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not reject."""
    model = quality_classifier.train(*quality_classifier.labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(quality_classifier.quality_of(spark, docs["text"], model) >= LEAST_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return simhash.without_copies(docs, words=4, bits=4)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with labels in place of personal data and of words that disclose it."""
    return personal_data.without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of the mix."""
    return mixing.mix_sources(docs).orderBy("slot", "place").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces, each with its sequence and its place there. Sequences are numbered along the mix."""
    # Files keep no order of rows, so the slots are worked out again; they are the same for the same documents.
    placed = mixing.mix_sources(docs).select("document.doc_id", "document.text", "slot")
    pieces = materialize(tokens.token_pieces(placed, ranks_file(), order="slot"))
    return packing.pack_in_order(pieces, "slot")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
