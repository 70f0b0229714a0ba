"""Prepares a document corpus for training: filter, deduplicate, mask secrets, pack.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and
returns a DataFrame; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulo.llm import exact, jobs, packing, secret_scan, simhash, toxicity
from ambulo.llm.rows import keep_rows, stored, tokenizer_file
from ambulo.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity grammar does not reject."""
    model = toxicity.train_toxicity(docs, jobs.training_labels(spark, folder))
    return docs.where(toxicity.toxicity_of(F.col("text"), model) < jobs.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    index = exact.DigestIndex(spark, fresh_dir(spark, "digest-index"), docs.schema["doc_id"].dataType.simpleString())
    return keep_rows(docs, exact.deduplicate(docs, index, "corpus").where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id (a null id is smallest) of each group of near-duplicates."""
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("row"), "text")
    found = simhash.near_duplicates(keyed, words=3, distance=3, id_column="row")
    return keep_rows(docs, found.where("doc_id = component_id").select("component_id.*"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts masked and their character counts renewed."""
    masked = docs.withColumn("text", secret_scan.mask_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of all documents in sequences of 4096: one row per piece, with its place."""
    return packing.pack_documents(docs, tokenizer_file(jobs.WORD_TOKENIZER).decode())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents in ``folder``; each stage's result is stored for the next."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
