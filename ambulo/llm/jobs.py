"""Corpus jobs of ``(spark, folder)``: each applies one operator to a whole table in ``folder``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulo.llm import clusters, codes, exact, licenses, packing, page_text, pieces, quality, secret_scan, sharding, simhash, toxicity, urls
from ambulo.llm.rows import tokenizer_file
from ambulo.session import fresh_dir

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
#: Block and allow lists by host and path.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
SHARDS = [f"shard-{i:04d}" for i in range(512)]
TOXIC_FROM = 0.3


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out() -> Column:
    """A quarter of the documents, by their id, of which no label is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's piece ids and of the text decoded from them."""
    model = tokenizer_file(PIECE_MODEL)
    coded = pieces.decode_pieces(pieces.encode_pieces(documents(spark, folder), model), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file(WORD_TOKENIZER).decode())


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, as the first batch of a new index."""
    docs = documents(spark, folder)
    index = exact.DigestIndex(spark, fresh_dir(spark, "digest-index"), docs.schema["doc_id"].dataType.simpleString())
    found = exact.deduplicate(docs, index, "documents")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow each page by its address and those of its aliases."""
    return urls.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, with their spans and coverage."""
    return licenses.scan_licenses(documents(spark, folder))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and the group of each document, over 3-word shingles and 3 bits."""
    found = simhash.near_duplicates(documents(spark, folder), words=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document."""
    return sharding.place_rows(documents(spark, folder), ["doc_id"], SHARDS)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from labels outside the held-out quarter."""
    docs = documents(spark, folder)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, training_labels(spark, folder)))
    flagged = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", flagged.alias("predicted"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts and a digest of those in plain text, and all spans."""
    found = secret_scan.scan_secrets(documents(spark, folder))
    plain = F.filter("spans", lambda s: s["plain"])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS
    ]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdict of each document."""
    docs = documents(spark, folder)
    judged = quality.judge_quality(docs, quality.train_quality(docs, training_labels(spark, folder)))
    return judged.select("doc_id", *quality.STATISTICS[:5], "base_failed", "kept", "quality")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, with inertias and a digest of its centroid."""
    return clusters.cluster_vectors(embeddings(spark, folder))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code of each embedding, with its error and that of its label."""
    return codes.compress_vectors(embeddings(spark, folder))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
