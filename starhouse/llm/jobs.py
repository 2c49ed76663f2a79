"""Corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds ``documents`` and ``benchmark`` as Parquet. Results carry
document ids and digests instead of texts; the operators return the real things.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.best_fit_packing import pack_token_matrices
from starhouse.llm.byte_shards import assign_shards
from starhouse.llm.centroid_clusters import cluster_vectors
from starhouse.llm.compression_bands import quality_signals
from starhouse.llm.decontaminate import with_contamination
from starhouse.llm.harmonic_packing import pack_documents
from starhouse.llm.license_rules import scan_licenses
from starhouse.llm.ranked_search import search_items
from starhouse.llm.secret_scan import GENERAL_KINDS, scan_secrets
from starhouse.llm.simhash import near_duplicate_components
from starhouse.llm.suffix_dedup import remove_repeats
from starhouse.llm.token_counts import with_token_count
from starhouse.session import staged

SHARDS = 8
TOKEN_LIMIT = 2048


def tokenizer_file() -> str:
    """The vocabulary of all jobs, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 ids."""
    return pack_documents(_documents(spark, folder), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicate_components(_documents(spark, folder), shingle=4, distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What cutting out repeated passages of 400 bytes leaves of every document."""
    cut = remove_repeats(_documents(spark, folder).select("doc_id", "text"), length=400)
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of a token-id matrix with segment bounds and positions."""
    return pack_token_matrices(_documents(spark, folder), tokenizer_file())


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names."""
    return scan_licenses(_documents(spark, folder)).drop("detections")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in ten-word windows of benchmark items."""
    found = with_contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    counted = with_token_count(_documents(spark, folder).select("doc_id", "text"), tokenizer_file())
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of near-equal byte size."""
    text = F.coalesce("text", F.lit(""))
    sized = _documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"))
    return assign_shards(sized, F.col("size"), ["doc_id"], SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics, compressed share and verdict of every document."""
    return _documents(spark, folder).select("doc_id", quality_signals(F.col("text")).alias("q")).select("doc_id", "q.*")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; a source's documents of one language count as one repository."""
    found = scan_secrets(_documents(spark, folder), owner=F.col("source"), repository=F.struct("source", "lang"))
    general = F.filter("secrets", lambda s: s["kind"].isin(*(k.name for k in GENERAL_KINDS)))

    def written(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(k.name) for k in GENERAL_KINDS), F.sha2(written(general), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_items(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), k=20)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its cluster, how far it lies from the centroid, and how tight the clusters are."""
    found = staged(cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), clusters=8, rounds=10), "clustered").withColumn(
        "centroid_sha256", F.sha2(F.array_join("centroid", ","), 256))
    tightness = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    return found.join(F.broadcast(tightness), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", found.agg(F.sum("distance")).scalar().alias("inertia"), "centroid_sha256")
