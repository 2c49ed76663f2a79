"""Raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept. Between stages the documents are
written as Parquet to the session's shared folder, so a lost executor costs at
most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.llm.compression_bands import keep_good_text
from starhouse.llm.decontaminate import drop_contaminated
from starhouse.llm.harmonic_packing import pack_documents
from starhouse.llm.jobs import tokenizer_file
from starhouse.llm.simhash import keep_one_per_component
from starhouse.llm.suffix_dedup import without_repeats
from starhouse.session import staged

PASSAGE_BYTES = 200


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the word rules and compression bands."""
    return keep_good_text(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_component(docs, shingle=4, distance=4)


def passage_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 200 bytes, some 40 words, that also occur elsewhere."""
    return without_repeats(docs, length=PASSAGE_BYTES)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten-word window of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, piece by piece, placed in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality),
    ("SimHash near-dedup", near_dedup),
    ("suffix-array dedup", passage_dedup),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = staged(stage(spark, docs, folder), f"corpus-{i}")
    return docs
