"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before has kept and returns
them with the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.llm.common import read_documents
from fieldrev.llm.decontamination import find_contamination
from fieldrev.llm.line_dedup import dedup_lines
from fieldrev.llm.packing import pack_documents
from fieldrev.llm.quality import quality_score, train_on_labels
from fieldrev.llm.simhash import keep_one_of_each_group
from fieldrev.llm.subwords import tokenizer_file
from fieldrev.session import staged

#: Documents with a lower probability of good quality are dropped.
LEAST_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality network rejects."""
    return docs.where(quality_score(spark, train_on_labels(spark, data_dir)) >= LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents share out of all texts but one."""
    left = dedup_lines(docs).withColumn("text", F.array_join("kept_lines", "\n"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    The longest stays: line dedup leaves a shared line in one document only,
    and that one is longer than its copies without the line.
    """
    return keep_one_of_each_group(docs, longest=True)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = find_contamination(docs, read_documents(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 subword ids."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is written and read back."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
