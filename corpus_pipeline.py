"""Prepare a text corpus for language-model training, in stages that each write their result.

The input folder holds `documents` (doc_id, text and any other columns), `labels` (doc_id, quality) and
`benchmark` (item_id, text) as Parquet. Documents of low quality go first, then near copies, then those
that hold benchmark items. In what is left, personal data is masked, and the texts are encoded to tokens.
A stage reads what the stage before it wrote, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from radtrack.llm import bpe, decontaminate, personal_data, quality, simhash
from radtrack.session import fresh_path
from radtrack.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.good_documents(docs, quality.train_field(docs, read_table(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.without_contaminated(spark, docs, read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    return personal_data.mask_personal_data(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids and their byte offsets, by the vocabulary in TOKENIZER_DIR."""
    return bpe.encode(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents under `folder` and return the encoded corpus."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
