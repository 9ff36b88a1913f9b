"""Turns raw documents into packed training sequences, stage by stage.

Each stage reads what the one before it kept and is written before the next begins,
so a run that is stopped repeats no finished stage's work by accident and lineage
stays short.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm import decontamination, packing, personal_data, simhash_dedup, toxicity
from ridegrid.session import fresh_run_dir, shared_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labels calls toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash_dedup.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up 5 % of or more."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = personal_data.mask_personal_data(docs, personal_data.stored_tagger(
        docs, f"{shared_dir(spark)}/{personal_data.TAGGER_FOLDER}"))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result stays in a folder of this run."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    run_dir = fresh_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{number}")
        docs = spark.read.parquet(f"{run_dir}/{number}")
    return docs
