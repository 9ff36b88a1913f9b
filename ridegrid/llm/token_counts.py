"""Token counts of whole texts, remembered in a digest cache.

A count depends only on the normalised text and the tokenizer, so it is stored
under both digests.  A run joins its documents to the stored counts, encodes each
distinct text that has none once, appends the new counts and answers from the
store.  A run that is stopped before the append loses nothing but its own work.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm import chunked_bpe
from ridegrid.llm.arrow_batches import in_small_batches
from ridegrid.session import fresh_run_dir, shared_dir

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
MODEL_CONTEXT = 2048


def squeeze_space(text: Column) -> Column:
    """Trim white-space runs to one blank: equal counts for tokenizers that drop white space."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def _count_texts(texts: DataFrame, tokenizer_json: str) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunked_bpe.encoder(tokenizer_json)
        for batch in batches:
            counts = pa.array([len(ids) for ids in encoder.ids(batch.column("text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), counts], ["digest", "n_tokens"])

    return in_small_batches(texts).select("digest", "text").mapInArrow(rows, "digest binary, n_tokens long")


def token_counts(docs: DataFrame, tokenizer_path: str, cache_dir: str, normalise=None) -> DataFrame:
    """Count the tokens of every text in ``docs`` (``doc_id``, ``text``).

    ``cache_dir`` is a folder all executors share; it may hold counts of earlier
    runs and of other tokenizers, and is created if absent.  ``normalise`` maps
    the text column to one with the same count.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of
    ``docs``, repeated rows included.  A null text counts as empty, with 0 of both.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    tokenizer_json = chunked_bpe.read_tokenizer(tokenizer_path)
    version = chunked_bpe.version(tokenizer_json)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    normal = normalise(text) if normalise else text
    keyed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), normal.alias("text")).select(
        "doc_id", "n_bytes", "text", F.unhex(F.sha2("text", 256)).alias("digest"))

    # An empty append creates the table, so that the first run reads it like any other.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    def stored() -> DataFrame:
        own = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
        # Two runs at once may both store a text's count.
        return own.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # Copies go before the join, so that a text that many documents share makes no task larger.
    misses = keyed.select("digest", "text").dropDuplicates(["digest"]).join(stored(), "digest", "left_anti")
    (_count_texts(misses, tokenizer_json)
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
     .write.mode("append").parquet(cache_dir))
    # One written row for each text: adaptive execution can then split a text's many documents.
    return (keyed.select("doc_id", "n_bytes", "digest").join(stored().checkpoint(), "digest")
                 .select("doc_id", "n_bytes", "n_tokens"))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a model's context of 2048 tokens."""
    counts = token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                          fresh_run_dir(spark, "token-counts"), squeeze_space)
    return counts.withColumn("over_limit", F.col("n_tokens") > MODEL_CONTEXT)
