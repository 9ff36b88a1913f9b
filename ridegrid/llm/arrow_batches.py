"""Memory of Python steps over whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Texts are kilobytes long, not the few bytes that Spark's default of 10,000 rows expects.
ROWS_PER_BATCH = 2000


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after lowering the session's Arrow batch size to what texts allow; a lower setting stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark = docs.sparkSession
    if not 0 < int(spark.conf.get(name)) <= ROWS_PER_BATCH:
        spark.conf.set(name, ROWS_PER_BATCH)
    return docs
