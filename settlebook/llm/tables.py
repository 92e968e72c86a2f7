"""Read the input tables for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.session import apply_defaults


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, keeping any extra columns.

    The required columns are (doc_id, text, source) for `documents`, (page_id, url, html) for
    `pages` and (vec_id, embedding) for `embeddings`.
    """
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
