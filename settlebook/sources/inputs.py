"""Readers for the input tables. Schemas are declared, never inferred."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
)
from pyspark.sql.types import ArrayType, StructType

from settlebook.model import SCHEMAS
from settlebook.session import apply_defaults
from settlebook.sources.folders import materialize

# The JDBC partition column used to read each large table in parallel.
SPLIT_COLUMNS = {
    "payments": "created_at",
    "payment_versions": "created_at",
    "reconciliation_lines": "reconciled_at",
    "accounts": "created_at",
    "legacy_users": "id",
    "legacy_accounts": "id",
    "account_limits": "account_id",
    "job_runs": "started_at",
}
DATABASE_CONNECTIONS = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`, which may be a file or a folder of files.

    If `data_dir` is a JDBC URL, the table of that name is read from the database instead.
    """
    apply_defaults(spark)
    if str(data_dir).startswith("jdbc:"):
        return read_database_table(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_database_table(
    spark: SparkSession, url: str, name: str, num_partitions: int = DATABASE_CONNECTIONS
) -> DataFrame:
    """Read an input table over JDBC, with predicate pushdown and column pruning."""
    options = {"url": url, "fetchsize": 10_000}
    if column := SPLIT_COLUMNS.get(name):
        bounds_query = f"SELECT min({column}) AS low, max({column}) AS high FROM {name}"
        bounds = spark.read.load(format="jdbc", query=bounds_query, **options).toDF(
            "low", "high"
        )
        low, high = bounds.selectExpr("string(low)", "string(high)").first()
        if low is not None:
            options.update(
                partitionColumn=column,
                lowerBound=low,
                upperBound=high,
                numPartitions=num_partitions,
            )
    return conform_to_schema(
        spark.read.load(format="jdbc", dbtable=name, **options), SCHEMAS[name]
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several input tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's text files as (file_name, line_no, line), with 1-based line numbers.

    Large files are read as parallel blocks. Lines are numbered within each block, and only the
    per-block line counts are sorted to compute each block's starting offset.
    """
    block_key = ["file_name", "block_start"]
    lines = spark.read.text(folder, lineSep="\n").select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    lines = materialize(lines, "text-lines")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = (
        lines.groupBy(*block_key)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*block_key, (cumulative_lines - col("last_serial")).alias("offset"))
    )
    return lines.join(materialize(offsets, "text-blocks"), block_key).select(
        "file_name", (col("serial") + col("offset")).alias("line_no"), "line"
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, casting them to the declared types as needed."""
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {
        f.name: col(f.name).cast(f.dataType)
        for f in schema
        if actual_types[f.name] != f.dataType
    }
    return (df.withColumns(casts) if casts else df).select(schema.names)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame, such as a run record, from literals without a Python worker."""
    structs = [
        struct(*(lit(v).cast(f.dataType) for v, f in zip(row, schema))) for row in rows
    ]
    df = spark.range(1, numPartitions=1).select(
        inline(array(*structs).cast(ArrayType(schema)))
    )
    return df if structs else df.limit(0)
