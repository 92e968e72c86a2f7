"""Report table storage usage and compact cold partitions and small files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, to_date

from settlebook.instants import DAY
from settlebook.model import DATE, LONG, build_schema
from settlebook.operators.combine import outer_join_by_key, union_by_name
from settlebook.operators.compare import verify_same_rows
from settlebook.sources.inputs import create_literal_df
from settlebook.sources.warehouse import Table, Warehouse
from settlebook.tables import PAYMENT_VERSIONS, PAYMENTS

COMPACT = "compact"
COMPACT_AFTER = 7 * DAY

FILE_SIZES_SCHEMA = build_schema(partition_start=DATE, file_count=LONG, size_bytes=LONG)


def get_file_sizes(table: Table) -> DataFrame:
    """Return the file count and size in bytes per partition, using only the file listing."""
    paths = table.extent().paths()
    if not paths:
        return create_literal_df(table.spark, [], FILE_SIZES_SCHEMA)
    files = table.spark.read.load(paths, "binaryFile", basePath=table.folder.path)
    return files.groupBy(to_date(table.spec.period).alias("partition_start")).agg(
        count("*").alias("file_count"), F.sum("length").alias("size_bytes")
    )


def get_partition_stats(table: Table) -> DataFrame:
    """Return row, file and byte counts per partition without reading any data columns."""
    partitions = table.read().groupBy(
        to_date(table.spec.period).alias("partition_start")
    )
    row_counts = partitions.agg(count("*").alias("row_count"))
    return outer_join_by_key(["partition_start"], row_counts, get_file_sizes(table))


def get_fact_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return partition statistics and table totals for the fact and analytics tables."""
    table_window = Window.partitionBy("table_name")
    return union_by_name(
        get_partition_stats(warehouse[spec]).withColumn("table_name", lit(spec.name))
        for spec in (PAYMENTS, PAYMENT_VERSIONS)
    ).select(
        "table_name",
        "partition_start",
        "row_count",
        count("*").over(table_window).alias("table_partitions"),
        F.sum("row_count").over(table_window).alias("table_rows"),
        "file_count",
        "size_bytes",
        F.sum("size_bytes").over(table_window).alias("table_bytes"),
    )


def compact_days(table: Table, cutoff: date) -> list[date]:
    """Compact the fact table's daily partitions before `cutoff` and return their dates.

    Output is zstd-compressed and clustered by type and institution, newest first. Partitions that
    are already compacted are skipped. The old files stay in use until the new ones are verified.
    """
    days = [day for day in table.partitions_not(COMPACT) if day < cutoff]
    if days:
        cold_partitions = table.extent(days)
        df = cold_partitions.rows()
        sort_columns = ["type", "source_institution", desc("created_at")]
        staged = table.draft(df, COMPACT, sort_by=sort_columns, compression="zstd")
        verify_same_rows("compacted rows", staged.read(), df)
        table.publish(staged, replacing=cold_partitions)
        table.reclaim()
    return days


def compact_small_files(table: Table) -> None:
    """Compact the small files left by frequent appends, e.g. to the run log or streaming tables."""
    fragmented = table.extent(table.fragmented() if table.spec.period else None)
    if len(fragmented.folders) > 1:
        fragmented.replace(fragmented.rows())
        table.reclaim()
