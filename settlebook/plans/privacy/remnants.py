"""Find files outside the live tables that still contain erased values.

The library only deletes files written by the current run. Superseded files from earlier runs and
older backups are left to the storage owner, who needs to know which ones an erasure affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace

from settlebook.model import LONG, SCHEMAS, TEXT, build_schema
from settlebook.operators.combine import union_by_name
from settlebook.plans.privacy.register import (
    PII_TABLES,
    has_exposed_pii,
    with_subject_flag,
)
from settlebook.sources.folders import Folder
from settlebook.sources.inputs import create_literal_df
from settlebook.sources.warehouse import Warehouse

REMNANTS_SCHEMA = build_schema(
    table_name=TEXT, folder=TEXT, exposed_rows=LONG, size_bytes=LONG
)


def remnants(warehouse: Warehouse, backups: Folder | None = None) -> DataFrame:
    """Return (table_name, folder, exposed_rows, size_bytes) for copies exposing a subject's PII.

    Scans the warehouse's superseded folders and the snapshots and exports in `backups`.
    """
    spark = warehouse.spark
    unused_paths = warehouse.unused_folders()
    backup_folders = [backups / name for name in backups.names()] if backups else []
    results = [create_literal_df(spark, [], REMNANTS_SCHEMA)]
    for name in PII_TABLES:
        paths = [
            path
            for path in unused_paths
            if path.startswith(f"{warehouse.folder.path}/{name}/")
        ]
        paths += [
            (backup / name).path for backup in backup_folders if name in backup.names()
        ]
        paths += [
            (backup / "rows").path
            for backup in backup_folders
            if backup.name.startswith(f"{name}-")
        ]
        if not paths:
            continue
        df = spark.read.schema(SCHEMAS[name]).parquet(*paths, recursiveFileLookup=True)
        df = df.filter(has_exposed_pii(name)).select(
            "*", "_metadata.file_path", "_metadata.file_size"
        )
        folder = regexp_replace("file_path", "/[^/]*$", "").alias("folder")
        results.append(
            with_subject_flag(df, name, warehouse)
            .filter("is_subject")
            .groupBy("file_path", "file_size")
            .count()
            .groupBy(lit(name).alias("table_name"), folder)
            .agg(
                F.sum("count").alias("exposed_rows"),
                F.sum("file_size").alias("size_bytes"),
            )
        )
    return union_by_name(results)
