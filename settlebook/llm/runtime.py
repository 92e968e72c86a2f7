"""Shared helpers for corpus operators: running Python on executors and checkpointing results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import settlebook
from settlebook.session import apply_defaults, using
from settlebook.sources.folders import materialize, create_scratch_folder

# Python processes about this many bytes of text at a time, regardless of Spark's batch size.
SLICE_BYTES = 1 << 20
# Batches sent to Python are copied several times off-heap, so Spark's 64 MB default is too large.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]

_prepared_applications: set[str] = set()


def prepare(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship the package to executors."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _prepared_applications:
        return
    package_dir = Path(settlebook.__file__).parent
    # A package imported from an archive has already been shipped to executors via --py-files.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder = create_scratch_folder(spark, "code")
        folder.create_file(f"{folder.name}.zip", buffer.getvalue())
        sc.addPyFile(f"{folder.uri()}/{folder.name}.zip")
    _prepared_applications.add(sc.applicationId)


def checkpoint_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage.

    Upstream shuffle files are no longer needed, so Spark deletes them immediately. A job's peak
    disk usage is then that of its largest step rather than the sum of all steps.
    """
    apply_defaults(df.sparkSession)
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with using(df.sparkSession, settings):
        return materialize(df, label)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with temporary columns."""
    return struct(*map(column, df.columns))


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select only (doc_id, text), replacing null text with the empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def make_arrow_udf(
    func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to each value of a string or binary column."""
    prepare(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        chunks = (values[chunk_slice].to_pylist() for chunk_slice in slices(values))
        return pa.concat_arrays(
            [pa.array(list(map(func, chunk)), arrow_type) for chunk in chunks]
        )

    # Catalyst would inline a deterministic UDF into every filter on its result and re-evaluate it.
    return arrow_udf(apply, spark_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Call `mapInArrow` after making this package available on the executors."""
    prepare(df.sparkSession)
    return df.mapInArrow(func, schema)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Requires a session, so it cannot run on executors."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slices(values: pa.Array) -> list[slice]:
    """Return consecutive slices of a string or binary array, each about `SLICE_BYTES` in size."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    )
    boundaries = [0, *split_points.tolist(), len(values)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]
