"""Landing folders used as sources by the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from settlebook.sources.folders import Folder
from settlebook.sources.inputs import conform_to_schema

# A backlog is processed in micro-batches of this size; no data is skipped.
BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Feed:
    """A landing folder that continuously receives Parquet files with a fixed schema."""

    folder: Folder
    schema: StructType

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read the feed as a streaming DataFrame with the declared schema."""
        reader = self.folder.spark.readStream.schema(self.schema)
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
            self.folder.path
        )

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the feed."""
        conform_to_schema(df, self.schema).write.parquet(
            self.folder.path, mode="append"
        )

    def delivered(self) -> DataFrame:
        """Read all rows delivered so far as a batch DataFrame."""
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)
