"""An append-only Parquet table. Each micro-batch is written as a snapshot, so replays are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pollcrew.sources import storage
from pollcrew.sources.snapshots import Snapshots


class AppendTable:
    """An append-only table stored as one snapshot per batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._batches = Snapshots(spark, folder)
        self._schema = schema

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch unless `batch_id` has already been committed."""
        self._batches.publish(
            f"{batch_id:012d}", batch_df.select(self._schema.names).write.parquet
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        paths = map(storage.escape_glob, self._batches.paths().values())
        return self._batches.spark.read.schema(self._schema).parquet(*paths)
