"""Parquet table layouts that let downstream jobs look up a key without a full scan or join on it without a shuffle."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from math import ceil

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from pollcrew.sources import storage

# Upper bound on the bytes a point lookup reads from a file that contains its key.
ROW_GROUP_BYTES = 16 << 20
BUCKET_BYTES = 256 << 20

_BUCKETING_FILE = "_bucketing.json"
# Stored separately because an empty table has no bucket files to infer the schema from.
_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Layout:
    """Unsorted Parquet layout, partitioned by the `partition_by` columns."""

    partition_by: Sequence[str] = ()

    def arranged(self, df: DataFrame) -> DataFrame:
        """Return the DataFrame with the partitioning and sort order used for writing."""
        return df

    def write(self, arranged_df: DataFrame, path: str) -> None:
        """Write the output of `arranged` to a new directory."""
        arranged_df.write.partitionBy(*self.partition_by).parquet(path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a table written by `write`."""
        return (
            spark.read.schema(schema)
            .parquet(storage.escape_glob(path))
            .select(schema.names)
        )


@dataclass(frozen=True, kw_only=True)
class SortedLayout(Layout):
    """Layout with each file sorted by `key` and a Bloom filter per row group. Writing requires no shuffle.

    A point lookup reads only the row groups that contain the key: min/max statistics prune all but
    one row group per file, and the Bloom filter prunes that one if the key is absent.
    """

    key: str
    row_group_bytes: int = ROW_GROUP_BYTES

    def arranged(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.key)

    def write(self, arranged_df: DataFrame, path: str) -> None:
        self._writer(arranged_df).save(path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = {
            "compression": "zstd",
            "parquet.block.size": self.row_group_bytes,
            f"parquet.bloom.filter.enabled#{self.key}": True,
            f"parquet.bloom.filter.fpp#{self.key}": 0.001,
            "parquet.bloom.filter.adaptive.enabled": True,
            f"parquet.bloom.filter.candidates.number#{self.key}": 8,
        }
        return df.write.format("parquet").options(**options)


@dataclass(frozen=True, kw_only=True)
class BucketedByKey(SortedLayout):
    """Layout with one sorted file per hash bucket of `key`, so grouping or joining on it doesn't shuffle the table."""

    buckets: int

    @classmethod
    def fitting(cls, key: str, df: DataFrame) -> "BucketedByKey":
        """Size a new layout: one bucket per core, or more for large tables, capped at the shuffle partition count."""
        spark = df.sparkSession
        num_buckets = max(
            ceil(_estimate_size_bytes(df) / BUCKET_BYTES),
            spark.sparkContext.defaultParallelism,
        )
        return cls(
            key=key,
            buckets=min(
                num_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
            ),
        )

    @classmethod
    def of(cls, spark: SparkSession, path: str | None) -> "BucketedByKey | None":
        """Load the layout of the table at `path`, or return None if it is not bucketed."""
        if path is None or not storage.exists(spark, f"{path}/{_BUCKETING_FILE}"):
            return None
        return cls(
            **json.loads(storage.read_small_file(spark, f"{path}/{_BUCKETING_FILE}"))
        )

    def grown_for(self, table_df: DataFrame) -> "BucketedByKey":
        """Return a copy of this layout with the bucket count doubled until the stored table fits."""
        growth_factor = ceil(
            _estimate_size_bytes(table_df) / (self.buckets * BUCKET_BYTES)
        )
        return replace(
            self, buckets=self.buckets << max(growth_factor - 1, 0).bit_length()
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, matching the stored table. Skipping this writes more files."""
        return df.repartition(self.buckets, self.key)

    def write(self, arranged_df: DataFrame, path: str) -> None:
        spark = arranged_df.sparkSession
        with _temp_table_name(spark) as table_name:
            writer = (
                self._writer(arranged_df)
                .bucketBy(self.buckets, self.key)
                .sortBy(self.key)
            )
            writer.options(**_table_options(spark, path)).saveAsTable(table_name)
        storage.create_if_absent(
            spark, f"{path}/{_SCHEMA_FILE}", arranged_df.schema.json().encode()
        )
        storage.create_if_absent(
            spark, f"{path}/{_BUCKETING_FILE}", json.dumps(asdict(self)).encode()
        )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        options = ", ".join(
            " ".join(map(json.dumps, option))
            for option in _table_options(spark, path).items()
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet OPTIONS ({options}) "
                f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets:d} BUCKETS"
            )
            return spark.table(table_name)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at `path`, exposing its bucketing metadata to Spark if it has any."""
    if (layout := BucketedByKey.of(spark, path)) is None:
        return spark.read.parquet(storage.escape_glob(path))
    schema = StructType.fromJson(
        json.loads(storage.read_small_file(spark, f"{path}/{_SCHEMA_FILE}"))
    )
    return layout.read(spark, path, schema)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _table_options(spark: SparkSession, path: str) -> dict[str, str]:
    return {"path": storage.qualify_path(spark, path), "__globPaths__": "false"}


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, then drop the table but keep its files.

    Spark only supports bucketing for tables registered in the catalog.
    """
    table_name = f"pollcrew_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
