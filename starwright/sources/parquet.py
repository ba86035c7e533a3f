"""Parquet-backed tables: plain folders and tables that publish each batch atomically."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import LongType, StructField, StructType

from starwright.operators.columns import project
from starwright.operators.rows import create_empty_df
from starwright.session import map_concurrently, get_session
from starwright.sources import folders

FILE_COLUMN = "_file"
ROWS_PER_FILE = 1_000_000

_OVERWRITE_MODE = "partitionOverwriteMode"


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet folder with an explicit schema. Reads return no rows until the first write."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the table's current files. Later writes are not visible in the result."""
        if not folders.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table and read it back."""
        self._writer(df).option(_OVERWRITE_MODE, "static").parquet(
            self.path, "overwrite"
        )
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without modifying existing files."""
        self._writer(df).parquet(self.path, "append")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return project(df, self.schema.names).write


@dataclass(frozen=True)
class PartitionedTable(ParquetTable):
    """A table partitioned by its last column, with file-level copy-on-write updates.

    Within a partition, each file from a given write covers a range of the ID (the first column) and
    contains at most ``rows_per_file`` rows.
    """

    rows_per_file: int = ROWS_PER_FILE

    @property
    def partition_by(self) -> str:
        return self.schema.names[-1]

    def located(self) -> DataFrame:
        """Read the table with each row's relative file path in ``FILE_COLUMN``, for :meth:`update`."""
        df = self.read()
        table_exists = folders.exists(self.spark, self.path)
        return df.withColumn(
            FILE_COLUMN,
            (
                substring_index("_metadata.file_path", "/", -2)
                if table_exists
                else lit("")
            ),
        )

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read only the given files, specified relative to the table path."""
        if not files:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{file}" for file in files))

    def update(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Apply ``transform`` to the files containing ``affected_df`` rows and return the new file paths.

        New files are written once to a staging folder and then swapped in. The old files are archived
        under ``_replaced``. If the application fails mid-swap, :meth:`finish_updates` resumes it.
        """
        old_files = sorted(
            row[0] for row in affected_df.select(FILE_COLUMN).distinct().collect()
        )
        if not old_files:
            return []
        update_id = uuid.uuid4().hex
        staging_path = f"{self.path}/_updates/{update_id}"
        self._writer(transform(self.read_files(old_files))).parquet(staging_path)
        folders.write_lines(self.spark, f"{staging_path}/_replaces", old_files)
        folders.create_marker(self.spark, f"{staging_path}.started")
        new_files = self._swap(update_id)
        folders.remove_owned_path(self.spark, f"{staging_path}.started")
        folders.remove_owned_path(self.spark, staging_path)
        return new_files

    def finish_updates(self) -> None:
        """Complete any interrupted updates. Jobs call this before modifying the table."""
        names = folders.list_names(self.spark, f"{self.path}/_updates")
        for update_id, _, state in (name.partition(".") for name in names):
            if state == "started" and f"{update_id}.finished" not in names:
                self._swap(update_id)
                folders.create_marker(
                    self.spark, f"{self.path}/_updates/{update_id}.finished"
                )

    def _swap(self, update_id: str) -> list[str]:
        """Archive any replaced files still in the table, then move in the remaining staged files."""
        staging_path = f"{self.path}/_updates/{update_id}"
        for file in folders.read_lines(self.spark, f"{staging_path}/_replaces"):
            if folders.exists(self.spark, f"{self.path}/{file}"):
                folders.move(
                    self.spark,
                    f"{self.path}/{file}",
                    f"{self.path}/_replaced/{update_id}/{file}",
                )
        partitions = [
            name for name in folders.list_names(self.spark, staging_path) if "=" in name
        ]
        new_files = [
            f"{p}/{name}"
            for p in partitions
            for name in folders.list_names(self.spark, f"{staging_path}/{p}")
        ]
        for file in new_files:
            folders.move(self.spark, f"{staging_path}/{file}", f"{self.path}/{file}")
        return new_files

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sort_keys = [self.partition_by, self.schema.names[0]]
        df = (
            project(df, self.schema.names)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        return df.write.partitionBy(self.partition_by).option(
            "maxRecordsPerFile", self.rows_per_file
        )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any existing table, and read it back."""
    return ParquetTable(df.sparkSession, path, df.schema).replace(df)


def overwrite_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite the tables concurrently, each at ``<folder>/<name>``, and read them back."""
    spark = get_session(tables)
    written_dfs = map_concurrently(
        spark, lambda name: overwrite_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))


@dataclass(frozen=True)
class BatchTable:
    """A Parquet folder with one atomically published ``batch=N`` partition per load.

    A batch is committed once its marker exists in ``_published``. A load that fails before then
    leaves no visible data and can be retried. Republishing a committed batch is a no-op.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def batches(self) -> list[int]:
        """Return the published batch IDs in ascending order."""
        return sorted(
            map(int, folders.list_names(self.spark, f"{self.path}/_published"))
        )

    def is_published(self, batch_id: int) -> bool:
        """Check whether a batch is published without listing all batches."""
        return folders.exists(self.spark, self._marker(batch_id))

    def read(self) -> DataFrame:
        """Read all published batches."""
        return self.read_batches(self.batches())

    def read_latest(self) -> DataFrame:
        """Read only the latest published batch, for tables where each batch is a full snapshot."""
        return self.read_batches(self.batches()[-1:])

    def read_batches(self, batch_ids: list[int]) -> DataFrame:
        """Read the given batches, whether or not they are published."""
        if not batch_ids:
            return create_empty_df(self.spark, self.schema)
        stored_schema = StructType([*self.schema, StructField("batch", LongType())])
        reader = self.spark.read.schema(stored_schema).option("basePath", self.path)
        return project(reader.parquet(*map(self._folder, batch_ids)), self.schema.names)

    def publish(
        self,
        batch_id: int,
        df: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Write a batch, run the optional ``audit`` on the written data, and publish unless it raises."""
        if self.is_published(batch_id):
            return
        writer = project(df, self.schema.names).write.partitionBy(*self.partition_by)
        writer.option(_OVERWRITE_MODE, "static").parquet(
            self._folder(batch_id), "overwrite"
        )
        if audit is not None:
            audit(self.read_batches([batch_id]))
        folders.create_marker(self.spark, self._marker(batch_id))

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/_published/{batch_id}"

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
