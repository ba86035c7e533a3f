"""Utilities for processing Arrow batches with NumPy in Spark tasks and collecting bounded results."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    create_map,
    floor,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.llm.expressions import with_struct_fields
from starwright.llm.ragged import slice_by_size
from starwright.operators.rows import top_k_per_group
from starwright.session import new_scratch_path, temporary_folder
from starwright.sources.parquet import overwrite_table

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Any]

# Intermediate arrays are tens of times larger than the input text, so tasks process it in chunks.
PORTION_BYTES = 1 << 20

# The JVM and the Python worker each buffer a batch or two. Jobs that rebatch anyway don't need large batches.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * PORTION_BYTES)
}

_SLICE_LENGTH = 1 << 16
_FAN_IN = 256
_BROADCAST_KEYS = 1_000_000


class _PickleByValue:
    """Pickles the wrapped object with its class definitions; broadcasts pickle classes by reference."""

    def __init__(self, value: Any) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model whose size is bounded by its parameters. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD, since Arrow requires valid UTF-8."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` in shared scratch storage, where it is compressed and survives executor loss."""
    return overwrite_table(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    with temporary_folder(spark, "intermediates") as folder:
        table_ids = count()
        yield lambda df: overwrite_table(df, f"{folder}/{next(table_ids)}")


def broadcast_if_small(df: DataFrame, keys_per_row: Column | int = 1) -> DataFrame:
    """Add a broadcast hint to a materialised table of fixed-width keys if it has at most a million keys.

    Otherwise the downstream join shuffles both sides.
    """
    num_keys = df.agg(F.sum(lit(keys_per_row))).first()[0] or 0
    return broadcast(df) if num_keys <= _BROADCAST_KEYS else df


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return each text's size in bytes; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_batches(
    batches: Batches, target_bytes: int = PORTION_BYTES
) -> Iterator[pa.Array]:
    """Yield the ``text`` column in chunks, without splitting any text."""
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch["text"]), target_bytes):
            yield batch["text"][chunk]


def rebatch(batches: Batches, target_bytes: int, row_overhead: int = 1) -> Batches:
    """Resize batches to about ``target_bytes``, counting each row as its text plus ``row_overhead`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = buffered_bytes + np.cumsum(
                byte_lengths(batch["text"]) + row_overhead
            )
            split_idx = min(
                int(np.searchsorted(cumulative_bytes, target_bytes)) + 1, batch.num_rows
            )
            buffer.append(batch[:split_idx])
            batch = batch[split_idx:]
            buffered_bytes = cumulative_bytes[split_idx - 1]
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    # Arrow's pool would otherwise retain the memory freed for this batch, so NumPy could not reuse it.
    pa.default_memory_pool().release_unused()
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def release_freed_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, so that idle workers don't retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        release_freed_memory()

    return df.mapInArrow(process_partition, spark_schema)


def with_text_metrics(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    target_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``text``, replacing existing columns of the same name.

    Rows are processed independently without a shuffle, and only ``text`` is sent to the Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts[chunk]), arrow_schema)
            for chunk in slice_by_size(byte_lengths(texts), target_bytes)
        ]
        release_freed_memory()
        return (
            pa.concat_batches(batches).to_struct_array()
            if batches
            else pa.array([], pa.struct(arrow_schema))
        )

    return with_struct_fields(
        docs,
        arrow_udf(compute_metrics, spark_schema)(valid_utf8_text()),
        spark_schema.names,
    )


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Batches], np.ndarray],
    length: int,
    dtype: type = np.float32,
) -> np.ndarray:
    """Compute one array of ``length`` values per partition and return their element-wise sum.

    The arrays are sliced and summed by tree aggregation, so no task reads more than a few hundred
    slices per key, regardless of the partition count. Only the total is collected to the driver.
    """
    schema = "branch int, start long, numbers binary"

    def emit_slices(batches: Batches) -> Iterator[Columns]:
        values = func(batches).astype(dtype, copy=False).ravel()
        for start in range(0, length, _SLICE_LENGTH):
            if (chunk := values[start : start + _SLICE_LENGTH]).any():
                yield [0], [start], [chunk.tobytes()]

    def sum_slices(batches: Batches) -> Iterator[Columns]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for branch, start, values in zip(*batch.columns):
                key = branch.as_py(), start.as_py()
                totals[key] = totals.get(key, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                )
        for (branch, start), total in totals.items():
            yield [branch], [start], [total.tobytes()]

    partial_sums = map_partitions(df, emit_slices, schema).withColumn(
        "branch", spark_partition_id()
    )
    num_branches = df.rdd.getNumPartitions()
    while num_branches > 1:
        parents = partial_sums.withColumn(
            "branch", floor(col("branch") / _FAN_IN).cast("int")
        )
        partial_sums = map_partitions(
            parents.repartition("branch", "start"), sum_slices, schema
        )
        num_branches = -(-num_branches // _FAN_IN)
    total = np.zeros(length, dtype)
    for _, start, values in partial_sums.collect():
        total[start : start + _SLICE_LENGTH] += np.frombuffer(values, dtype)
    release_freed_memory()
    return total


def coalesce_partitions(df: DataFrame, factor: int = 4) -> DataFrame:
    """Coalesce partitions without leaving cores idle, for tasks that each return a large fixed-size array."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(2 * num_cores, df.rdd.getNumPartitions() // factor))


def sample_per_label(df: DataFrame, label: str, key: str, limit: int) -> DataFrame:
    """Return a deterministic sample of up to ``limit`` distinct ``key`` values per ``label``.

    A hash filter downsamples each label to about twice the limit before its keys are shuffled to one task.
    """
    hashed = df.select(label, key, (xxhash64(key) / 2.0**64 + 0.5).alias("draw"))
    label_counts = hashed.groupBy(label).agg(count_distinct("draw")).collect()
    fraction = lit(0.0)
    if label_counts:
        map_args = [
            lit(arg)
            for value, size in label_counts
            for arg in (value, (2 * limit + 20) / size)
        ]
        fraction = create_map(*map_args)[col(label)]
    candidates = hashed.where(col("draw") <= fraction).distinct()
    return top_k_per_group(candidates, [label], ["draw", key], limit).select(label, key)
