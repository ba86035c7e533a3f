"""Skew-tolerant operators for selecting, ranking and numbering rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.functions.sql import quoted, struct_of
from starwright.session import checkpoint


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local report rows, using Arrow to avoid Python worker tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. With ``pad``, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def repartition_if_small(df: DataFrame, num_other_tables: int = 0) -> DataFrame:
    """Repartition a stored table with too few partitions to use the cores, before heavy per-row work.

    ``num_other_tables`` is the number of other tables being processed concurrently.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism // (num_other_tables + 1)
    return (
        df.repartition(cores)
        if cores > 1 and df.rdd.getNumPartitions() * 2 <= cores
        else df
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a rank limit of up to 1,000 in every task before the shuffle, so even a skewed
    group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{quoted(rank_col)} <= {k}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row, including nulls. Null keys compare as equal.

    Unlike ``dropDuplicates``, which keeps an arbitrary row, the result is deterministic.
    """
    return top_k_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the row with the latest ``time_col`` for each key."""
    return first_per_key(df, keys, [desc(time_col)])


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last. Written output is globally sorted in file name order."""
    return df.orderBy(*(asc_nulls_last(key) for key in keys))


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers, per ``within`` group or across the whole DataFrame.

    A plain ``row_number`` sorts each group in one task. This range-partitions large groups instead,
    numbers the rows in each partition, and adds offsets derived from the partition row counts.
    """
    sort_cols = [*within, *order_by]
    group_expr = struct_of(within) if within else "0"
    # Range bounds are sampled; checkpoint so that both uses below see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
        .withColumn("_group", expr(group_expr))
    )
    cumulative_window = Window.partitionBy("_group").orderBy("_slice")
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(count("*").alias("rows"), F.max("_place").alias("last_place"))
        .withColumn(
            "_offset", F.sum("rows").over(cumulative_window) - col("last_place")
        )
        .drop("rows", "last_place")
    )
    if not within:
        # One row per partition, so the shuffle partition count bounds the broadcast size.
        offsets = broadcast(offsets)
    row_number = col("_place") + col("_offset")
    return partitioned.join(offsets, ["_group", "_slice"]).select(
        *df.columns, row_number.alias(output_col)
    )


def add_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add a cumulative sum of ``value_col``, including ties, partitioned as in :func:`add_row_numbers`."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )
    totals = partitioned.groupBy("_slice").agg(F.sum(value_col).alias("total"))
    # One row per partition, so the shuffle partition count bounds the window and broadcast sizes.
    offsets = broadcast(
        totals.selectExpr(
            "_slice", "sum(total) OVER (ORDER BY _slice) - total AS _offset"
        )
    )
    local_sum = F.sum(value_col).over(Window.partitionBy("_slice").orderBy(*order_by))
    return partitioned.join(offsets, "_slice").select(
        *df.columns, (col("_offset") + local_sum).alias(output_col)
    )
