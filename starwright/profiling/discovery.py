"""Discover undeclared inclusion dependencies, composite keys and functional dependencies."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, xxhash64
from pyspark.sql.types import LongType

from starwright.functions.sql import array_of, unpack_items
from starwright.operators.rows import create_local_df, repartition_if_small, union_all
from starwright.operators.summaries import count_rows
from starwright.profiling.cells import Cells, ProfiledColumn, Tables, as_text
from starwright.profiling.values import STRENGTH
from starwright.session import CODEGEN_LIMIT_SETTINGS, checkpoint, session_settings

ColumnSet = tuple[ProfiledColumn, ...]
# Histogram of group sizes per column set, as ``(max rows per group, group count)`` buckets.
GroupSizes = dict[ColumnSet, list[tuple[int, int]]]

# Sample fraction, as a multiple of the duplicate ratio allowed for a key.
_SLICE_PER_ALLOWANCE = 3
# Log-scale buckets keep the histograms small. Group sizes within a bucket differ by less than 20%.
_SIZE_CLASS = "floor(4 * log2(n))"
_COMBINATIONS_PER_TASK = 500_000
# A value with more rows than this is a hot key, too large for one task. The second limit caps their count.
_COMMON_ROWS = 20_000
_COMMON_VALUES_PER_COLUMN = 1000


def inclusion_dependencies(tables: Tables, threshold: float = STRENGTH) -> DataFrame:
    """Find approximate inclusion dependencies between ID columns in different tables.

    Every bigint column is considered, regardless of name. To avoid pairwise joins, one shuffle finds
    the set of columns containing each value, and values with the same set are counted together.
    """
    cells = Cells(tables, LongType)
    bitmap_sql = array_of(
        f"bit_or(if(column_no div 64 = {word}, shiftleft(1L, column_no % 64), 0L))"
        for word in range(len(cells.columns) // 64 + 1)
    )
    members_sql = f"filter(sequence(0, {len(cells.columns)}), c -> getbit(holders[int(c div 64)], c % 64) = 1)"
    overlaps = (
        cells.long_form(lambda column: column.sql)
        .filter("value IS NOT NULL")
        .groupBy("value")
        .agg(expr(bitmap_sql).alias("holders"))
        .groupBy("holders")
        .agg(F.count("*").alias("n"))
        .selectExpr("n", f"{members_sql} AS members")
        .selectExpr("n", "members", "explode(members) AS child")
        .selectExpr("n", "child", "explode(members) AS parent")
        .groupBy("child", "parent")
        .agg(F.sum("n").alias("shared"))
        # A column's largest overlap is with itself, which equals its distinct count.
        .selectExpr("*", "max(shared) OVER (PARTITION BY child) AS child_values")
    )
    return overlaps.selectExpr(
        f"{cells.table_name_sql('child')} AS child_table",
        f"{cells.column_name_sql('child')} AS child_column",
        f"{cells.table_name_sql('parent')} AS parent_table",
        f"{cells.column_name_sql('parent')} AS parent_column",
        "child_values",
        "child_values - shared AS missing_values",
        "shared / child_values AS inclusion",
    ).filter(f"child_table <> parent_table AND inclusion >= {threshold}D")


def composite_keys(
    tables: Tables, max_columns: int = 3, threshold: float = STRENGTH
) -> DataFrame:
    """Find the minimal column sets whose ratio of distinct combinations to rows is at least ``threshold``.

    Sets grow by one column per pass. A set is pruned if it contains a key, or if the exact counts of
    its subsets prove its cardinality is too low. Sets of the maximum size, which bound no other sets,
    are also pruned if a sample alone has too many duplicates. All remaining sets are counted exactly.
    """
    cells = Cells(
        {name: repartition_if_small(df, len(tables) - 1) for name, df in tables.items()}
    )
    row_count = {
        name: rows for name, rows, _ in count_rows(tables).collect() if rows > 0
    }
    counter = _CombinationCounter(cells, row_count)
    # Upper bound on each set's distinct count, tightened by each step below until it is exact.
    bounds: dict[ColumnSet, float] = {}
    keys: dict[ColumnSet, float] = {}

    def prune_candidates(column_sets: Iterable[ColumnSet]) -> list[ColumnSet]:
        return [
            s
            for s in column_sets
            if bounds.get(s, math.inf) / row_count[s[0].table] >= threshold
        ]

    for size in range(1, max_columns + 1):
        candidates = [
            s
            for table in row_count
            for s in combinations(cells.by_table()[table], size)
        ]
        candidates = _exclude_supersets(candidates, keys)
        for s in candidates if size > 1 else ():
            bounds[s] = min(
                bounds.get(s, math.inf),
                *(bounds[(c,)] * bounds[_exclude_column(s, c)] for c in s),
            )
        if 1 < size == max_columns:
            fraction = _SLICE_PER_ALLOWANCE * max(1 - threshold, 0.01)
            for s, duplicate_count in counter.repeats_in_slice(
                prune_candidates(candidates), fraction
            ).items():
                bounds[s] = min(
                    bounds.get(s, math.inf), row_count[s[0].table] - duplicate_count
                )
        group_sizes = (
            counter.group_sizes(prune_candidates(candidates))
            if size > 1
            else counter.single_columns
        )
        bounds |= {
            s: sum(group_count for _, group_count in sizes)
            for s, sizes in group_sizes.items()
        }
        # Adding a column splits a group of n rows into at most min(n, column cardinality) groups.
        for s, sizes in group_sizes.items():
            for column in set(cells.by_table()[s[0].table]) - set(s):
                superset = tuple(sorted((*s, column), key=lambda c: c.number))
                bound = sum(
                    group_count * min(n, bounds[(column,)]) for n, group_count in sizes
                )
                bounds[superset] = min(bound, bounds.get(superset, bound))
        keys |= {
            s: bounds[s] / row_count[s[0].table] for s in prune_candidates(candidates)
        }

    rows = [
        (s[0].table, _format_column_names(s), len(s), strength)
        for s, strength in keys.items()
    ]
    return create_local_df(
        cells.spark,
        rows,
        "table_name string, key_columns string, column_count int, strength double",
    )


def minimal_dependencies(
    tables: Tables, max_columns: int = 5, threshold: float = STRENGTH
) -> DataFrame:
    """Find the minimal approximate functional dependencies within each table.

    Each table is first reduced to its distinct rows, with counts. Adding determinant columns never
    weakens a dependency, so a column that all the others combined do not determine is pruned.
    """
    deduplicated = {
        name: checkpoint(df.groupBy(*df.columns).agg(F.count("*").alias("_rows")))
        for name, df in tables.items()
    }
    cells = Cells(deduplicated, without=["_rows"])
    other_columns = {
        y: _exclude_column(columns, y)
        for columns in cells.by_table().values()
        for y in columns
    }
    strengths = _dependency_strengths(
        cells, [(xs, y) for y, xs in other_columns.items() if xs]
    )
    found: dict[ProfiledColumn, list[ColumnSet]] = {
        y: [] for (_, y), strength in strengths.items() if strength >= threshold
    }
    for size in range(1, max_columns + 1):
        candidates = [
            (xs, y)
            for y in found
            for xs in _exclude_supersets(combinations(other_columns[y], size), found[y])
        ]
        strengths |= _dependency_strengths(
            cells, [c for c in candidates if c not in strengths]
        )
        for xs, y in candidates:
            if strengths[xs, y] >= threshold:
                found[y].append(xs)

    rows = [
        (y.table, _format_column_names(xs), y.name, len(xs), strengths[xs, y])
        for y in found
        for xs in found[y]
    ]
    return create_local_df(
        cells.spark,
        rows,
        "table_name string, determinant string, dependent string, column_count int, strength double",
    )


def _format_column_names(columns: ColumnSet) -> str:
    return ",".join(sorted(column.name for column in columns))


def _exclude_column(
    columns: Sequence[ProfiledColumn], excluded: ProfiledColumn
) -> ColumnSet:
    return tuple(column for column in columns if column != excluded)


def _exclude_supersets(
    column_sets: Iterable[ColumnSet], minimal_sets: Collection[ColumnSet]
) -> list[ColumnSet]:
    return [
        s
        for s in column_sets
        if not any(set(subset) <= set(s) for subset in minimal_sets)
    ]


def _text_array_sql(columns: ColumnSet) -> str:
    return array_of(f"_{column.number}" for column in columns)


def _explode_by_task(
    cells: Cells, tasks: Sequence[tuple[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per ``(table, fields)`` task for its table, indexed by ``task``.

    ``fields`` is SQL over the string-converted columns, aliased ``_0``, ``_1``, ... by column number.
    """
    exploded_dfs = []
    for table, columns in cells.by_table().items():
        task_structs = [
            f"struct({n} AS task, {fields})"
            for n, (t, fields) in enumerate(tasks)
            if t == table
        ]
        if task_structs:
            string_exprs = [
                f"{as_text(column)} AS _{column.number}" for column in columns
            ]
            df = cells.tables[table].selectExpr(*keep, *string_exprs)
            exploded_dfs.append(
                df.selectExpr(*keep, f"inline({array_of(task_structs)})")
            )
    return union_all(exploded_dfs)


def _collect_with_codegen_limit(report: DataFrame) -> list[Row]:
    with session_settings(report.sparkSession, CODEGEN_LIMIT_SETTINGS):
        return report.collect()


class _CombinationCounter:
    """Compute exact counts of the value combinations in column sets.

    Each set is partitioned by its highest-cardinality column, which co-locates equal combinations.
    A row is shuffled once per partition column and only then exploded into the sets sharing that
    column. To avoid skew, rows with a hot key are shuffled by their full combinations instead.
    """

    def __init__(self, cells: Cells, row_count: Mapping[str, int]) -> None:
        self.cells, self.row_count = cells, row_count
        self.single_columns: GroupSizes = {}
        self.common_hashes: dict[int, list[int]] = {}
        skew_threshold = max(
            _COMMON_ROWS,
            max(row_count.values(), default=0) // _COMMON_VALUES_PER_COLUMN,
        )
        hot_key_expr = when(col("n") > skew_threshold, xxhash64("column_no", "value"))
        buckets = cells.value_counts().groupBy(
            "column_no", expr(_SIZE_CLASS), hot_key_expr
        )
        for number, _, hot_key_hash, n, group_count in buckets.agg(
            F.max("n"), F.count("*")
        ).collect():
            self.single_columns.setdefault((cells.columns[number],), []).append(
                (n, group_count)
            )
            if hot_key_hash is not None:
                self.common_hashes.setdefault(number, []).append(hot_key_hash)
        self.values = {
            c: sum(group_count for _, group_count in sizes)
            for (c,), sizes in self.single_columns.items()
        }

    def repeats_in_slice(
        self, column_sets: Sequence[ColumnSet], fraction: float
    ) -> dict[ColumnSet, int]:
        """Count duplicate rows in a ``fraction`` of each set's combinations. Only the sample is shuffled."""
        if not column_sets:
            return {}
        duplicate_counts = (
            self._counts(column_sets, fraction).groupBy("task").agg(expr("sum(n - 1)"))
        )
        return {
            column_sets[task]: count
            for task, count in _collect_with_codegen_limit(duplicate_counts)
        }

    def group_sizes(self, column_sets: Sequence[ColumnSet]) -> GroupSizes:
        """Return each column set's histogram of group sizes, without sampling."""
        if not column_sets:
            return {}
        buckets = (
            self._counts(column_sets)
            .groupBy("task", expr(_SIZE_CLASS))
            .agg(F.max("n"), F.count("*"))
        )
        sizes: GroupSizes = {columns: [] for columns in column_sets}
        for task, _, n, group_count in _collect_with_codegen_limit(buckets):
            sizes[column_sets[task]].append((n, group_count))
        return sizes

    def _counts(
        self, column_sets: Sequence[ColumnSet], fraction: float = 1.0
    ) -> DataFrame:
        """Return each combination's set index ``task`` and row count ``n``. Sets must share one size above 1."""
        other_columns: dict[int, list[int]] = {}
        tasks: dict[int, list[str]] = {}
        for task, columns in enumerate(column_sets):
            partition_column = max(columns, key=self.values.get)
            remaining = [
                column.number for column in _exclude_column(columns, partition_column)
            ]
            payload = other_columns.setdefault(partition_column.number, [])
            payload += [number for number in remaining if number not in payload]
            tasks.setdefault(partition_column.number, []).append(
                f"array{(task, *map(payload.index, remaining))}"
            )
        tasks_sql = array_of(
            array_of(tasks.get(column.number, ())) for column in self.cells.columns
        )
        item_exprs = [
            f"items[places[{n}]] AS x{n}" for n in range(1, len(column_sets[0]))
        ]

        def sample_by_hash(df: DataFrame, *keys: str) -> DataFrame:
            return (
                df
                if fraction >= 1
                else df.filter(xxhash64(*keys) / 2.0**64 + 0.5 < fraction)
            )

        def count_combinations(df: DataFrame) -> DataFrame:
            exploded_df = (
                df.selectExpr(
                    "column_no", "value", f"{unpack_items('others')} AS items"
                )
                .selectExpr("*", f"explode({tasks_sql}[column_no]) AS places")
                .selectExpr("places[0] AS task", "column_no", "value", *item_exprs)
            )
            return exploded_df.groupBy(*exploded_df.columns).agg(
                F.count("*").alias("n")
            )

        hashes = [
            f"{value}L"
            for number in other_columns
            for value in self.common_hashes.get(number, ())
        ]
        is_hot_key = expr(
            f"xxhash64(column_no, value) IN ({', '.join(hashes)})"
            if hashes
            else "false"
        )
        # Set the partition count explicitly, as AQE would size partitions before the rows are exploded.
        required = math.ceil(
            fraction
            * sum(self.row_count[s[0].table] for s in column_sets)
            / _COMBINATIONS_PER_TASK
        )
        num_partitions = max(required, self.cells.spark.sparkContext.defaultParallelism)
        unskewed_df = sample_by_hash(
            self.cells.with_others(other_columns).filter(~is_hot_key),
            "column_no",
            "value",
        )
        counts = count_combinations(
            unskewed_df.repartition(num_partitions, "column_no", "value")
        ).select("task", "n")
        if not hashes:
            return counts
        skewed_columns = {
            number: other_columns[number]
            for number in other_columns
            if number in self.common_hashes
        }
        hot_key_counts = count_combinations(
            self.cells.with_others(skewed_columns).filter(is_hot_key)
        )
        return counts.union(
            sample_by_hash(hot_key_counts, *hot_key_counts.drop("n").columns).select(
                "task", "n"
            )
        )


def _dependency_strengths(
    cells: Cells, pairs: Sequence[tuple[ColumnSet, ProfiledColumn]]
) -> dict[tuple[ColumnSet, ProfiledColumn], float]:
    if not pairs:
        return {}
    tasks = [
        (y.table, f"{_text_array_sql(xs)} AS xs, _{y.number} AS y") for xs, y in pairs
    ]
    strengths = (
        _explode_by_task(cells, tasks, keep=["_rows"])
        .groupBy("task", "xs", "y")
        .agg(expr("sum(_rows) AS n"))
        .groupBy("task", "xs")
        .agg(expr("max(n) AS commonest"), expr("sum(n) AS n"))
        .groupBy("task")
        .agg(expr("sum(commonest) / sum(n)"))
    )
    return {pairs[task]: strength for task, strength in strengths.collect()}
