"""Rename, project and cast columns to a target schema, with error routing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starwright.functions.conversion import try_cast_sql
from starwright.functions.sql import array_of, literal, quoted
from starwright.operators.constraints import require_no_violations
from starwright.spec import DataQualityError, TableSpec

ERROR_COLUMNS = ("error_kind", "column_name")


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position. Raise :class:`DataQualityError` if the column count differs."""
    if len(df.columns) != len(names):
        raise DataQualityError(
            f"expected {len(names)} columns, found {len(df.columns)}"
        )
    return df.toDF(*names)


def project(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select ``columns`` (all by default), excluding those in ``drop`` and applying ``rename``."""
    rename = rename or {}
    names = [
        name
        for name in (df.columns if columns is None else columns)
        if name not in drop
    ]
    return df.selectExpr(
        *(f"{quoted(name)} AS {quoted(rename.get(name, name))}" for name in names)
    )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast trusted input to ``spec``, matching columns by name and filling missing ones with null.

    Use :func:`route_errors` for input whose values may fail to cast.
    """
    source_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name) if field.name in source_columns else 'NULL'}"
            f" AS {field.type.simpleString()}) AS {quoted(field.name)}"
            for field in spec.fields
        )
    )


def convert_fields(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the columns declared in ``spec`` and record each row's first error.

    ``error_kind`` is ``conversion`` for a value that cannot be cast, ``truncation`` for a string
    that exceeds its width, and null for a valid row. ``column_name`` is the column that failed.
    Columns not declared in ``spec`` pass through unchanged.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    cast_aliases = {}
    cast_exprs = []
    error_checks = []
    for i, field in enumerate(spec.fields):
        if field.name not in source_types:
            continue
        source, target = quoted(field.name), f"_typed_{i}"
        cast_aliases[field.name] = target
        cast_exprs.append(
            f"{try_cast_sql(source, source_types[field.name], field)} AS {target}"
        )
        error_checks.append(
            (f"{target} IS NULL AND {source} IS NOT NULL", "conversion", field.name)
        )
        if field.width is not None:
            error_checks.append(
                (f"length({target}) > {field.width}", "truncation", field.name)
            )

    conditions, error_kinds, column_names = zip(*error_checks)
    when_clauses = " ".join(
        f"WHEN {condition} THEN {i}" for i, condition in enumerate(conditions)
    )
    return (
        df.selectExpr("*", *cast_exprs)
        .selectExpr("*", f"CASE {when_clauses} END AS _fault")
        .selectExpr(
            *(
                f"{cast_aliases.get(name, quoted(name))} AS {quoted(name)}"
                for name in source_types
            ),
            f"get({array_of(map(literal, error_kinds))}, _fault) AS error_kind",
            f"get({array_of(map(literal, column_names))}, _fault) AS column_name",
        )
    )


def route_errors(
    df: DataFrame, spec: TableSpec, on_error: str = "fail"
) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows, cast to ``spec``, and rejected rows.

    Rejected rows have ``error_kind``, ``column_name`` and the source row as JSON in ``raw_record``.
    With ``on_error="fail"`` any rejected row raises immediately; ``"redirect"`` only returns them.
    """
    if on_error not in ("fail", "redirect"):
        raise ValueError(f"on_error must be 'fail' or 'redirect', not {on_error!r}")
    converted_df = convert_fields(df.selectExpr("*", "struct(*) AS _source"), spec)
    valid_df = converted_df.filter("error_kind IS NULL").drop("_source", *ERROR_COLUMNS)
    rejected_df = converted_df.filter("error_kind IS NOT NULL").selectExpr(
        *ERROR_COLUMNS, "to_json(_source) AS raw_record"
    )
    if on_error == "fail":
        require_no_violations(rejected_df, f"a row does not fit the table {spec.name}")
    return valid_df, rejected_df
