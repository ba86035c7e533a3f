"""Bulk-load the six CSV entities into typed tables, enforcing all their constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from starwright import model
from starwright.operators.columns import project
from starwright.operators.constraints import any_null
from starwright.operators.joins import lookup
from starwright.operators.rows import first_per_key, union_all
from starwright.session import checkpoint, map_concurrently, temporary_folder
from starwright.sources.delivery import Delivery, store_decoded
from starwright.sources.landing import RECORD_ORDER
from starwright.sources.parquet import overwrite_tables
from starwright.spec import TableSpec

# Each dependency chain is ordered from parent to child. The two chains are independent.
LOAD_CHAINS = (
    ("departments", "categories", "products"),
    ("customers", "orders", "shipments"),
)


def load_source_database(delivery: Delivery, output_path: str) -> DataFrame:
    """Recreate the six tables under ``output_path`` from delivered files.

    Rejected records are written to ``<output_path>/quarantine`` with their outcome. Returns
    ``file_id, record_no, entity, row_id, outcome`` for each record of a readable file.
    """
    results = map_concurrently(
        delivery.sparkSession,
        lambda chain: _check_chain_constraints(delivery, chain),
        LOAD_CHAINS,
    )
    outcomes = {name: records for result in results for name, records in result.items()}
    tables = {}
    for name, records in outcomes.items():
        tables[name] = project(
            records.filter("outcome = 'loaded'"), model.ENTITIES[name].columns
        )
        tables[f"quarantine/{name}"] = records.filter("outcome <> 'loaded'")
    overwrite_tables(tables, output_path)
    return union_all(
        records.filter("record_no > 0").selectExpr(
            *RECORD_ORDER,
            "entity",
            f"if(outcome = 'malformed', NULL, {model.ENTITIES[name].id}) AS row_id",
            "outcome",
        )
        for name, records in outcomes.items()
    )


def _check_chain_constraints(
    delivery: Delivery, chain: Sequence[str]
) -> dict[str, DataFrame]:
    spark, outcomes = delivery.sparkSession, {}
    with temporary_folder(spark, "records") as temp_path:
        decoded = map_concurrently(
            spark,
            lambda name: store_decoded(
                delivery, model.FILE_LAYOUTS[name], f"{temp_path}/{name}"
            ),
            chain,
        )
        for name, records in zip(chain, decoded):
            parents = {
                parent: df.filter("outcome = 'loaded'")
                for parent, df in outcomes.items()
            }
            outcomes[name] = checkpoint(
                classify_records(records, model.ENTITIES[name], parents)
            )
    return outcomes


def classify_records(
    records: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Check each record against the table's constraints and add an ``outcome`` column.

    The outcome is the first match among ``malformed``, ``missing_required``, ``orphan`` (a foreign
    key has no match in ``parents``), ``duplicate_key`` (an earlier record was loaded with this id)
    and ``loaded``.
    """
    violation = when(col("error_kind").isNotNull(), "malformed")
    violation = violation.when(any_null(spec.required), "missing_required")
    checked = records
    for key in spec.foreign_keys:
        match_column = f"_in_{key.parent}"
        parent_ids = parents[key.parent].selectExpr(
            key.parent_column, f"true AS {match_column}"
        )
        checked = lookup(checked, parent_ids, {key.column: key.parent_column})
        violation = violation.when(
            col(key.column).isNotNull() & col(match_column).isNull(), "orphan"
        )
    checked = checked.withColumns(
        {"_fault": violation, "_place": struct(*RECORD_ORDER)}
    )
    deduplicated = first_per_key(
        checked.filter("_fault IS NULL"), [spec.id], RECORD_ORDER
    )
    outcome = (
        "coalesce(_fault, if(_place = _winner, 'loaded', 'duplicate_key')) AS outcome"
    )
    return lookup(
        checked, deduplicated.selectExpr(spec.id, "_place AS _winner"), [spec.id]
    ).selectExpr(*records.columns, outcome)
