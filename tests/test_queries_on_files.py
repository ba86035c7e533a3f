"""Compare queries that read landing files with a pure-Python reference that parses the same bytes."""

from __future__ import annotations

import csv
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from starwright import model
from starwright.plans.preparation import DERIVED_COLUMNS, ENTITY_BUILDERS
from starwright.queries import preparation, staging, streaming, warehouse
from starwright.queries.shared_sql import STAGING_CTES, date_key_sql
from starwright.sources.tables import DATABASE_ENTITIES, FILE_ENTITIES
from tests.brute_force import (
    index_first_by_key,
    landing_files,
    records,
    read_valid_records,
)
from tests.compare import assert_rows, connect_duckdb


def count_nulls_and_chars(rows, columns):
    values = [row[column] for row in rows for column in columns]
    return values.count(None), sum(
        len(value) for value in values if isinstance(value, str)
    )


@pytest.mark.parametrize(
    ("query", "entity"),
    [
        (staging.read_extract_files, "extract"),
        (staging.stage_customer_addresses, "customer_addresses"),
        (staging.stage_order_addresses, "order_addresses"),
        (staging.stage_order_item_workbooks, "order_items"),
    ],
)
def test_staging_keeps_exactly_the_well_formed_records(spark, folder, query, entity):
    valid_records = [r for r in records(folder, entity) if r.error_kind is None]
    assert valid_records
    assert_rows(
        query(spark, folder),
        [(r.file_id, r.record_no, *r.values.values()) for r in valid_records],
    )


def test_quarantine_lists_exactly_the_malformed_records(spark, folder):
    expected = [
        (r.file_id, r.record_no, entity, r.error_kind, r.column_name)
        for entity in model.FILE_LAYOUTS
        for r in records(folder, entity)
        if r.error_kind is not None
    ]
    assert {row[3] for row in expected} == {
        "unreadable_file",
        "field_count",
        "conversion",
        "truncation",
    }
    assert_rows(staging.quarantine_malformed_records(spark, folder), expected)


def test_inferred_schema_counts_every_field(spark, folder):
    def infer_type(text):
        if re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
            return "bigint"
        return (
            "double"
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE]-?[0-9]+)?", text)
            else text and "string"
        )

    rows = []
    for file in landing_files(folder, "extract"):
        header, *lines = (
            next(csv.reader([x]))
            for x in re.split("\r?\n", file["content"].decode("latin-1"))
        )
        rows += [line for line in lines if len(line) == len(header) == 53]
    expected = []
    for position, name in enumerate(model.EXTRACT.columns):
        counts = Counter(infer_type(row[position]) for row in rows)
        widest_type = next(
            (dtype for dtype in ("string", "double", "bigint") if counts[dtype]),
            "string",
        )
        expected.append(
            (
                position,
                name,
                counts[""],
                counts["bigint"],
                counts["double"],
                counts["string"],
                widest_type,
            )
        )
    assert_rows(staging.infer_extract_schema(spark, folder), expected)


def test_prepared_files_keep_first_record_per_id(spark, folder):
    extract = read_valid_records(folder, "extract")
    expected = []
    for name, entity in model.ENTITIES.items():
        rows = (
            extract
            if name == "order_items"
            else list(index_first_by_key(extract, entity.id).values())
        )
        ids = [row[entity.id] for row in rows if row[entity.id] is not None]
        source_columns = [
            column for column in entity.columns if column not in DERIVED_COLUMNS
        ]
        expected.append(
            (
                name,
                len(rows),
                min(ids),
                max(ids),
                *count_nulls_and_chars(rows, source_columns),
            )
        )
    assert_rows(preparation.prepare_sources(spark, folder), expected)


def test_source_database_load_matches_row_by_row_inserts(spark, folder):
    loaded_ids = {name: set() for name in DATABASE_ENTITIES}
    expected = []
    for name in DATABASE_ENTITIES:
        entity = model.ENTITIES[name]
        for record in records(folder, name):
            row = record.values
            if record.error_kind is not None:
                outcome = "malformed"
            elif any(row[column] is None for column in entity.required):
                outcome = "missing_required"
            elif any(
                row[key.column] not in loaded_ids[key.parent]
                for key in entity.foreign_keys
            ):
                outcome = "orphan"
            else:
                outcome = (
                    "duplicate_key" if row[entity.id] in loaded_ids[name] else "loaded"
                )
                loaded_ids[name].add(row[entity.id])
            if record.record_no > 0:
                expected.append(
                    (
                        record.file_id,
                        record.record_no,
                        name,
                        row.get(entity.id),
                        outcome,
                    )
                )
    assert_rows(staging.load_source_database(spark, folder), expected)


def test_staging_control_totals(spark, folder):
    def read_source(name, columns=None):
        return pq.read_table(
            f"{folder}/src_{name}.parquet", columns=columns
        ).to_pylist()

    tables = {
        name: read_source(name)
        for name in ("customers", "products", "orders", "shipments")
    }
    tables["categories"] = read_source("categories", model.CATEGORIES.columns)
    tables["departments"] = list(
        {
            tuple(r.values()): r
            for r in read_source("categories", model.DEPARTMENTS.columns)
        }.values()
    )
    tables |= {name: read_valid_records(folder, name) for name in FILE_ENTITIES}
    expected = []
    for name, rows in tables.items():
        ids = {row[model.ENTITIES[name].id] for row in rows} - {None}
        errors = [
            r.record_no
            for r in records(folder, name)
            if r.error_kind and name in FILE_ENTITIES
        ]
        reject_counts = (len(errors) - errors.count(0), errors.count(0))
        expected.append(
            (
                name,
                len(rows),
                len(ids),
                *count_nulls_and_chars(rows, rows[0]),
                *reject_counts,
            )
        )
    assert_rows(staging.load_staging(spark, folder), expected)


def test_load_log_accounts_for_every_streamed_file(spark, folder):
    expected = []
    for entity in FILE_ENTITIES:
        for file in landing_files(folder, entity):
            error_kinds = [
                r.error_kind
                for r in records(folder, entity)
                if r.file_id == file["file_id"]
            ]
            valid_count = error_kinds.count(None)
            malformed_count = len(error_kinds) - error_kinds.count(None)
            entry = (
                "with_rejects" if malformed_count else "clean",
                valid_count,
                malformed_count,
            )
            expected.append(
                (
                    file["file_id"],
                    entity,
                    *(
                        ("unreadable", 0, 0)
                        if "unreadable_file" in error_kinds
                        else entry
                    ),
                )
            )
    assert_rows(streaming.stream_landing_files(spark, folder), expected)


def test_stage_then_load_joins_lines_to_first_record_per_key(spark, folder):
    first_records = {
        name: index_first_by_key(read_valid_records(folder, name), table.id)
        for name, table in model.ENTITIES.items()
    }

    def lookup(entity, key):
        return {} if key is None else first_records[entity].get(key, {})

    connection = connect_duckdb(folder)
    connection.register(
        "src_orders", pa.Table.from_pylist(list(first_records["orders"].values()))
    )
    date_query = f"WITH {STAGING_CTES} SELECT order_id, {date_key_sql('order_time')} FROM timed_orders"
    date_keys = dict(
        connection.sql(date_query).filter("order_id IS NOT NULL").fetchall()
    )

    expected = []
    for line_id in first_records["order_items"].keys() - {None}:
        line = lookup("order_items", line_id)
        customer = lookup(
            "customers", lookup("orders", line["order_id"]).get("order_customer_id")
        )
        category = lookup(
            "categories", lookup("products", line["product_id_rfid"]).get("category_id")
        )
        country = lookup("order_addresses", line["order_id"]).get("order_country")
        translation = connection.execute(
            "SELECT max(english_name) FROM place_lookup WHERE spanish_name = ?",
            [country],
        )
        expected.append(
            (
                line_id,
                line["order_id"],
                line["order_item_total"],
                customer.get("customer_segment"),
                lookup("customer_addresses", customer.get("customer_id")).get(
                    "customer_city"
                ),
                lookup("departments", category.get("department_id")).get(
                    "department_name"
                ),
                translation.fetchall()[0][0] or country,
                lookup("shipments", line["order_id"]).get("shipping_mode"),
                date_keys.get(line["order_id"], -1),
            )
        )
    assert_rows(warehouse.stage_then_load_warehouse(spark, folder), expected)


def test_end_to_end_pipeline_loses_no_order_lines(spark, sample_folder):
    extract = read_valid_records(sample_folder, "extract")
    lines = [
        line
        for line_id, line in index_first_by_key(extract, "order_item_id").items()
        if line_id is not None
    ]
    orders = {
        order_id: order
        for order_id, order in index_first_by_key(extract, "order_id").items()
        if order_id is not None
    }
    customer_ids, product_ids = (
        {row[key] for row in extract} - {None}
        for key in ("customer_id", "product_card_id")
    )
    expected = {
        "source_rows": len(extract),
        "fact_rows": len(lines),
        "no_customer": sum(
            orders.get(line["order_id"], {}).get("order_customer_id")
            not in customer_ids
            for line in lines
        ),
        "no_product": sum(line["product_id_rfid"] not in product_ids for line in lines),
        "no_shipment": sum(line["order_id"] is None for line in lines),
        "extract_rejects": len(records(sample_folder, "extract")) - len(extract),
        "lost_lines": 0,
    }
    totals = warehouse.prepare_then_load_warehouse(spark, sample_folder)
    assert totals.select(*expected).first().asDict() == expected


def test_end_to_end_pipeline_reports_line_lost_between_extract_and_staging(
    spark, odd_folder, monkeypatch
):
    before = warehouse.prepare_then_load_warehouse(spark, odd_folder).first()
    ids = [
        row["order_item_id"]
        for row in read_valid_records(odd_folder, "extract")
        if row["order_item_id"] is not None
    ]
    # Deliberately corrupt one order line's quantity before it is written to the entity files.
    corrupt_quantity = expr(
        f"if(order_item_id = {ids[0]}, 'many', string(order_item_quantity))"
    )
    original_builder = ENTITY_BUILDERS["order_items"]
    monkeypatch.setitem(
        ENTITY_BUILDERS,
        "order_items",
        lambda *args: original_builder(*args).withColumn(
            "order_item_quantity", corrupt_quantity
        ),
    )
    after = warehouse.prepare_then_load_warehouse(spark, odd_folder).first()
    assert (before.lost_lines, after.lost_lines, after.source_rows) == (
        0,
        1,
        before.source_rows,
    )
    assert after.staging_rejects == before.staging_rejects + ids.count(ids[0])
