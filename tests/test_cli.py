"""End-to-end tests that run multi-job pipelines through the CLI."""

from __future__ import annotations

import shutil

import pytest

from starwright import cli, model
from starwright.operators.facts import COMPLETE_TIME_COLUMN
from starwright.queries import reports_sql, warehouse_sql
from tests.brute_force import landing_files, records, read_valid_records
from tests.compare import assert_matches_sql, connect_duckdb


@pytest.fixture
def run(spark):
    """Return a function that runs a CLI command and asserts that it succeeds."""

    def run_command(command):
        assert cli.main(command.split()) == 0

    return run_command


def read_line_ids(source_dir, entity):
    return {row["order_item_id"] for row in read_valid_records(source_dir, entity)} - {
        None
    }


def read_stored_ids(spark, path):
    return sorted(row.order_item_id for row in spark.read.parquet(path).collect())


def test_loads_extracts_into_warehouse_end_to_end(spark, run, odd_folder, tmp_path):
    (tmp_path / "in").mkdir()
    for file in landing_files(odd_folder, "extract"):
        (tmp_path / "in" / f"extract_{file['file_id']:04d}.csv").write_bytes(
            file["content"]
        )
    assert (
        cli.main(
            f"prepare --files {tmp_path}/in --output {tmp_path}/out --strict".split()
        )
        == 1
    )

    run(f"prepare --files {tmp_path}/in --output {tmp_path}/out")
    run(f"bulk-load --files {tmp_path}/out --output {tmp_path}/database")
    run(f"stage --files {tmp_path}/out --prepared --staging {tmp_path}/staging")
    run(f"export-workbooks --staging {tmp_path}/staging --output {tmp_path}/books")
    assert len(list(tmp_path.glob("books/order_items/*.xlsx"))) == 1
    for run_date in ("2018-01-01", "2018-01-02"):
        run(
            f"load --staging {tmp_path}/staging --warehouse {tmp_path}/star --run-at {run_date}"
        )
    assert read_stored_ids(spark, f"{tmp_path}/star/fact_order_item") == sorted(
        read_line_ids(odd_folder, "extract")
    )


def test_prepare_accepts_any_file_name_and_rejects_empty_directory(
    spark, run, sample_folder, tmp_path
):
    (tmp_path / "in").mkdir()
    assert (
        cli.main(f"prepare --files {tmp_path}/in --output {tmp_path}/out".split()) == 1
    )
    assert not (tmp_path / "out").exists()

    valid_records = [
        record
        for record in records(sample_folder, "extract")
        if record.error_kind is None
    ]
    [file] = [
        file
        for file in landing_files(sample_folder, "extract")
        if file["file_id"] == valid_records[0].file_id
    ]
    (tmp_path / "in" / "orders of june.csv").write_bytes(file["content"])
    run(f"prepare --files {tmp_path}/in --output {tmp_path}/out")
    items_df = spark.read.csv(f"{tmp_path}/out/order_items", header=True)
    assert items_df.count() == sum(
        record.file_id == file["file_id"] for record in valid_records
    )
    run(f"import-csv --files {tmp_path}/in --output {tmp_path}")
    assert spark.read.parquet(f"{tmp_path}/extract").columns == model.EXTRACT.columns


def test_warehouse_reports_match_staging_reports(spark, run, odd_folder, tmp_path):
    assert cli.main(f"report --report backlog --warehouse {tmp_path}".split()) == 1
    run(f"initial-load --sources {odd_folder} --warehouse {tmp_path}")
    run(
        f"complete --fact {tmp_path}/fact_order_item --feed {odd_folder}/completion_feed.parquet"
    )
    run(f"repair --warehouse {tmp_path} --sources {odd_folder}")
    run(f"refresh --sources {odd_folder} --warehouse {tmp_path}")
    sql_by_report = {
        "sales-cube": reports_sql.SALES_CUBE,
        "monthly-trend": reports_sql.MONTHLY_SALES,
        "top-products": reports_sql.TOP_PRODUCTS,
        "segments": reports_sql.SALES_BY_SEGMENT_MOVE,
        "prices": reports_sql.SALES_PER_PRICE,
        "process-hours": reports_sql.PROCESS_HOURS,
        "backlog": reports_sql.DAILY_BACKLOG,
    }
    for name, sql in sql_by_report.items():
        run(f"report --report {name} --warehouse {tmp_path} --output {tmp_path}")
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}"), sql, connect_duckdb(odd_folder)
        )


def test_follow_files_ingests_only_new_files(spark, run, odd_folder, tmp_path):
    (tmp_path / "inbox").mkdir()
    for file_count in (1, 2):
        shutil.copy(
            f"{odd_folder}/landing_files.parquet",
            tmp_path / "inbox" / f"{file_count}.parquet",
        )
        run(f"follow-files --inbox {tmp_path}/inbox --staging {tmp_path}")
        staged_df = spark.read.parquet(f"{tmp_path}/order_items")
        assert staged_df.count() == file_count * len(
            read_valid_records(odd_folder, "order_items")
        )


def test_tables_can_be_profiled_exported_and_queried(spark, run, odd_folder, tmp_path):
    run(
        f"profile --tables {odd_folder}/src_orders.parquet --output {tmp_path}/profiles --format json"
    )
    run(f"export --tables {odd_folder}/src_orders.parquet --output {tmp_path}/csv")
    run(f"run --query assemble_order_lines --sources {odd_folder} --output {tmp_path}")
    assert list(tmp_path.glob("profiles/table_name=src_orders/*.json")) and list(
        tmp_path.glob("csv/src_orders/*.csv")
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/assemble_order_lines"),
        warehouse_sql.ASSEMBLED_LINES,
        connect_duckdb(odd_folder),
    )
