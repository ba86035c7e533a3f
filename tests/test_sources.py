"""Tests for readers and writers. All corrupt files and malformed records here are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyarrow.fs import FileSystem
from pyspark.sql.functions import col

from starwright import model
from starwright.operators.columns import conform_to_schema
from starwright.plans import exports
from starwright.session import session_settings
from starwright.sources import delimited, folders, landing
from starwright.sources.delivery import DeliveryFolder
from starwright.sources.parquet import BatchTable, PartitionedTable
from starwright.sources.workbook_writer import write_workbooks
from starwright.spec import (
    DataQualityError,
    FileLayout,
    TableSpec,
    TextFormat,
    WorkbookFormat,
)
from tests.brute_force import landing_files
from tests.compare import assert_rows
from tests.workbooks import build_workbook

TOWNS = TableSpec("towns", (model.bigint("id"), model.text("name")))
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "4096"}


@pytest.fixture(params=["landing table", "folder"])
def decode(request, spark, table, tmp_path_factory):
    """Decode ``towns`` files into valid ``file_id, record_no, id, name`` rows and rejected records."""

    def decode_from_folder(layout, contents):
        folder = tmp_path_factory.mktemp("delivery")
        for file_id, content in enumerate(contents):
            (folder / f"towns_{file_id}").write_bytes(content)
        with session_settings(spark, SMALL_SPLITS_CONF):
            decoded_df = DeliveryFolder(spark, str(folder), ["towns"]).store_decoded(
                layout, f"{folder}-decoded"
            )
        return decoded_df.withColumn("file_id", col("file_id") - 1)

    def decode_from_table(layout, contents):
        rows = [(file_id, "towns", content) for file_id, content in enumerate(contents)]
        return landing.decode_files(
            table("file_id long, entity string, content binary", *rows), layout
        )

    def decode_and_split(file_format, *contents):
        decoded_df = (
            decode_from_folder if request.param == "folder" else decode_from_table
        )(FileLayout(TOWNS, file_format), contents)
        return landing.get_valid_records(decoded_df), landing.get_rejected_records(
            decoded_df
        ).drop("entity")

    return decode_and_split


def test_large_landing_table_shuffles_only_large_files(spark, recorded, monkeypatch):
    monkeypatch.setattr(landing, "SPLIT_BYTES", 1000)
    num_files = 3 * spark.sparkContext.defaultParallelism
    content_expr = r"concat('id,name', repeat('\n1,Ulm', CASE id WHEN 0 THEN 500 WHEN 1 THEN NULL ELSE 20 END))"
    files_df = spark.range(0, num_files, 1, num_files).selectExpr(
        "id AS file_id", "'towns' AS entity", f"binary({content_expr}) AS content"
    )
    with recorded() as metrics:
        decoded_rows = landing.decode_files(
            files_df, FileLayout(TOWNS, TextFormat())
        ).collect()
    lines_by_file = {0: range(2, 502), 1: [0]}
    expected = [
        (file_id, line)
        for file_id in range(num_files)
        for line in lines_by_file.get(file_id, range(2, 22))
    ]
    assert sorted((row.file_id, row.record_no) for row in decoded_rows) == expected
    assert metrics.rows_shuffled == 500


def test_converts_hadoop_uri_to_arrow_uri(spark, monkeypatch):
    monkeypatch.setenv("AWS_EC2_METADATA_DISABLED", "true")
    # The bucket and endpoint are fake; no connection is made.
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.s3a.bucket.lake.endpoint", "http://store.example:9000")
    hadoop_conf.set("fs.s3a.bucket.lake.endpoint.region", "eu-west-1")
    uri = folders.to_arrow_uri(spark, "s3a://lake/order%20items")
    fs, root = FileSystem.from_uri(uri)
    assert (fs.type_name, fs.region, root) == ("s3", "eu-west-1", "lake/order items")
    assert "scheme=http&endpoint_override=store.example%3A9000" in uri
    assert folders.to_arrow_uri(spark, "s3a://other/x") == "s3://other/x"
    assert folders.to_arrow_uri(spark, "hdfs://name:8020/x") == "hdfs://name:8020/x"


def test_csv_quoting(decode):
    long_text = 'a,""' * 20_000
    lines = [
        '\ufeff"i,d",name',
        '"1","a,""b"""',
        "",
        '2,""',
        '3,5" disk',
        '4,"open,end',
        f'5,"{long_text}"',
        "6,a,b",
    ]
    valid_df, rejected_df = decode(TextFormat(), "\r\n".join(lines).encode())
    names_by_line = {
        2: 'a,"b"',
        4: None,
        5: '5" disk',
        6: "open,end",
        7: 'a,"' * 20_000,
    }
    assert_rows(
        valid_df,
        [(0, line, n, name) for n, (line, name) in enumerate(names_by_line.items(), 1)],
    )
    assert_rows(rejected_df, [(0, 8, "field_count", None, "6,a,b")])


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("UTF-8", "México 李"), ("ISO-8859-1", "México\x85"), ("windows-1252", "L’Ain €")],
)
def test_encodings(decode, encoding, name):
    content = f'id|name\r\n1|"{name}\r\n|\r\n'.encode(encoding)
    text_format = TextFormat("|", encoding, quoted=False)
    assert_rows(
        decode(text_format, content)[0], [(0, 2, 1, f'"{name}'), (0, 3, None, None)]
    )


def test_folder_with_small_splits_matches_landing_table(
    spark, table, sample_folder, tmp_path
):
    for entity in ("extract", "customer_addresses"):
        contents = [file["content"] for file in landing_files(sample_folder, entity)]
        largest = max(contents, key=len)
        layout = model.FILE_LAYOUTS[entity]
        missing_header_field = largest.replace(layout.format.separator.encode(), b"", 1)
        contents += [
            b"",
            missing_header_field,
            largest + b"\x81",
            largest.replace(b"\n", b"\n\r\n\n"),
        ]
        (tmp_path / "in" / entity).mkdir(parents=True)
        for index, content in enumerate(contents):
            (tmp_path / "in" / entity / f"{index:03d} é%.txt").write_bytes(content)
        with session_settings(spark, SMALL_SPLITS_CONF):
            delivery = DeliveryFolder(
                spark, f"{tmp_path}/in/{entity}", model.FILE_LAYOUTS
            )
            decoded_df = delivery.store_decoded(layout, f"{tmp_path}/{entity}")
        rows = [
            (file_id, entity, content)
            for file_id, content in enumerate(contents, start=1)
        ]
        expected_df = landing.decode_files(
            table("file_id long, entity string, content binary", *rows), layout
        )
        assert len(largest) > 4096
        assert_rows(decoded_df, expected_df.collect())


def test_unreadable_text_files_are_rejected(decode):
    valid_df, rejected_df = decode(
        TextFormat(),
        b"",
        b"id\n1,a\n",
        b"\nid,name\n1,a\n",
        b"id,name\n1,a\n2,\xff\n",
        b"id,name",
    )
    assert valid_df.isEmpty()
    assert_rows(
        rejected_df,
        [(file_id, 0, "unreadable_file", None, None) for file_id in range(4)],
    )


@pytest.mark.parametrize("inline", [False, True])
def test_workbook_cells(decode, inline):
    rows = [
        ["name", "other", "id"],
        ["Ulm", "x", 1.0],
        [],
        [None, None, 2],
        ["", "", ""],
        ["Bonn", None, "3"],
        [7, None, 2.5],
    ]
    valid_df, rejected_df = decode(
        WorkbookFormat("Towns"),
        build_workbook({"Notes": [["id", "name"], [9]], "Towns": rows}, inline),
    )
    assert_rows(valid_df, [(0, 2, 1, "Ulm"), (0, 4, 2, None)])
    assert_rows(
        rejected_df,
        [(0, 6, "conversion", "id", "3\tBonn"), (0, 7, "conversion", "id", "2.5\t7")],
    )


def test_workbook_with_rich_text_formulas_and_missing_cell_references(decode):
    header = "".join(
        f'<c t="inlineStr"><is>{runs}</is></c>'
        for runs in ("<t>id</t>", "<r><t>na</t></r><r><t>me</t></r>")
    )
    formula = '<c><f>1+1</f><v>2</v></c><c s="1"/>'
    boolean = '<c t="b"><v>1</v></c>'
    sheet = "".join(f"<row>{cells}</row>" for cells in (header, formula, boolean))
    valid_df, rejected_df = decode(
        WorkbookFormat("Towns"), build_workbook({"Towns": sheet})
    )
    assert_rows(valid_df, [(0, 2, 2, None)])
    assert_rows(rejected_df.select("record_no", "error_kind"), [(3, "conversion")])


def test_unreadable_workbooks_are_rejected(decode):
    valid_workbook = build_workbook({"Towns": [["id", "name"], [1, "Ulm"]]})
    header = "".join(f'<c t="str"><v>{name}</v></c>' for name in TOWNS.columns)
    unclosed_last_row = build_workbook(
        {
            "Towns": f"<row>{header}</row>"
            + "<row><c><v>1</v></c></row>" * 25_000
            + "<row>"
        }
    )
    unreadable = [
        valid_workbook[:-30],
        build_workbook({"Other": [["id", "name"]]}),
        build_workbook({"Towns": [["id"], [1]]}),
        unclosed_last_row,
        b"",
    ]
    valid_df, rejected_df = decode(
        WorkbookFormat("Towns"),
        *unreadable,
        build_workbook({"Towns": [["id", "name"]]}),
    )
    assert valid_df.isEmpty()
    assert_rows(
        rejected_df,
        [(file_id, 0, "unreadable_file", None, None) for file_id in range(5)],
    )


def test_workbook_round_trip_preserves_sort_order(spark, table, tmp_path):
    spec = TableSpec(
        "sizes", (model.bigint("id"), *(model.double(f"a<{n}") for n in range(30)))
    )
    rows = [
        (n, *[None] * 29, last)
        for n, last in ((1, 1e-300), (2, None), (3, -2.5), (2**53, 1e300))
    ]
    source_df = table(spec.schema.toDDL(), *reversed(rows))
    folder = f"{tmp_path}/all é/sizes"
    write_workbooks(source_df, spec.columns, ["id"], folder, "R&D", rows_per_workbook=2)
    layout = FileLayout(spec, WorkbookFormat("R&D"))
    decoded_df = DeliveryFolder(spark, folder, ["sizes"]).store_decoded(
        layout, f"{tmp_path}/decoded"
    )
    assert_rows(
        landing.get_valid_records(decoded_df),
        [(n // 2 + 1, n % 2 + 2, *row) for n, row in enumerate(rows)],
    )
    with pytest.raises(FileExistsError):
        write_workbooks(source_df, spec.columns, ["id"], folder, "R&D")
    with pytest.raises(DataQualityError, match="does not fit a sheet"):
        write_workbooks(
            source_df.selectExpr("id + 1 AS id"),
            ["id"],
            ["id"],
            f"{tmp_path}/other",
            "R&D",
        )


def test_workbook_export_writes_or_quarantines_every_row(spark, table, tmp_path):
    rows = [
        (1, 1, 2.5),
        (2, 2**53 + 1, 1.0),
        (3, 2**63 - 1, 1.0),
        (4, 4, float("nan")),
        (5, None, None),
    ]
    items_df = conform_to_schema(
        table("line_no long, order_item_id long, order_item_total double", *rows),
        model.ORDER_ITEMS.extended(model.bigint("line_no")),
    )
    exported_df = exports.export_order_item_workbooks(
        items_df, ["line_no"], str(tmp_path)
    )
    assert_rows(
        exported_df.select("order_item_id", "record_no"),
        [(1, 2), *((row[1], None) for row in rows[1:])],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("line_no"),
        [(2,), (3,), (4,), (5,)],
    )


def test_delivery_folder_infers_entity_from_file_or_subfolder_name(spark, tmp_path):
    folder = tmp_path / "towns" / "today"
    for name in (
        "a/towns/part-0.csv",
        "b/towns_old_7.xlsx",
        "c/towns.csv",
        "d/townsfolk.csv",
    ):
        (folder / name).parent.mkdir(parents=True)
        (folder / name).write_text(f"id,name\n1,{name[0]}")
    delivery = DeliveryFolder(spark, str(folder), ["towns", "towns_old"])
    decoded_df = delivery.store_decoded(
        FileLayout(TOWNS, TextFormat()), f"{tmp_path}/decoded"
    )
    assert_rows(decoded_df.select("file_id", "name"), [(1, "a"), (3, "c")])
    assert delivery.ignored == [f"{folder}/d/townsfolk.csv"]


def test_read_extract_preserves_order_across_files_and_splits(spark, tmp_path):
    for name, ids in (
        ("a.csv", range(100)),
        ("b.csv", range(100, 3000)),
        ("c.csv", range(3000, 3500)),
    ):
        (tmp_path / name).write_bytes(
            ("Id,Town Name\n" + "".join(f"{n},Perú\n" for n in ids)).encode("latin-1")
        )
    with session_settings(spark, SMALL_SPLITS_CONF):
        extract_df = delimited.read_extract(spark, str(tmp_path), ["id", "name"])
        assert extract_df.orderBy("_seq").drop("_seq").collect() == [
            (n, "Perú") for n in range(3500)
        ]
    with pytest.raises(DataQualityError):
        delimited.read_extract(spark, str(tmp_path), ["id"])


@pytest.mark.parametrize("text_format", [model.CSV, model.PIPE_DELIMITED])
def test_export_round_trips_special_characters(table, tmp_path, text_format):
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product('a,|"\\\n\r #\t\0😀', repeat=size)
    ]
    timestamp = datetime(2015, 3, 8, 2, 30, 0, 120000)
    amount = Decimal("-0.0001")
    rows = [
        (text, n, timestamp, amount, 1e-300, text) for n, text in enumerate(texts)
    ] + [(None,) * 6]
    source_df = table(
        "first string, id long, at timestamp_ntz, amount decimal(12,4), x double, last string",
        *rows,
    )
    exported_df = exports.export_sorted(source_df, ["id"], str(tmp_path), text_format)
    assert exported_df.orderBy("_seq").drop("_seq").collect() == rows


def test_export_overwrites_previous_output_and_sorts_across_files(spark, tmp_path):
    exports.export_sorted(spark.range(-9, 0), ["id"], str(tmp_path))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exports.export_sorted(spark.range(500).repartition(3), ["id"], str(tmp_path))
    file_lines = [file.read_text().split() for file in sorted(tmp_path.glob("*.csv"))]
    assert len(file_lines) > 1 and {lines[0] for lines in file_lines} == {"id"}
    assert [int(line) for lines in file_lines for line in lines[1:]] == list(range(500))


def test_counts_out_of_order_rows_within_and_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,a\n3,a\n2,a\n,a\n")
    (tmp_path / "b.csv").write_text("id,name\n9,a\n9,a\n")
    assert_rows(
        delimited.count_out_of_order(
            delimited.read_delimited(spark, str(tmp_path), TOWNS.schema), ["id"]
        ),
        [(2,)],
    )


def test_batch_publish_is_atomic_and_idempotent(spark, table, tmp_path):
    def fail_validation(staged_df):
        assert staged_df.count() == 1
        raise DataQualityError("refused")

    towns = BatchTable(spark, str(tmp_path), TOWNS.schema)
    with pytest.raises(DataQualityError):
        towns.publish(2, table("id long, name string", (0, "draft")), fail_validation)
    assert towns.read().isEmpty()
    for batch_id, name in ((2, "Ulm"), (10, "Bonn"), (10, "again")):
        towns.publish(batch_id, table("id long, name string", (batch_id, name)))
    assert_rows(towns.read(), [(2, "Ulm"), (10, "Bonn")])
    assert_rows(towns.read_latest(), [(10, "Bonn")])


@pytest.fixture
def counters(spark, table, tmp_path):
    df = table("n int, month int", (0, 1), (0, 2), (0, 2))
    counter_table = PartitionedTable(spark, str(tmp_path), df.schema)
    counter_table.replace(df)
    return counter_table


def increment(rows):
    return rows.withColumn("n", col("n") + 1)


def test_update_rewrites_only_affected_files(counters, tmp_path):
    unaffected_files = sorted((tmp_path / "month=1").iterdir())
    written_files = counters.update(counters.located().filter("month = 2"), increment)
    assert_rows(counters.read_files(written_files), [(1, 2), (1, 2)])
    assert_rows(counters.read(), [(0, 1), (1, 2), (1, 2)])
    assert sorted((tmp_path / "month=1").iterdir()) == unaffected_files
    assert not list((tmp_path / "_updates").iterdir())


@pytest.mark.parametrize("moves", range(4))
def test_update_interrupted_during_file_swap_is_applied_exactly_once(
    counters, monkeypatch, moves
):
    original_move = folders.move
    remaining_moves = iter(range(moves))

    def move_or_fail(*args):
        if next(remaining_moves, None) is None:
            raise ConnectionError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(folders, "move", move_or_fail)
        counters.update(counters.located(), increment)
    counters.finish_updates()
    counters.update(counters.located(), increment)
    counters.finish_updates()
    assert_rows(counters.read(), [(2, 1), (2, 2), (2, 2)])
