"""Small synthetic source tables populated with edge-case values for the tests.

The tables satisfy only the constraints the sources guarantee: their keys and a few non-null columns.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starwright import model
from starwright.sources.tables import SOURCE_TABLES
from starwright.spec import Field, FileLayout, TextFormat
from tests.workbooks import build_workbook

# The second run and several timestamps below fall in a daylight-saving gap in the test time zone.
RUN_TIMESTAMPS = [
    datetime(2015, 7, 1, 2),
    datetime(2016, 3, 13, 2, 30),
    datetime(2017, 7, 1, 2),
]
TIMES = [
    *RUN_TIMESTAMPS,
    datetime(2014, 12, 31, 23, 59, 59, 250000),
    datetime(2016, 3, 20, 2, 30),
    datetime(2016, 3, 15, 2, 30),
]
DATES = [
    *(
        "3/8/2015 2:30",
        "07/01/2015 02:00",
        "03/13/16 02:30",
        "3/13/2016 2:30",
        "12/03/2017 2:15",
    ),
    *(
        "1/12/2014 8:00",
        "02/29/16 00:00",
        "11/11/2017 23:59",
        "1/1/31 0:00",
        "12/12/2017 12:12",
    ),
    *(
        "31/02/2017 10:00",
        "1/1/2015 24:00",
        " 1/1/2015 1:00",
        "1/1/2015 1:00\n",
        "001/1/2015 1:00",
        "soon",
        "",
    ),
]
WORDS = [
    "",
    " ",
    "Ann",
    "ann ",
    "\u00a0ANN\t",
    "Ann Lee",
    "José",
    "李",
    "a😀b",
    'q"t',
    "a,b|c",
    "b\\n",
    "l\r\nf",
    "#1",
    "<&>\x01",
]
PLACES = ["España", "españa", "España ", "Alemania", "Germany", "Francia", ""]
TEXTS = {
    "order_date": DATES,
    "shipping_date": DATES,
    "customer_first_name": [
        "Ann",
        "ann ",
        "\u00a0ANN\t",
        "Ann Lee",
        "Annlee",
        "Wu",
        "",
    ],
    "customer_last_name": ["Wu", "WU\u2003", "Ann", " "],
    "customer_segment": [
        "Consumer",
        "Corporate",
        " Corporate\u00a0",
        "corporate",
        "Home Office",
    ],
    "customer_street": [
        "10 Route 66",
        "12B\tOak",
        "Luna\u00a07",
        "123",
        "12AB Oak",
        " ",
        "٣ Elm",
        "1 a\nb",
        "a\nb 1",
        "a\n1",
    ],
    "customer_street_name": ["Oak", " OAK"],
    "customer_house_number": ["1"],
    "customer_city": ["Lyon", "lyon", "x" * 31],
    "customer_zipcode": ["00725"],
    "customer_state": ["L’Ain"],
    "customer_country": ["France"],
    "order_country": PLACES,
    "order_region": PLACES,
    "market": ["Europe", "europe", "LATAM", ""],
    "shipping_mode": ["Same Day", "First Class"],
    "delivery_status": [
        "Late delivery",
        "late delivery",
        "Shipping canceled",
        "Shipping on time",
    ],
    "order_status": ["COMPLETE", "SUSPECTED_FRAUD"],
}
VALUES = {
    "bigint": [1, 1, 1, 1, *range(-1, 14)],
    "int": [0, 1, 2, 5, -3],
    "smallint": [0, 1],
    "double": [0.0, -0.0, 0.25, 2.0, -17.5, 1024.125],
    "decimal(10,2)": [Decimal("0.00"), Decimal("9.90")],
    "decimal(12,4)": [Decimal("0.0001"), Decimal("-99999999.9999"), Decimal("12.5")],
    "timestamp_ntz": TIMES,
}
INVALID_FIELD_VALUES = [
    "x",
    "2.7",
    " 1",
    "+1",
    "1e999",
    "NaN",
    "256",
    "-1",
    "9" * 19,
    "2015-02-30 00:00:00",
    "w" * 501,
]


def _generate_value(rng: Random, field: Field, nullable: bool = True) -> object:
    if nullable and rng.random() < 0.08:
        return None
    if field.name == "order_item_id":
        return rng.choice([1, rng.randrange(60), rng.randrange(60)])
    data_type = field.type.simpleString()
    return rng.choice(
        TEXTS.get(field.name, WORDS) if data_type == "string" else VALUES[data_type]
    )


def _generate_text_file(rng: Random, layout: FileLayout) -> bytes:
    def generate_line() -> str:
        values = [_generate_value(rng, field) for field in layout.table.fields]
        fields = [
            "" if value is None else " ".join(str(value).splitlines())
            for value in values
        ]
        if rng.random() < 0.25:
            fields[rng.randrange(len(fields))] = rng.choice(INVALID_FIELD_VALUES)
        fields = rng.choices([fields, fields[1:], [*fields, ""], []], [20, 1, 1, 1])[0]
        if not layout.format.quoted:
            return layout.format.separator.join(fields)
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [
        layout.format.separator.join(layout.table.columns),
        *(generate_line() for _ in range(20)),
    ]
    line_ending = rng.choice(["\n", "\r\n"])
    return (line_ending.join(lines) + rng.choice(["", line_ending])).encode(
        layout.format.encoding, "replace"
    )


def _generate_workbook_file(rng: Random, layout: FileLayout) -> bytes:
    fields = rng.sample(layout.table.fields, len(layout.table.fields))
    rows = [[_generate_value(rng, field) for field in fields] for _ in range(30)]
    for row in rng.sample(rows, 8):
        row[rng.randrange(len(row))] = rng.choice(
            ["7", "", 2.7, 3e9, 2.0**63, -(2.0**63)]
        )
    sheets = {
        "Notes": [["note"]],
        layout.format.sheet: [[field.name for field in fields], [], *rows],
    }
    return build_workbook(sheets, inline=rng.random() < 0.5)


def _generate_landing_files(rng: Random) -> list[dict]:
    files = [("invoices", b"of no known entity")]
    for entity, layout in model.FILE_LAYOUTS.items():
        generate_file = (
            _generate_text_file
            if isinstance(layout.format, TextFormat)
            else _generate_workbook_file
        )
        intact = generate_file(rng, layout)
        corrupted = [
            b"",
            intact[: len(intact) // 2],
            intact.split(b"\n")[0],
            b"\n" + intact,
            intact + b"\x81",
        ]
        files += [
            (entity, content)
            for content in (intact, generate_file(rng, layout), *corrupted)
        ]
    rng.shuffle(files)
    return [
        {
            "file_id": i * 7,
            "entity": entity,
            "file_name": entity,
            "received_at": RUN_TIMESTAMPS[0],
            "content": content,
        }
        for i, (entity, content) in enumerate(files)
    ]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write one Parquet file per source table."""
    rng = Random(seed)

    def generate_position_keys(column: str, count: int) -> list[dict]:
        return [
            {column: n, "run_at": rng.choice(RUN_TIMESTAMPS)}
            for n in rng.sample(range(-5, 10**12), count)
        ]

    def generate_ids(column: str, count: int) -> list[dict]:
        return [{column: n} for n in range(count) if n == 1 or rng.random() < 0.85]

    def generate_snapshot_keys(column: str) -> list[dict]:
        return [
            row | {"run_at": run_at}
            for run_at in RUN_TIMESTAMPS
            for row in rng.sample(generate_ids(column, 13), 7)
        ]

    rows_by_table = {
        "wide_extract": generate_position_keys("line_no", 80),
        "src_customers": generate_snapshot_keys("customer_id"),
        "src_customer_addresses": generate_position_keys("line_no", 70),
        "src_categories": generate_ids("category_id", 10),
        "src_products": generate_snapshot_keys("product_card_id"),
        "src_orders": generate_ids("order_id", 30),
        "src_order_addresses": generate_position_keys("line_no", 24),
        "src_order_items": generate_position_keys("row_no", 120),
        "src_shipments": generate_ids("order_id", 25),
        "completion_feed": [
            {"received_at": rng.choice(TIMES) + timedelta(hours=rng.choice([0, 48]))}
            for _ in range(120)
        ],
        "place_lookup": [
            {"spanish_name": "España", "english_name": "Spain"},
            {"spanish_name": "Alemania", "english_name": "Germany"},
            {"spanish_name": "Germany", "english_name": "Twice translated"},
            {"spanish_name": "Francia", "english_name": None},
        ],
        "landing_files": _generate_landing_files(rng),
    }
    for table_name, rows in rows_by_table.items():
        spec = SOURCE_TABLES[table_name]
        enforces_not_null = table_name in (
            "src_categories",
            "src_products",
            "src_orders",
        )
        for row in rows:
            for field in spec.fields:
                if field.name not in row:
                    row[field.name] = _generate_value(
                        rng, field, nullable=not (enforces_not_null and field.required)
                    )
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(spec.schema)),
            output_dir / f"{table_name}.parquet",
        )
