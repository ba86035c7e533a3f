"""Source preparation: normalise one wide sales extract into nine cleaned entities.

Every entity except ``order_items`` is deduplicated by id, keeping the entire first row according
to ``order_by``. Nothing is aggregated: an order's amounts come from its first line. Derived
columns are computed after deduplication, once per entity row rather than once per line.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from starwright import model
from starwright.functions.text import split_street
from starwright.functions.times import (
    format_by_year,
    parse_timestamp,
    parse_timestamp_lenient,
)
from starwright.operators.columns import project
from starwright.operators.constraints import require_no_violations
from starwright.operators.emails import assign_emails
from starwright.operators.entities import extract_entity
from starwright.operators.rows import sort_by_key, union_all
from starwright.operators.summaries import count_rows, count_nulls, count_text_chars
from starwright.session import map_concurrently, temporary_folder
from starwright.sources.delimited import read_delimited, write_delimited
from starwright.sources.delivery import Delivery, store_decoded
from starwright.sources.landing import (
    RECORD_ORDER,
    get_rejected_records,
    get_valid_records,
)
from starwright.sources.parquet import overwrite_tables

logger = logging.getLogger(__name__)

DERIVED_COLUMNS = (
    "customer_email",
    "customer_street_name",
    "customer_house_number",
    "order_date",
    "shipping_date",
)


def departments(extract: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one row per department, with the store coordinates from its first row."""
    return extract_entity(extract, model.DEPARTMENTS.columns, order_by)


def categories(extract: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one row per category, with the department from its first row."""
    return extract_entity(extract, model.CATEGORIES.columns, order_by)


def products(extract: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one row per product, with the category and price from its first row."""
    return extract_entity(extract, model.PRODUCTS.columns, order_by)


def customers(extract: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one row per customer, replacing the masked email address with a generated one."""
    with_emails = assign_emails(
        extract_entity(extract, [*model.CUSTOMERS.columns, *order_by], order_by),
        key="customer_id",
        first_name="customer_first_name",
        last_name="customer_last_name",
        segment="customer_segment",
        order_by=order_by,
        email="customer_email",
    )
    return project(with_emails, model.CUSTOMERS.columns)


def customer_addresses(extract: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one address per customer, with the street split into name and house number."""
    source_columns = [
        column
        for column in model.CUSTOMER_ADDRESSES.columns
        if column not in DERIVED_COLUMNS
    ]
    street_name, house_number = split_street(col("customer_street"))
    addresses = extract_entity(
        extract, [*source_columns, "customer_street"], order_by
    ).withColumns(
        {"customer_street_name": street_name, "customer_house_number": house_number}
    )
    return project(addresses, model.CUSTOMER_ADDRESSES.columns)


def orders(
    extract: DataFrame, order_by: Sequence[str], strict: bool = False
) -> DataFrame:
    """Return one row per order, with its date in the order system's format for that year.

    An invalid date becomes null, or fails the job if ``strict``.
    """
    parse = parse_timestamp if strict else parse_timestamp_lenient
    order_date = format_by_year(parse(col("order_date")))
    return extract_entity(extract, model.ORDERS.columns, order_by).withColumn(
        "order_date", order_date
    )


def order_addresses(extract: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one delivery address per order."""
    return extract_entity(extract, model.ORDER_ADDRESSES.columns, order_by)


def order_items(extract: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return all order lines in source order, including duplicates."""
    return project(extract.orderBy(*order_by), model.ORDER_ITEMS.columns)


def shipments(extract: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one shipment per order. An invalid shipping date becomes null."""
    shipping_date = parse_timestamp_lenient(col("shipping_date"))
    deduplicated = extract_entity(extract, model.SHIPMENTS.columns, order_by)
    return deduplicated.withColumn("shipping_date", shipping_date)


ENTITY_BUILDERS: Mapping[str, Callable[[DataFrame, Sequence[str]], DataFrame]] = {
    "departments": departments,
    "categories": categories,
    "products": products,
    "customers": customers,
    "customer_addresses": customer_addresses,
    "orders": orders,
    "order_addresses": order_addresses,
    "order_items": order_items,
    "shipments": shipments,
}


def split_entities(
    extract: DataFrame,
    order_by: Sequence[str],
    entity_names: Sequence[str] = tuple(ENTITY_BUILDERS),
) -> dict[str, DataFrame]:
    """Normalise the extract into the named entities, all nine by default."""
    return {name: ENTITY_BUILDERS[name](extract, order_by) for name in entity_names}


def count_entities(entities: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per entity. ``with_email`` counts the customers with a non-empty email address."""
    counts = count_rows(entities, {"customers": col("customer_email") != ""})
    return counts.toDF("entity", "row_count", "with_email")


def find_invalid_order_dates(extract: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the lines whose non-null order date cannot be parsed as a month-first timestamp."""
    order_date = col("order_date")
    is_invalid = order_date.isNotNull() & parse_timestamp_lenient(order_date).isNull()
    return extract.filter(is_invalid).select(*order_by, "order_id", "order_date")


def prepare_sources(
    delivery: Delivery, output_path: str, strict: bool = False
) -> DataFrame:
    """Split the delivered extract into one folder of delimited files per entity.

    Malformed records, unreadable files and invalid order dates are recorded under
    ``<output_path>/quarantine``. If ``strict``, any of them fails the job before an entity is overwritten.
    Returns control totals per entity, computed from the written files.
    """
    with decoded_extract(delivery) as decoded:
        return write_entities(decoded, output_path, strict)


@contextmanager
def decoded_extract(delivery: Delivery) -> Iterator[DataFrame]:
    """Materialise the decoded extract as temporary Parquet, so each entity reads only its own columns."""
    with temporary_folder(delivery.sparkSession, "extract") as path:
        yield store_decoded(delivery, model.FILE_LAYOUTS["extract"], path)


def write_entities(
    decoded: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Write the entities and quarantine tables from a decoded extract. See :func:`prepare_sources`."""
    spark = decoded.sparkSession
    extract = get_valid_records(decoded)
    errors = {
        "records": get_rejected_records(decoded),
        "order_dates": find_invalid_order_dates(extract, RECORD_ORDER),
    }
    quarantine = overwrite_tables(errors, f"{output_path}/quarantine")
    if strict:
        require_no_violations(
            quarantine["records"].drop("raw_record"),
            "the extract cannot be read in full",
        )
        require_no_violations(quarantine["order_dates"], "invalid order date")

    def write_entity(name: str) -> DataFrame:
        entity = ENTITY_BUILDERS[name](extract, RECORD_ORDER)
        if name != "order_items":
            entity = sort_by_key(entity, entity.columns[:1])
        text_format = model.PREPARED_LAYOUTS[name].format
        write_delimited(entity, f"{output_path}/{name}", text_format)
        return read_delimited(
            spark, f"{output_path}/{name}", entity.schema, text_format
        )

    written = dict(
        zip(ENTITY_BUILDERS, map_concurrently(spark, write_entity, ENTITY_BUILDERS))
    )
    customer_counts = count_entities({"customers": written["customers"]}).first()
    logger.info(
        "%d of %d customers got an email address",
        customer_counts.with_email,
        customer_counts.row_count,
    )
    return union_all(_compute_control_totals(name, df) for name, df in written.items())


def _compute_control_totals(entity_name: str, df: DataFrame) -> DataFrame:
    spec = model.ENTITIES[entity_name]
    source_columns = [
        column for column in spec.columns if column not in DERIVED_COLUMNS
    ]
    return df.agg(
        lit(entity_name).alias("entity"),
        expr("count(*) AS row_count"),
        expr(f"min({spec.id}) AS min_id"),
        expr(f"max({spec.id}) AS max_id"),
        count_nulls(source_columns).alias("null_cells"),
        count_text_chars(df, source_columns).alias("text_chars"),
    )
