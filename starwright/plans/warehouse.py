"""Star schema definition and storage: the order item fact table and its five dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from starwright import model
from starwright.model import bigint, integer, text, timestamp
from starwright.operators import facts
from starwright.operators.batches import BatchKeys
from starwright.operators.constraints import refusals_as_errors, require_no_violations
from starwright.operators.dimensions import CALENDAR_SCHEMA, calendar_key
from starwright.operators.history import HistorySpec, check_history, scd2_merge
from starwright.operators.joins import flatten_hierarchy
from starwright.operators.rows import create_empty_df, first_per_key, union_all
from starwright.plans.runs import LoadLog
from starwright.sources import folders
from starwright.sources.parquet import BatchTable, ParquetTable, PartitionedTable
from starwright.spec import Field, TableSpec

# Passwords are deliberately excluded from the warehouse.
DIM_CUSTOMER = HistorySpec(
    key="customer_key",
    natural_key=bigint("customer_id"),
    tracked=(
        *model.CUSTOMERS.pick("customer_segment"),
        *model.CUSTOMER_ADDRESSES.fields[1:],
    ),
    overwritten=model.CUSTOMERS.pick(
        "customer_first_name", "customer_last_name", "customer_email"
    ),
)

# Customer SCD Type 2 spec for jobs without address data.
SEGMENT_HISTORY = HistorySpec(
    key="customer_key",
    natural_key=bigint("customer_id"),
    tracked=model.CUSTOMERS.pick("customer_segment"),
    overwritten=model.CUSTOMERS.pick("customer_email"),
)

DIM_PRODUCT = HistorySpec(
    key="product_key",
    natural_key=bigint("product_card_id"),
    tracked=model.PRODUCTS.pick("product_price"),
    overwritten=(
        *model.PRODUCTS.pick("product_name", "product_status"),
        *model.CATEGORIES.pick("category_name"),
        *model.DEPARTMENTS.pick("department_name"),
    ),
)

# The product dimension without its descriptive (Type 1) columns.
PRICE_HISTORY = HistorySpec(
    DIM_PRODUCT.key, DIM_PRODUCT.natural_key, DIM_PRODUCT.tracked
)

LOCATION_COLUMNS = [
    "order_city",
    "order_state",
    "order_country",
    "order_region",
    "market",
]
DIM_LOCATION = TableSpec(
    "dim_location",
    (
        bigint("location_key"),
        *model.ORDER_ADDRESSES.pick(*LOCATION_COLUMNS),
        timestamp("first_run_at"),
    ),
)

SHIPMENT_COLUMNS = ["shipping_mode", "delivery_status"]
DIM_SHIPMENT = TableSpec(
    "dim_shipment",
    (
        bigint("shipment_key"),
        *model.SHIPMENTS.pick(*SHIPMENT_COLUMNS, "late_delivery_risk"),
    ),
)

FACT_PARTITION = "order_month"
FACT_ORDER_ITEM = TableSpec(
    "fact_order_item",
    (
        *model.ORDER_ITEMS.fields,
        # Stored alongside the surrogate key so that late-arriving customers can still be linked.
        bigint("order_customer_id"),
        *map(bigint, ["customer_key", "product_key", "location_key", "shipment_key"]),
        *map(integer, ["order_date_key", "shipping_date_key"]),
        timestamp(facts.CREATE_TIME_COLUMN),
        timestamp(facts.COMPLETE_TIME_COLUMN),
        bigint(facts.PROCESS_HOURS_COLUMN),
        timestamp(facts.COMPLETION_RECEIVED_COLUMN),
        timestamp("loaded_at"),
        integer(FACT_PARTITION),
    ),
)

CLEANING_CHECKS = TableSpec(
    "cleaning_checks",
    (
        timestamp("run_at"),
        *map(text, ["table_name", "column_name", "reason"]),
        Field("measure", DoubleType()),
        Field("still_holds", BooleanType()),
    ),
)


def fact_partition(order_time: Column) -> Column:
    """Return the order month as yyyyMM, or -1 outside the calendar range to bound the partition count."""
    return floor(calendar_key(order_time) / 100).cast("int")


class HistoryTable:
    """A persisted SCD Type 2 dimension.

    Each merge publishes one batch containing the versions it closed and all open versions (for a
    partial merge, only those of the merged members). Closed history is therefore never rewritten, and
    a failed or interrupted merge leaves the dimension unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, spec: HistorySpec) -> None:
        self.spec = spec
        schema = StructType([*spec.schema, StructField("is_open", BooleanType())])
        self._merges = BatchTable(spark, path, schema, partition_by=("is_open",))

    def current(self, members: BatchKeys | None = None) -> DataFrame:
        """Read the open versions. Filtering by ``members`` may also return other members."""
        batch_dfs = []
        for age, batch in enumerate(reversed(self._merges.batches())):
            open_df = (
                self._merges.read_batches([batch]).filter("is_open").drop("is_open")
            )
            batch_dfs.append(
                (open_df if members is None else members.narrow(open_df)).withColumn(
                    "_age", lit(age)
                )
            )
            if not folders.exists(self._merges.spark, self._partial_marker(batch)):
                break
        if not batch_dfs:
            return create_empty_df(self._merges.spark, self.spec.schema)
        latest = (
            batch_dfs[0]
            if len(batch_dfs) == 1
            else first_per_key(union_all(batch_dfs), [self.spec.id], ["_age"])
        )
        return latest.drop("_age")

    def read(self) -> DataFrame:
        """Read all versions."""
        return self._closed().unionByName(self.current())

    def merge(
        self, snapshots: DataFrame, batch: int | None = None, partial: bool = False
    ) -> None:
        """Merge snapshot rows and publish the result if its keys and open versions pass validation.

        ``batch`` must increase with each merge and makes the call idempotent. A ``partial`` merge reads
        and writes only the members in ``snapshots``, whose IDs must be integers. Each partial merge adds
        read overhead until the next full merge.
        """
        published = self._merges.batches()
        if batch is None:
            batch = published[-1] + 1 if published else 0
        elif batch in published:
            return
        elif published and batch < published[-1]:
            raise ValueError(
                f"batch {batch} is older than the last merge, {published[-1]}"
            )

        def audit(staged_df: DataFrame) -> None:
            # Closed versions were validated on write, so only a new key can collide with one.
            new_versions = staged_df.filter(
                col("recorded_at") >= snapshots.agg(F.min("run_at")).scalar()
            )
            collision_candidates = BatchKeys(new_versions, self.spec.key).narrow(
                self._closed()
            )
            dimension = collision_candidates.unionByName(staged_df.drop("is_open"))
            require_no_violations(
                check_history(dimension, self.spec), "the merged dimension is unsound"
            )

        if partial:
            folders.create_marker(self._merges.spark, self._partial_marker(batch))
        members = BatchKeys(snapshots, self.spec.id) if partial else None
        merged = scd2_merge(self.current(members), snapshots, self.spec)
        with refusals_as_errors():
            self._merges.publish(
                batch, merged.selectExpr("*", "scd_end_date IS NULL AS is_open"), audit
            )

    def _partial_marker(self, batch: int) -> str:
        return f"{self._merges.path}/_partial/{batch}"

    def _closed(self) -> DataFrame:
        return self._merges.read().filter("NOT is_open").drop("is_open")


class Warehouse:
    """Stateless access to the tables in a warehouse folder. Everything is read from storage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.customers = HistoryTable(spark, f"{folder}/dim_customer", DIM_CUSTOMER)
        self.products = HistoryTable(spark, f"{folder}/dim_product", DIM_PRODUCT)
        self.locations = ParquetTable(
            spark, f"{folder}/dim_location", DIM_LOCATION.schema
        )
        self.shipments = ParquetTable(
            spark, f"{folder}/dim_shipment", DIM_SHIPMENT.schema
        )
        self.calendar = ParquetTable(spark, f"{folder}/dim_date", CALENDAR_SCHEMA)
        self.fact = PartitionedTable(
            spark, f"{folder}/fact_order_item", FACT_ORDER_ITEM.schema
        )
        self.cleaning_checks = BatchTable(
            spark, f"{folder}/cleaning_checks", CLEANING_CHECKS.schema
        )
        self.log = LoadLog(spark, f"{folder}/load_log")

    @classmethod
    def existing(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Open a warehouse, requiring a completed load so that a wrong path is not read as empty."""
        warehouse = cls(spark, folder)
        if not warehouse.log.completed():
            raise FileNotFoundError(f"no warehouse has been loaded at {folder}")
        return warehouse

    def deliveries(self) -> DataFrame:
        """Read the fact table joined to the small location and shipment dimensions."""
        dimensions = [
            (self.locations.read(), ["location_key"]),
            (self.shipments.read(), ["shipment_key"]),
        ]
        return flatten_hierarchy(self.fact.read(), dimensions)

    def lines(self) -> DataFrame:
        """Join :meth:`deliveries` to the customer and product dimensions. A key of -1 yields nulls."""
        dimensions = [
            (
                table.read().select(
                    table.spec.key, table.spec.id, *table.spec.attributes
                ),
                [table.spec.key],
            )
            for table in (self.customers, self.products)
        ]
        return flatten_hierarchy(self.deliveries(), dimensions)
