"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit

from starwright.functions.sql import array_of
from starwright.operators.summaries import total
from starwright.session import checkpoint, map_concurrently

RFM_COLUMNS = ("recency_days", "order_count", "net_sales")
SEEDS = (1, 2, 3, 4)
# Number of training grid cells per standard deviation.
_GRID_RESOLUTION = 20
_GRID_PARTITIONS = 2


def compute_customer_rfm(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute recency, order count and net sales per customer, ignoring orders with no ``order_time``."""
    sales_df = lines.groupBy("order_id").agg(F.sum("order_item_total").alias("sales"))
    customers = checkpoint(
        orders.dropna(subset=["order_time"])
        .join(sales_df, "order_id", "left")
        .groupBy(col("order_customer_id").alias("customer_id"))
        .agg(
            F.max("order_time").alias("last_order"),
            count("*").alias("order_count"),
            total("sales").alias("net_sales"),
        )
    )
    recency = datediff(customers.agg(F.max("last_order")).scalar(), "last_order")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *RFM_COLUMNS
    )


def segment_customers(customers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add ``cluster_id`` using k-means on standardised log RFM features, numbered by ascending spend.

    Centroids are fitted on a fine grid of weighted points, whose size does not grow with the number
    of customers. The lowest-cost model across several seeds assigns each customer to the nearest centroid.
    """
    log_exprs = [f"log1p(greatest({column}, 0))" for column in RFM_COLUMNS]
    moments = customers.selectExpr(
        *(f"array(avg({x}), stddev_pop({x}))" for x in log_exprs)
    ).first()
    z_scores = [
        f"({x} - {mean}D) / {sd}D" if sd else "0D"
        for x, (mean, sd) in zip(log_exprs, moments)
    ]
    cell = expr(
        array_of(f"floor({z_score} * {_GRID_RESOLUTION})" for z_score in z_scores)
    ).alias("cell")
    cells_df = customers.groupBy(cell).agg(
        array_to_vector(
            expr(array_of(f"avg({z_score})" for z_score in z_scores))
        ).alias("features"),
        count("*").alias("weight"),
    )
    # Fix the partitioning and sort order so that seeded initialisation is independent of the input layout.
    grid_df = checkpoint(
        cells_df.repartition(_GRID_PARTITIONS, "cell").sortWithinPartitions("cell")
    )
    num_segments = min(num_segments, grid_df.count())
    if num_segments < 2:
        return customers.withColumn("cluster_id", lit(0))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, weightCol="weight", maxIter=40, tol=0.005
        ).fit(grid_df)

    best_model = min(
        map_concurrently(customers.sparkSession, fit, SEEDS),
        key=lambda m: m.summary.trainingCost,
    )
    centroid_spend = [
        centroid[RFM_COLUMNS.index("net_sales")]
        for centroid in best_model.clusterCenters()
    ]
    ids_by_spend = sorted(range(len(centroid_spend)), key=centroid_spend.__getitem__)
    clustered_df = best_model.transform(
        customers.withColumn("features", array_to_vector(expr(array_of(z_scores))))
    )
    cluster_id = f"int(array_position({array_of(map(str, ids_by_spend))}, prediction) - 1) AS cluster_id"
    return clustered_df.selectExpr(*customers.columns, cluster_id)
