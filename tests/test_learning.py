"""Tests for ML model accuracy on the holdout period and for data leakage."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from starwright.learning import demand, predictions, segments
from starwright.queries import learning
from starwright.queries.shared_sql import STAGING_CTES
from starwright.session import session_settings
from tests.compare import assert_matches_sql, assert_rows, connect_duckdb

ACTUAL_HOURS_SQL = f"""
WITH {STAGING_CTES}
SELECT order_item_id, date_diff('hour', order_time, completed_at) AS actual_hours
FROM lines JOIN timed_orders USING (order_id) LEFT JOIN completions USING (order_item_id)
"""

# Reference SQL for each query's columns except the last, which holds the model output.
KNOWN_COLUMNS = {
    learning.predict_late_delivery: f"""
        WITH {STAGING_CTES} SELECT order_id, delivery_status = 'Late delivery' AS is_late
        FROM timed_orders JOIN src_shipments USING (order_id)
        WHERE order_time >= '2017-07-01' AND is_late IS NOT NULL""",
    learning.predict_suspected_fraud: f"""
        WITH {STAGING_CTES} SELECT order_id, order_status = 'SUSPECTED_FRAUD' AS is_fraud
        FROM timed_orders WHERE order_time >= '2017-07-01' AND is_fraud IS NOT NULL""",
    learning.predict_process_hours: f"{ACTUAL_HOURS_SQL} WHERE order_time >= '2017-07-01'",
    learning.forecast_department_demand: f"""
        WITH {STAGING_CTES}, sold AS (
            SELECT department_id, order_time::DATE AS calendar_date, order_item_quantity AS units
            FROM lines JOIN timed_orders USING (order_id)
            JOIN latest_products ON product_card_id = product_id_rfid
        )
        SELECT department_id, calendar_date, coalesce(sum(units), 0)::BIGINT AS actual_units
        FROM (SELECT DISTINCT department_id, DATE '2017-11-01' + unnest(range(92))::INT AS calendar_date
              FROM src_categories)
        LEFT JOIN sold USING (department_id, calendar_date) GROUP BY ALL""",
    learning.cluster_customers: f"""
        WITH {STAGING_CTES}
        SELECT order_customer_id AS customer_id,
               date_diff('day', max(order_time), max(max(order_time)) OVER ())::INT AS recency_days,
               count(DISTINCT order_id) AS order_count, coalesce(sum(order_item_total), 0) AS net_sales
        FROM timed_orders LEFT JOIN lines USING (order_id)
        WHERE order_time IS NOT NULL GROUP BY order_customer_id""",
}


@pytest.fixture
def run(spark, large_sample_folder):
    """Run a query, check its non-model columns against the reference SQL, and return a pandas DataFrame."""

    def run_and_validate(query, folder=large_sample_folder):
        result = query(spark, folder)
        assert_matches_sql(
            result.drop(result.columns[-1]),
            KNOWN_COLUMNS[query],
            connect_duckdb(folder),
        )
        result_pdf = result.toPandas()
        assert (
            np.isfinite(result_pdf.iloc[:, -1]).all()
            and (result_pdf.iloc[:, -1] >= 0).all()
        )
        return result_pdf

    return run_and_validate


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("query", KNOWN_COLUMNS, ids=lambda query: query.__name__)
def test_every_edge_case_row_gets_a_prediction(run, odd_folder, query):
    assert len(run(query, odd_folder)) > 0


def test_late_delivery_model_meets_auc_threshold(run):
    scored = run(learning.predict_late_delivery)
    assert scored.late_probability.max() <= 1
    assert area_under_roc(scored.is_late, scored.late_probability) >= 0.72


def test_fraud_model_meets_auc_threshold(run):
    scored = run(learning.predict_suspected_fraud)
    assert scored.fraud_score.max() <= 1
    assert area_under_roc(scored.is_fraud, scored.fraud_score) >= 0.79


def test_process_hours_model_beats_median_baseline(run, large_sample_folder):
    scored = run(learning.predict_process_hours).dropna()
    training_median = (
        connect_duckdb(large_sample_folder)
        .sql(f"{ACTUAL_HOURS_SQL} WHERE order_time < '2017-07-01'")
        .df()
        .actual_hours.median()
    )
    mae = (scored.actual_hours - scored.predicted_hours).abs().mean()
    assert mae <= 0.85 * (scored.actual_hours - training_median).abs().mean()


def test_forecast_beats_department_mean_baseline(run, large_sample_folder):
    forecast = run(learning.forecast_department_demand)
    means = connect_duckdb(large_sample_folder).sql(f"""
        WITH {STAGING_CTES} SELECT department_id, sum(order_item_quantity) / (DATE '2017-11-01' - DATE '2015-01-01')
        FROM lines JOIN timed_orders USING (order_id)
        JOIN latest_products ON product_card_id = product_id_rfid
        WHERE order_time >= '2015-01-01' AND order_time < '2017-11-01' GROUP BY ALL
    """)
    baseline_error = np.linalg.norm(
        forecast.actual_units - forecast.department_id.map(dict(means.fetchall()))
    )
    assert (
        np.linalg.norm(forecast.actual_units - forecast.forecast_units)
        <= 0.85 * baseline_error
    )


def test_clusters_are_compact_and_ordered_by_net_sales(run):
    customers = run(learning.cluster_customers)
    log_rfm = np.log1p(customers[list(segments.RFM_COLUMNS)].clip(lower=0))
    points = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = points.groupby(customers.cluster_id).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.net_sales.is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(points)), customers.cluster_id].sum()
        <= 0.4 * (points**2).to_numpy().sum()
    )
    assert (distances.argmin(axis=1) == customers.cluster_id).mean() >= 0.95


@pytest.mark.parametrize("expected", [{}, {-5.0: 0, 0.0: 0}, {-5.0: 0, 0.0: 0, 9.0: 1}])
def test_segmentation_handles_fewer_distinct_points_than_clusters(table, expected):
    customers = table(
        "recency_days int, order_count long, net_sales double",
        *[(0, 1, x) for x in expected],
    )
    assert_rows(
        segments.segment_customers(customers).select("net_sales", "cluster_id"),
        expected.items(),
    )


def test_holdout_labels_do_not_leak_into_fraud_scores(spark, tmp_path):
    def score_orders(holdout_status):
        orders = spark.range(200).selectExpr(
            "id AS order_id",
            "make_timestamp_ntz(2016 + int(id div 100), 1, 1, 0, 0, 0) AS order_time",
            "if(id = 199, 'UNSEEN', string(id % 2)) AS transaction_type",
            "10 AS sales_amount",
            "int(NULL) AS customer_total_sales",
            f"if(id >= 100, '{holdout_status}', if(id % 2 = 0, 'SUSPECTED_FRAUD', 'CLOSED')) AS order_status",
        )
        scored = predictions.predict_suspected_fraud(
            orders, datetime(2017, 1, 1), str(tmp_path)
        )
        return dict(scored.select("order_id", "fraud_score").collect())

    scores = score_orders("CLOSED")
    assert scores[100] > scores[199] > scores[101]
    assert score_orders("SUSPECTED_FRAUD") == pytest.approx(scores)
    assert_rows(spark.read.parquet(f"{tmp_path}/quality"), [(100, 0, None)])


def test_holdout_actuals_do_not_leak_into_forecast(table, tmp_path):
    empty_lines = table(
        "department_id long, calendar_date date, order_item_quantity int"
    )
    days = demand.aggregate_daily_units(
        empty_lines,
        table("department_id long", (1,)),
        date(2015, 1, 1),
        date(2017, 1, 9),
    )
    units_sql = "CASE WHEN day_no = 200 THEN -1L WHEN year(calendar_date) < 2017 THEN 10 ELSE 9999 END"
    daily_units = days.withColumn("actual_units", expr(units_sql))
    forecast = demand.forecast_demand(daily_units, date(2017, 1, 1), str(tmp_path))
    assert [row.forecast_units for row in forecast.collect()] == pytest.approx(
        [10] * 9, rel=0.02
    )


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [
        (
            predictions.predict_late_delivery,
            "if({slow}, 'Late delivery', 'Shipping on time') AS delivery_status",
        ),
        (predictions.predict_process_hours, "if({slow}, 90, 10) AS actual_hours"),
    ],
)
def test_delivery_predictions_have_no_target_leakage(spark, tmp_path, predict, outcome):
    def score_orders(holdout_slow_sql):
        slow_sql = f"if(id >= 1000, {holdout_slow_sql}, id % 2 = 0 AND id % 10 > 0)"
        orders = spark.range(2000).selectExpr(
            *(f"id AS {name}" for name in ("order_id", "order_item_id")),
            *(f"'Europe' AS {name}" for name in ("market", "order_region")),
            *(
                f"2 AS {name}"
                for name in ("scheduled_shipping_days", "order_item_quantity")
            ),
            *(
                f"int({slow_sql}) AS {name}"
                for name in ("late_delivery_risk", "actual_shipping_days")
            ),
            "make_timestamp_ntz(2016 + int(id div 1000), 1, 1, 0, 0, 0) AS order_time",
            "string(id % 2) AS shipping_mode",
            outcome.format(slow=slow_sql),
        )
        return {
            row[0]: row[-1]
            for row in predict(orders, datetime(2017, 1, 1), str(tmp_path)).collect()
        }

    scores = score_orders("true")
    assert scores[1000] > scores[1001]
    assert score_orders("id % 2 = 1") == pytest.approx(scores)


def test_forecast_fits_each_department_at_high_cardinality(spark, table, tmp_path):
    empty_lines = table(
        "department_id long, calendar_date date, order_item_quantity int"
    )
    days = demand.aggregate_daily_units(
        empty_lines,
        spark.range(1500).toDF("department_id"),
        date(2016, 1, 1),
        date(2017, 1, 3),
    )
    daily_units = days.withColumn(
        "actual_units", expr("if(department_id % 2 = 0, 10L, 1000L)")
    )
    forecast = demand.forecast_demand(
        daily_units, date(2017, 1, 1), str(tmp_path)
    ).toPandas()
    assert forecast.forecast_units.to_numpy() == pytest.approx(
        forecast.actual_units.to_numpy(), rel=0.01
    )


def test_area_under_roc_distinguishes_tiny_scores_across_partitions(spark):
    scored = spark.range(3000).selectExpr(
        "id % 7 < id div 600 AS y", "id div 3 * 1e-12 AS p"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        auc = predictions.area_under_roc(scored, "y", "p").first().area_under_roc
    assert auc == pytest.approx(
        area_under_roc(scored.toPandas().y, scored.toPandas().p)
    )


def test_area_under_roc_counts_ties_as_half(table):
    scored = table(
        "y boolean, p double", (True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)
    )
    assert_rows(predictions.area_under_roc(scored, "y", "p"), [(2, 2, 0.875)])
