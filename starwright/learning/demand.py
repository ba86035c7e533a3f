"""Daily demand forecasting per department."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starwright.learning.linear import LinearModel, yearly_fourier_terms
from starwright.operators.summaries import total
from starwright.session import checkpoint

# Each department has its own baseline. Weekday effects, yearly seasonality and trend are pooled,
# so small departments benefit from the data of larger ones.
DEMAND_MODEL = LinearModel(
    "poisson",
    {"department": "department_id", "weekday": "weekday(calendar_date)"},
    [
        "day_no / 365.25",
        *yearly_fourier_terms("dayofyear(calendar_date) / 365.25", harmonics=2),
    ],
    level="department",
)


def aggregate_daily_units(
    lines: DataFrame, departments: DataFrame, start: date, end: date
) -> DataFrame:
    """Sum order line quantities by ``department_id`` and ``calendar_date``, zero-filling missing days."""
    date_spine_df = (
        departments.select("department_id")
        .distinct()
        .selectExpr(
            "*",
            f"posexplode(sequence(DATE '{start}', DATE '{end}')) AS (day_no, calendar_date)",
        )
    )
    join_keys = ["department_id", "calendar_date"]
    units_df = lines.groupBy(*join_keys).agg(
        total("order_item_quantity").alias("actual_units")
    )
    return date_spine_df.join(units_df, join_keys, "left").fillna({"actual_units": 0})


def forecast_demand(daily_df: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train on :func:`aggregate_daily_units` rows before ``cutoff`` and forecast the remaining days."""
    daily_df = checkpoint(daily_df)
    is_train = expr(f"calendar_date < DATE '{cutoff}'")
    # Returns can exceed a day's sales, so clip the label at zero to keep demand non-negative.
    DEMAND_MODEL.train(
        daily_df.filter(is_train), "greatest(actual_units, 0)", f"{folder}/model"
    )
    forecast_df = DEMAND_MODEL.score(
        daily_df.filter(~is_train), f"{folder}/model", "forecast_units"
    )
    return forecast_df.drop("day_no")
