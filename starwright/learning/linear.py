"""Generalised linear models on categorical and numeric features, trained once and loaded for scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starwright.functions.sql import array_of
from starwright.operators.joins import lookup
from starwright.session import checkpoint
from starwright.sources.parquet import overwrite_table

# Difference between a category value's smoothed mean and the global mean, on each family's link scale.
_TARGET_ENCODING_SQL = {
    "gaussian": "(total - n * {mean}) / (n + {k})",
    "binomial": "ln((total + {k} * {mean}) / (n - total + {k} * (1 - {mean})) * (1 - {mean}) / {mean})",
    "poisson": "ln((total + {k}) / (n * {mean} + {k}))",
}


@dataclass(frozen=True)
class LinearModel:
    """A ``binomial``, ``gaussian`` or ``poisson`` GLM with features defined as SQL expressions.

    Categorical features are target-encoded. The encoded effects are stored in a lookup table and
    joined to the input, so cardinality is not limited. ``shrinkage`` smooths each effect towards zero
    with a prior weight of about that many rows. The effect of the category named by ``level`` is used
    as an offset, with its coefficient fixed at 1.

    Null is treated as a separate category value. Unseen values and null numeric features contribute
    zero, so every row gets a prediction.
    """

    family: str
    categories: Mapping[str, str]
    numbers: Sequence[str] = ()
    shrinkage: float = 1.0
    level: str | None = None

    def train(self, df: DataFrame, label: str, path: str) -> None:
        """Fit the model to the SQL expression ``label`` and save it at ``path``.

        Rows with identical features are first aggregated into one weighted row. The fit is the same,
        but each iteration scans only the distinct feature combinations instead of the full dataset.
        """
        grouped_df = checkpoint(
            self._with_features(df)
            .groupBy(*self._value_names, *self._number_names)
            .agg(
                F.expr(f"avg(double({label})) AS label"),
                F.expr(f"count({label}) AS weight"),
            )
            .filter("weight > 0")
        )
        label_sum, row_count = grouped_df.agg(
            F.expr("sum(label * weight)"), F.sum("weight")
        ).first()
        # One pseudo-observation keeps the fit defined when the data is empty or has a single outcome.
        mean = ((label_sum or 0) + 0.5) / ((row_count or 0) + 1)
        prior_df = df.sparkSession.range(1).selectExpr(
            f"{mean}D AS label", "1L AS weight"
        )

        effects_df = overwrite_table(self._effects(grouped_df, mean), f"{path}/effects")
        train_df = self._with_effects(grouped_df, effects_df).unionByName(
            prior_df, allowMissingColumns=True
        )
        regression = GeneralizedLinearRegression(
            family=self.family, weightCol="weight", regParam=1e-6, tol=1e-4
        )
        if self.level is not None:
            regression.setOffsetCol(f"_effect_{self.level}")
        input_cols = [
            *(f"_effect_{name}" for name in self.categories if name != self.level),
            *self._number_names,
        ]
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=input_cols, outputCol="features"),
                regression,
            ]
        )
        pipeline.fit(checkpoint(train_df.fillna(0.0))).write().overwrite().save(
            f"{path}/regression"
        )

    def score(self, df: DataFrame, path: str, output_col: str) -> DataFrame:
        """Load the model saved at ``path`` and add its predictions as ``output_col``."""
        effects_df = df.sparkSession.read.parquet(f"{path}/effects")
        features_df = self._with_effects(self._with_features(df), effects_df)
        scored_df = PipelineModel.load(f"{path}/regression").transform(features_df)
        return scored_df.select(*df.columns, col("prediction").alias(output_col))

    @property
    def _value_names(self) -> list[str]:
        return [f"_value_{name}" for name in self.categories]

    @property
    def _number_names(self) -> list[str]:
        return [f"_number_{index}" for index in range(len(self.numbers))]

    def _with_features(self, df: DataFrame) -> DataFrame:
        categorical_exprs = [
            f"string({expr}) AS _value_{name}" for name, expr in self.categories.items()
        ]
        numeric_exprs = [
            f"coalesce(nanvl(double({expr}), 0D), 0D) AS {name}"
            for expr, name in zip(self.numbers, self._number_names)
        ]
        return df.selectExpr("*", *categorical_exprs, *numeric_exprs)

    def _effects(self, grouped_df: DataFrame, mean: float) -> DataFrame:
        effect_expr = _TARGET_ENCODING_SQL[self.family].format(
            mean=f"({mean}D)", k=f"{self.shrinkage}D"
        )
        return (
            grouped_df.selectExpr(
                f"posexplode({array_of(self._value_names)}) AS (category, value)",
                "label",
                "weight",
            )
            .groupBy("category", "value")
            .agg(F.expr("sum(label * weight) AS total"), F.expr("sum(weight) AS n"))
            .selectExpr("category", "value", f"{effect_expr} AS effect")
        )

    def _with_effects(self, df: DataFrame, effects_df: DataFrame) -> DataFrame:
        for index, name in enumerate(self.categories):
            category_effects_df = effects_df.filter(
                col("category") == index
            ).selectExpr("value", f"effect AS _effect_{name}")
            df = lookup(
                df, category_effects_df, {f"_value_{name}": "value"}, null_safe=True
            )
        return df.fillna(0.0, [f"_effect_{name}" for name in self.categories])


def yearly_fourier_terms(year_fraction: str, harmonics: int) -> list[str]:
    """Return SQL Fourier terms for yearly seasonality, given a ``year_fraction`` from 0 to 1."""
    return [
        f"{trig_func}(2 * pi() * {harmonic} * ({year_fraction}))"
        for harmonic in range(1, harmonics + 1)
        for trig_func in ("sin", "cos")
    ]
