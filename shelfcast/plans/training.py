"""Training pipeline: fit and save a model from store order exports, and compute holdout losses."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfcast.operators.calendar import DateRange
from shelfcast.operators.evaluation import OUTPUT_KEY, mean_losses, aggregate_by_output
from shelfcast.operators.features import (
    TrainTestSplit,
    holdout_split,
    build_training_set,
)
from shelfcast.operators.models import fit_quantile_models, score
from shelfcast.operators.sales import mask_product_names, daily_totals
from shelfcast.sources.files import fingerprint
from shelfcast.sources.model_store import SavedModel, save_model
from shelfcast.sources.order_csv import OrderLayout, ingest_orders
from shelfcast.sources.versioned import VersionedTable
from shelfcast.specs import DEFAULT_SPEC, TEST_DAYS, ModelSpec


class HoldoutResult(NamedTuple):
    """Holdout forecasts with their actuals and row-level losses, plus the mean losses."""

    forecasts: DataFrame
    losses: DataFrame


def evaluate_holdout(
    split: TrainTestSplit,
    location: str,
    spec: ModelSpec = DEFAULT_SPEC,
    source_fingerprint: str | None = None,
    grouped: bool = False,
) -> HoldoutResult:
    """Fit on the training set and score the test set, storing the model, forecasts and losses.

    Outputs already stored at ``location`` with the same ``source_fingerprint`` are reused.
    ``grouped`` is passed to ``fit_quantile_models`` and is safe to set for a ``holdout_split``.
    """

    def run_stage(name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        return VersionedTable(split.test.sparkSession, f"{location}/{name}").ensure(
            source_fingerprint, build_fn
        )

    weights_df = run_stage(
        "evaluation_model",
        lambda: fit_quantile_models(split.train, spec, grouped=grouped),
    )
    forecasts_df = run_stage(
        "holdout_forecasts", lambda: score(split.test, weights_df, spec)
    )
    return HoldoutResult(
        forecasts_df, run_stage("losses", lambda: mean_losses(forecasts_df, spec))
    )


class TrainingRun:
    """A resumable training run on one snapshot of the order files.

    Each stage is a table under ``work_location``, stored with the fingerprint of the files and
    the spec. A rerun reuses the stages completed for the same input and computes the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        orders_location: str,
        work_location: str,
        spec: ModelSpec = DEFAULT_SPEC,
        layout: OrderLayout = OrderLayout(),
    ) -> None:
        spec.require_columns()
        self._spark = spark
        self._orders_location = orders_location
        self._work_location = work_location
        self._spec = spec
        self._layout = layout
        self.source = fingerprint(spark, orders_location, spec, layout)

    def _stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        table = VersionedTable(self._spark, f"{self._work_location}/{name}")
        return table.ensure(self.source, build_fn)

    def daily_sales(self) -> DataFrame:
        """Return daily totals of the valid lines. Rejected lines stay in the ``intake`` table."""

        def build_daily_sales() -> DataFrame:
            intake_location = f"{self._work_location}/intake"
            ingested = ingest_orders(
                self._spark, self._orders_location, intake_location, self._layout
            )
            return daily_totals(mask_product_names(ingested.orders))

        return self._stage("daily_sales", build_daily_sales)

    def split(self, test_days: int = TEST_DAYS) -> TrainTestSplit:
        """Build the train/test split from the stored daily sales and date range.

        The split rows are not materialized: regenerating them within each task is faster than
        storing and reshuffling them.
        """
        daily_df = self.daily_sales()
        bounds_df = self._stage(
            "split", lambda: daily_df.selectExpr("min(day) first", "max(day) last")
        )
        span = DateRange(
            bounds_df.select("first").scalar(), bounds_df.select("last").scalar()
        )
        return holdout_split(daily_df, self._spec, test_days, span)

    def save_production_model(self, model_location: str) -> SavedModel:
        """Fit on the full training set and save the model as the latest version."""
        training_df = build_training_set(self.daily_sales(), self._spec)
        weights_df = fit_quantile_models(training_df, self._spec, grouped=True)
        return save_model(weights_df, self._spec, model_location, self.source)

    def holdout_losses(self, test_days: int = TEST_DAYS) -> DataFrame:
        """Fit a separate model with the last days held out, and store its forecasts and losses."""
        split = self.split(test_days)
        source_fingerprint = f"{self.source}/{test_days}"
        return evaluate_holdout(
            split, self._work_location, self._spec, source_fingerprint, grouped=True
        ).losses


def run_training(
    spark: SparkSession,
    orders_location: str,
    model_location: str,
    work_location: str | None = None,
    spec: ModelSpec = DEFAULT_SPEC,
    test_days: int = TEST_DAYS,
    layout: OrderLayout = OrderLayout(),
) -> DataFrame:
    """Run holdout evaluation, save the production model, and return metrics for both.

    The model is saved regardless of the holdout losses. The report has one row per quantile and
    horizon. Intermediate stages are stored under ``model_location`` unless ``work_location`` is set.
    """
    work_location = work_location or f"{model_location}/training"
    run = TrainingRun(spark, orders_location, work_location, spec, layout)
    losses_df = run.holdout_losses(test_days)
    fit_metrics_df = aggregate_by_output(
        run.save_production_model(model_location).weights,
        spec,
        count("*").alias("products"),
        F.sum("fit_rows").alias("fit_rows"),
        (F.sum(col("fit_loss") * col("fit_rows")) / F.sum("fit_rows")).alias(
            "fit_loss"
        ),
    )
    return fit_metrics_df.join(losses_df, OUTPUT_KEY)
