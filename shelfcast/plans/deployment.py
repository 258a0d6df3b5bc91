"""Partial updates to the production model: product refits and champion/challenger deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.operators.calendar import DateRange
from shelfcast.operators.features import holdout_split, build_training_set
from shelfcast.operators.models import compare_models, fit_quantile_models, merge_models
from shelfcast.sources.model_store import load_model, save_model
from shelfcast.sources.versioned import VersionedTable
from shelfcast.specs import TEST_DAYS


def refit_products(
    daily_sales: DataFrame,
    products: DataFrame,
    model_path: str,
    output_path: str | None = None,
) -> DataFrame:
    """Refit ``products`` on their full history and upsert their weights into the saved model.

    The merged model is saved as a new version at ``output_path``, which defaults to ``model_path``.
    """
    spark = daily_sales.sparkSession
    output_path = output_path or model_path
    current_weights, spec = load_model(spark, model_path)
    selected_sales = daily_sales.join(
        products.select("sku_id").distinct(), "sku_id", "left_semi"
    )
    fitted = fit_quantile_models(
        build_training_set(selected_sales, spec, DateRange.of(daily_sales)),
        spec,
        grouped=True,
    )
    refit_weights = VersionedTable(spark, f"{output_path}/refits").replace(fitted)
    return save_model(
        merge_models(current_weights, refit_weights), spec, output_path
    ).weights


def deploy_if_better(
    daily_sales: DataFrame,
    model_path: str,
    output_path: str | None = None,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Fit a candidate model and promote it for products where it beats the current model.

    The last ``test_days`` days are held out for the comparison. Returns the decision for each
    product. The candidate and the decisions are persisted first, so the deployed weights are
    exactly those that were evaluated.
    """
    spark = daily_sales.sparkSession
    output_path = output_path or model_path
    current_weights, spec = load_model(spark, model_path)
    split = holdout_split(daily_sales, spec, test_days)
    candidate_weights = VersionedTable(spark, f"{output_path}/candidate").replace(
        fit_quantile_models(split.train, spec, grouped=True)
    )
    decisions = VersionedTable(spark, f"{output_path}/decisions").replace(
        compare_models(split.test, current_weights, candidate_weights, spec)
    )
    promoted_weights = candidate_weights.join(
        decisions.filter("promoted"), "sku_id", "left_semi"
    )
    save_model(merge_models(current_weights, promoted_weights), spec, output_path)
    return decisions
