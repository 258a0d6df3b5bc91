"""Per-product linear quantile regressions.

A model is a table of weights with one row per product, horizon and quantile, so fitting, scoring
and merging all stay distributed. Only fitting runs outside the JVM, one product at a time, and a
product has at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from shelfcast.execution import disable_broadcast, repartition_by_keys
from shelfcast.functions import regression
from shelfcast.functions.arrow import (
    iter_contiguous_groups,
    rebatch,
    pack_groups,
    to_list_array,
    to_matrix,
    unpack_group,
)
from shelfcast.functions.labels import explode_outputs
from shelfcast.functions.numbers import pinball_loss
from shelfcast.operators.evaluation import unpivot_forecast_pairs
from shelfcast.specs import DEFAULT_SPEC, ModelSpec

MODEL_KEY = ["sku_id", "horizon", "quantile"]
WEIGHT_COLUMNS = [*MODEL_KEY, "intercept", "coefficients"]
NEGLIGIBLE_LOSS = 1e-6

_ROWS_PER_PACKING = 50_000
_MODELS_PER_BATCH = 1_000

_FIT_SCHEMA = (
    "sku_id bigint, horizon int, quantile double, intercept double, coefficients array<double>, "
    "fit_rows bigint, fit_loss double, base_loss double"
)


def reported_loss(name: str) -> Column:
    """Return the loss column, with the floating-point noise of a perfect fit set to 0."""
    return when(col(name) < NEGLIGIBLE_LOSS, 0.0).otherwise(col(name)).alias(name)


def fit_quantile_models(
    rows: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
    base_inputs: Sequence[str] | None = None,
    pack: bool = False,
    grouped: bool = False,
) -> DataFrame:
    """Fit an unregularized quantile regression for each product and each output of ``spec``.

    Rows with a missing input or target are dropped. The result holds the weights, ``fit_rows`` and
    the mean pinball loss ``fit_loss``. If ``base_inputs``, a subset of the inputs, is given,
    ``base_loss`` is the loss of a baseline fitted on that subset alone.

    Set ``pack`` if the rows are not yet partitioned by product, e.g. when read from a file. This
    greatly reduces the shuffle size without changing the result.

    Set ``grouped`` if each product's rows are contiguous, as in ``build_training_set`` output. Each
    task then fits products as they stream in, instead of first sorting and spilling all its rows.
    """
    inputs, columns = spec.inputs, spec.fit_columns
    targets = [output.target for output in spec.outputs]
    horizons = np.array([output.horizon for output in spec.outputs], dtype=np.int32)
    quantiles = np.array([output.quantile for output in spec.outputs])

    def fit_product(product: pa.Table) -> pa.Table:
        values = to_matrix(product, columns).take(
            pc.sort_indices(product["day"]), axis=1
        )
        finite_values = values.compress(np.isfinite(values).all(axis=0), axis=1)
        if not finite_values.size:
            return pa.table({})

        def select_columns(names: Sequence[str]) -> np.ndarray:
            return finite_values[[columns.index(name) for name in names]]

        parameters, loss = regression.fit(
            select_columns(inputs).T, select_columns(targets), quantiles
        )
        base_loss = loss
        if base_inputs is not None:
            _, base_loss = regression.fit(
                select_columns(base_inputs).T, select_columns(targets), quantiles
            )
        return pa.table(
            {
                "sku_id": np.full(len(quantiles), product["sku_id"][0].as_py()),
                "horizon": horizons,
                "quantile": quantiles,
                "intercept": parameters[:, 0],
                "coefficients": to_list_array(parameters[:, 1:]),
                "fit_rows": np.full(len(quantiles), finite_values.shape[1]),
                "fit_loss": loss,
                "base_loss": base_loss,
            }
        )

    train_df = rows.filter(isnotnull("sku_id")).select("sku_id", "day", *columns)
    fitted = (
        _fit_per_product_compressed(train_df, fit_product)
        if pack
        else _fit_per_product(train_df, fit_product, grouped)
    )
    loss_columns = ["fit_loss"] if base_inputs is None else ["fit_loss", "base_loss"]
    return fitted.select(*WEIGHT_COLUMNS, "fit_rows", *map(reported_loss, loss_columns))


def _fit_per_product(
    rows: DataFrame, fit_product: Callable[[pa.Table], pa.Table], grouped: bool = False
) -> DataFrame:
    """Apply ``fit_product`` to each product. A numerical error fails the job and names the SKU."""

    def fit_or_raise(product: pa.Table) -> pa.Table:
        try:
            return fit_product(product)
        except (np.linalg.LinAlgError, ArithmeticError) as error:
            raise ArithmeticError(
                f"cannot fit product {product['sku_id'][0]}: {error}"
            ) from error

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = map(fit_or_raise, iter_contiguous_groups(batches, "sku_id"))
        model_batches = (batch for table in fitted for batch in table.to_batches())
        for block in rebatch(model_batches, _MODELS_PER_BATCH):
            yield from block.combine_chunks().to_batches()

    partitioned = repartition_by_keys(rows, "sku_id")
    if grouped:
        return partitioned.mapInArrow(fit_partition, _FIT_SCHEMA)
    return partitioned.groupBy("sku_id").applyInArrow(fit_or_raise, _FIT_SCHEMA)


def _fit_per_product_compressed(
    rows: DataFrame, fit_product: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Run ``_fit_per_product``, shuffling each task's rows for a product as a compressed matrix.

    Rolling features change little from day to day, so columns compress far better than rows.
    The fitting tasks also have only these matrices to sort and, if necessary, spill.
    """
    numeric_df = rows.withColumns(
        {"sku_id": col("sku_id").cast("long"), "day": unix_date("day")}
    )
    value_columns = numeric_df.drop("sku_id").columns

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, _ROWS_PER_PACKING):
            yield pack_groups(block, "sku_id", value_columns)

    packed = numeric_df.mapInArrow(
        pack_partition, "sku_id bigint, size bigint, matrix binary"
    )
    return _fit_per_product(
        packed,
        lambda product: fit_product(unpack_group(product, "sku_id", value_columns)),
    )


def fit_constant_models(rows: DataFrame, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Fit intercept-only models per product. Each forecast is an order statistic of its target."""
    target_columns = [target.name for target in spec.targets]
    sorted_targets = (
        rows.dropna(subset=target_columns)
        .groupBy("sku_id")
        .agg(
            count("*").alias("fit_rows"),
            *(sort_array(collect_list(name)).alias(name) for name in target_columns),
        )
    )
    # Use a decimal literal for the quantile so that the rank is computed exactly.
    quantile_sql = "element_at({target}, int(ceil(fit_rows * {quantile}BD)))"
    constant_models = sorted_targets.select(
        "sku_id",
        "fit_rows",
        explode_outputs(spec.outputs, actuals="{target}", forecast=quantile_sql),
    )
    total_loss = aggregate(
        "actuals",
        lit(0.0),
        lambda acc, actual: acc
        + pinball_loss(actual, col("forecast"), col("quantile")),
    )
    return constant_models.select(
        *MODEL_KEY,
        "fit_rows",
        "forecast",
        (total_loss / col("fit_rows")).alias("fit_loss"),
    )


def _pivot_weights(weights: DataFrame, spec: ModelSpec) -> DataFrame:
    """Pivot to one row per product, with each model as an array ``model_{label}``, intercept first.

    Imported weights have no ``fit_rows`` column, so their row count is null.
    """
    fit_rows = "fit_rows" if "fit_rows" in weights.columns else "bigint(NULL)"
    model_exprs = (
        "first(concat(array(intercept), coefficients)) FILTER "
        f"(WHERE horizon = {out.horizon} AND quantile = {out.quantile}D) AS model_{out.label}"
        for out in spec.outputs
    )
    return weights.groupBy("sku_id").agg(
        *map(expr, [f"max({fit_rows}) AS model_rows", *model_exprs])
    )


def _forecast_sql(label: str, inputs: Sequence[str]) -> str:
    """Build the SQL expression for one forecast.

    ``value - value = 0`` tests for a finite number. Repeating the expression also makes Spark
    generate one method per forecast; a single method would be too large for the JVM to compile.
    """
    factors = ["1", *(f"`{name}`" for name in inputs)]
    value = " + ".join(
        f"get(model_{label}, {n}) * {factor}" for n, factor in enumerate(factors)
    )
    return (
        f"if(({value}) - ({value}) = 0, {value}, if(model_{label} IS NULL, 0D, NULL))"
    )


def predict(
    rows: DataFrame, weights: DataFrame, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add one forecast column per output, ``fit_rows``, and a flag ``has_{label}`` for each model.

    Forecasts are raw: they may be negative, and quantiles may cross. A forecast is 0 if there is
    no model, and null if there is a model but any input is missing.
    """
    models = disable_broadcast(_pivot_weights(weights, spec))
    return (
        repartition_by_keys(rows, "sku_id")
        .join(models, "sku_id", "left")
        .selectExpr(
            *(f"`{name}`" for name in rows.columns),
            "coalesce(model_rows, 0) AS fit_rows",
            *(
                f"{_forecast_sql(label, spec.inputs)} AS {label}"
                for label in spec.labels
            ),
            *(f"model_{label} IS NOT NULL AS has_{label}" for label in spec.labels),
        )
    )


def score(
    test_df: DataFrame, weights: DataFrame, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the forecast, actual and pinball loss for each test row and output."""
    pairs = unpivot_forecast_pairs(
        predict(test_df, weights, spec), spec, has_model="has_{label}"
    )
    key_columns = ("sku_id", "day", "horizon", "quantile")
    return pairs.select(
        *key_columns, "has_model", "fit_rows", "actual", "forecast", "loss"
    )


def merge_models(saved: DataFrame, fitted: DataFrame) -> DataFrame:
    """Upsert by product, replacing all saved models of each product in ``fitted``.

    The ``source`` column is 'refit' or 'kept'.
    """
    unchanged = saved.select(*WEIGHT_COLUMNS).join(
        fitted.select("sku_id"), "sku_id", "left_anti"
    )
    return fitted.withColumn("source", lit("refit")).unionByName(
        unchanged.withColumn("source", lit("kept")), allowMissingColumns=True
    )


def compare_models(
    test_df: DataFrame,
    saved: DataFrame,
    candidate: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compare mean test loss per product, flagging candidates with a lower loss as ``promoted``."""
    losses = (
        pinball_loss(col(out.target), col(out.label), out.quantile)
        for out in spec.outputs
    )
    row_loss = sum(losses) / len(spec.outputs)
    with_saved_loss = predict(test_df, saved, spec).select(
        *test_df.columns, row_loss.alias("saved_loss")
    )
    product_losses = (
        predict(with_saved_loss, candidate, spec)
        .groupBy("sku_id")
        .agg(
            count("*").alias("test_rows"),
            avg("saved_loss").alias("saved_loss"),
            avg(row_loss).alias("candidate_loss"),
            bool_or(f"has_{spec.labels[0]}").alias("fitted"),
        )
    )
    has_lower_loss = col("candidate_loss") < col("saved_loss")
    return product_losses.withColumn("promoted", col("fitted") & has_lower_loss).drop(
        "fitted"
    )


def apply_fallback_weights(
    product_weights: DataFrame, pooled_weights: DataFrame, products: DataFrame
) -> DataFrame:
    """Return weights for all ``products``, falling back to the pooled model where missing."""
    fields = WEIGHT_COLUMNS[1:]
    pooled_array = pooled_weights.agg(collect_list(struct(*fields))).scalar()
    defaults = (
        products.select("sku_id").distinct().select("sku_id", inline(pooled_array))
    )
    fallbacks = defaults.join(product_weights, MODEL_KEY, "left_anti").withColumn(
        "source", lit("pooled")
    )
    return product_weights.select(
        *WEIGHT_COLUMNS, lit("own").alias("source")
    ).unionByName(fallbacks)
