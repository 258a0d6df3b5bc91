"""Build the ordered grid of catalog variants and days without shuffling or sorting the output.

The output is hundreds of times larger than the inputs, so the inputs are grouped into batches that
each expand to a bounded number of rows. The batches are sorted first and then exploded. A typical
product fits in one batch. A product with many variants is split into blocks of fewer days, and
once a block is down to a single day, its variants are salted into several chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.execution import (
    get_shuffle_partitions,
    disable_broadcast,
    repartition_by_keys,
)
from shelfcast.operators.joins import lookup_join

ROWS_PER_BATCH = 3000

_GAP_FILLED_SALES_SQL = """sort_array(concat(sales, transform(
    array_except(slice(days, block * stride + 1, stride), sales.day),
    day -> struct(day, 0L AS qty, string(NULL) AS sold_as, double(NULL) AS sold_at))))"""


def build_variant_grid(
    variants: DataFrame,
    calendar: DataFrame,
    sales: DataFrame,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Return each variant on each day of ``calendar``, ordered by product, then day.

    A variant-day appears once per row of ``sales`` (``sku_id``, ``day``, ``qty``, ``sku``,
    ``price``) matching its product and day, or once with ``qty`` 0 if none match. A sale's name and
    price take precedence over the variant's. All sales must fall on days in ``calendar``, and
    ``variants`` must provide ``sales_per_day``, the product's maximum number of sales rows per day.
    """
    days = calendar.agg(sort_array(collect_list("day"))).scalar()
    rows_per_day = F.sum("sales_per_day")
    batch_layout = variants.groupBy("sku_id").agg(
        ceil(rows_per_day / rows_per_batch).alias("chunks"),
        greatest(rows_per_batch / rows_per_day, lit(1)).cast("int").alias("stride"),
    )
    batches = _build_variant_batches(variants, batch_layout, days).join(
        disable_broadcast(_group_sales_by_block(sales, batch_layout, days)),
        ["sku_id", "block"],
        "left",
    )
    # Sort globally with an explicit partition count so small batches aren't coalesced into a few tasks.
    partitioned = batches.repartitionByRange(
        get_shuffle_partitions(batches), "sku_id", "block", "chunk"
    )
    return _explode_batches(partitioned.sortWithinPartitions("sku_id", "block"), days)


def _build_variant_batches(
    variants: DataFrame, batch_layout: DataFrame, days: Column
) -> DataFrame:
    """Return one row per ``chunk`` of a product's ``variants`` and ``block`` of ``stride`` days."""
    salt = pmod(xxhash64("sku", "price"), "chunks").alias("chunk")
    chunks = (
        lookup_join(variants, batch_layout, ["sku_id"], "inner")
        .groupBy("sku_id", "stride", salt)
        .agg(collect_list(struct("sku", "price")).alias("variants"))
    )
    last_block = greatest((size(days) - 1) / col("stride"), lit(0)).cast("int")
    blocks = explode(sequence(lit(0), last_block))
    return repartition_by_keys(chunks, xxhash64("sku_id", "chunk")).withColumn(
        "block", blocks
    )


def _group_sales_by_block(
    sales: DataFrame, batch_layout: DataFrame, days: Column
) -> DataFrame:
    sale_struct = struct(
        "day", "qty", col("sku").alias("sold_as"), col("price").alias("sold_at")
    )
    block = ((array_position(days, col("day")) - 1) / col("stride")).cast("int")
    return (
        lookup_join(sales, batch_layout, ["sku_id"], "inner")
        .withColumn("block", when(col("stride") < size(days), block).otherwise(0))
        .groupBy("sku_id", "block")
        .agg(collect_list(sale_struct).alias("sales"))
    )


def _explode_batches(batches: DataFrame, days: Column) -> DataFrame:
    """Explode batches by day, then by variant, which preserves their sort order.

    Uses outer generators because Spark would otherwise evaluate the gap-filling expression a
    second time just to check whether the array is empty.
    """
    return (
        batches.withColumns({"days": days, "sales": coalesce("sales", array())})
        .selectExpr("sku_id", "variants", f"{_GAP_FILLED_SALES_SQL} AS filled")
        .select("sku_id", "variants", inline_outer("filled"))
        .select("*", inline_outer("variants"))
        .filter(isnotnull("day"))
        .select(
            "day",
            "sku_id",
            coalesce("sold_as", "sku").alias("sku"),
            coalesce("sold_at", "price").alias("price"),
            "qty",
        )
    )
