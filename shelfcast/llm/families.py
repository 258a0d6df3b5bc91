"""Partition the classes of a Jaccard join into blocks, and resolve large families in linear time.

A family of a million near-duplicates has half a trillion candidate pairs, so a family that spans
more than a few blocks is first linked without comparing all pairs. The large components this
produces are marked ``settled``: their blocks are still compared with everything outside the
component, but no longer with each other. See ``jaccard_join`` for terminology.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelfcast.execution import disable_broadcast
from shelfcast.llm.arrays import unpack_binary
from shelfcast.llm.components import connected_components
from shelfcast.llm.shingles import SimilarityConfig
from shelfcast.llm.skew import salted_left_join, with_group_totals
from shelfcast.sources.staging import Materializer

CLASS_COLUMNS = (
    "class_id",
    "group_key",
    "n_shingles",
    "copies",
    "weight",
    "piece",
    "family",
)

_MAX_SMALL_FAMILY_BLOCKS = 3


def block_id(part: Column) -> Column:
    """Return the block id for the given part of a row's family."""
    return xxhash64("family", "settled", part)


def assign_blocks(classes: DataFrame, block_weight: int) -> DataFrame:
    """Split each family into ``parts`` blocks by weight, and assign group ids within each block."""
    classes = classes.select(*CLASS_COLUMNS, "settled")
    classes = with_group_totals(
        classes, ["family", "settled"], "class_id", family_weight=(F.sum, "weight")
    )
    blocks = (
        classes.withColumn("parts", ceil(col("family_weight") / block_weight))
        .withColumn("part", pmod("piece", "parts"))
        .withColumn("block", block_id(col("part")))
    )
    group_window = Window.partitionBy("block", "group_key")
    return blocks.withColumn("group_id", F.min("class_id").over(group_window))


def filter_large_families(blocks: DataFrame) -> DataFrame:
    """Return the classes of families that are too large for pairwise block comparison."""
    return blocks.filter(col("parts") > _MAX_SMALL_FAMILY_BLOCKS)


def _large_families_with_shingles(
    blocks: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    @arrow_udf("array<long>")
    def unpack_shingles(packed: pa.Array) -> pa.Array:
        values, offsets = unpack_binary(packed, np.int64)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    classes = filter_large_families(blocks).join(
        disable_broadcast(shingle_sets), "class_id"
    )
    return classes.withColumn("shared", unpack_shingles("shared"))


def compute_consensus(blocks: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return each large family's ``consensus``: the shingles that win a weighted majority vote."""
    votes = (
        _large_families_with_shingles(blocks, shingle_sets)
        .withColumn("shingle", explode_outer("shared"))
        .groupBy("family", "family_weight", "shingle")
        .agg(F.sum("weight").alias("votes"))
    )
    majority = votes.filter("2 * votes > family_weight").groupBy(
        "family", "family_weight"
    )
    return majority.agg(collect_list("shingle").alias("consensus"))


def merge_families_by_consensus(blocks: DataFrame, consensus: DataFrame) -> DataFrame:
    """Merge each family into the highest-weight family whose consensus contains its key shingle.

    When an edit removes a family's key shingle from a near-duplicate, that document is keyed by
    another consensus shingle instead.
    """
    merge_targets = (
        consensus.withColumn("shingle", explode("consensus"))
        .groupBy("shingle")
        .agg(F.max(struct("family_weight", "family"))["family"])
        .toDF("family", "owner")
    )
    joined = salted_left_join(blocks, merge_targets, "family", "class_id")
    return joined.withColumn("family", coalesce("owner", "family"))


def assign_tree_tiles(blocks: DataFrame) -> DataFrame:
    """Pair each large family's blocks along a binary tree, giving at most three tiles per block."""
    part = col("part")
    neighbours = explode(array(shiftright(part - 1, 1), 2 * part + 1, 2 * part + 2))
    assignments = filter_large_families(blocks).withColumn("neighbour", neighbours)
    assignments = assignments.filter("neighbour BETWEEN 0 AND parts - 1")
    return assignments.withColumn("other", block_id(col("neighbour")))


def filter_near_consensus(
    blocks: DataFrame,
    shingle_sets: DataFrame,
    consensus: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the classes of each large family that are guaranteed to form a similarity clique.

    Two sets containing ``a`` and ``b`` of the ``n`` consensus shingles share at least
    ``a + b - n``. The similarity test is linear in set sizes and overlap, so two classes match if
    each passes the test against itself using that lower bound.
    """
    overlap = F.size(array_intersect("shared", "consensus")).cast("long")
    size = col("n_shingles")
    classes = salted_left_join(
        _large_families_with_shingles(blocks, shingle_sets),
        consensus,
        "family",
        "class_id",
    )
    near_consensus = classes.filter(
        similarity.reached(2 * overlap - array_size("consensus"), size, size)
    )
    return near_consensus.select("class_id", "family", "copies", "weight")


def build_clique_links(near_consensus: DataFrame, block_weight: int) -> DataFrame:
    """Link each ``filter_near_consensus`` clique to its root if it exceeds ``block_weight``."""
    cliques = with_group_totals(
        near_consensus,
        ["family"],
        "class_id",
        root=(F.min, "class_id"),
        documents=(F.sum, "copies"),
        together=(F.sum, "weight"),
    )
    heavy_cliques = cliques.filter(col("together") > block_weight)
    return heavy_cliques.selectExpr("class_id", "root", "documents - copies AS n_links")


def resolve_heavy_components(
    blocks: DataFrame, links: DataFrame, block_weight: int, store: Materializer
) -> DataFrame:
    """Turn each component of ``links`` that exceeds ``block_weight`` into a ``settled`` family."""
    components = connected_components(links.select("class_id", "root"), store)
    classes = blocks.join(
        components.withColumnRenamed("node", "class_id"), "class_id", "left"
    )
    classes = classes.withColumn("component", coalesce("component", "class_id"))
    classes = with_group_totals(
        classes, ["component"], "class_id", together=(F.sum, "weight")
    )
    is_settled = col("together") > block_weight
    family = when(is_settled, col("component")).otherwise(col("family"))
    return classes.withColumns({"family": family, "settled": is_settled})
