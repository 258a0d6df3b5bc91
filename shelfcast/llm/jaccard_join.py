"""Exact Jaccard self-join on word shingles, implemented as a grouped prefix-filter join.

See Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012. With shingles ordered from
rare to frequent, two similar sets must share one of their first few, the prefix. Terminology:

class
    An equivalence class of documents with the same shingle count that differ only in shingles no
    other document has. One representative is compared for the whole class. Exact duplicates always
    form a single class.
group
    Classes with the same prefix and size. Candidates are generated and filtered per group.
block
    A size-bounded batch of groups, mostly from one family of near-duplicates.
tile
    The groups of two blocks that share a prefix shingle with the other block. A single task filters
    the group pairs, expands them and verifies their members, so candidate pairs are never
    materialized as rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.execution import disable_broadcast, empty_dataframe, repartition_by_keys
from shelfcast.llm import families, shingles
from shelfcast.llm.census import map_with_corpus_counts
from shelfcast.llm.components import connected_components
from shelfcast.llm.documents import select_texts_with_id, select_unique_docs
from shelfcast.llm.shingles import SimilarityConfig
from shelfcast.llm.skew import salted_left_join, with_group_totals
from shelfcast.sources.staging import Materializer, scratch_tables, materialize

BLOCK_WEIGHT = 1 << 18
_CLASS_WEIGHT = 256


def _build_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return map_with_corpus_counts(
        select_texts_with_id(docs),
        lambda texts: np.concatenate(
            list(shingles.shingle_sets(texts, similarity.words))
        ),
        lambda chunk, lookup_counts: shingles.build_profiles(
            chunk, lookup_counts, similarity
        ),
        shingles.PROFILES,
    )


def _find_class_members(profiles: DataFrame) -> DataFrame:
    """Return documents that may have a match, with the minimum id and size of their class."""
    candidates = profiles.filter(col("class_key").isNotNull()).drop("prefix", "shared")
    return with_group_totals(
        candidates,
        ["class_key"],
        "doc_id",
        class_id=(F.min, "doc_id"),
        copies=(F.sum, lit(1)),
    ).drop("class_key")


def _build_classes(members: DataFrame, block_weight: int) -> DataFrame:
    """Return one row per class, assigning each group one family and splitting oversized groups.

    The family is a MinHash of frequent shingles, which near-duplicates tend to share. It affects
    only where a class is compared, never whether it is compared.
    """
    classes = members.filter("doc_id = class_id")
    classes = with_group_totals(
        classes.withColumn("weight", col("n_shared") + _CLASS_WEIGHT),
        ["group_key"],
        "class_id",
        family=(F.min, "anchor"),
        group_weight=(F.sum, "weight"),
    )
    num_pieces = ceil(col("group_weight") * 4 / block_weight)
    piece_id = xxhash64("group_key", pmod(xxhash64("class_id"), num_pieces))
    return classes.withColumns({"piece": piece_id, "settled": lit(False)})


def _assign_candidate_tiles(
    blocks: DataFrame, profiles: DataFrame, store: Materializer
) -> DataFrame:
    """Return one row per class and block in which another prefix overlaps its group's prefix.

    Blocks are first matched by comparison scope (``circle``). The scope is either the block itself
    or an entire resolved (``settled``) family, whose blocks need not be compared with each other.
    """
    scope_id = families.block_id(when(~col("settled"), col("part"))).alias("circle")
    groups = blocks.groupBy("group_id", "block", "settled", scope_id).count()
    prefixes = disable_broadcast(
        profiles.select(col("doc_id").alias("group_id"), "prefix")
    )
    groups = store(groups.join(prefixes.filter(col("prefix").isNotNull()), "group_id"))
    postings = groups.withColumn("shingle", explode("prefix")).drop("prefix")
    block_postings = store(
        postings.groupBy("shingle", "circle", "block", "settled").agg(
            F.sum("count").alias("n")
        )
    )
    scopes = disable_broadcast(block_postings.select("shingle", "circle").distinct())
    other_postings = block_postings.select(
        "shingle", col("circle").alias("other_circle"), col("block").alias("other")
    )
    cross_scope = scopes.join(other_postings, "shingle").filter(
        "circle != other_circle"
    )
    block_pairs = block_postings.join(cross_scope, ["shingle", "circle"]).select(
        "shingle", "block", "other"
    )
    cross_block = disable_broadcast(postings).join(block_pairs, ["shingle", "block"])
    self_join_blocks = (
        block_postings.filter("n > 1 AND NOT settled").select("block").distinct()
    )
    within_block = groups.join(self_join_blocks, "block").select(
        "group_id", col("block").alias("other")
    )
    return blocks.join(
        cross_block.select("group_id", "other").distinct().union(within_block),
        "group_id",
    )


def _class_shingle_sets(profiles: DataFrame) -> DataFrame:
    return profiles.filter(col("shared").isNotNull()).select(
        col("doc_id").alias("class_id"), size("prefix").alias("n_prefix"), "shared"
    )


def _compute_links(
    assignments: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Shuffle each class to its (``block``, ``other``) tile and run the similarity join per tile."""
    assignments = assignments.select(
        least("block", "other").alias("left_block"),
        greatest("block", "other").alias("right_block"),
        (col("block") > col("other")).alias("on_right"),
        *("class_id", "group_id", "n_shingles", "copies"),
    )
    tile_keys = ("left_block", "right_block")
    tiles = repartition_by_keys(
        assignments.join(disable_broadcast(shingle_sets), "class_id"), *tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(
        lambda rows: shingles.link_tile(rows, similarity), shingles.LINKS
    )


def _resolve_large_families(
    blocks: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    block_weight: int,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Resolve large families and return the reassigned blocks and the links found."""

    def reassign_blocks(classes: DataFrame) -> DataFrame:
        return store(families.assign_blocks(store(classes), block_weight))

    consensus = store(families.compute_consensus(blocks, shingle_sets))
    blocks = reassign_blocks(families.merge_families_by_consensus(blocks, consensus))
    if count_links:
        near_consensus = store(
            families.filter_near_consensus(blocks, shingle_sets, consensus, similarity)
        )
        links = store(families.build_clique_links(near_consensus, block_weight))
    else:
        links = store(
            _compute_links(families.assign_tree_tiles(blocks), shingle_sets, similarity)
        )
    return (
        reassign_blocks(
            families.resolve_heavy_components(blocks, links, block_weight, store)
        ),
        links,
    )


def _build_document_results(
    profiles: DataFrame,
    members: DataFrame,
    links: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    components = connected_components(links.select("class_id", "root"), store)
    classes = links.groupBy("class_id").agg(F.sum("n_links").alias("outside"))
    classes = classes.join(
        components.withColumnRenamed("node", "class_id"), "class_id", "left"
    )
    n_shingles = col("n_shingles")
    intra_class_links = when(
        similarity.reached(col("n_shared"), n_shingles, n_shingles), col("copies") - 1
    )
    member_links = salted_left_join(members, classes, "class_id", "doc_id").select(
        "doc_id",
        coalesce("component", "class_id").alias("component_id"),
        (zeroifnull(intra_class_links) + zeroifnull("outside")).alias("n_links"),
    )
    return profiles.join(member_links.filter("n_links > 0"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every document.

    Text is split on ASCII whitespace and A to Z are lowercased. Two documents are linked when the
    Jaccard similarity of their shingle sets, stored as 64-bit hashes, is at least the threshold.
    ``component_id`` is the smallest id in the document's connected component.

    Large families are resolved first in linear time and then compared only with outside documents.
    With ``count_links``, this step covers the members that provably form a clique. Without it,
    ``n_links`` is omitted and the step covers all members that a few tiles can connect. Both modes
    produce the same components. ``block_weight`` is the approximate number of shingles per block
    and does not affect the result.

    Null texts and texts without words have an empty shingle set and no links. A text shorter than
    a shingle yields one shingle, and long texts are not truncated. Rows with a null ``doc_id`` are
    dropped, duplicate ids are deduplicated by keeping the maximum text, and empty input returns no
    rows.
    """
    with scratch_tables(docs.sparkSession, "jaccard-join") as store:
        profiles = store(_build_profiles(docs, similarity))
        members = store(_find_class_members(profiles))
        shingle_sets = _class_shingle_sets(profiles)
        blocks = store(
            families.assign_blocks(_build_classes(members, block_weight), block_weight)
        )
        links = empty_dataframe(docs.sparkSession, shingles.LINKS)
        if not families.filter_large_families(blocks).isEmpty():
            blocks, links = _resolve_large_families(
                blocks, shingle_sets, similarity, count_links, block_weight, store
            )
        assignments = _assign_candidate_tiles(blocks, profiles, store)
        links = links.union(
            store(_compute_links(assignments, shingle_sets, similarity))
        )
        result = _build_document_results(profiles, members, links, similarity, store)
        return materialize(
            result if count_links else result.drop("n_links"), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns."""
    components = jaccard_join(docs, similarity, count_links=False)
    return select_unique_docs(docs, components.filter("doc_id = component_id"))
