"""Near-duplicate clustering using a multi-index Hamming join of MinHash signatures.

1. Documents with identical shingle sets collapse into one *node*, identified by their smallest id.
2. Nodes that share a multi-index key (see ``minhash``) form a bucket, identified by its smallest
   node, the *pivot*. Buckets with the same pivot are merged into one *neighbourhood*, so a pair
   that shares dozens of keys is only compared a few times.
3. Each neighbourhood is partitioned into bounded blocks, with the pivot replicated to each. Within
   a block, pairs inside the signature radius are verified on their full shingle sets unless they
   are already connected. Each task emits only a spanning forest rather than all pairs.
4. In multi-block neighbourhoods, nodes outside the largest component are then compared with all
   other blocks, unless their component shares too few shingles with the others to reach the
   threshold. A huge cluster of near duplicates, or of texts with one shared passage, therefore
   takes linear time without missing any pair within the radius. Time is quadratic only when many
   texts all fall just below the threshold, and that work is spread over bounded tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from bazaarlens.llm.components import connected_components
from bazaarlens.llm.minhash import SignatureLayout, sketch_documents
from bazaarlens.llm.screening import mark_bitmap_candidates, filter_bitmap_candidates
from bazaarlens.operators.joins import join_dimension
from bazaarlens.runtime.scratch import Materializer, materialize, temporary_tables


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets
    is at least ``similarity``. ``miss_rate`` bounds the probability that a pair exactly at the
    threshold falls outside the signature radius; it drops steeply above the threshold. A block
    holds about ``block_nodes`` documents or ``block_shingles`` shingles, whichever comes first.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_nodes: int = 512
    block_shingles: int = 1 << 19

    @property
    def layout(self) -> SignatureLayout:
        """The signature layout that satisfies ``miss_rate``."""
        return SignatureLayout.for_similarity(self.similarity, self.miss_rate)

    def reached(self, intersection, union):
        """Test ``intersection / union >= similarity`` in exact arithmetic, on arrays or columns."""
        threshold = Fraction(str(round(self.similarity, 6)))
        return intersection * threshold.denominator >= union * threshold.numerator


def _link_block(
    block: pa.Table, layout: SignatureLayout, config: SimilarityConfig
) -> pa.Table:
    """Merge the components of similar rows and return the old-to-new ``component`` mapping."""
    initial_component = block["component"].to_numpy()
    component = initial_component.copy()
    symbols = layout.symbols(pc.list_flatten(block["signature"]).to_numpy())
    sizes = pc.list_value_length(block["shingles"]).to_numpy().astype(np.int64)
    encoded = pc.list_flatten(block["shingles"]).combine_chunks().dictionary_encode()
    shingle_sets = np.split(encoded.indices.to_numpy(), sizes.cumsum()[:-1])
    shingle_mask = np.zeros(len(encoded.dictionary), bool)
    for row in range(len(block) - 1):
        candidates = row + 1 + np.flatnonzero(component[row + 1 :] != component[row])
        candidates = candidates[
            (symbols[candidates] != symbols[row]).sum(axis=1) <= layout.radius
        ]
        if len(candidates) == 0:
            continue
        shingle_mask[shingle_sets[row]] = True
        hits = shingle_mask.take(
            np.concatenate([shingle_sets[i] for i in candidates.tolist()])
        )
        shingle_mask[shingle_sets[row]] = False
        overlap = np.add.reduceat(
            hits, sizes[candidates].cumsum() - sizes[candidates], dtype=np.int64
        )
        similar = candidates[
            config.reached(overlap, sizes[row] + sizes[candidates] - overlap)
        ]
        to_merge = component[np.append(similar, row)]
        component[np.isin(component, to_merge)] = to_merge.min()
    changed = component != initial_component
    return pa.table(
        {"node": initial_component[changed], "component": component[changed]}
    )


def _find_verified_links(
    assignments: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified links between nodes assigned to the same ``pivot`` and ``block``."""
    layout = config.layout
    schema = "node long, component long"
    return (
        assignments.select("pivot", "block", "node", "component")
        .join(shingle_sets.select("node", "signature", "shingles"), "node")
        .groupBy("pivot", "block")
        .applyInArrow(lambda block: _link_block(block, layout, config), schema)
    )


def _assign_block(blocks: str) -> Column:
    return pmod(xxhash64("pivot", "node"), col(blocks))


def _build_neighbourhoods(
    nodes: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return one row per ``pivot`` and ``node`` for buckets with more than one node.

    ``load`` is the fraction of a block the node uses and ``blocks`` is the neighbourhood's block
    count. For multi-block neighbourhoods, ``fewest_shingles`` is the smallest shingle set size.
    """
    keys = config.layout.index_keys(nodes.select("node", "n_shingles", "signature"))
    buckets = keys.groupBy("key").agg(
        F.min("node").alias("pivot"), count("*").alias("nodes")
    )
    shared_buckets = store(buckets.filter("nodes > 1").drop("nodes"))
    min_load = lit(1 / config.block_nodes)
    load = greatest(F.max("n_shingles") / config.block_shingles, min_load)
    members = store(
        join_dimension(
            store(filter_bitmap_candidates(keys, shared_buckets, "key")),
            shared_buckets,
            "key",
            "inner",
        )
        .groupBy("pivot", "node")
        .agg(load.alias("load"), F.min("n_shingles").alias("n_shingles"))
    )
    sizes = members.groupBy("pivot").agg(
        ceil(F.sum("load")).alias("blocks"),
        F.min("n_shingles").alias("fewest_shingles"),
    )
    return join_dimension(members, store(sizes.filter("blocks > 1")), "pivot").fillna(
        {"blocks": 1}
    )


def _candidate_shingle_sets(
    docs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute shingle sets for nodes that have a neighbour, without shuffling other texts."""
    node_ids = members.select(col("node").alias("doc_id"))
    texts = filter_bitmap_candidates(docs, node_ids, "doc_id").join(
        node_ids.distinct(), "doc_id", "left_semi"
    )
    return sketch_documents(
        texts.distinct(), config.layout, config.shingle_words, with_sets=True
    ).withColumnRenamed("doc_id", "node")


def _partition_into_blocks(members: DataFrame) -> DataFrame:
    blocks = when(expr("node = pivot"), expr("sequence(0, blocks - 1)"))
    block = explode(blocks.otherwise(array(_assign_block("blocks"))))
    return members.select(
        "pivot", "node", col("node").alias("component"), block.alias("block")
    )


def _prune_unlinkable_nodes(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop nodes whose similarity to any other component is provably below the threshold.

    A cross-component link can only use shingles that the node's component shares with another. The
    upper bound assumes the other node has all of them and is as small as the neighbourhood allows.
    """
    shingles = (
        shingle_sets.join(
            members.select("node", "component").distinct().hint("shuffle_hash"), "node"
        )
        .select("component", explode("shingles").alias("shingle"))
        .distinct()
    )
    sole_component = when(count("*") == 1, F.min("component")).alias("component")
    exclusive = (
        shingles.groupBy("shingle")
        .agg(sole_component)
        .dropna()
        .selectExpr("component", "-1 AS shared")
    )
    shared_counts = (
        exclusive.union(shingles.select("component", lit(1)))
        .groupBy("component")
        .agg(F.sum("shared").alias("shared"))
    )
    overlap = least("shared", "n_shingles")
    union = col("n_shingles") + greatest("fewest_shingles", overlap) - overlap
    return join_dimension(members, shared_counts, "component", "inner").filter(
        config.reached(overlap, union)
    )


def _across_blocks(members: DataFrame, store: Materializer) -> DataFrame:
    """Pair each block of nodes outside the largest component with every block of the same pivot."""
    loads = members.groupBy("pivot", "component").agg(F.sum("load").alias("load"))
    block_counts = loads.groupBy("pivot").agg(
        max_by("component", "load").alias("main"),
        ceil(F.max("load")).alias("main_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("straggler_blocks"),
    )
    is_main = col("component") == col("main")
    main_block = when(is_main, col("straggler_blocks") + _assign_block("main_blocks"))
    n_pairs = col("straggler_blocks") + when(is_main, 0).otherwise(col("main_blocks"))
    return (
        join_dimension(
            members,
            store(block_counts.filter("straggler_blocks > 0")),
            "pivot",
            "inner",
        )
        .withColumn("own", main_block.otherwise(_assign_block("straggler_blocks")))
        .withColumn("partner", explode(sequence(lit(0), n_pairs - 1)))
        .withColumn(
            "block", expr("shiftleft(least(own, partner), 32) + greatest(own, partner)")
        )
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    members = _build_neighbourhoods(nodes, config, store)
    shingle_sets = store(_candidate_shingle_sets(docs, members, config))
    components = connected_components(
        _find_verified_links(_partition_into_blocks(members), shingle_sets, config),
        store,
    )
    multi_block = members.filter("blocks > 1")
    if multi_block.isEmpty():
        return components
    multi_block = multi_block.join(components, "node", "left")
    multi_block = store(
        multi_block.withColumn("component", coalesce("component", "node"))
    )
    remaining = store(
        _prune_unlinkable_nodes(
            multi_block,
            filter_bitmap_candidates(shingle_sets, multi_block, "node"),
            config,
        )
    )
    remaining_sets = filter_bitmap_candidates(shingle_sets, remaining, "node")
    cross_block_links = store(
        _find_verified_links(_across_blocks(remaining, store), remaining_sets, config)
    )
    if cross_block_links.isEmpty():
        return components
    return connected_components(components.union(cross_block_links), store)


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Rows
    with no words or a null id are never linked and always kept. Duplicate rows get the same result.
    Different texts with the same id are compared separately, and if each represents its own exact
    duplicates, their groups are merged. Extra columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketches = sketch_documents(docs, config.layout, config.shingle_words)
    sketches = materialize(sketches, "signatures")
    can_link = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    with temporary_tables(docs.sparkSession, "hamming-join") as store:
        sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "signature")]
        nodes = store(
            sketches.filter(can_link)
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("node"), count("*").alias("copies"), *sketch_aggs
            )
        )
        duplicate_groups = materialize(
            nodes.join(_find_components(docs, nodes, config, store), "node", "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .select("digest", coalesce("component", "node").alias("component")),
            "near-duplicates",
        )
    component = coalesce(when(can_link, col("component")), "doc_id")
    is_canonical = component.eqNullSafe(col("doc_id"))
    return join_dimension(sketches, duplicate_groups, "digest").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts last.
    """
    results_by_id = (
        group_near_duplicates(docs, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    duplicate_ids = materialize(
        results_by_id.agg(
            bool_or("kept").alias("kept"), count("*").alias("rows")
        ).filter("rows > 1 OR NOT kept"),
        "contested-ids",
    )
    rows = docs.select(struct("*").alias("row"), col("doc_id").cast("long"))
    marked = mark_bitmap_candidates(rows, duplicate_ids, "doc_id")
    is_candidate = col("suspect") & col("doc_id").isNotNull()
    sort_key = struct("row.text", xxhash64(col("row").cast("string")))
    deduplicated = (
        marked.filter(is_candidate)
        .groupBy("doc_id")
        .agg(max_by("row", sort_key).alias("row"))
        .join(duplicate_ids.filter("NOT kept"), "doc_id", "left_anti")
    )
    return (
        marked.filter(~is_candidate)
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )
