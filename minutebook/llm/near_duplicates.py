"""Group near-duplicate documents using an inverted index on MinHash signature coordinates.

Each distinct shingle set is indexed under every (coordinate, value) of its signature. Two sets collide in a posting
list with probability equal to their Jaccard similarity, so similar sets collide at least `min_collisions` times.

- Prefix filtering: such a pair must co-occur in the `hashes - min_collisions + 1` shortest posting lists of both sets.
  Only those lists are merged, which excludes the long lists produced by common lines and passages.
- Skipping: the remaining lists are checked against the candidate's signature instead of being scanned, and entries
  already in the probing set's group are skipped. A group of duplicates therefore costs one comparison per member.

Pairs above the threshold are verified on their full shingle sets, then grouped using connected components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.aggregates import alias_columns
from minutebook.functions.arithmetic import floor_div
from minutebook.llm.corpus import (
    DOCUMENT_KEY,
    NULL_DOC_ID,
    filter_by_keys,
    select_keyed_texts,
    join_document_results,
    working_tables,
)
from minutebook.llm.minhash import (
    SimilarityConfig,
    merge_lists,
    build_shingle_sets,
    sign,
)
from minutebook.llm.tasks import Columns, annotate, flat_map_chunks, map_groups
from minutebook.operators.components import connected_components
from minutebook.operators.skew import salted_join
from minutebook.session import materialize

# Target weight of a block of sets, measured in shingles plus signature values. A task holds at most two blocks at once.
BLOCK_WEIGHT = 125_000


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest ID in the component) and `kept` (true for that document).

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle yields one shingle; a
    null, empty or blank text yields none and matches nothing. Only one of the linked texts that share an ID is kept,
    and a group of null IDs has a null `component_id`. Duplicate rows get identical results, other columns pass through
    unless a result column has the same name, and empty input returns no rows.
    """
    with working_tables(docs.sparkSession) as retain:
        signatures = annotate(
            select_keyed_texts(docs),
            partial(sign, similarity),
            "size long, content binary, keys array<long>",
        )
        signatures = materialize(
            signatures.drop("text").withColumn("node", F.monotonically_increasing_id())
        )
        canonical_nodes = (
            signatures.filter("size > 0")
            .groupBy("content")
            .agg(F.min("node").alias("node"))
        )
        doc_nodes = materialize(
            salted_join(
                signatures.drop("keys", "node"),
                canonical_nodes,
                ["content"],
                DOCUMENT_KEY,
            ).distinct()
        )
        sets = filter_by_keys(signatures, doc_nodes.select("node").distinct())

        prefixes = _build_prefix_postings(sets, similarity)
        groups = _link_similar_sets(
            _bundle_posting_lists(prefixes),
            _join_texts(docs, sets, prefixes),
            similarity,
        )

        members = doc_nodes.join(groups, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        members = materialize(members.select(*DOCUMENT_KEY, "size", "component"))
        leaders = members.groupBy("component").agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("leader")
        )
        results = retain(salted_join(members, leaders, ["component"], DOCUMENT_KEY))

    def build_output_columns(result: Column) -> dict[str, Column]:
        leader = result["leader"]
        return {
            "n_shingles": F.coalesce(result["size"], F.lit(0)),
            "component_id": F.when(
                leader["doc"] != NULL_DOC_ID, leader["doc"]
            ).otherwise(F.col("doc_id").cast("long")),
            "kept": leader.isNull()
            | (
                (leader["doc"] == result["doc"])
                & (leader["version"] == result["version"])
            ),
        }

    return join_document_results(docs, results, build_output_columns)


def _build_prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's postings in its shortest lists (`key`), excluding singleton lists.

    `centrality` is the total length of all of a set's lists. An initial count prunes sets whose entire prefix consists
    of singleton lists, which is most of a corpus, so only the remaining sets need to be joined to the list lengths.
    """

    def explode_postings(df: DataFrame) -> DataFrame:
        return df.select("node", "size", F.explode("keys").alias("key"))

    pruned_nodes = _count_unshared_keys(explode_postings(sets)).filter(
        F.col("unshared") >= similarity.prefix_size
    )
    candidates = materialize(
        sets.select("node").join(pruned_nodes, "node", "left_anti")
    )
    postings = materialize(explode_postings(filter_by_keys(sets, candidates)))
    lengths = postings.groupBy("key").agg(F.count("*").alias("length"))
    shortest_lists = F.slice(
        F.sort_array(F.collect_list(F.struct("length", "key"))),
        1,
        similarity.prefix_size,
    )
    return materialize(
        salted_join(postings, lengths, ["key"], ["node"])
        .groupBy("node", "size")
        .agg(shortest_lists.alias("prefix"), F.sum("length").alias("centrality"))
        .select("node", "size", "centrality", F.inline("prefix"))
        .filter("length > 1")
        .drop("length")
    )


def _count_unshared_keys(postings: DataFrame) -> DataFrame:
    """Count the keys unique to each `node` as `unshared`."""
    posting_lists = postings.groupBy("key").agg(
        F.min("node").alias("node"), F.count("*").alias("length")
    )
    return (
        posting_lists.filter("length = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )


def _bundle_posting_lists(prefixes: DataFrame) -> DataFrame:
    """Collect each set's `lists` per `bundle`, a group of posting lists with the same minimum node.

    Near-duplicates share most of their lists, so a set is shuffled to a few bundles instead of to every list.
    """
    list_heads = (
        prefixes.groupBy("key")
        .agg(F.min("node").alias("bundle"), F.count("*").alias("length"))
        .filter("length > 1")
    )
    postings = salted_join(prefixes, list_heads, ["key"], ["node"])
    return materialize(
        postings.groupBy("bundle", "node", "size", "centrality").agg(
            F.collect_list("key").alias("lists")
        )
    )


def _join_texts(docs: DataFrame, sets: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return (`node`, `keys`, `text`) rows for the sets that have a prefix posting."""
    candidates = materialize(
        filter_by_keys(sets, prefixes.select("node").distinct()).select(
            "node", "keys", *DOCUMENT_KEY
        )
    )
    texts = filter_by_keys(
        select_keyed_texts(docs), candidates.select(*DOCUMENT_KEY)
    ).distinct()
    return materialize(candidates.join(texts, list(DOCUMENT_KEY)).drop(*DOCUMENT_KEY))


def _link_similar_sets(
    bundles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (`node`, `component`) rows for the sets that have at least one match.

    A bundle too large for one task is hash-partitioned into blocks. Its most central set (the hub) is replicated to
    every block, linking its near-duplicates into one core component. A second pass compares the remaining candidates
    so that partitioning loses no matches.
    """
    weighted = bundles.withColumn(
        "weight", F.least(F.col("size") + similarity.hashes, F.lit(BLOCK_WEIGHT // 2))
    )
    hub = F.max_by("node", F.struct("centrality", "node"))
    # Only the hub is replicated in this pass, so smaller blocks are cheap and balance the load better.
    num_blocks = 3 * _block_count(F.lit(True)) - 2
    bundle_stats = weighted.groupBy("bundle").agg(
        num_blocks.alias("blocks"), hub.alias("hub")
    )
    members = materialize(salted_join(weighted, bundle_stats, ["bundle"], ["node"]))

    def find_links(assignments: DataFrame) -> DataFrame:
        rows = assignments.select("bundle", "node", "lists", F.inline("places")).join(
            texts, "node"
        )
        tile_keys = ["bundle", "tile"]
        return materialize(
            map_groups(
                rows,
                tile_keys,
                partial(merge_lists, similarity),
                "node long, link long",
            )
        )

    block_ids = F.when(
        F.col("node") == F.col("hub"), _all_block_ids("blocks")
    ).otherwise(F.array(_assign_block("blocks")))
    links = find_links(
        members.withColumn(
            "places",
            F.transform(block_ids, lambda block: _tile_assignment([block], True, True)),
        )
    )
    groups = materialize(connected_components(links))

    split_bundles = members.filter("blocks > 1")
    if split_bundles.isEmpty():
        return groups
    extra_links = find_links(
        _assign_non_core_tiles(
            _with_max_match_size(split_bundles, texts, similarity), groups
        )
    )
    relabelled = extra_links.join(groups, "node", "left").select(
        F.coalesce("component", "node").alias("node"), "link"
    )
    merged = materialize(connected_components(materialize(relabelled)))
    remapped = groups.join(merged.toDF("component", "final"), "component", "left")
    regrouped = remapped.select(
        "node", F.coalesce("final", "component").alias("component")
    )
    return materialize(regrouped.unionByName(merged.join(groups, "node", "left_anti")))


def _with_max_match_size(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add `reach`, the size of the largest set a member could match given the shingles unique to that member."""

    def build_shingle_postings(chunk_texts: list[str], nodes: list[int]) -> Columns:
        sets = build_shingle_sets(chunk_texts, similarity.shingle_words)
        return {"key": sets.values.view(np.int64), "node": np.repeat(nodes, sets.sizes)}

    member_texts = filter_by_keys(texts, members.select("node").distinct()).select(
        "text", "node"
    )
    shingles = flat_map_chunks(
        member_texts, build_shingle_postings, "key long, node long"
    )
    max_overlap = F.col("size") - F.coalesce("unshared", F.lit(0))
    max_match_size = floor_div(
        max_overlap * (100 + similarity.percent), similarity.percent
    ) - F.col("size")
    return members.join(_count_unshared_keys(shingles), "node", "left").withColumn(
        "reach", max_match_size
    )


def _assign_non_core_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign tiles so that sets outside a bundle's core component are compared with all possible matches.

    The smaller set of a matching pair is always *open* (`reach >= size`). Non-core sets therefore probe the open sets,
    and open non-core sets also probe the rest of the core. Documents generated from one template, each with its own
    unique words, are not open and are never compared with each other.
    """
    grouped = members.join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    grouped = materialize(grouped)
    is_open = F.col("reach") >= F.col("size")
    cores = (
        grouped.groupBy("bundle", "component")
        .agg(
            F.sum("weight").alias("weight"),
            F.min(F.when(is_open, F.col("size"))).alias("size"),
        )
        .groupBy("bundle")
        .agg(
            F.max_by("component", F.struct("weight", "component")).alias("core"),
            F.min("size").alias("smallest_open"),
        )
    )
    is_non_core = F.col("component") != F.col("core")
    grids = F.array(
        _tile_assignment([0], is_non_core, is_open),
        _tile_assignment([1], is_non_core & is_open, ~is_non_core & ~is_open),
    )
    candidates = salted_join(grouped, cores, ["bundle"], ["node"]).filter(
        "reach >= smallest_open"
    )
    grid_members = materialize(
        candidates.select("bundle", "node", "lists", "weight", F.inline(grids)).filter(
            "probes or posted"
        )
    )

    grid_shapes = grid_members.groupBy("bundle", "tile").agg(
        _block_count(F.col("probes")).alias("rows"),
        _block_count(F.col("posted")).alias("columns"),
    )
    grid = F.col("tile")[0]
    assigned_row = _assign_block("rows")
    assigned_column = _assign_block("columns")
    probe_tiles = F.transform(
        _all_block_ids("columns"),
        lambda column: _tile_assignment([grid, assigned_row, column], True, False),
    )
    index_tiles = F.transform(
        _all_block_ids("rows"),
        lambda row: _tile_assignment([grid, row, assigned_column], False, True),
    )
    assignments = F.flatten(
        F.array_compact(
            F.array(
                F.when(F.col("probes"), probe_tiles),
                F.when(F.col("posted"), index_tiles),
            )
        )
    )
    return salted_join(
        grid_members, grid_shapes.dropna(), ["bundle", "tile"], ["node"]
    ).withColumn("places", assignments)


def _block_count(counted: Column) -> Column:
    return F.ceil(F.sum(F.when(counted, F.col("weight"))) / BLOCK_WEIGHT)


def _assign_block(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count))


def _all_block_ids(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _tile_assignment(
    tile: list[Column | int], probes: Column | bool, posted: Column | bool
) -> Column:
    """Build a struct of a tile ID and flags for whether a set probes its posting lists and is indexed in them."""
    return F.struct(
        *alias_columns(
            {"tile": F.array(*map(F.lit, tile)), "probes": probes, "posted": posted}
        )
    )
