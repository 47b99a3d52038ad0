"""Extract the main text of web pages with site style trees.

The element trees of a host's pages are merged by path into one style tree, stored as a table of nodes. A node whose
text and layout vary across pages has high entropy and is content; one that repeats is boilerplate. Importance is
aggregated bottom-up, and branches that score far below the page's most important text are pruned.

Entropy cannot detect noise that also varies, such as reader comments, or score a host with a single page. Importance
is therefore also weighted by a node's link density and by the role inferred from its markup.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from minutebook.llm.corpus import filter_by_keys, find_skewed_keys
from minutebook.llm.html_tree import PROSE_TAGS, Page
from minutebook.llm.page_roles import Role, marks, classify_elements
from minutebook.llm.tasks import Columns, annotate, rows_to_columns, flat_map_chunks
from minutebook.operators.skew import salted_join
from minutebook.session import materialize, scratch_tables

ROLE_WEIGHTS = {
    Role.ARTICLE: 1.0,
    Role.UNKNOWN: 1.0,
    Role.BESIDE: 0.14,
    Role.CLUTTER: 0.1,
}
# Importance floor for nodes that never vary, so the article is retained when all of a host's pages are duplicates.
MIN_IMPORTANCE = 0.25
# Fraction of a branch's importance that comes from its own layout rather than its content.
PRESENTATION_WEIGHT = 0.1
# Smoothing pseudo-counts for small samples: redundancy is discounted as if this many extra pages had no repetition.
DOUBT, DOUBT_IN_ARTICLE = 0.5, 5.0
# Rarer nodes are joined only to pages that contain them, capping the shared tree at 200 times the mean page size.
MIN_NODE_SHARE = 0.005
# Broadcast the trees up to this total size. Above it, use a shuffle join and salt the skewed hosts.
MAX_BROADCAST_BYTES = 32 << 20


class NodeStats(NamedTuple):
    """Page counts and redundancy statistics for a style tree node.

    `styles` counts pages that contain the node, and `contents` those where it has text. The redundancies are 1 minus
    the entropy of its layouts and of its text blocks, with the corresponding count as the log base. `usual_chars` is
    its approximate mean text length per page.
    """

    styles: float = 1
    style_redundancy: float = 0.0
    contents: float = 1
    content_redundancy: float = 0.0
    usual_chars: float = 0.0


@dataclass(frozen=True)
class PruningConfig:
    """Settings for pruning branches that score below `threshold` times the page's reference importance.

    The reference is the article body if there is one, otherwise the highest-scoring text. If `trust_markup` is false,
    only entropy and link density are used.
    """

    threshold: float = 0.6
    trust_markup: bool = True


def build_style_trees(pages: DataFrame) -> DataFrame:
    """Compute the `NodeStats` fields per `host` and `node` over all `pages` (`url`, `html`).

    Features are pre-aggregated in the task that parses the page, so a large host's pages are never shuffled to a
    single task.
    """
    group_keys = ("host", "node", "kind", "value")

    def count_features(htmls: list[str], hosts: list[int]) -> Columns:
        parsed = zip(map(Page, htmls), hosts)
        counts = Counter(
            (host, *feature)
            for page, host in parsed
            for feature in _iter_features(page, host)
        )
        return rows_to_columns(
            [(*feature, page_count) for feature, page_count in counts.items()],
            *group_keys,
            "pages",
        )

    def sum_for_kind(kind: str, value: Column = F.col("pages")) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value).otherwise(0))

    def compute_redundancy(kind: str, log_base: Column) -> Column:
        mean_log = F.try_divide(
            sum_for_kind(kind, F.col("pages") * F.log("pages")), sum_for_kind(kind)
        )
        return F.round(
            F.coalesce(F.try_divide(mean_log, F.log(log_base)), F.lit(0.0)), 9
        )

    mean_chars = sum_for_kind("filled", F.col("pages") * F.col("value")) / F.greatest(
        sum_for_kind("filled"), F.lit(1)
    )
    keyed_pages_df = pages.select("html", _host_hash().alias("host")).filter(
        "host is not null"
    )
    return (
        flat_map_chunks(
            keyed_pages_df,
            count_features,
            "host long, node long, kind string, value long, pages long",
            4 << 20,
        )
        .groupBy(*group_keys)
        .agg(F.sum("pages").alias("pages"))
        .groupBy("host", "node")
        .agg(
            sum_for_kind("style").alias("styles"),
            compute_redundancy("style", sum_for_kind("style")).alias(
                "style_redundancy"
            ),
            sum_for_kind("filled").alias("contents"),
            compute_redundancy("block", sum_for_kind("filled")).alias(
                "content_redundancy"
            ),
            mean_chars.alias("usual_chars"),
        )
    )


def extract_main_text(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Add a `text` column with the blocks retained after pruning, in document order, one per line.

    Character references are decoded, and whitespace within a block is collapsed. Null or empty `html` yields an empty
    string. A page whose `url` is null or has no host is scored in isolation. Duplicate rows count as separate pages
    and get identical text. Other columns are preserved, but an existing `text` is overwritten. Empty input returns no
    rows.
    """
    with scratch_tables(pages.sparkSession) as materialize_result:
        nodes_df = materialize(build_style_trees(pages).filter("styles > 1"))
        host_counts_df = materialize(
            nodes_df.filter("node = host").select(
                "host", F.col("styles").alias("count")
            )
        )
        skewed_hosts = find_skewed_keys(host_counts_df, "host")
        nodes_with_counts_df = salted_join(
            nodes_df, host_counts_df, ["host"], ["node"], hot=skewed_hosts
        )
        is_common = F.col("styles") >= MIN_NODE_SHARE * F.col("count")
        trees = materialize_result(
            nodes_with_counts_df.filter(is_common)
            .groupBy("host")
            .agg(_collect_tree_json().alias("nodes"))
        )
        rare_nodes_df = materialize(
            nodes_with_counts_df.filter(~is_common).drop("count")
        )

        keyed_pages_df = pages.select(
            F.struct("*").alias("page"),
            _host_hash().alias("host"),
            F.xxhash64("html").alias("content"),
        )
        if rare_nodes_df.isEmpty():
            keyed_pages_df = keyed_pages_df.withColumn(
                "rare_nodes", F.lit(None).cast("string")
            )
        else:
            rare_trees_df = materialize_result(
                _rare_nodes_by_page(keyed_pages_df, rare_nodes_df)
            )
            keyed_pages_df = keyed_pages_df.join(
                (
                    F.broadcast(rare_trees_df)
                    if _is_broadcastable(rare_trees_df, "rare_nodes")
                    else rare_trees_df
                ),
                ["host", "content"],
                "left",
            )
        if _is_broadcastable(trees, "nodes"):
            joined_df = keyed_pages_df.join(F.broadcast(trees), "host", "left")
        else:
            joined_df = salted_join(
                keyed_pages_df,
                trees,
                ["host"],
                ["page.url", "page.html"],
                "left",
                skewed_hosts,
            )

    inputs = map(F.col, ("page.html", "host", "nodes", "rare_nodes"))
    extracted_df = annotate(
        joined_df, partial(_extract_text_batch, pruning), "text string", *inputs
    )
    return extracted_df.select(
        F.col("page").withField("text", F.col("text")).alias("page")
    ).select("page.*")


def prune_page(page: Page, nodes: Sequence[NodeStats], pruning: PruningConfig) -> str:
    """Return the page's text with boilerplate removed, given the style tree statistics for each element."""
    char_counts = Counter()
    link_char_counts = Counter()
    for element, text, link_density in page.blocks:
        char_counts[element] += len(text)
        link_char_counts[element] += len(text) * link_density
    information = _estimate_information(page, nodes, char_counts, link_char_counts)
    roles = (
        classify_elements(page, information)
        if pruning.trust_markup
        else [Role.UNKNOWN] * len(nodes)
    )

    importance = {}
    for index, size in char_counts.items():
        role, node = roles[index], nodes[index]
        is_prose = role is Role.ARTICLE and page.elements[index].tag in PROSE_TAGS
        non_link_weight = (
            1.0 if is_prose else min(1.0, 2 * (1 - link_char_counts[index] / size))
        )
        importance[index] = (
            ROLE_WEIGHTS[role]
            * non_link_weight
            * _diversity_score(node.contents, node.content_redundancy, role)
        )

    body_index = max(
        (index for index in char_counts if roles[index] is Role.ARTICLE),
        key=information.get,
        default=None,
    )
    reference_importance = (
        max(importance.values(), default=0)
        if body_index is None
        else importance[body_index]
    )
    cutoff = pruning.threshold * max(reference_importance, MIN_IMPORTANCE)
    retained_indices = {index for index, value in importance.items() if value >= cutoff}
    if any(roles[index] is not Role.ARTICLE for index in retained_indices):
        retained_indices -= _find_low_importance_branches(
            page, nodes, char_counts, importance, cutoff
        )
    return "\n".join(
        block.text for block in page.blocks if block.element in retained_indices
    )


def _estimate_information(
    page: Page,
    nodes: Sequence[NodeStats],
    char_counts: Counter,
    link_char_counts: Counter,
) -> dict[int, float]:
    """Estimate each element's share of its node's typical unique, non-link text, regardless of this page's length."""
    group_keys = {
        index: (page.elements[index].parent, nodes[index]) for index in char_counts
    }
    group_chars = Counter()
    for index, size in char_counts.items():
        group_chars[group_keys[index]] += size
    information = {}
    for index, (parent, node) in group_keys.items():
        expected_chars = (char_counts[index] - link_char_counts[index]) * (
            node.usual_chars / group_chars[parent, node] or 1
        )
        information[index] = expected_chars * _diversity_score(
            node.contents, node.content_redundancy, Role.UNKNOWN
        )
    return information


def _find_low_importance_branches(
    page: Page,
    nodes: Sequence[NodeStats],
    char_counts: Counter,
    importance: dict,
    cutoff: float,
) -> set[int]:
    """Return the element indices of branches whose composite importance is below `cutoff`.

    A typical case is a static widget with one varying line. A branch with at least half of the page's important text
    is treated as the main container and retained, however much boilerplate it contains.
    """
    subtree_chars = char_counts.copy()
    weighted_importance = Counter(
        {index: value * char_counts[index] for index, value in importance.items()}
    )
    important_chars = Counter(
        {
            index: char_counts[index]
            for index, value in importance.items()
            if value >= cutoff
        }
    )
    total_important_chars = important_chars.total()
    pruned_indices = set()
    for index, element in reversed(list(enumerate(page.elements))):
        if element.children and subtree_chars[index]:
            presentation = _diversity_score(
                nodes[index].styles, nodes[index].style_redundancy, Role.UNKNOWN
            )
            composite = (
                PRESENTATION_WEIGHT * presentation
                + (1 - PRESENTATION_WEIGHT)
                * weighted_importance[index]
                / subtree_chars[index]
            )
            if (
                composite < cutoff
                and 2 * important_chars[index] < total_important_chars
            ):
                pruned_indices.add(index)
        for totals in (subtree_chars, weighted_importance, important_chars):
            totals[element.parent] += totals[index]
    for index, element in enumerate(page.elements):
        if element.parent in pruned_indices:
            pruned_indices.add(index)
    return pruned_indices


def _diversity_score(pages: float, redundancy: float, role: Role) -> float:
    pseudo_count = DOUBT_IN_ARTICLE if role is Role.ARTICLE else DOUBT
    return 1 - (1 - MIN_IMPORTANCE) * redundancy * pages / (pages + pseudo_count)


def _collect_tree_json() -> Column:
    return F.to_json(
        F.map_from_entries(
            F.collect_list(F.struct("node", F.array(*NodeStats._fields)))
        )
    )


def _is_broadcastable(trees: DataFrame, column_name: str) -> bool:
    return (
        trees.agg(F.sum(F.octet_length(column_name))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def _rare_nodes_by_page(
    keyed_pages_df: DataFrame, rare_nodes_df: DataFrame
) -> DataFrame:
    """Collect each page's rare nodes into a JSON tree, keyed by `host` and `content` hash."""

    def list_nodes(
        htmls: list[str], hosts: list[int], content_hashes: list[int]
    ) -> Columns:
        keys = [
            list(set(_compute_node_keys(Page(html), host)))
            for html, host in zip(htmls, hosts)
        ]
        return {"host": hosts, "content": content_hashes, "keys": keys}

    pages = filter_by_keys(
        keyed_pages_df, rare_nodes_df.select("host").distinct()
    ).select("page.html", "host", "content")
    node_keys_df = flat_map_chunks(
        pages, list_nodes, "host long, content long, keys array<long>"
    )
    candidates_df = materialize(
        filter_by_keys(
            node_keys_df.select("host", "content", F.explode("keys").alias("node")),
            rare_nodes_df.select("node"),
        )
    )
    matched_df = salted_join(
        candidates_df.distinct(), rare_nodes_df, ["host", "node"], ["content"]
    )
    return matched_df.groupBy("host", "content").agg(
        _collect_tree_json().alias("rare_nodes")
    )


def _extract_text_batch(
    pruning: PruningConfig,
    htmls: list[str],
    hosts: list[int | None],
    *trees: list[str | None],
) -> Columns:
    texts, default_stats = [], NodeStats()
    for html, host, common_tree, rare_tree in zip(htmls, hosts, *trees):
        page, common_nodes, rare_nodes = (
            Page(html),
            _parse_tree(common_tree or "{}"),
            _parse_tree(rare_tree or "{}"),
        )
        nodes = [
            common_nodes.get(key) or rare_nodes.get(key, default_stats)
            for key in _compute_node_keys(page, host or 0)
        ]
        texts.append(prune_page(page, nodes, pruning))
    return {"text": texts}


@lru_cache(maxsize=256)
def _parse_tree(tree: str) -> dict[int, NodeStats]:
    return {int(key): NodeStats(*stats) for key, stats in json.loads(tree).items()}


def _compute_node_keys(page: Page, host: int) -> list[int]:
    """Hash each element's path to a node key. Matching prose siblings share a key; others are keyed by position."""
    keys = [host] * len(page.elements)
    for parent_index, element in enumerate(page.elements):
        if element.children:
            signatures = [
                marks(page.elements[child].tag, page.elements[child].attributes)
                for child in element.children
            ]
            totals, seen = Counter(signatures), Counter()
            for child, signature in zip(element.children, signatures):
                seen[signature] += 1
                position = (
                    ""
                    if signature[0] in PROSE_TAGS
                    else f" {seen[signature]} of {totals[signature]}"
                )
                keys[child] = _hash(
                    f"{keys[parent_index]} {' '.join(signature)}{position}"
                )
    return keys


def _iter_features(page: Page, host: int) -> Iterator[tuple[int, str, int]]:
    """Yield (node, kind, value) for each node's layout, approximate text length and distinct text blocks."""
    keys = _compute_node_keys(page, host)
    for key, element in dict(zip(keys, page.elements)).items():
        layout = [
            child for child, _ in groupby(keys[index] for index in element.children)
        ]
        yield key, "style", _hash(str(layout))
    blocks, char_counts = set(), Counter()
    for element, text, _ in page.blocks:
        blocks.add((keys[element], text.encode().translate(None, b"0123456789")))
        char_counts[keys[element]] += len(text)
    yield from (
        (key, "filled", 1 << round(math.log2(size)))
        for key, size in char_counts.items()
    )
    yield from (
        (key, "block", _hash(normalized_text)) for key, normalized_text in blocks
    )


def _hash(value: str | bytes) -> int:
    return xxh3_64_intdigest(value.encode() if isinstance(value, str) else value) >> 1


def _host_hash() -> Column:
    hostname = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return F.when(hostname != "", F.xxhash64(hostname))
