"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Tokens are word shingles. For each of a few hash functions, a text's compact windows identify the passages that share
a min-hash. Each window is first joined to the earliest window with the same min-hash. Where the intervals of enough
hash functions overlap in both documents, the two excerpts are verified by exact Jaccard similarity.

The earliest document with a min-hash may contain only a fragment of the passage, masking the true source. Remaining
passages whose min-hashes all occur elsewhere are therefore deduplicated against each other by exact match.
This guarantees that no sequence of `min_words` words remains in two documents.

Text that is still uncut is then compared with all other earlier passages that share its min-hashes. A pair is skipped
only if too few of its shingles recur for it to be a duplicate, or if every shared shingle has already been cut.
Comparisons run in tiles of bounded size, so candidate pairs are never materialized or shuffled.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from minutebook.llm.alignment import (
    MAX_GAP,
    PassageIndex,
    PassageRule,
    find_dense_ranges,
    duplicate_ranges,
)
from minutebook.llm.compact_windows import build_compact_windows
from minutebook.llm.corpus import (
    DOCUMENT_KEY,
    filter_by_keys,
    select_keyed_texts,
    deduplicate_documents,
    join_document_results,
    working_tables,
)
from minutebook.llm.postings import (
    to_blobs,
    from_blobs,
    sort_and_group,
    lists,
    records,
    summarize_recurring_postings,
)
from minutebook.llm.tasks import (
    Columns,
    annotate,
    chunk_bounds,
    rows_to_columns,
    flat_map_chunks,
    map_groups,
)
from minutebook.llm.text import RaggedArray, Words, mix, odd_multipliers, concat_ranges
from minutebook.operators.skew import find_hot_keys, salted_join
from minutebook.session import materialize

# Approximate bytes of text on each side of a tile.
TILE_BYTES = 4 << 20
# Tiles are shuffled in batches, each limited to roughly this multiple of the total passage size.
COPY_BATCH_SIZE = 4
# Estimated bytes per word, used only to choose the number of buckets.
_WORD_BYTES = 6
_REPEATS_SCHEMA = "doc long, version long, source struct<doc: long, version: long>, start int, end int"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_WINDOW_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("first", "<i4"),
        ("last", "<i4"),
        ("end", "<i4"),
        ("is_later", bool),
    ]
)
# Shingle flags: _SHARED if it recurs, _KNOWN if it occurs in a document with a smaller id.
_SHARED, _KNOWN = 1, 2
_WHITE_SPACE = re.compile(rb"\s*")


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove from `text` every passage that also occurs in a document with a smaller id.

    Adds `has_repeat` (true for both source and duplicate), `n_removed_words`, and `removed` (the removed code point
    ranges, including trailing whitespace). Words are split on ASCII whitespace, and ASCII letters match
    case-insensitively. Repeats within a document are kept. Null, empty and short texts are unchanged; a fully
    duplicated text becomes blank. Duplicate rows get identical results, other columns pass through unless they share
    a name with an output column, and empty input returns no rows.
    """
    with working_tables(docs.sparkSession) as keep:
        texts = select_keyed_texts(deduplicate_documents(docs.select("doc_id", "text")))
        repeats, candidate_spans = _match_earliest_sources(texts, rule)
        repeats = reduce(
            DataFrame.unionByName,
            _match_other_sources(texts, candidate_spans, repeats, rule),
            repeats,
        )
        cuts = repeats.select(*DOCUMENT_KEY, F.struct("start", "end").alias("cut"))
        cuts_and_sources = cuts.unionByName(
            repeats.select("source.*").distinct(), allowMissingColumns=True
        )
        results = keep(
            cuts_and_sources.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set("cut").alias("cuts")
            )
        )

    marked = join_document_results(
        docs,
        results,
        lambda result: {"has_repeat": result.isNotNull(), "removed": result["cuts"]},
    )
    schema = f"text string, n_removed_words long, removed {_SPANS_TYPE}"
    return annotate(
        marked,
        _apply_cuts,
        schema,
        F.col("text"),
        F.col("removed"),
        F.col("text").isNull(),
    )


def _match_earliest_sources(
    texts: DataFrame, rule: PassageRule
) -> tuple[DataFrame, DataFrame]:
    """Return the repeats found (earliest-window matches and all exact matches) and spans that may contain more."""
    with working_tables(texts.sparkSession) as keep:
        shared = materialize(_find_shared_windows(texts, rule))
        overlaps = materialize(
            _exclude_self_matches(shared.select(*DOCUMENT_KEY, F.inline("overlaps")))
        )
        exact_candidates = shared.filter("is_crowded").select(*DOCUMENT_KEY, "windows")
        doc_keys = (
            overlaps.select(*DOCUMENT_KEY)
            .union(overlaps.select("source.*"))
            .union(exact_candidates.select(*DOCUMENT_KEY))
        )
        candidate_texts = materialize(
            filter_by_keys(texts, materialize(doc_keys.distinct()))
        )
        verified = _verify_overlaps(overlaps, candidate_texts, rule)
        repeats = keep(
            verified.unionByName(
                _find_remaining_exact_repeats(
                    exact_candidates, candidate_texts, verified, rule
                )
            )
        )
        return repeats, keep(_find_candidate_spans(shared, repeats, rule))


def _total(rows: DataFrame, value: Column) -> int:
    return rows.agg(F.sum(value)).first()[0] or 0


def _find_shared_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each document's `windows` with a cross-document min-hash, and their `overlaps` with the earliest ones.

    `is_crowded` is true if these windows cover all min-hashes of at least one passage in the document.
    """
    posting_schema = "doc long, version long, key long, first int, last int, end int"
    sort_keys = (*DOCUMENT_KEY, "first", "last", "end")
    overlap_schema = "source_doc long, source_version long, start int, end int, source_start int, source_end int"

    def summarize_documents(rows: np.ndarray) -> Columns:
        rows, bounds = sort_and_group(
            rows.compress(rows["is_shared"]), DOCUMENT_KEY, "first"
        )
        is_later = (rows["doc"] != rows["source_doc"]) | (
            rows["version"] != rows["source_version"]
        )
        windows = {
            name: is_later if name == "is_later" else rows[name]
            for name in _WINDOW_DTYPE.names
        }
        later_indexes = np.flatnonzero(is_later)
        return {
            "windows": to_blobs(records(windows, _WINDOW_DTYPE), bounds),
            "overlaps": _find_overlaps(
                RaggedArray(
                    rows.take(later_indexes), np.searchsorted(later_indexes, bounds)
                ),
                rule,
            ),
            "is_crowded": _has_overlap_depth(
                rows["first"], rows["last"], bounds, rule.hashes
            ),
            **{name: rows[name][bounds[:-1]] for name in DOCUMENT_KEY},
        }

    expected = (
        _total(texts, F.octet_length("text"))
        / _WORD_BYTES
        * 2
        * rule.hashes
        / (rule.width + 1)
    )
    schema = f"doc long, version long, windows binary, overlaps array<struct<{overlap_schema}>>, is_crowded boolean"
    sorted_texts = texts.sortWithinPartitions(*DOCUMENT_KEY)
    return summarize_recurring_postings(
        sorted_texts,
        partial(_compute_windows, rule),
        posting_schema,
        sort_keys,
        expected,
        summarize_documents,
        schema,
    )


def _compute_windows(
    rule: PassageRule,
    texts: Sequence[str],
    docs: Sequence[int],
    versions: Sequence[int],
) -> Columns:
    """Return compact windows as byte offsets: the starts of the first and last passages, and the end of the last."""
    words = Words.lowered(texts)
    (starts, ends), tokens = words.spans(), _hash_shingles(words, rule.shingle_words)
    multipliers = odd_multipliers(rule.hashes, seed=1)
    windows = build_compact_windows(tokens, multipliers, rule.width)
    keys = np.concatenate(
        [
            tokens.values[win.centre] * multiplier
            for win, multiplier in zip(windows, multipliers)
        ]
    )
    first, last, centre = map(np.concatenate, zip(*windows))
    row = tokens.rows[centre]
    word_offset = (starts.bounds - tokens.bounds)[row]
    return {
        "key": keys.view(np.int64),
        "doc": np.array(docs)[row],
        "version": np.array(versions)[row],
        "first": starts.values[first + word_offset],
        "last": starts.values[last + word_offset],
        "end": ends.values[last + word_offset + rule.min_words - 1],
    }


def _find_overlaps(windows: RaggedArray, rule: PassageRule) -> pa.Array:
    """Use an interval join to find document and source spans where enough hash functions collide at once.

    `windows` holds one group of records per document, in document order. The result holds one list per document.
    """
    rows, bounds = _group_contiguous_spans(
        windows.values, (*DOCUMENT_KEY, "source_doc", "source_version"), "first"
    )
    is_candidate = _has_overlap_depth(
        rows["first"], rows["last"], bounds, rule.min_collisions
    )
    is_candidate &= _has_overlap_depth(
        rows["source_first"], rows["source_last"], bounds, rule.min_collisions
    )
    group_starts = bounds[:-1]
    columns = {
        "source_doc": rows["source_doc"][group_starts],
        "source_version": rows["source_version"][group_starts],
        "start": rows["first"][group_starts],
        "end": np.maximum.reduceat(rows["end"], group_starts),
        "source_start": np.minimum.reduceat(rows["source_first"], group_starts),
        "source_end": np.maximum.reduceat(rows["source_end"], group_starts),
    }
    overlaps = pa.StructArray.from_arrays(
        [values[is_candidate] for values in columns.values()], list(columns)
    )
    return lists(overlaps, np.searchsorted(group_starts[is_candidate], windows.bounds))


def _exclude_self_matches(rows: DataFrame) -> DataFrame:
    """Add a `source` struct and keep the rows where it refers to a different document."""
    source = F.struct(*(F.col(f"source_{name}").alias(name) for name in DOCUMENT_KEY))
    return rows.withColumn("source", source).filter(
        F.col("source") != F.struct(*DOCUMENT_KEY)
    )


def _group_contiguous_spans(
    spans: np.ndarray, keys: Sequence[str], start: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans sorted by `keys` and `start`, and the bounds of each contiguous group with equal `keys`."""
    spans, bounds = sort_and_group(spans, keys, start)
    return spans, _split_at_gaps(spans[start], spans["end"], bounds)


def _split_at_gaps(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return `bounds` with an extra boundary at each gap in coverage. Spans must be sorted by start within a group."""
    offsets = _origins(bounds)
    max_ends = np.maximum.accumulate(offsets + ends)
    return np.append(
        np.flatnonzero(offsets + starts > np.append(-1, max_ends[:-1])), len(starts)
    )


def _origins(bounds: np.ndarray) -> np.ndarray:
    """Return per-element offsets that shift the positions of each group in `bounds` past the previous group."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) << 32


def _merge_spans(keys: Sequence[str], spans: np.ndarray) -> Columns:
    """Merge overlapping or adjacent spans with equal `keys` into single `start` to `end` ranges."""
    spans, bounds = _group_contiguous_spans(spans, keys, "start")
    first_values = {name: spans[name][bounds[:-1]] for name in (*keys, "start")}
    return {"end": np.maximum.reduceat(spans["end"], bounds[:-1]), **first_values}


def _group_contiguous_windows(windows: DataFrame) -> GroupedData:
    """Group each document's windows into contiguous spans (gaps and islands)."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("first", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = windows.withColumn("after_gap", F.col("first") > prev_max_end)
    return marked.withColumn(
        "stretch", F.count_if("after_gap").over(window_spec)
    ).groupBy(*DOCUMENT_KEY, "stretch")


def _has_overlap_depth(
    firsts: np.ndarray, lasts: np.ndarray, bounds: np.ndarray, depth: int
) -> np.ndarray:
    """Return, for each group in `bounds`, whether at least `depth` of its intervals share a point."""
    offsets = _origins(bounds)
    starts = np.sort(offsets + firsts)[depth - 1 :]
    ends = np.sort(offsets + lasts)
    return (
        np.bincount(
            starts[starts <= ends[: len(starts)]] >> 32, minlength=len(bounds) - 1
        )
        > 0
    )


def _excerpt(start: str, end: str) -> Column:
    return F.substring(
        F.col("text").cast("binary"), F.col(start) + 1, F.col(end) - F.col(start)
    ).cast("string")


def _join_cuts(rows: DataFrame, repeats: DataFrame) -> DataFrame:
    cuts = repeats.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.array("start", "end")).alias("cuts")
    )
    return rows.join(cuts, list(DOCUMENT_KEY), "left")


def _filter_uncut_spans(
    spans: DataFrame, start: str, end: str, repeats: DataFrame
) -> DataFrame:
    """Return the spans that are not contained in any of the `repeats`."""
    return _join_cuts(spans, repeats).filter(_is_uncut(start, end)).drop("cuts")


def _is_uncut(start: str, end: str) -> Column:
    return ~F.exists(
        "cuts", lambda cut: (cut[0] <= F.col(start)) & (F.col(end) <= cut[1])
    ).eqNullSafe(True)


def _verify_overlaps(
    overlaps: DataFrame, candidate_texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find duplicate passages within the overlaps. Only excerpts are shuffled, to avoid replicating long sources."""
    sources = candidate_texts.select(F.struct(*DOCUMENT_KEY).alias("source"), "text")
    with_source = salted_join(
        overlaps, sources, ["source"], [*DOCUMENT_KEY, "start"]
    ).select(
        *DOCUMENT_KEY,
        "source",
        "start",
        "end",
        _excerpt("source_start", "source_end").alias("theirs"),
    )
    with working_tables(overlaps.sparkSession) as keep:
        pairs = materialize(with_source).join(candidate_texts, list(DOCUMENT_KEY))
        return keep(
            _compare_excerpts(pairs.withColumn("text", _excerpt("start", "end")), rule)
        )


def _compare_excerpts(pairs: DataFrame, rule: PassageRule) -> DataFrame:
    """Find passages in each excerpt `text` (at offset `start`) that duplicate one in the source excerpt `theirs`."""

    def compare(source_texts: list[str], texts: list[str], *metadata: list) -> Columns:
        words = Words.lowered(texts)
        shingles = _hash_shingles(words, rule.shingle_words), _hash_shingles(
            Words.lowered(source_texts), rule.shingle_words
        )
        matches = [
            (
                doc,
                version,
                source,
                offset + starts[first],
                offset + ends[last + rule.shingle_words - 1],
            )
            for keys, source_keys, starts, ends, doc, version, source, offset in zip(
                *shingles, *words.spans(), *metadata
            )
            for first, last in duplicate_ranges(keys, source_keys, rule)
        ]
        return rows_to_columns(matches, *DOCUMENT_KEY, "source", "start", "end")

    return flat_map_chunks(
        pairs.select("theirs", "text", *DOCUMENT_KEY, "source", "start"),
        compare,
        _REPEATS_SCHEMA,
    )


def _find_remaining_exact_repeats(
    exact_candidates: DataFrame,
    candidate_texts: DataFrame,
    verified: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Find exact repeats among the uncut minimum-length passages whose min-hashes are all shared."""
    rows = _join_cuts(
        exact_candidates.join(candidate_texts, list(DOCUMENT_KEY)), verified
    )
    spans = summarize_recurring_postings(
        rows.select("text", *DOCUMENT_KEY, "windows", "cuts").sortWithinPartitions(
            *DOCUMENT_KEY
        ),
        post=partial(_hash_remaining_passages, rule),
        posting="key long, doc long, version long, start int, end int",
        order=DOCUMENT_KEY,
        expected=_total(candidate_texts, F.octet_length("text")) / _WORD_BYTES,
        summarize=partial(
            _merge_spans, (*DOCUMENT_KEY, "source_doc", "source_version")
        ),
        fields="doc long, version long, source_doc long, source_version long, start int, end int",
    )
    return _exclude_self_matches(spans).select(*verified.columns)


def _hash_remaining_passages(
    rule: PassageRule,
    texts: list[str],
    docs: list[int],
    versions: list[int],
    windows: list[bytes],
    cuts: list,
) -> Columns:
    """Emit postings for remaining candidate passages, hashing only the range from the first to the last per text."""
    lowered = [text.encode().lower() for text in texts]
    excerpts = []
    passage_indexes = []
    spans = []
    for data, starts, ends, doc_windows, doc_cuts in zip(
        lowered, *Words(lowered).spans(), from_blobs(windows, _WINDOW_DTYPE), cuts
    ):
        ends = ends[rule.min_words - 1 :]
        uncut = np.flatnonzero(_uncut_mask(starts[: len(ends)], ends, doc_cuts))
        depths = doc_windows["first"].searchsorted(starts[uncut], "right") - np.sort(
            doc_windows["last"]
        ).searchsorted(starts[uncut])
        uncut = uncut[depths >= rule.hashes]
        excerpts.append(data[starts[uncut[0]] : ends[uncut[-1]]] if len(uncut) else b"")
        passage_indexes.append(uncut - uncut[:1])
        spans.append((starts[uncut], ends[uncut]))
    selected = RaggedArray.of_runs(passage_indexes)
    passages = Words(excerpts).hashes().ngrams(rule.min_words)
    row, (start, end) = selected.rows, map(np.concatenate, zip(*spans))
    key = passages.values[passages.bounds[row] + selected.values].view(np.int64)
    return {
        "key": key,
        "doc": np.array(docs)[row],
        "version": np.array(versions)[row],
        "start": start,
        "end": end,
    }


def _match_other_sources(
    texts: DataFrame, candidate_spans: DataFrame, repeats: DataFrame, rule: PassageRule
) -> list[DataFrame]:
    """Return the near duplicates missing from `repeats`, as zero or more DataFrames.

    Each uncut shingle is first matched to the earliest passage containing it. That passage identifies the shingle's
    `family` and resolves most variants with one comparison each. Shingles that remain uncut are then matched to all
    earlier passages containing them. Identical passages are deduplicated.
    """
    with working_tables(texts.sparkSession) as keep:
        with working_tables(texts.sparkSession) as keep_passages:
            sorted_passages = materialize(
                _find_recurring_passages(candidate_spans, texts, repeats, rule)
            ).sort(*DOCUMENT_KEY, "start", "end")
            passages = keep_passages(
                sorted_passages.withColumn("passage", F.monotonically_increasing_id())
            )
        uncut = passages.select("passage", *DOCUMENT_KEY, F.inline("uncut"))
        if uncut.isEmpty():
            return []
        postings = materialize(
            _holders(passages, materialize(uncut.select("key").distinct()), rule)
        )
        families = postings.groupBy("key").agg(F.min("passage").alias("family"))
        queries = materialize(salted_join(uncut, families, ["key"], ["passage"]))
        matches = keep(
            _compare_excerpts(_join_earliest_passages(queries, passages), rule)
        )

        queries = materialize(
            _filter_uncut_spans(queries, "key_start", "key_end", matches).select(
                "passage", "family", "key"
            )
        )
        assignments = materialize(_assign_tiles(queries, postings, passages))
        match_state = materialize(
            _with_match_state(
                passages, assignments, queries, repeats.unionByName(matches)
            )
        )
        replication = _total(assignments, F.col("size")) / _total(
            passages, F.col("end") - F.col("start")
        )
        return [
            matches,
            *map(
                keep,
                _search_tiles(
                    assignments,
                    match_state,
                    math.ceil(replication / COPY_BATCH_SIZE),
                    rule,
                ),
            ),
        ]


def _holders(passages: DataFrame, keys: DataFrame, rule: PassageRule) -> DataFrame:
    """Return (key, passage) postings for `keys`, keeping only the earliest of any identical passages."""
    unique_ids = materialize(
        passages.groupBy("digest").agg(F.min("passage").alias("passage")).drop("digest")
    )
    texts = filter_by_keys(passages, unique_ids).select("text", "passage")
    return filter_by_keys(
        flat_map_chunks(
            texts,
            partial(_explode_shingles, rule, ["passage"]),
            "key long, passage long",
        ),
        keys,
    )


def _join_earliest_passages(queries: DataFrame, passages: DataFrame) -> DataFrame:
    """Join each query passage to the earliest passage of each of its families."""
    earliest = passages.select(
        F.col("passage").alias("family"),
        F.struct(*DOCUMENT_KEY).alias("source"),
        F.col("text").alias("theirs"),
    )
    pairs = salted_join(
        materialize(queries.select("passage", "family").distinct()),
        earliest,
        ["family"],
        ["passage"],
    )
    return pairs.join(passages, "passage").filter(
        F.col("source") < F.struct(*DOCUMENT_KEY)
    )


def _assign_tiles(
    queries: DataFrame, postings: DataFrame, passages: DataFrame
) -> DataFrame:
    """Split each family into tiles so every query passage (`asks`) shares one with each passage with its shingles."""
    members = salted_join(
        postings, queries.select("key", "family").distinct(), ["key"], ["passage"]
    )
    sides = members.filter("passage != family").select(
        "family", "passage", F.lit(False).alias("asks")
    )
    sizes = passages.select("passage", (F.col("end") - F.col("start")).alias("size"))
    sides = materialize(
        sides.union(queries.select("family", "passage", F.lit(True)))
        .distinct()
        .join(sizes, "passage")
    )
    is_query = F.col("asks")
    size = F.col("size")
    passage = F.col("passage")
    grids = sides.groupBy("family").agg(
        F.ceil(F.sum(F.when(is_query, size)) / TILE_BYTES).alias("rows"),
        F.ceil(F.sum(F.when(~is_query, size)) / TILE_BYTES).alias("columns"),
        (F.min(F.when(~is_query, passage)) < F.max(F.when(is_query, passage))).alias(
            "has_pair"
        ),
    )

    def explode_axis(count_col: str, is_fixed: Column) -> Column:
        bucket = F.array(F.pmod(F.xxhash64("passage"), F.col(count_col)))
        return F.explode(
            F.when(is_fixed, bucket).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    with_grid = salted_join(sides, grids.filter("has_pair"), ["family"], ["passage"])
    tiled = with_grid.withColumn("row", explode_axis("rows", is_query)).withColumn(
        "column", explode_axis("columns", ~is_query)
    )
    return tiled.select("family", "row", "column", "passage", "asks", "size")


def _with_match_state(
    passages: DataFrame, assignments: DataFrame, queries: DataFrame, repeats: DataFrame
) -> DataFrame:
    """Return tiled passages with their state from `repeats` and their big-endian (key, family) queries in `asked`."""
    query_hex = F.concat(*(F.lpad(F.hex(name), 16, "0") for name in ("key", "family")))
    packed_queries = queries.groupBy("passage").agg(
        F.unhex(F.concat_ws("", F.collect_set(query_hex))).alias("asked")
    )
    marked = (
        repeats.select(*DOCUMENT_KEY)
        .union(repeats.select("source.*"))
        .distinct()
        .withColumn("is_marked", F.lit(True))
    )
    assigned = passages.join(assignments.select("passage").distinct(), "passage").join(
        packed_queries, "passage", "left"
    )
    overlapping_cuts = F.filter(
        "cuts", lambda cut: (cut[0] < F.col("end")) & (F.col("start") < cut[1])
    ).alias("cuts")
    rows = _join_cuts(assigned, repeats).join(marked, list(DOCUMENT_KEY), "left")
    return rows.select(
        "passage",
        *DOCUMENT_KEY,
        "start",
        "text",
        "is_marked",
        overlapping_cuts,
        "asked",
    )


def _search_tiles(
    assignments: DataFrame, match_state: DataFrame, num_batches: int, rule: PassageRule
) -> Iterator[DataFrame]:
    tile_keys = ["family", "row", "column"]
    for batch_id in range(num_batches):
        batch = assignments.filter(
            F.pmod(F.xxhash64(*tile_keys), num_batches) == batch_id
        ).join(match_state, "passage")
        batch = batch.withColumns(
            {name: F.when(F.col("asks"), F.col(name)) for name in ("asked", "cuts")}
        )
        yield map_groups(batch, tile_keys, partial(_search_tile, rule), _REPEATS_SCHEMA)


def _search_tile(rule: PassageRule, tile: list[dict]) -> Iterator[tuple]:
    """Yield repeats that cut new words or mark a new source. A pair is compared only in the first family linking it."""
    sources = sorted(
        (row for row in tile if not row["asks"]), key=lambda row: row["passage"]
    )
    if not 0 < len(sources) < len(tile):
        return
    queries = [row for row in tile if row["asks"]]
    index = PassageIndex(
        RaggedArray.of_runs([keys for keys, _, _ in _parse_passages(sources, rule)]),
        rule,
    )
    docs, versions = (np.array([row[name] for row in sources]) for name in DOCUMENT_KEY)
    is_unmarked = np.array([not row["is_marked"] for row in sources])
    for row, (shingles, starts, ends) in zip(queries, _parse_passages(queries, rule)):
        keys, families = (
            np.frombuffer(row["asked"], ">u8").astype(np.uint64).reshape(-1, 2).T
        )
        is_candidate = (docs < row["doc"]) | (docs == row["doc"]) & (
            versions < row["version"]
        )
        is_candidate &= index.holding(keys[families == row["family"]]) & ~index.holding(
            keys[families < row["family"]]
        )
        if not is_candidate.any():
            continue
        starts = starts + row["start"]
        ends = ends + row["start"]
        for source_index, first, last in index.news(
            shingles, is_candidate, _uncut_mask(starts, ends, row["cuts"]), is_unmarked
        ):
            source = {name: sources[source_index][name] for name in DOCUMENT_KEY}
            yield row["doc"], row["version"], source, starts[first], ends[
                last + rule.shingle_words - 1
            ]


def _parse_passages(
    passages: list[dict], rule: PassageRule
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each passage's shingle hashes and the start and end offsets of its words."""
    texts = [row["text"] for row in passages]
    for low, high in chunk_bounds([len(text) for text in texts]):
        words = Words.lowered(texts[low:high])
        yield from zip(_hash_shingles(words, rule.shingle_words), *words.spans())


def _uncut_mask(
    starts: np.ndarray, ends: np.ndarray, cuts: list[list[int]] | None
) -> np.ndarray:
    """Return a mask of the spans not contained in any of the `cuts`. Spans must be in ascending order."""
    is_uncut = np.ones(len(starts), bool)
    for start, end in cuts or ():
        is_uncut[
            np.searchsorted(starts, start) : np.searchsorted(ends, end, "right")
        ] = False
    return is_uncut


def _find_candidate_spans(
    shared: DataFrame, repeats: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find uncut spans with enough min-hashes seen earlier, and spans in any document that share enough of them."""
    rows = _join_cuts(shared, repeats).select("windows", "cuts")
    keys = materialize(
        flat_map_chunks(
            rows, partial(_extract_candidate_keys, rule), "key long"
        ).distinct()
    )
    schema = "doc long, version long, key long, first int, last int, end int"
    windows = flat_map_chunks(
        shared.select("windows", *DOCUMENT_KEY), _unpack_windows, schema
    )
    num_windows = _total(shared, F.octet_length("windows")) // _WINDOW_DTYPE.itemsize
    hot_keys = find_hot_keys(
        flat_map_chunks(
            shared.select("windows", *DOCUMENT_KEY), _unpack_windows, "key long"
        ),
        ["key"],
        num_windows,
    )
    matched_windows = salted_join(
        windows, keys, ["key"], [*DOCUMENT_KEY, "first"], "left_semi", hot_keys
    )
    if rule.min_collisions > 1:
        return _find_recurring_pair_spans(matched_windows, num_windows * rule.hashes)
    spans = _group_contiguous_windows(matched_windows).agg(
        F.min("first").alias("start"), F.max("end").alias("end")
    )
    return spans.drop("stretch")


def _extract_candidate_keys(
    rule: PassageRule, packed: list[bytes], cuts: list[list[list[int]] | None]
) -> Columns:
    """Return the min-hashes of spans where enough uncut windows with an earlier match cover the same passage."""
    windows = from_blobs(packed, _WINDOW_DTYPE)
    rows = windows.values
    offsets = _origins(windows.bounds)
    shifted_cuts = (
        (row << 32 | start, row << 32 | end)
        for row, doc_cuts in enumerate(cuts)
        for start, end in doc_cuts or ()
    )
    starts, ends = np.array([(-1, -1), *sorted(shifted_cuts)]).T
    max_cut_ends = np.maximum.accumulate(ends)[
        np.searchsorted(starts, offsets + rows["first"], "right") - 1
    ]
    unresolved = np.flatnonzero(
        rows["is_later"] & (offsets + rows["end"] > max_cut_ends)
    )
    rows = rows.take(unresolved)
    bounds = _split_at_gaps(
        rows["first"], rows["end"], np.searchsorted(unresolved, windows.bounds)
    )
    is_candidate = _has_overlap_depth(
        rows["first"], rows["last"], bounds, rule.min_collisions
    )
    return {"key": rows["key"][np.repeat(is_candidate, np.diff(bounds))]}


def _unpack_windows(
    packed: list[bytes], docs: list[int], versions: list[int]
) -> Columns:
    windows = from_blobs(packed, _WINDOW_DTYPE)
    id_columns = {
        "doc": np.repeat(docs, windows.sizes),
        "version": np.repeat(versions, windows.sizes),
    }
    return {
        name: windows.values[name].copy() for name in _WINDOW_DTYPE.names
    } | id_columns


def _find_recurring_pair_spans(windows: DataFrame, expected: int) -> DataFrame:
    """Find spans of overlapping windows whose min-hashes also overlap elsewhere, which rarely happens by chance."""

    def emit_pairs(
        _: list[str], docs: list[int], versions: list[int], packed: list[list[int]]
    ) -> Columns:
        first, last, end, key = np.concatenate(packed).reshape(-1, 4).T
        row = np.repeat(
            np.arange(len(docs)), [len(doc_windows) // 4 for doc_windows in packed]
        )
        next_indexes = np.arange(1, len(row) + 1)
        pair_counts = (
            np.searchsorted(row << 32 | first, row << 32 | last, "right") - next_indexes
        )
        left = np.repeat(next_indexes - 1, pair_counts)
        right = concat_ranges(next_indexes, pair_counts)
        id_columns = {
            "doc": np.array(docs)[row[left]],
            "version": np.array(versions)[row[left]],
        }
        return {
            "key": key[left] + key[right],
            "start": first[left],
            "end": np.maximum(end[left], end[right]),
            **id_columns,
        }

    sorted_windows = F.flatten(
        F.sort_array(F.collect_list(F.array("first", "last", "end", "key")))
    )
    rows = (
        windows.groupBy(*DOCUMENT_KEY)
        .agg(sorted_windows.alias("packed"))
        .select(F.lit("").alias("text"), "*")
    )
    schema = "doc long, version long, start int, end int"
    rows = rows.sortWithinPartitions(*DOCUMENT_KEY)
    return summarize_recurring_postings(
        rows,
        emit_pairs,
        f"key long, {schema}",
        (),
        expected,
        partial(_merge_spans, DOCUMENT_KEY),
        schema,
    )


def _find_recurring_passages(
    spans: DataFrame, texts: DataFrame, repeats: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find passages within the spans that have enough recurring shingles to be duplicates, not just common lines.

    Each has a `digest` of its shingles and an `uncut` list of the shingles that may still match an earlier passage.
    """

    def summarize_spans(rows: np.ndarray) -> Columns:
        rows, bounds = sort_and_group(rows, ["stretch"], "place")
        starts = rows["place"][bounds[:-1]]
        ends = rows["place"][bounds[1:] - 1] + 1
        flags = RaggedArray.of_sizes(np.zeros(ends.sum(), np.uint8), ends)
        positions = np.repeat(flags.bounds[:-1], np.diff(bounds)) + rows["place"]
        flags.values[positions] = np.where(
            rows["source_doc"] < rows["doc"], _KNOWN, _SHARED
        )
        summary = {
            "width": ends - starts,
            "marks": to_blobs(flags.values, flags.bounds),
        }
        return {"stretch": rows["stretch"][bounds[:-1]], **summary}

    with_text = spans.join(
        filter_by_keys(texts, spans.select(*DOCUMENT_KEY)), list(DOCUMENT_KEY)
    )
    span_id = F.monotonically_increasing_id().alias("stretch")
    excerpts = materialize(
        with_text.select(
            _excerpt("start", "end").alias("text"), *DOCUMENT_KEY, "start", span_id
        )
    )
    flagged = summarize_recurring_postings(
        excerpts.select("text", "doc", "stretch"),
        post=partial(_explode_shingles, rule, ["doc", "stretch"]),
        posting="key long, doc long, stretch long, place int",
        order=["doc"],
        expected=_total(spans, F.col("end") - F.col("start")) / _WORD_BYTES,
        summarize=summarize_spans,
        fields="stretch long, width int, marks binary",
    )
    flagged = materialize(flagged.filter(F.col("width") >= rule.width))
    # A text may also duplicate another version with the same document id.
    versions = spans.groupBy("doc").agg(F.min("version").alias("first_version"))
    is_later_version = (F.col("version") > F.col("first_version")).alias(
        "is_later_version"
    )
    rows = _join_cuts(excerpts.join(flagged, "stretch").join(versions, "doc"), repeats)
    uncut_type = "array<struct<key: long, key_start: int, key_end: int>>"
    schema = f"doc long, version long, start int, end int, text string, digest binary, uncut {uncut_type}"
    inputs = rows.select(
        "text", *DOCUMENT_KEY, "start", "marks", is_later_version, "cuts"
    )
    return flat_map_chunks(inputs, partial(_extract_dense_passages, rule), schema)


def _explode_shingles(
    rule: PassageRule, names: Sequence[str], texts: list[str], *columns: list[int]
) -> Columns:
    tokens = _hash_shingles(Words.lowered(texts), rule.shingle_words)
    rows = tokens.rows
    id_columns = {name: np.array(values)[rows] for name, values in zip(names, columns)}
    return {
        "key": tokens.values.view(np.int64),
        "place": np.arange(len(rows)) - tokens.bounds[rows],
        **id_columns,
    }


def _extract_dense_passages(
    rule: PassageRule, texts: list[str], *columns: list
) -> Columns:
    words, passages = Words.lowered(texts), []
    tokens = _hash_shingles(words, rule.shingle_words)
    size = rule.shingle_words
    rows = zip(map(str.encode, texts), tokens, *words.spans(), *columns)
    for (
        data,
        keys,
        starts,
        ends,
        doc,
        version,
        offset,
        flags,
        is_later_version,
        cuts,
    ) in rows:
        keys = keys.view(np.int64)
        starts = starts + offset
        ends = ends + offset
        flags = np.frombuffer(flags, np.uint8)
        shared = np.flatnonzero(flags)
        seen_earlier = shared if is_later_version else np.flatnonzero(flags == _KNOWN)
        is_unresolved = np.zeros(len(keys), bool)
        for chain in np.split(
            seen_earlier, np.flatnonzero(np.diff(seen_earlier) - 1 > MAX_GAP) + 1
        ):
            for first, last in find_dense_ranges(keys, chain, rule):
                is_unresolved[chain[(first <= chain) & (chain <= last)]] = True
        is_unresolved &= (
            np.convolve(
                _uncut_mask(starts, ends, cuts), np.ones(size, np.int64), "valid"
            )
            > 0
        )
        for first, last in find_dense_ranges(keys, shared, rule):
            positions = first + np.flatnonzero(is_unresolved[first : last + 1])
            uncut = list(
                zip(
                    keys[positions].tolist(),
                    starts[positions].tolist(),
                    ends[positions + size - 1].tolist(),
                )
            )
            start, end = starts[first], ends[last + size - 1]
            digest = hashlib.blake2b(
                keys[first : last + 1].tobytes(), digest_size=16
            ).digest()
            passages.append(
                (
                    doc,
                    version,
                    start,
                    end,
                    data[start - offset : end - offset].decode(),
                    digest,
                    uncut,
                )
            )
    return rows_to_columns(
        passages, *DOCUMENT_KEY, "start", "end", "text", "digest", "uncut"
    )


def _hash_shingles(words: Words, size: int) -> RaggedArray:
    ngrams = words.hashes().ngrams(size)
    return ngrams.with_values(mix(ngrams.values))


def _apply_cuts(
    texts: list[str], cuts: list[list[dict] | None], are_null: list[bool]
) -> Columns:
    rows = [
        (
            _remove_spans(text, doc_cuts)
            if doc_cuts
            else (None if is_null else text, 0, [])
        )
        for text, doc_cuts, is_null in zip(texts, cuts, are_null)
    ]
    return rows_to_columns(rows, "text", "n_removed_words", "removed")


def _remove_spans(
    text: str, cuts: list[dict]
) -> tuple[str, int, list[tuple[int, int]]]:
    """Return the remaining text, the removed word count, and the merged cuts converted from bytes to code points."""
    data, merged = text.encode(), []
    for start, end in sorted(
        (cut["start"], _WHITE_SPACE.match(data, cut["end"]).end()) for cut in cuts
    ):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    retained = []
    removed = []
    n_removed_words = 0
    byte_pos = 0
    char_pos = 0
    for start, end in merged:
        retained.append(data[byte_pos:start].decode())
        char_pos += len(retained[-1])
        removed.append((char_pos, char_pos := char_pos + len(data[start:end].decode())))
        n_removed_words = n_removed_words + len(data[start:end].split())
        byte_pos = end
    return "".join(retained) + data[byte_pos:].decode(), n_removed_words, removed
