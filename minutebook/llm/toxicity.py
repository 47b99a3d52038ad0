"""Score toxicity with k-nearest neighbours, returning the nearest labelled examples as evidence.

Texts are represented as TF-IDF vectors, and neighbours are the exact top k by cosine similarity. Toxicity depends
on only a few words, so over a full vocabulary neighbours would merely share a topic. The vocabulary is therefore
limited to words and stems associated with toxicity in the labelled examples. An extra catch-all term counts every
word, which distinguishes an isolated insult in a long text from sustained abuse. Neighbour votes are weighted by
similarity and converted to probabilities by Platt scaling, fitted on the examples' leave-one-out votes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.llm.block_max import BlockMaxIndex
from minutebook.llm.examples import sample_examples
from minutebook.llm.tasks import Columns, annotate, flat_map_chunks, map_chunks
from minutebook.llm.text import HashFilter, RaggedArray, Words, distinct, find_sorted
from minutebook.session import materialize, scratch_tables

STEM_BYTES = (5, 7)
ANY_WORD_IDF = 1.5
MAX_EVIDENCE_EXAMPLES = 3
# Smoothing weight of a non-toxic pseudo-neighbour, so that a few distant toxic neighbours cannot dominate the vote.
ABSTENTION = 0.25
_SCORE_SCHEMA = "score double, vote double, evidence array<struct<example_id: long, label: int, similarity: double>>"


class Vocabulary:
    """Sorted term hashes and their inverse document frequencies. The catch-all term has the last term ID."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray) -> None:
        self.terms = terms
        self.idf = np.append(idf, ANY_WORD_IDF)
        self._filter = HashFilter(terms)

    def __len__(self) -> int:
        return len(self.idf)

    def vectors(self, texts: Sequence[str]) -> tuple[RaggedArray, RaggedArray]:
        """Return each text's term IDs and L2-normalized (1 + log tf) * idf weights."""
        vocab_size = len(self)
        term_hashes = _extract_terms(texts)
        flat_indices = [term_hashes[0].rows * vocab_size + len(self.terms)]
        for hashes in term_hashes:
            candidates = np.flatnonzero(self._filter.passes(hashes.values))
            matches, term_ids = find_sorted(self.terms, hashes.values[candidates])
            flat_indices.append(
                (np.searchsorted(hashes.bounds, candidates[matches], "right") - 1)
                * vocab_size
                + term_ids
            )
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, term_ids = np.divmod(unique_indices, vocab_size)
        terms = RaggedArray.of_sizes(term_ids, np.bincount(rows, minlength=len(texts)))
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        return terms, terms.with_values(weights / np.sqrt(terms.sums(weights**2))[rows])


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier over indexed, labelled examples. `curve` holds the calibration intercept and slope."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)

    def score(self, texts: Sequence[str]) -> Columns:
        votes, evidence = [], []
        for indices, similarities in self.nearest(texts, self.neighbours):
            top_k = indices[:MAX_EVIDENCE_EXAMPLES]
            votes.append(self._vote(indices, similarities))
            evidence.append(
                list(
                    zip(
                        self.ids[top_k].tolist(),
                        self.labels[top_k].tolist(),
                        similarities.tolist(),
                    )
                )
            )
        intercept, slope = self.curve
        return {
            "score": _logistic(intercept + slope * np.array(votes)),
            "vote": votes,
            "evidence": evidence,
        }

    def vote_without_self(
        self, texts: Sequence[str], draws: Sequence[int]
    ) -> Iterator[float]:
        for (indices, similarities), draw in zip(
            self.nearest(texts, self.neighbours + 1), draws
        ):
            non_self = np.flatnonzero(self.draws[indices] != draw)[: self.neighbours]
            yield self._vote(indices[non_self], similarities[non_self])

    def nearest(
        self, texts: Sequence[str], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and cosine similarities of each text's `k` nearest examples.

        Searches are cached by vector because most non-toxic texts have the same one.
        """
        cache = {}
        for terms, weights in zip(*self.vocabulary.vectors(texts)):
            cache_key = terms.tobytes() + weights.tobytes()
            if cache_key not in cache:
                cache[cache_key] = self.index.search(terms, weights, k)
            yield cache[cache_key]

    def _vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        weights = similarities**2
        return float(weights @ self.labels[indices] / (weights.sum() + ABSTENTION))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 15,
    min_evidence: float = 10.83,
    min_lift: float = 16.0,
    max_examples: int = 30_000,
    max_bytes: int = 128 << 20,
) -> ToxicityModel:
    """Index the documents listed in `labels` (`doc_id`, `label`: 1 for toxic, else 0) and calibrate their votes.

    The index is limited to `max_examples` texts and `max_bytes` of text. Document frequencies use all of `docs`.
    The vocabulary keeps every term that is at least `min_lift` times as common in toxic examples as in non-toxic
    ones and has a G statistic of at least `min_evidence` (by default, the 0.1% significance level). With no
    examples, every score is 0.5.
    """
    with scratch_tables(docs.sparkSession):
        sample = sample_examples(
            docs, labels.filter("label in (0, 1)"), max_examples, max_bytes
        )
        examples = materialize(_drop_near_duplicates(sample.rows))
        terms = _select_terms(examples, min_evidence, min_lift)
        model = _index_examples(examples, _fit_idf(docs, terms), neighbours)
        return replace(model, curve=_calibrate(examples, model, sample.weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the toxicity probability), the raw `vote`, and `evidence` (the nearest examples).

    Texts with no words, including null and empty ones, get no evidence and the score of a zero vote. Similarity ties
    are broken deterministically based on the example text. Duplicate rows get identical results. Input columns pass
    through unless an output column has the same name. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs, lambda texts: broadcast_model.value.score(texts), _SCORE_SCHEMA
    )


def _extract_terms(texts: Sequence[str]) -> list[RaggedArray]:
    words = Words.normalized(texts)
    return [words.hashes(), *(words.stems(size) for size in STEM_BYTES)]


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash, so that rare words in a heavily duplicated toxic text do not look toxic."""

    def compute_minhashes(
        texts: list[str], labels: list[int], draws: list[int]
    ) -> Columns:
        shingles = Words.normalized(texts).hashes().ngrams(3)
        minhashes = [
            int(hashes.view(np.int64).min()) if len(hashes) else draw
            for hashes, draw in zip(shingles, draws)
        ]
        return {"family": minhashes, "label": labels, "draw": draws}

    signatures = flat_map_chunks(
        examples.select("text", "label", "draw"),
        compute_minhashes,
        "family long, label int, draw long",
    )
    representatives = signatures.groupBy("family", "label").agg(
        F.min("draw").alias("draw")
    )
    return examples.join(F.broadcast(representatives), "draw", "left_semi")


def _select_terms(
    examples: DataFrame, min_evidence: float, min_lift: float
) -> np.ndarray:
    def count_terms(texts: list[str], labels: list[int]) -> Columns:
        doc_terms = RaggedArray.of_runs(
            [distinct(np.concatenate(hashes)) for hashes in zip(*_extract_terms(texts))]
        )
        terms, counts = np.unique(doc_terms.values, return_counts=True)
        toxic_idx = np.searchsorted(
            terms, np.sort(doc_terms.values[np.repeat(labels, doc_terms.sizes) == 1])
        )
        return {
            "term": terms.view(np.int64),
            "texts": counts,
            "toxic": np.bincount(toxic_idx, minlength=len(terms)),
        }

    n_total, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    toxic_freq = F.col("toxic")
    non_toxic_freq = F.col("texts") - F.col("toxic")
    split_log_likelihood = _log_likelihood(
        toxic_freq, non_toxic_freq
    ) + _log_likelihood(n_toxic - toxic_freq, n_total - n_toxic - non_toxic_freq)
    selected_terms = (
        flat_map_chunks(
            examples.select("text", "label"),
            count_terms,
            "term long, texts long, toxic long",
            4 << 20,
        )
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(toxic_freq * (n_total - n_toxic) >= min_lift * non_toxic_freq * n_toxic)
        .withColumn(
            "evidence",
            2
            * (
                split_log_likelihood
                - _log_likelihood(F.lit(n_toxic), F.lit(n_total - n_toxic))
            ),
        )
        .filter(F.col("evidence") >= min_evidence)
        .select("term")
    )
    return np.sort(
        np.array([row.term for row in selected_terms.collect()], np.int64).view(
            np.uint64
        )
    )


def _log_likelihood(n_pos: Column, n_neg: Column) -> Column:
    """Return the maximized Bernoulli log-likelihood for the given positive and negative counts."""
    return sum(
        F.when(count > 0, count * F.log(count / (n_pos + n_neg))).otherwise(0.0)
        for count in (n_pos, n_neg)
    )


def _fit_idf(docs: DataFrame, terms: np.ndarray) -> Vocabulary:
    unweighted_vocab = Vocabulary(terms, np.ones(len(terms)))

    def count_doc_freqs(chunks: Iterator[tuple[list]]) -> Iterator[Columns]:
        counts = np.zeros(len(unweighted_vocab), np.int64)
        for (texts,) in chunks:
            counts += np.bincount(
                unweighted_vocab.vectors(texts)[0].values, minlength=len(counts)
            )
        yield {"number": np.arange(len(counts)), "texts": counts}

    partial_counts = map_chunks(
        docs.select("text"), count_doc_freqs, "number long, texts long"
    )
    doc_freqs = dict(partial_counts.groupBy("number").sum("texts").collect())
    counts = np.array(
        [doc_freqs.get(term_id, 0) for term_id in range(len(unweighted_vocab))]
    )
    return Vocabulary(terms, 1 + np.log((1 + counts[-1]) / (1 + counts[:-1])))


def _index_examples(
    examples: DataFrame, vocabulary: Vocabulary, neighbours: int
) -> ToxicityModel:
    """Build the block-max index, sorting examples by their highest-weighted toxic term to tighten block bounds."""

    def vectorize(texts: list[str]) -> Columns:
        terms, weights = vocabulary.vectors(texts)
        top_terms = [
            doc_terms[doc_weights[:-1].argmax()] if len(doc_terms) > 1 else -1
            for doc_terms, doc_weights in zip(terms, weights)
        ]
        return {"terms": list(terms), "weights": list(weights), "heaviest": top_terms}

    vectors = annotate(
        examples, vectorize, "terms array<long>, weights array<double>, heaviest long"
    )
    table = (
        vectors.drop("text")
        .toArrow()
        .sort_by([("heaviest", "ascending"), ("draw", "ascending")])
    )
    terms, weights = (table[name].combine_chunks() for name in ("terms", "weights"))
    term_ids = RaggedArray.of_sizes(
        terms.flatten().to_numpy(), terms.value_lengths().to_numpy()
    )
    index = BlockMaxIndex(term_ids, weights.flatten().to_numpy(), len(vocabulary))
    ids, labels, draws = (
        table[name].to_numpy() for name in ("doc_id", "label", "draw")
    )
    return ToxicityModel(vocabulary, index, ids, labels, draws, neighbours)


def _calibrate(
    examples: DataFrame, model: ToxicityModel, label_weights: dict
) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method, reweighting classes to match the label distribution before sampling."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_votes(texts: list[str], draws: list[int], labels: list[int]) -> Columns:
        return {
            "vote": list(broadcast_model.value.vote_without_self(texts, draws)),
            "label": labels,
        }

    rows = sorted(
        flat_map_chunks(
            examples.select("text", "draw", "label"),
            compute_votes,
            "vote double, label int",
        ).collect()
    )
    design_matrix = np.array([(1.0, row.vote) for row in rows]).reshape(-1, 2)
    labels = np.array([row.label for row in rows])
    weights = np.array([label_weights[row.label] for row in rows])
    coefs, l2_penalty = np.zeros(2), 0.02
    for _ in range(50):
        probs = _logistic(design_matrix @ coefs)
        hessian = (
            design_matrix.T * weights * probs * (1 - probs)
        ) @ design_matrix + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (weights * (labels - probs)) - l2_penalty * coefs
        )
        coefs += step / max(1.0, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
