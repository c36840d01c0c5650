"""A toxicity classifier trained only on confirmed toxic examples and unlabelled text (PU learning).

It follows Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). The negative-class risk is estimated as the loss on unlabelled text minus the
class prior times the loss on the positive examples. Overfitting drives that estimate below zero,
so it is clamped at zero.

Clamping is applied per group of texts with the same most discriminative term. With a single global
clamp, the gain from overfitting one group would offset false positives in another.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, xxhash64

from shelfledger.llm.batches import (
    Words,
    build_list_array,
    iter_slices,
    text_or_empty,
    with_arrow_columns,
)
from shelfledger.storage.scratch import Stage, staging

# Word prefixes are also used as terms, so that the model generalises to other forms of a word.
STEM_LENGTHS = (4, 5, 6)

MAX_BROADCAST_ROWS = 500_000


class TrainingConfig(NamedTuple):
    """Sample size limits and training hyperparameters.

    Up to `max_positives` and `max_unlabelled` distinct texts are sampled by hash, and none is
    truncated. The model includes every term over-represented among the positives with a
    log-likelihood ratio of at least `min_evidence`; the L1 penalty `sparsity` shrinks redundant ones.
    Document frequencies use all distinct unlabelled texts; the sampled ones only fit the weights.
    """

    max_positives: int = 5_000
    max_unlabelled: int = 20_000
    min_evidence: float = 3.0
    sparsity: float = 0.05
    steps: int = 400
    step_size: float = 0.1


class DocumentTermMatrix(NamedTuple):
    """A sparse binary document-term matrix for `count` texts, in coordinate (COO) format."""

    texts: np.ndarray
    terms: np.ndarray
    count: int

    def hazards(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's hazard: the sum of its term weights plus the bias (the last weight)."""
        return np.bincount(self.texts, weights[self.terms], self.count) + weights[-1]

    def mean_gradient(self, hazard_grads: np.ndarray, n_weights: int) -> np.ndarray:
        """Compute the gradient of the mean loss from per-text gradients with respect to the hazard."""
        term_grads = np.bincount(self.terms, hazard_grads[self.texts], n_weights - 1)
        return np.append(term_grads, hazard_grads.sum()) / self.count

    def groups(self, n_weights: int) -> np.ndarray:
        """Return each text's lowest term index, or the bias index if it has no terms."""
        groups = np.full(self.count, n_weights - 1)
        np.minimum.at(groups, self.texts, self.terms)
        return groups


class ToxicityModel(NamedTuple):
    """A noisy-OR model in which a text is non-toxic with probability exp(-hazard).

    Terms can only increase the score, so benign padding cannot mask toxic content.
    """

    terms: list[str]
    weights: np.ndarray


def _extract_word_terms(distinct_words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase alphanumeric terms and their stems, with the source word index of each."""
    pieces = pc.split_pattern_regex(pc.utf8_lower(distinct_words), r"[^\pL\pM\pN]+")
    tokens = pieces.flatten().cast(pa.string())
    parent_indices = pc.list_parent_indices(pieces).to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    terms = [tokens.filter(lengths > 0)]
    word_indices = [parent_indices[lengths > 0]]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(tokens.filter(lengths >= length), 0, length)
        terms.append(pc.binary_join_element_wise(stems, "-", ""))
        word_indices.append(parent_indices[lengths >= length])
    return pa.concat_arrays(terms), np.concatenate(word_indices)


def build_term_matrix(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, DocumentTermMatrix]:
    """Return the vocabulary (by default, all terms in `texts`) and the document-term matrix."""
    words = Words.of(texts)
    terms, word_indices = _extract_word_terms(words.distinct)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary)
    word_indices = word_indices[np.asarray(term_ids.is_valid())]
    term_ids = term_ids.drop_null().to_numpy()
    order = np.argsort(word_indices, kind="stable")
    text_term_ids, text_indices = words.expand(
        build_list_array(term_ids[order], word_indices, len(words.distinct))
    )
    text_term_keys, _ = np.unique(
        text_indices << 32 | text_term_ids, return_counts=True
    )
    return vocabulary, DocumentTermMatrix(*np.divmod(text_term_keys, 2**32), len(texts))


def minimise_risk(
    positives: DocumentTermMatrix,
    unlabelled: DocumentTermMatrix,
    n_weights: int,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative risk under log loss, using Adam on the log weights.

    The loss for labelling a text non-toxic equals its hazard. A small L1 penalty on the term
    weights encourages a sparse model.
    """
    log_weights = np.append(np.full(n_weights - 1, -4.0), np.log(prior))
    l1_penalty = np.append(
        np.full(n_weights - 1, config.sparsity * prior / positives.count), 0
    )
    positive_groups = positives.groups(n_weights)
    unlabelled_groups = unlabelled.groups(n_weights)
    first_moment = np.zeros(n_weights)
    second_moment = np.zeros(n_weights)
    for step in range(1, config.steps + 1):
        weights = np.exp(log_weights)
        positive_hazards = positives.hazards(weights)
        unlabelled_hazards = unlabelled.hazards(weights)
        negative_class_risks = (
            np.bincount(unlabelled_groups, unlabelled_hazards, n_weights)
            / unlabelled.count
        )
        negative_class_risks -= (
            prior
            * np.bincount(positive_groups, positive_hazards, n_weights)
            / positives.count
        )
        is_unclamped = (negative_class_risks > 0).astype(float)
        positive_grads = (
            np.exp(-positive_hazards) / np.expm1(-positive_hazards)
            - is_unclamped[positive_groups]
        )
        gradient = weights * (
            l1_penalty
            + unlabelled.mean_gradient(is_unclamped[unlabelled_groups], n_weights)
            + prior * positives.mean_gradient(positive_grads, n_weights)
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        log_weights -= config.step_size * direction
    return np.exp(log_weights)


def _with_text_hash(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(text_or_empty(text_col).alias("text")).withColumn(
        "lot", xxhash64("text")
    )


def _sample_texts(docs: DataFrame, text_col: str, limit: int) -> DataFrame:
    """Deterministically sample the `limit` distinct texts with the lowest hashes."""
    hashed_df = _with_text_hash(docs, text_col)
    max_hash = (
        hashed_df.select("lot")
        .distinct()
        .orderBy("lot")
        .limit(limit)
        .agg(F.max("lot"))
        .first()[0]
    )
    return hashed_df.filter(col("lot") <= lit(max_hash)).select("text").distinct()


def _deduplicate_texts(docs: DataFrame, text_col: str, stage: Stage) -> DataFrame:
    """Deduplicate texts, shuffling only the duplicates unless there are too many to broadcast."""
    hashed_df = _with_text_hash(docs, text_col)
    duplicate_hashes = stage(
        hashed_df.groupBy("lot").count().filter("count > 1").select("lot")
    )
    if duplicate_hashes.count() > MAX_BROADCAST_ROWS:
        return hashed_df.select("text").distinct()
    unique_df, duplicates_df = (
        hashed_df.join(broadcast(duplicate_hashes), "lot", how)
        for how in ("anti", "semi")
    )
    return unique_df.select("text").union(duplicates_df.select("text").distinct())


def _document_frequencies(texts_df: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return the fraction of texts that contain each term. Unseen terms get a count of one."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last element holds the total number of texts.
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                _, matrix = build_term_matrix(batch["text"][row_slice], vocabulary)
                counts += np.append(
                    np.bincount(matrix.terms, minlength=len(vocabulary)), matrix.count
                )
        pa.default_memory_pool().release_unused()
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = texts_df.mapInArrow(count_partition_terms, "term long, texts long")
    totals = partial_counts.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    doc_counts = np.ones(len(vocabulary) + 1)
    doc_counts[totals["term"].to_numpy()] = totals["texts"].to_numpy()
    return doc_counts[:-1] / doc_counts[-1]


def _select_discriminative_terms(
    positives: DataFrame, n_positives: int, texts_df: DataFrame, config: TrainingConfig
) -> list[str]:
    """Select the terms that are over-represented in `positives` relative to `texts_df`.

    Terms are sorted by descending log-likelihood ratio.
    """

    def extract_terms(texts: pa.Array) -> dict:
        terms, matrix = build_term_matrix(texts)
        return {
            "terms": build_list_array(
                terms.take(matrix.terms), matrix.texts, matrix.count
            )
        }

    term_counts = (
        with_arrow_columns(positives, extract_terms, "terms array<string>", col("text"))
        .select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    terms = term_counts["term"].combine_chunks().cast(pa.string())
    observed = term_counts["count"].to_numpy()
    expected = _document_frequencies(texts_df, terms) * n_positives
    log_likelihood_ratio = observed * np.log(observed / expected) - observed + expected
    is_discriminative = (observed > 2 * expected) & (
        log_likelihood_ratio >= config.min_evidence
    )
    selected_terms = pa.table({"term": terms, "evidence": log_likelihood_ratio}).filter(
        is_discriminative
    )
    return selected_terms.sort_by([("evidence", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()


def _vectorize_sample(sample_df: DataFrame, terms: list[str]) -> DocumentTermMatrix:
    vocabulary = pa.array(terms, pa.string())

    def extract_term_ids(texts: pa.Array) -> dict:
        _, matrix = build_term_matrix(texts, vocabulary)
        return {
            "terms": build_list_array(
                matrix.terms.astype(np.int32), matrix.texts, matrix.count
            )
        }

    terms_df = with_arrow_columns(
        sample_df, extract_term_ids, "terms array<int>", col("text")
    )
    table = (
        terms_df.select(xxhash64("text").alias("lot"), "terms").toArrow().sort_by("lot")
    )
    term_lists = table["terms"].combine_chunks()
    text_indices = pc.list_parent_indices(term_lists).to_numpy()
    return DocumentTermMatrix(
        text_indices, term_lists.flatten().to_numpy(), len(term_lists)
    )


def get_positive_examples(
    docs: DataFrame,
    positive_labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
) -> DataFrame:
    """Return documents for up to `max_positives` positive IDs. The cap makes them safe to broadcast."""
    ids = positive_labels.select(id_col).distinct().orderBy(xxhash64(id_col), id_col)
    return docs.join(broadcast(ids.limit(config.max_positives)), id_col, "left_semi")


def fit_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on confirmed toxic texts and unlabelled texts whose toxic fraction is `prior`.

    If either input is empty, the model has no terms and scores every text at the prior.
    """
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    positive_sample = _sample_texts(
        positives, text_col, config.max_positives
    ).selectExpr("*", "true AS is_positive")
    unlabelled_sample = _sample_texts(
        unlabelled, text_col, config.max_unlabelled
    ).selectExpr("*", "false")
    with staging(positives.sparkSession) as stage:
        sample_df = stage(positive_sample.union(unlabelled_sample))
        counts = dict(sample_df.groupBy("is_positive").count().collect())
        if len(counts) < 2:
            return ToxicityModel([], -np.log1p([-prior]))
        texts_df = _deduplicate_texts(unlabelled, text_col, stage)
        terms = _select_discriminative_terms(
            sample_df.filter("is_positive"), counts[True], texts_df, config
        )
        positive_matrix = _vectorize_sample(sample_df.filter("is_positive"), terms)
        unlabelled_matrix = _vectorize_sample(
            sample_df.filter("NOT is_positive"), terms
        )
    return ToxicityModel(
        terms,
        minimise_risk(
            positive_matrix, unlabelled_matrix, len(terms) + 1, prior, config
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score` (the probability of toxicity) and `predicted` (1 if the score is at least 0.5).

    The score depends only on the document's full text. A null or empty text gets the minimum score.
    """
    vocabulary = pa.array(model.terms, pa.string())

    def score_batch(texts: pa.Array) -> dict:
        scores = -np.expm1(
            -build_term_matrix(texts, vocabulary)[1].hazards(model.weights)
        )
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_arrow_columns(
        docs, score_batch, "score double, predicted int", text_or_empty(text_col)
    )
