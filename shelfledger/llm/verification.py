"""Exact near-duplicate verification and clustering for groups of a few hundred candidate texts."""

from collections.abc import Sequence

import numpy as np

from shelfledger.llm.probminhash import Shingles, probability_jaccard

# Shingle columns per matrix multiplication, which limits the size of the dense matrices.
COLUMN_BATCH_SIZE = 4096

# Groups up to this size are compared directly, as computing upper bounds would take longer.
SMALL_GROUP_SIZE = 4

# Floating-point tolerances, so that a similarity exactly at the threshold counts as a match.
BOUND_TOLERANCE = 1e-3
EXACT_TOLERANCE = 1e-9


def compute_similarity_upper_bounds(texts: Sequence[Shingles]) -> np.ndarray:
    """Return a matrix of pairwise similarity upper bounds, which are exact if no shingle repeats.

    If the shared shingles make up a fraction a of one text and b of the other, the probability
    Jaccard similarity of the two texts is at most 1 / (1/a + 1/b - 1).
    """
    hashes, weights = (np.concatenate(arrays) for arrays in zip(*texts))
    text_indices = np.repeat(
        np.arange(len(texts)), [len(shingles.hashes) for shingles in texts]
    )
    _, shingle_ids, doc_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_counts[shingle_ids] > 1
    batch_ids, columns = np.divmod(
        np.cumsum(doc_counts > 1)[shingle_ids[is_shared]] - 1, COLUMN_BATCH_SIZE
    )
    text_indices = text_indices[is_shared]
    weights = weights[is_shared]
    overlap = np.zeros((len(texts), len(texts)))
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        weight_matrix = np.zeros((len(texts), columns[in_batch].max() + 1), np.float32)
        weight_matrix[text_indices[in_batch], columns[in_batch]] = weights[in_batch]
        overlap += weight_matrix @ np.sign(weight_matrix).T
    inverse_overlap = 1 / np.maximum(overlap, 1e-12)
    return 1 / (inverse_overlap + inverse_overlap.T - 1)


def cluster_similar_texts(
    texts: Sequence[Shingles], labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the lowest label in each text's connected component at similarity >= `threshold`.

    Texts with equal labels are already known to be connected. A pair is verified only if its texts
    are still in different components, so n duplicates need n - 1 comparisons.
    """
    labels, n_texts = labels.copy(), len(texts)
    bounds = (
        compute_similarity_upper_bounds(texts)
        if n_texts > SMALL_GROUP_SIZE
        else np.ones((n_texts, n_texts))
    )
    is_candidate = np.triu(bounds >= threshold - BOUND_TOLERANCE, 1)
    for i in np.flatnonzero(is_candidate.any(axis=1)).tolist():
        for j in np.flatnonzero(is_candidate[i] & (labels != labels[i])).tolist():
            min_label, max_label = sorted((labels[i], labels[j]))
            if min_label == max_label:
                continue
            if probability_jaccard(texts[i], texts[j]) >= threshold - EXACT_TOLERANCE:
                labels[labels == max_label] = min_label
    return labels
