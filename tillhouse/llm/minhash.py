"""Word n-gram shingling, MinHash LSH banding and exact Jaccard similarity."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log

import numpy as np

from tillhouse.llm.words import extend_hashes, hash_words

# Number of n-grams processed per batch, to bound memory use regardless of text length.
_BATCH_SIZE = 2048


def ngram_hashes(text: str, n: int) -> np.ndarray:
    """Hash each lowercased word n-gram. Texts with fewer than `n` words, even empty ones, are padded to one n-gram."""
    words = text.lower().encode().split()
    word_hashes = hash_words(words + [b""] * (n - len(words)))
    ngrams = word_hashes[: len(word_hashes) - n + 1]
    for offset in range(1, n):
        ngrams = extend_hashes(ngrams, word_hashes[offset : offset + len(ngrams)])
    return ngrams


def ngram_set(text: str, n: int) -> np.ndarray:
    """Return the distinct `ngram_hashes` of a text."""
    ngrams = np.sort(ngram_hashes(text, n))
    return ngrams[np.append(True, ngrams[1:] != ngrams[:-1])]


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme: two sets are candidates if all `rows` MinHash values match in any of the `bands` bands."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within `max_hashes` that achieves `recall` at the similarity threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                return cls(
                    1 if threshold == 1 else ceil(log(1 - recall, 1 - threshold**rows)),
                    rows,
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with the given similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def multipliers(self) -> np.ndarray:
        """Return one odd multiplier per MinHash value. Each defines a permutation of the 32-bit integers."""
        return (
            hash_words([b"%d" % i for i in range(self.bands * self.rows)]).astype(
                np.uint32
            )
            | 1
        )

    def band_hashes(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each `minhash_signature`, seeding by band index so that bands do not share buckets."""
        hashes = np.tile(np.arange(self.bands, dtype=np.uint64), (len(signatures), 1))
        for row in range(self.rows):
            hashes = extend_hashes(hashes, signatures[:, row :: self.rows])
        return hashes.view(np.int64)


def minhash_signature(ngrams: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature: the minimum n-gram hash under each permutation."""
    values = ngrams.astype(np.uint32)
    batches = (
        values[start : start + _BATCH_SIZE]
        for start in range(0, len(values), _BATCH_SIZE)
    )
    return np.minimum.reduce(
        [np.multiply.outer(multipliers, batch).min(axis=1) for batch in batches]
    )


def consensus_set(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the elements in a majority of the sets. For independently edited copies, this recovers the original."""
    elements, counts = np.unique(np.concatenate(sets), return_counts=True)
    return elements[2 * counts > len(sets)]


def pairwise_jaccard(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the exact Jaccard similarity matrix between `left` and `right`, which may be the same list.

    Intersection sizes come from multiplying incidence matrices, restricted to elements in at least two sets.
    """
    sets = [*left] if right is left else [*left, *right]
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements, set_ids = elements[order], np.repeat(np.arange(len(sets)), sizes)[order]
    is_first = np.append(True, elements[1:] != elements[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    columns = np.cumsum(is_first[is_shared]) - 1
    set_ids = set_ids[is_shared]

    intersections = np.zeros((len(left), len(right)))
    batch_boundaries = np.flatnonzero(np.diff(columns // _BATCH_SIZE)) + 1
    for row_idx, col_idx in zip(
        np.split(set_ids, batch_boundaries),
        np.split(columns % _BATCH_SIZE, batch_boundaries),
    ):
        incidence = np.zeros((len(sets), col_idx.max(initial=0) + 1), np.float32)
        incidence[row_idx, col_idx] = 1
        intersections += incidence[: len(left)] @ incidence[-len(right) :].T
    if right is left:
        np.fill_diagonal(intersections, sizes)
    return intersections / (
        sizes[: len(left), None] + sizes[-len(right) :] - intersections
    )
