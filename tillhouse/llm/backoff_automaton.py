"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history of fewer than n tokens, with an outgoing arc for every token that followed it in
training. Any other token takes the failure arc, which applies a backoff weight and shortens the history by
one token. The empty history has an arc for every token.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.ngram_counts import Chunk

_ROOT_STATE = 0

# The token stream is split into lanes of this length and processed in lockstep, so each step is vectorized.
_LANE = 128


@dataclass(frozen=True)
class Smoothing:
    """Interpolated smoothing with a prior: P(w | h) = (c(h w) + m P(w | shorter h)) / (c(h) + m).

    As in Witten-Bell smoothing, m represents the number of distinct tokens that can follow h. It is estimated
    with Heaps' law, m = `variety` * c(h) ^ `growth`. Unigrams, including one shared unknown token, use additive
    smoothing with `pseudo_count`.
    """

    variety: float = 4.0
    growth: float = 0.8
    pseudo_count: float = 0.5

    def unigrams(self, counts: np.ndarray, totals: "TrainingTotals") -> np.ndarray:
        return (counts + self.pseudo_count) / (
            totals.tokens + self.pseudo_count * (totals.types + 1)
        )

    def prior(self, history_counts: np.ndarray) -> np.ndarray:
        return self.variety * np.maximum(history_counts, 1) ** self.growth


@dataclass(frozen=True)
class TrainingTotals:
    """Document, token and distinct token counts of the training corpus.

    The fields are arrays when each token is scored by a separate model.
    """

    documents: int | np.ndarray
    tokens: int | np.ndarray
    types: int | np.ndarray


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff n-gram automaton with arcs sorted by `keys` (state * `alphabet` + token).

    Weights are log10 probabilities.
    """

    order: int
    alphabet: int
    keys: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def for_chunk(
        cls,
        chunk: Chunk,
        ngrams: Sequence[np.ndarray],
        counts: Sequence[np.ndarray],
        totals: TrainingTotals,
        smoothing: Smoothing,
    ) -> "BackoffAutomaton":
        """Build the part of the corpus automaton reachable by a chunk, from the counts of its n-grams by length.

        `ngrams` holds, for each length, the ID of the n-gram ending at each token. The states for each length
        are its n-grams in order, followed by the start-of-text history.
        """
        order = len(counts)
        vocab_size = len(chunk.vocabulary)
        end_token = chunk.tokens[-1]
        state_offsets = np.cumsum([0, 1, *(len(level) + 1 for level in counts[:-1])])
        start_state = state_offsets[order] - 1
        arcs = []
        failure_arcs = [(np.zeros(1), np.array([_ROOT_STATE]))]

        # Track each n-gram's history (prefix) and suffix, both (n-1)-grams, and its last token.
        ngram_ids = chunk.tokens
        labels = np.arange(vocab_size)
        histories = suffixes = np.zeros(vocab_size, np.int64)
        probs = smoothing.unigrams(counts[0], totals)
        for length, ngram_counts in enumerate(counts, 1):
            offset = state_offsets[length - 1]
            targets = (
                state_offsets[length] + np.arange(len(ngram_counts))
                if length < order
                else offset + suffixes
            )
            targets = np.where(labels == end_token, start_state, targets).astype(
                np.int32
            )
            has_arc = (ngram_counts > 0) | (length == 1)
            arcs.append(
                (
                    ((offset + histories) * vocab_size + labels)[has_arc],
                    np.log10(probs[has_arc]),
                    targets[has_arc],
                )
            )
            if length == order:
                break

            history_counts = np.append(ngram_counts, totals.documents)
            prior = smoothing.prior(history_counts)
            failure_arcs.append(
                (
                    np.log10(prior / (history_counts + prior)),
                    np.append(offset + suffixes, state_offsets[length] - 1),
                )
            )
            prev_ids = np.roll(ngram_ids, 1)
            prev_ids[chunk.starts] = len(ngram_counts)
            next_order_ids = ngrams[length]
            positions = np.empty(len(counts[length]), np.int64)
            positions[next_order_ids] = np.arange(len(next_order_ids))
            histories = prev_ids[positions]
            suffixes = ngram_ids[positions]
            labels = chunk.tokens[positions]
            ngram_ids = next_order_ids
            probs = (counts[length] + prior[histories] * probs[suffixes]) / (
                history_counts + prior
            )[histories]

        keys, weights, targets = map(np.concatenate, zip(*arcs))
        sort_idx = np.argsort(keys)
        failure_weights, failure_targets = map(np.concatenate, zip(*failure_arcs))
        return cls(
            order,
            vocab_size,
            keys[sort_idx],
            weights[sort_idx],
            targets[sort_idx],
            failure_weights,
            failure_targets,
        )

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, backing off until an arc matches. Return the next states and the weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            lookup_keys = states[pending] * self.alphabet + tokens[pending]
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            found = self.keys[arcs] == lookup_keys
            weights[pending] += np.where(
                found, self.weights[arcs], self.failure_weights[states[pending]]
            )
            states[pending] = np.where(
                found, self.targets[arcs], self.failure_targets[states[pending]]
            )
            pending = pending[~found]
        return states, weights

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a chunk, scored from left to right.

        A state depends only on the last `order` - 1 tokens, so each lane starts at the root that many tokens
        early to reach the correct state by its first token. The stream wraps around: its final END token
        transitions to the start state for its first text.
        """
        lane_starts = np.arange(0, len(tokens), _LANE)
        states = np.full(len(lane_starts), _ROOT_STATE)
        weights = np.zeros(len(tokens))
        for offset in range(1 - self.order, min(_LANE, len(tokens))):
            positions = (lane_starts + offset) % len(tokens)
            states, step_weights = self.step(states, tokens[positions])
            if offset >= 0:
                weights[positions] = step_weights
        return weights
