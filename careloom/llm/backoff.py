"""An n-gram language model as a weighted automaton with failure arcs.

The construction follows Allauzen, Mohri and Roark (2003). Each state represents a history. Each
n-gram seen in training is an arc from its history, and a state's failure arc backs off to the
history without its first token. The end token also marks the start of the next text.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from careloom.llm.arrays import HASH_MULTIPLIERS, factorize_hashes, hash_strings
from careloom.llm.words import NOT_SPACE, TokenizedTexts

ROOT_STATE = 0
TOKENS_PER_LANE = 256


@dataclass(frozen=True)
class Smoothing:
    """Parameters for the probability mass that a history with count ``c`` reserves for backoff.

    ``P(w | h) = (c(hw) + m * P(w | shorter h)) / (c(h) + m)``. This is Witten-Bell smoothing with
    the number ``m`` of distinct successors estimated by Heaps' law: ``scale * c(h) ** exponent``.
    It sums to one for any ``m`` and avoids grouping by history, which common words would skew.
    """

    scale: float = 3.0
    exponent: float = 0.75

    def mass(self, counts: np.ndarray) -> np.ndarray:
        """Compute ``m`` for histories with the given counts."""
        return self.scale * np.maximum(counts, 1) ** self.exponent


class NGramIndex:
    """An index of the distinct n-grams in a batch of texts, ordered by n-gram length.

    ``tape`` holds the concatenated tokens of all texts. N-gram 0 is the empty n-gram, and n-gram
    ``1 + t`` is the unigram for token ``t``. ``keys`` holds the n-gram hashes, which are odd for
    unigrams and even otherwise.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = TokenizedTexts(texts, NOT_SPACE).words()
        self.end_token = len(words.vocabulary)
        self.tape = np.insert(words.codes, words.offsets[1:], self.end_token)
        self.lengths = words.counts + 1
        self.text_starts = words.offsets[:-1] + np.arange(len(texts))
        positions = np.arange(len(self.tape)) - np.repeat(
            self.text_starts, self.lengths
        )

        # Words are never empty, so the end token can safely use the hash of the empty string.
        token_keys = (
            np.append(hash_strings(words.vocabulary), hash_strings(pa.array([b""]))) | 1
        )
        self.keys = np.insert(token_keys, 0, 0)
        self.last_token = np.arange(-1, self.end_token + 1, dtype=np.int32)
        self.history = self.shorter = np.full(len(self.keys), ROOT_STATE, np.int32)
        self.levels = [slice(1, len(self.keys))]
        self._ending_at = [self.tape + 1]
        for length in range(2, order + 1):
            self._add_level(np.flatnonzero(positions >= length - 2), token_keys)

    def by_key(self) -> np.ndarray:
        """Return the n-gram ids sorted by key. Each level above unigrams is already sorted."""
        return np.argsort(self.keys, kind="stable")

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each n-gram in the selected texts. The empty n-gram holds the total token count."""
        mask = np.repeat(text_mask, self.lengths)
        counts = sum(
            np.bincount(ids[mask], minlength=len(self.keys)) for ids in self._ending_at
        )
        counts[ROOT_STATE] = mask.sum()
        return counts

    def sum_by_text(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values, aligned with ``tape``, for each text."""
        return np.add.reduceat(token_values, self.text_starts)

    def _add_level(self, end_positions: np.ndarray, token_keys: np.ndarray) -> None:
        prev_ending_at = self._ending_at[-1]
        level_start = len(self.keys)
        histories = prev_ending_at[end_positions - 1]
        tokens = self.tape[end_positions]
        keys = self.keys[histories]
        keys ^= keys >> 29
        keys *= HASH_MULTIPLIERS[0]
        keys += token_keys[tokens]
        keys &= ~np.uint64(1)
        unique_indices, ranks = factorize_hashes(keys)
        ending_at = np.zeros_like(prev_ending_at)
        ending_at[end_positions] = level_start + ranks
        self.keys = np.append(self.keys, keys[unique_indices])
        self.last_token = np.append(self.last_token, tokens[unique_indices])
        self.history = np.append(self.history, histories[unique_indices])
        self.shorter = np.append(
            self.shorter, prev_ending_at[end_positions[unique_indices]]
        )
        self.levels.append(slice(level_start, len(self.keys)))
        self._ending_at.append(ending_at)


class BackoffAutomaton:
    """The subset of the corpus automaton that is reachable from a batch of texts.

    Args:
        counts: The count of each n-gram across all training texts.
        n_distinct: The number of distinct tokens across all training texts.
    """

    def __init__(
        self,
        ngrams: NGramIndex,
        counts: np.ndarray,
        n_distinct: int,
        smoothing: Smoothing,
    ) -> None:
        mass = smoothing.mass(counts)
        probabilities = (counts + 1) / (counts[ROOT_STATE] + n_distinct + 1)
        for level in ngrams.levels[1:]:
            history = ngrams.history[level]
            backoff = mass[history] * probabilities[ngrams.shorter[level]]
            probabilities[level] = (counts[level] + backoff) / (
                counts[history] + mass[history]
            )
        self.token_weights = np.log10(probabilities[ngrams.levels[0]])
        self._failure_targets = ngrams.shorter
        self._failure_weights = np.log10(mass / (counts + mass))
        self._memory = len(ngrams.levels) - 1

        targets = np.arange(len(counts), dtype=np.int32)
        targets[ngrams.levels[-1]] = ngrams.shorter[ngrams.levels[-1]]
        targets[ngrams.last_token == ngrams.end_token] = targets[1 + ngrams.end_token]
        # The root state also has arcs for unseen tokens, so backoff always terminates.
        arcs = np.flatnonzero((counts > 0) | (ngrams.history == ROOT_STATE))[1:]
        self._arcs = pd.Index(
            _hash_transitions(ngrams.history[arcs], ngrams.last_token[arcs])
        )
        self._arc_targets = targets[arcs]
        self._arc_weights = np.log10(probabilities[arcs])

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Scan a token sequence from left to right and return each token's log10 probability.

        The sequence is split into chunks (lanes) that are processed in vectorised lockstep. A state
        depends only on the last ``order - 1`` tokens, so each lane starts that many tokens early to
        enter its own chunk in the correct state.
        """
        weights = np.empty(len(tokens))
        lane_starts = np.arange(0, len(tokens), TOKENS_PER_LANE)
        states = np.full(len(lane_starts), ROOT_STATE, np.int32)
        for step in range(-self._memory, min(TOKENS_PER_LANE, len(tokens))):
            positions = (lane_starts + step) % len(tokens)
            step_weights = self._advance(states, tokens[positions])
            if step >= 0:
                weights[positions] = step_weights
        return weights

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place, backing off until its token matches. Returns the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                _hash_transitions(states[pending], tokens[pending])
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._arc_weights[arcs]
            states[matched] = self._arc_targets[arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return weights


def _hash_transitions(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Map each (state, token) pair to a unique key, mixed to reduce hash table collisions."""
    return (states.astype(np.int64) << 32 | tokens).view(np.uint64) * HASH_MULTIPLIERS[
        0
    ]
