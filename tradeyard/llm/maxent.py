"""Numerical routines for a hashed maximum-entropy language model with a class-factored softmax.

Words are grouped into nested classes (Goodman, 2001), so a word's probability is a product of
``LEVELS`` softmaxes over ``FAN_OUT`` choices each: its class, its subclass, and its leaf within
that. Frequent words get their own leaf; rare words sharing a leaf split its probability by count.

Each context feature is hashed, together with the parent class, to one row of a weight table
(Mikolov et al., 2011). Each softmax adds its feature rows to biases that reproduce the unigram
model, so all-zero weights give exactly that model.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tradeyard.llm.words import WordBatch, combine_hashes, hash_to_bucket, hash_words

FAN_OUT = 16
# Words never contain a space, so this token cannot collide with one.
END_TOKEN = b" "
# Features per level, as distances back to their context words: (1,) is the bigram, (1, 2) the
# trigram, and (2,) a skip-gram. Deeper levels have less data per class, so they get fewer features.
FEATURES = (((1,), (1, 2), (2,)), ((1,), (2,)), ((1,), (2,)))
LEVELS = len(FEATURES)

_NUM_LEAVES = FAN_OUT**LEVELS
_TOKEN_BATCH_SIZE = 1 << 12
_HASH_MULTIPLIER = 0x9E3779B1


class Vocabulary:
    """The frequent tokens and their classes. All other words map to the last ID, ``rare``."""

    def __init__(
        self, tokens: pa.Array, probabilities: np.ndarray, rare_prob: float
    ) -> None:
        # Sort by suffix: words with the same suffix tend to share a language and part of speech.
        reversed_tokens = [
            token[::-1] for token in tokens.to_numpy(zero_copy_only=False)
        ]
        order = pc.sort_indices(pa.array(reversed_tokens, pa.binary())).to_numpy()
        self._hashes = pd.Index(hash_words(tokens)[order])
        self.rare = len(tokens)
        self.probabilities = np.append(probabilities[order], rare_prob)

        capped = np.minimum(self.probabilities, 1 / _NUM_LEAVES)
        self.places = (
            (np.cumsum(capped) - capped / 2) / capped.sum() * _NUM_LEAVES
        ).astype(np.int64)
        self.places = np.minimum(self.places, _NUM_LEAVES - 1).astype(np.int16)
        leaf_mass = np.bincount(self.places, self.probabilities, _NUM_LEAVES)
        self.shares = []
        for level in range(LEVELS):
            child_mass = leaf_mass.reshape(FAN_OUT**level, FAN_OUT, -1).sum(axis=2)
            totals = np.maximum(
                child_mass.sum(axis=1, keepdims=True), np.finfo(float).tiny
            )
            self.shares.append((child_mass / totals).astype(np.float32))

    def ids(self, tokens: pa.Array) -> np.ndarray:
        """Look up token IDs by their 64-bit hashes."""
        indices = self._hashes.get_indexer(hash_words(tokens))
        return np.where(indices < 0, self.rare, indices)


class TokenBatch:
    """The token IDs for a slice of texts, with an end token after each text."""

    def __init__(self, words: WordBatch, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.word_ids = vocabulary.ids(words.distinct)[words.codes]
        self.ids = np.insert(
            self.word_ids, words.bounds[1:], vocabulary.ids(pa.array([END_TOKEN]))
        )
        self.owners = np.repeat(np.arange(len(words.counts)), words.counts + 1)

    def log_gains(self, exp_weights: np.ndarray) -> np.ndarray:
        """Return ln(model probability / unigram probability) for each token.

        ``exp_weights`` holds the exponentiated weights, which avoids computing exponentials here.
        """
        gains = np.ones(len(self.ids))
        for span, _, targets, priors, exp_logits in self._softmaxes(exp_weights):
            target_exp_logits = exp_logits.ravel()[
                np.arange(len(targets)) * FAN_OUT + targets
            ]
            gains[span] *= target_exp_logits / np.einsum("ij,ij->i", priors, exp_logits)
        return np.log(gains)

    def add_counts(
        self, exp_weights: np.ndarray, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        """Accumulate this batch's observed and expected feature counts in place.

        Their difference is the gradient of the log-likelihood.
        """
        # Viewing pairs of floats as complex numbers halves the number of scatter-adds.
        column_pairs = list(expected.view(np.complex64).T)
        for _, feature_rows, targets, priors, exp_logits in self._softmaxes(
            exp_weights
        ):
            probs = np.multiply(priors, exp_logits, out=exp_logits)
            probs /= np.einsum("ij->i", probs)[:, None]
            for rows in feature_rows:
                np.add.at(observed.ravel(), rows * FAN_OUT + targets, np.float32(1))
                for totals, increments in zip(column_pairs, probs.view(np.complex64).T):
                    np.add.at(totals, rows, increments)

    def _softmaxes(self, exp_weights: np.ndarray) -> Iterator[tuple]:
        """Yield (span, feature rows, targets, unigram priors, exp logits) per level and chunk."""
        table_bits = len(exp_weights).bit_length() - 1
        buckets = {
            feature: hash_to_bucket(self._history(feature), table_bits)
            for feature in set(chain(*FEATURES))
        }
        leaves = self.vocabulary.places[self.ids].astype(np.int64)
        for level, priors in enumerate(self.vocabulary.shares):
            nodes = leaves // FAN_OUT ** (LEVELS - 1 - level)
            parents = nodes // FAN_OUT
            targets, offsets = (
                nodes - parents * FAN_OUT,
                (parents + FAN_OUT**level) * _HASH_MULTIPLIER,
            )
            all_rows = [
                (buckets[feature] + offsets) & (len(exp_weights) - 1)
                for feature in FEATURES[level]
            ]
            for start in range(0, len(leaves), _TOKEN_BATCH_SIZE):
                span = slice(start, start + _TOKEN_BATCH_SIZE)
                feature_rows = [rows[span] for rows in all_rows]
                exp_logits = exp_weights.take(feature_rows[0], axis=0)
                for rows in feature_rows[1:]:
                    exp_logits *= exp_weights.take(rows, axis=0)
                yield span, feature_rows, targets[span], priors.take(
                    parents[span], axis=0
                ), exp_logits

    def _history(self, distances: tuple[int, ...]) -> np.ndarray:
        """Hash a feature's context words, padding with -1 before the start of each text."""
        context = []
        for distance in distances:
            lagged_ids = np.full(len(self.ids), -1)
            same_text = self.owners[distance:] == self.owners[:-distance]
            np.copyto(lagged_ids[distance:], self.ids[:-distance], where=same_text)
            context.append(lagged_ids + (distance << 32))
        return combine_hashes(*context)
