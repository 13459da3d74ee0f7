"""Groups of texts told apart by their common words.

Texts of one language or kind share their common words. Shares of these words
are learnt for a few groups at once; while a text is read, its words so far say
which group it belongs to, which makes the next ones more predictable.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GROUPS = 8
WORDS = 1000  # common words told apart; all others are one


@dataclass
class Topics:
    """Hashes of common words in order, and the log share of each (and at last
    of all other words) in every group; log share of each group."""

    words: np.ndarray
    shares: np.ndarray
    groups: np.ndarray

    def kinds(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number among the common ones; theirs is the last for others."""
        at = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
        return np.where(self.words[at] == hashes, at, len(self.words)) if len(self.words) else np.zeros(len(hashes), np.int64)


def learn_topics(hashes: np.ndarray, text: np.ndarray, texts: int, rounds: int = 40) -> Topics:
    """Groups for the texts whose words have these ``hashes``: texts are dealt
    to the groups that explain them, and groups fitted to their texts, in turn."""
    words, n = np.unique(hashes, return_counts=True)
    topics = Topics(np.sort(words[np.argsort(-n, kind="stable")[:WORDS]]), np.zeros((0, 0)), np.zeros(0))
    size = len(topics.words) + 1
    counts = np.bincount(text * size + topics.kinds(hashes), minlength=texts * size).reshape(texts, size).astype(float)
    whole = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * size)
    member = np.random.default_rng(1).dirichlet(np.ones(GROUPS), texts)
    for k in range(rounds):
        shares = member.T @ counts + 20 * whole
        shares = np.log(shares / shares.sum(axis=1, keepdims=True))
        groups = np.log((member.sum(axis=0) + 1) / (texts + GROUPS))
        fit = groups + counts @ shares.T * min(1, (k + 1) / rounds * 2)  # undecided at first
        member = np.exp(fit - fit.max(axis=1, keepdims=True))
        member /= member.sum(axis=1, keepdims=True)
    topics.shares, topics.groups = shares.T.copy(), groups
    return topics


def log10_of_kinds(topics: Topics, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 of each word's chance to be of its kind, given the words before it
    in its text. ``first`` has where each text starts, and the end of all."""
    own = topics.shares[kinds]
    before = np.zeros((len(kinds) + 1, own.shape[1]))
    np.cumsum(own, axis=0, out=before[1:])
    before = before[:-1] - np.repeat(before[first[:-1]], np.diff(first), axis=0) + topics.groups
    before = np.exp(before - before.max(axis=1, keepdims=True))
    return np.log10((before * np.exp(own)).sum(axis=1) / before.sum(axis=1))
