"""A model of words that mixes hashed-context bit predictors.

A word is spelt character by character, each in bits of a Huffman code that
depends on the character before, so that likely ones take few. For every bit,

1. several contexts look up, in hashed tables, how often the bit was 0 and 1
   after the same beginning: the last one to four characters and the word so far;
2. a gate, the set of contexts seen before, picks the weights that combine
   their predictions on the logistic scale; weights are learnt online, in
   small steps along a sample of texts;
3. a map from the combined value to the share of ones that followed it
   refines the result.

Probabilities of a bit's two values add up to one, so those of all texts do.
"""

from __future__ import annotations

import heapq
from array import array
from dataclasses import dataclass

import numpy as np

from crewbooks.llm.texts import BYTE_CODES, span_hashes

#: Bits of each context's table: 1 to 4 characters, word so far.
BITS = (16, 18, 20, 20, 21)
GATE = (2, 3, 4)  # the contexts whose being seen opens the gate
PAD = 4  # zeros before each word, so that contexts don't reach into another
PRIOR = 0.4  # added to the counts of 0 and 1
STEP = 16  # table values are this many times the logistic ones
BUCKETS, REACH = 96, 12.0  # of the map that refines
CHUNK = 1 << 16  # characters worked on at once
BATCH = 2048  # bits between changes of the weights
_KEYS = (BYTE_CODES[: len(BITS)] >> np.uint64(32)).astype(np.uint32)
_MIX = np.uint32(0x9E3779B1)


# -- Spelling --------------------------------------------------------------------


def huffman(weights: list[float]) -> list[str]:
    """The shortest code for symbols of these weights, as texts of 0 and 1."""
    heap = [(w, i, [i]) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    codes = [""] * len(weights)
    while len(heap) > 1:
        (a, i, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        for bit, symbols in (("0", left), ("1", right)):
            for s in symbols:
                codes[s] = bit + codes[s]
        heapq.heappush(heap, (a + b, i, left + right))
    return codes


@dataclass
class Spelling:
    """For each pair of characters (previous * 256 + next): where its bits
    start and how many there are; for each bit its value and a key of the
    bits before it."""

    start: np.ndarray
    length: np.ndarray
    bit: np.ndarray
    node: np.ndarray


def spelling(pairs: np.ndarray) -> Spelling:
    """The code that suits these counts of character pairs (256 by 256)."""
    lengths, bits, nodes = array("q"), array("B"), array("I")
    common = pairs.sum(axis=0) + 0.01
    common = common / common.sum()
    for row in pairs:
        for code in huffman((row + common).tolist()):
            lengths.append(len(code))
            bits.extend(c == "1" for c in code)
            nodes.extend(int("1" + code[:k], 2) & 0xFFFFFFFF for k in range(len(code)))
    lengths = np.frombuffer(lengths, np.int64)
    return Spelling(np.cumsum(lengths) - lengths, lengths, np.frombuffer(bits, bool), np.frombuffer(nodes, np.uint32) * np.uint32(0x85EBCA6B))


@dataclass
class Words:
    """Words as the model reads them, end to end: ``chars`` with zeros before
    each, the ``places`` to predict, each one's ``word`` and place in it."""

    chars: np.ndarray
    places: np.ndarray
    word: np.ndarray
    begin: np.ndarray


def spelt(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Words:
    """The words ``data[start:end]``, each followed by a space. An empty one
    stands for the end of a text."""
    sizes = end - start + 1
    word = np.repeat(np.arange(len(start)), sizes)
    first = np.cumsum(sizes) - sizes
    inner = np.arange(len(word)) - first[word]
    places = np.arange(len(word)) + (word + 1) * PAD
    chars = np.zeros(len(word) + len(start) * PAD, np.uint8)
    chars[places] = data[np.minimum(start[word] + inner, len(data) - 1)]
    chars[places[first + sizes - 1]] = 32
    return Words(chars, places, word, places - inner)


def contexts(words: Words) -> list[np.ndarray]:
    """A 32-bit hash of each context at each place."""
    wide = words.chars.astype(np.uint32)
    last = [wide[words.places - k] << np.uint32(8 * k - 8) for k in range(1, 5)]
    two, three = last[0] | last[1], last[0] | last[1] | last[2]
    so_far = span_hashes(BYTE_CODES[words.chars], words.begin, words.places) >> np.uint64(32)
    out = [last[0], two, three, three | last[3], so_far.astype(np.uint32)]
    return [(h ^ (h >> np.uint32(15))) * _MIX + k for h, k in zip(out, _KEYS, strict=True)]


def bits(words: Words, spell: Spelling, chunk: int = CHUNK):
    """In chunks: each bit's value, its word, and its slot in every table."""
    hashes = contexts(words)
    pair = words.chars[words.places - 1].astype(np.int64) * 256 + words.chars[words.places]
    for lo in range(0, len(pair), chunk):
        some = pair[lo : lo + chunk]
        n = spell.length[some]
        of = np.repeat(np.arange(lo, lo + len(some)), n)
        path = np.arange(len(of)) + np.repeat(spell.start[some] - (np.cumsum(n) - n), n)
        node = spell.node[path]
        slots = []
        for h, size in zip(hashes, BITS, strict=True):
            h = (h.take(of) ^ node) * _MIX
            slots.append(((h ^ (h >> np.uint32(16))) * _MIX >> np.uint32(32 - size)).astype(np.int64))
        yield spell.bit[path], words.word.take(of), slots


# -- Counting ----------------------------------------------------------------------


def new_tables() -> list[np.ndarray]:
    """For every context, the counts of 0 and 1 at each slot."""
    return [np.zeros(2 << b) for b in BITS]


def count_bits(tables: list[np.ndarray], words: Words, times: np.ndarray, spell: Spelling, chunk: int = 1 << 19) -> list[np.ndarray]:
    """Add the bits of words seen ``times`` times each to ``tables``."""
    for bit, word, slots in bits(words, spell, chunk):
        n = times.take(word)
        for table, at in zip(tables, slots, strict=True):
            at = at * 2 + bit
            if len(at) * 8 > len(table):
                table += np.bincount(at, n, len(table))
            else:
                np.add.at(table, at, n)
    return tables


def predictions(counts: np.ndarray) -> np.ndarray:
    """A table's counts as logistic values in steps."""
    zeros, ones = counts[0::2], counts[1::2]
    return np.clip(np.rint(np.log((ones + PRIOR) / (zeros + PRIOR)) * STEP), -127, 127).astype(np.int8)


# -- Mixing ------------------------------------------------------------------------


@dataclass
class Mixer:
    """All that scoring needs: the code, the tables, weights by gate and
    context, and log10 of the probability by gate, bucket and bit."""

    spell: Spelling
    tables: list[np.ndarray]
    weights: np.ndarray
    costs: np.ndarray


def inputs(slots: list[np.ndarray], tables: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Each context's prediction of every bit, and the gate."""
    found = [t.take(s) for t, s in zip(tables, slots, strict=True)]
    gate = np.zeros(len(slots[0]), np.uint8)
    for i, k in enumerate(GATE):
        gate |= (found[k] != 0).view(np.uint8) << np.uint8(i)
    return found, gate


def combined(found: list[np.ndarray], gate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    z = np.zeros(len(gate), np.float32)
    for f, w in zip(found, weights.T, strict=True):
        z += np.ascontiguousarray(w).take(gate) * f
    return z


def bucket(z: np.ndarray) -> np.ndarray:
    return (np.clip(z, -REACH, REACH - 1e-3) * (BUCKETS / 2 / REACH) + BUCKETS / 2).astype(np.int64)


def learn_mixer(spell: Spelling, counts: list[np.ndarray], sample: Words) -> Mixer:
    """Weights and refinement for these counts, learnt along the ``sample``.
    Its own bits are taken out of the counts meanwhile, so that they are as
    new to the tables as those of any other text."""
    own = count_bits(new_tables(), sample, np.ones(sample.word.max(initial=-1) + 1), spell, CHUNK)
    tables = [predictions(np.maximum(c - own.pop(0), 0)) for c in counts]
    gates = 1 << len(GATE)
    weights = np.full((gates, len(BITS)), 0.3 / STEP, np.float32)
    steps = 0
    for bit, _, slots in bits(sample, spell):
        found, gate = inputs(slots, tables)
        for lo in range(0, len(bit), BATCH):
            part, g = [f[lo : lo + BATCH].astype(np.float32) for f in found], gate[lo : lo + BATCH]
            miss = bit[lo : lo + BATCH] - 1 / (1 + np.exp(-np.clip(combined(part, g, weights), -REACH, REACH)))
            seen = np.bincount(g, minlength=gates) + 32
            rate = 1 / STEP**2 / (1 + steps / 1000)
            for k, f in enumerate(part):
                weights[:, k] += rate * np.bincount(g, miss * f, gates) / seen
            steps += 1
    ones, all_ = np.zeros(gates * BUCKETS), np.zeros(gates * BUCKETS)
    for bit, _, slots in bits(sample, spell):
        found, gate = inputs(slots, tables)
        at = gate * np.int64(BUCKETS) + bucket(combined(found, gate, weights))
        ones += np.bincount(at, bit, len(ones))
        all_ += np.bincount(at, minlength=len(ones))
    middle = np.tile((np.arange(BUCKETS) + 0.5 - BUCKETS / 2) * (2 * REACH / BUCKETS), gates)
    p = (ones + 2 / (1 + np.exp(-middle))) / (all_ + 2)
    return Mixer(spell, [predictions(c) for c in counts], weights, np.log10(np.stack([1 - p, p], axis=1)).ravel())


def log10_of_words(mixer: Mixer, words: Words) -> np.ndarray:
    """log10 of each word's probability."""
    out = np.zeros(words.word.max(initial=-1) + 1)
    for bit, word, slots in bits(words, mixer.spell):
        found, gate = inputs(slots, mixer.tables)
        at = (gate * np.int64(BUCKETS) + bucket(combined(found, gate, mixer.weights))) * 2 + bit
        first = word[0]
        part = np.bincount(word - first, mixer.costs.take(at))
        out[first : first + len(part)] += part
    return out
