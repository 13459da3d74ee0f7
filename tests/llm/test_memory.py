"""What a task holds in memory follows the texts it works on."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from crewbooks.llm import bpe, text_scores, texts, toxicity


def test_hashing_short_texts_keeps_small_tables(monkeypatch):
    monkeypatch.setattr(texts, "_powers", {})
    texts.span_hashes(np.ones(1000, np.uint64), np.array([0]), np.array([1000]))
    assert 0 < sum(p.nbytes for p in texts._powers.values()) < 8 << 20


def test_texts_are_scored_in_slices_of_two_megabytes():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * (1 << 20)] * 5})
    assert [len(t) for *_, t in text_scores.sliced([batch], 0)] == [2, 2, 1]


def test_an_encoder_remembers_a_few_megabytes_of_text():
    encoder = bpe.ChunkEncoder(bpe.read_spec(bpe.tokenizer_file()))
    rng = np.random.default_rng(3)
    most = 0
    for _ in range(16):
        encoder.encode(rng.choice(np.frombuffer(b"abcdefgh   ", np.uint8), 1 << 19).tobytes())
        most = max(most, sum(map(len, encoder.chunks)))
    assert 1 << 20 < most < 7 << 20


def test_fitting_a_classifier_takes_memory_for_what_texts_hold():
    tracemalloc.start()
    toxicity.fit([b"a vile thing to say", b"a fine thing to say"] * 4, np.array([1, 0] * 4))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
