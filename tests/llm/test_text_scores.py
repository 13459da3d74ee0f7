"""Text scores against plain counts, and what the mixed model must be able to
tell, on texts made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewbooks.llm import bit_mixer, text_scores, topics

SCHEMA = "doc_id long, text string, n long, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int, letters: str) -> str:
    rng = np.random.default_rng(seed)
    parts = ["".join(rng.choice(list(letters), 2)) for _ in range(20)]
    return " ".join("".join(parts[int(k) % 20] for k in rng.geometric(0.2, int(rng.integers(1, 4)))) for _ in range(n))


LEARNT = [prose(i % 2, 400, ["aeinrst", "oumlkdg"][i % 2]) + " " + prose(i, 100, ["aeinrst", "oumlkdg"][i % 2]) for i in range(40)]
NEW = [None, "", " \n", "Aeinrs x", LEARNT[3], LEARNT[3], LEARNT[3].upper(), " ".join(reversed(LEARNT[3].split())), "é日本 \x00 #", "w" * 300_000, "again " * 90_000, prose(77, 200, "aeinrst"), prose(78, 200, "zxcvbq")]


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), " "]


@pytest.fixture(scope="module")
def learnt(spark):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate([*LEARNT, None, "One word"])], SCHEMA)


@pytest.mark.parametrize("common", [1 << 18, 5])
def test_scores(spark, learnt, monkeypatch, common):
    monkeypatch.setattr(text_scores, "COMMON", common)
    model = text_scores.train(learnt)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(NEW)] + [(4, NEW[4], 0, "x"), (4, "other text", 0, "x"), (None, "aeinrs", 0, "x")], SCHEMA)
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.n_known, r.base_score, r.score) for r in text_scores.score_texts(docs, model).collect())

    c = Counter(w for t in [*LEARNT, None, "One word"] for w in tokens(t))
    total = sum(c.values()) + len(c) + 1
    want = sorted((r.doc_id is None, r.doc_id or 0, len(tokens(r.text)), sum(c[w] > 0 for w in tokens(r.text)), sum(math.log10((c[w] + 1) / total) for w in tokens(r.text))) for r in docs.collect())
    assert model.tokens == sum(c.values()) and model.types == len(c)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4] for g in got], [w[4] for w in want])

    score = {g[1]: g[5] for g in got if not g[0] and g[2] != 3}
    assert all(s < 0 for s in score.values())
    assert np.allclose([score[5], score[6]], score[4])  # case makes no difference
    assert score[4] > 0.7 * score[7]  # the corpus has this passage, but not backwards
    assert score[11] > score[12]  # nor these letters


def test_every_passage_counts(spark):
    """Short texts that the corpus has are told from the same words backwards,
    all of them; among the texts learnt, those that are there twice."""
    texts = [prose(100 + i, 40, "aeinrst") for i in range(30)]
    corpus = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts + texts[:15])], SCHEMA)
    model = text_scores.train(corpus)
    asked = texts + [" ".join(reversed(t.split())) for t in texts]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(asked)], SCHEMA)
    score = {r.doc_id: r.score for r in text_scores.score_texts(docs, model).collect()}
    assert all(score[i] > 0.5 * score[i + 30] for i in range(30))
    own = {r.doc_id: r.score for r in text_scores.score_texts(docs, model, learnt=F.col("doc_id") < 30).collect()}
    assert [own[i] > 0.5 * score[i + 30] for i in range(30)] == [True] * 15 + [False] * 15


def test_a_model_of_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = text_scores.train(none)
    row = text_scores.score_texts(spark.createDataFrame([(1, "a b", 0, "")], SCHEMA), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0) and row.score < 0
    assert text_scores.score_texts(none, model).count() == 0


def test_chances_add_up():
    spell = bit_mixer.spelling(np.ones((256, 256)))
    assert np.allclose((0.5**spell.length).reshape(256, 256).sum(axis=1), 1)
    # All words of up to one character, and what starts with each character.
    data = np.repeat(np.arange(256, dtype=np.uint8), 2)
    words = bit_mixer.spelt(data, np.arange(0, 512, 2), np.arange(2, 514, 2))
    mixer = bit_mixer.learn_mixer(spell, bit_mixer.count_bits(bit_mixer.new_tables(), words, np.ones(256), spell), words)
    p = 10 ** mixer.costs.reshape(-1, 2)
    assert np.allclose(p.sum(axis=1), 1)
    groups = topics.learn_topics(np.arange(50, dtype=np.uint64) % np.uint64(7), np.arange(50) // 10, 5)
    kinds = np.arange(len(groups.words) + 1)
    first = np.array([0, 3, 4])
    chance = [10 ** topics.log10_of_kinds(groups, np.array([1, 2, k, 0]), first)[2] for k in kinds]
    assert np.isclose(sum(chance), 1)
