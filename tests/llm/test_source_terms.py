"""The source audit against a plain version, on texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from crewbooks.llm import source_terms

SCHEMA = "doc_id long, text string, lang string, source string, value string, term string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, top):
    docs, counts = defaultdict(set), defaultdict(Counter)
    for i, text, lang, source in rows:
        counts[lang or "", source or ""].update()
        for t in TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            docs[lang or "", t].add(i)
            counts[lang or "", source or ""][t] += 1
    out = []
    for (lang, source), own in counts.items():
        kept = [t for (x, t), ids in docs.items() if x == lang and len(ids) >= 3]
        def share(count, t, kept=kept):
            return 1 + 10**9 * (count[t] + 1) // (sum(count[k] for k in kept) + len(kept))
        def f(p, q):
            return (p - q) ** 2 // q
        pairs = [(sum(f(share(own, t), share(other, t)) for t in kept), s) for (x, s), other in counts.items() if x == lang and s != source]
        whole = sum((c for (x, _), c in counts.items() if x == lang), Counter())
        terms = [(f(share(own, t), share(whole, t)), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
        for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
            out += [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)]
    return sorted(out)


def test_values_are_exact(spark, monkeypatch):
    rng = np.random.default_rng(5)
    words = [*"abcdefgh", "Über", "ñu", "日本", "x" * 300, "I", "i"]
    rows = []
    for i in range(150):
        lang, source = [None, "en", "", "de"][i % 4], [None, "s1", "s2", "s3", "S3"][int(rng.integers(5))]
        text = " ".join(words[min(int(k), 13)] + ["", ",", "9", "\n"][i % 4] for k in rng.geometric(0.2, int(rng.integers(0, 60))))
        rows.append((i, [text, text, None, ""][int(rng.integers(4))] if i % 7 == 0 else text, lang, source))
    rows += [(200, "never seen twice", "fr", "s1"), (201, None, "fr", "s2"), (202, "word " * 400_000, "en", "s9")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    for size in (1 << 20, 3):
        monkeypatch.setattr(source_terms, "TREE_ITEMS", size)
        assert sorted(map(tuple, source_terms.audit_sources(docs, top=4).collect())) == plain(rows, 4)


def test_shares_of_huge_counts():
    counts, sizes = np.array([0, 10**12, 7 * 10**15]), np.array([3, 10**13 + 1, 8 * 10**15 + 3])
    assert source_terms.shares(counts, sizes).tolist() == [1 + 10**9 * (int(c) + 1) // int(s) for c, s in zip(counts, sizes, strict=True)]


def test_no_documents(spark):
    assert source_terms.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
