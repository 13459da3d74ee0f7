"""Each text operator against a plain version, on rows made up for the tests."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from crewbooks.llm import (
    bpe,
    decontamination,
    id_coder,
    language_id,
    near_duplicates,
    pseudonyms,
    quality_rules,
    repeats,
    token_files,
    toxicity,
    url_filter,
)
from crewbooks.llm.queries import pseudonym_key

SCHEMA = "doc_id long, text string, lang string, ids string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, k)) for k in rng.integers(2, 9, n))


BASE = prose(1, 200)
TEXTS = [
    None, "", " \n ", "one", "one two three", BASE, BASE, BASE.upper(), BASE + " and more", prose(2, 60) + " " + BASE[200:500] + " " + prose(3, 60),
    "ab " * 900, "x" * 700, "<|endoftext|> a  b\t c é日本 <|endoftext|>", prose(4, 30_000), "same line here\nsame line here\n\nother #*$\n" + prose(5, 70),
    BASE.replace("e", "", 3),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, None if i % 4 == 0 else "en", "old") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ids_are_those_of_the_whole_text(docs, none):
    whole = bpe.ChunkEncoder(bpe.read_spec(bpe.tokenizer_file())).tokenizer
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, bpe.tokenizer_file(), decode=True).collect()}
    for i, t in enumerate(TEXTS):
        assert rows[i * 3].ids == whole.encode(t or "", add_special_tokens=False).ids
        assert rows[i * 3].decoded == (t or "")
    assert bpe.encode_documents(none, bpe.tokenizer_file()).count() == 0


def test_every_id_encodes_to_itself():
    spec = bpe.read_spec(bpe.tokenizer_file())
    whole = bpe.ChunkEncoder(spec).tokenizer
    for i, b in enumerate(bpe.id_bytes(spec)):
        if b.decode("utf-8", "ignore").encode() == b:
            assert whole.encode(b.decode(), add_special_tokens=False).ids == [i]


def test_token_files_round_trip(spark, docs, none, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "a"), bpe.tokenizer_file())
    at = 0
    want = {r.doc_id: r.ids for r in bpe.encode_documents(docs, bpe.tokenizer_file()).collect()}
    for r in token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("doc_id").collect():
        assert (r.start, r.ids) == (at, [*want[r.doc_id], 0])
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        at += r.n_tokens
    token_files.write_token_files(none, str(tmp_path / "b"), bpe.tokenizer_file())
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_coder_round_trip_and_damage():
    rng = np.random.default_rng(0)
    for ids in (rng.integers(0, 65536, 3000), np.zeros(2048, int), np.arange(1), np.zeros(0, int)):
        coded = id_coder.encode(ids)
        assert (id_coder.decode(*coded, len(ids)) == ids).all()
    coded, sizes, checks = id_coder.encode(rng.integers(0, 500, 3000))
    with pytest.raises(ValueError, match="block 2"):
        id_coder.decode(coded[:-40] + bytes(40), sizes, checks, 3000)


def test_repeats_go_to_the_byte(docs, none):
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    seen = set()
    for i, t in enumerate(TEXTS):
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 99):
            gone[k : k + 100] |= b[k : k + 100] in seen
            seen.add(b[k : k + 100])
        r = got[i * 3]
        assert r.kept == bytes(np.frombuffer(b, np.uint8)[~gone])
        assert sum(s.end - s.start for s in r.removed) == gone.sum() and r.n_bytes == len(b)
    assert repeats.remove_repeats(none).count() == 0


def test_short_texts_are_searched_for_repeats_together(monkeypatch):
    texts = [None, b"", *(prose(k, 5 * k).encode() for k in range(1, 60)), b"x" * 700]
    alone = [repeats.segments(t or b"", 100) for t in texts]
    calls, search = [], repeats.segments
    monkeypatch.setattr(repeats, "segments", lambda *a: calls.append(1) or search(*a))
    _, offsets, own, anchors, starts, counts, places = repeats.segments_of_all(texts, 100)
    assert len(calls) == 1
    for i, one in enumerate(alone):
        mine = own == i
        got = anchors[mine], starts[mine] - offsets[i], counts[mine], places[mine] - offsets[i]
        assert all(np.array_equal(a, b) for a, b in zip(got, one, strict=True))


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_all_pairs(docs, none):
    sets = {i * 3: shingles(t) for i, t in enumerate(TEXTS)}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            lo, hi = sorted((group[a], group[b]))
            group = {k: lo if v == hi else v for k, v in group.items()}
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in rows} == {i: (group[i], len(sets[i])) for i in sets}
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_pairs_with_the_lead_of_a_band_are_not_ruled_out(spark):
    # 92 of 108 shingles in common: 85%.
    sets = spark.createDataFrame([(1, list(range(100))), (2, list(range(8, 108)))], "doc_id long, shingles array<long>")
    rows = spark.createDataFrame([(7, 1, 1, 100, 92), (7, 2, 2, 100, 92)], "band long, head long, grp long, n long, common long")
    assert [tuple(r) for r in near_duplicates.all_pairs(rows, sets, 75).collect()] == [(1, 2)]


def test_quality_counts(spark, docs, none):
    labels = spark.createDataFrame([(0, 1), (0, 1), (15, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    for i, t in enumerate(TEXTS):
        words = WORD.findall(t or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        r = rows[i * 3]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
    assert quality_rules.judge_quality(none, labels).count() == 0


def test_quality_cutoffs_reach_every_language(spark):
    # Made-up texts: 1000 good ones in one language, 30 in another, and one full of symbols in each of three.
    good = [(i, prose(i % 50, 60), "aa" if i < 1000 else "bb") for i in range(1030)]
    bad = [(2000 + k, prose(k, 60) + " #$%&|" * 9, lang) for k, lang in enumerate(["aa", "bb", "cc"])]
    labels = spark.createDataFrame([(i, 1) for i, *_ in good], "doc_id long, quality int")
    rows = quality_rules.judge_quality(spark.createDataFrame(good + bad, "doc_id long, text string, lang string"), labels).collect()
    assert {r.doc_id: r.failed_measure for r in rows if not r.kept} == dict.fromkeys([2000, 2001, 2002], "symbols")


def test_url_rules_and_list(spark):
    urls = [None, "no scheme", "http://", "http://A.Org/x?y", "https://www.bad.net/p/#f", "ftp://sub.b.com/de/1", "http://notb.com/de/1", "http://bad.net/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://m.bad.net/p",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed, [("org/", "allow"), ("b.com/de/", "block")]).collect()}
    assert got == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("", "", None, "allow"), 3: ("a.org", "/x", "org/", "allow"),
                   4: ("www.bad.net", "/p/", None, "block"), 5: ("sub.b.com", "/de/1", "b.com/de/", "block"),
                   6: ("notb.com", "/de/1", None, "allow"), 7: ("bad.net", "/p", None, "block")}


def test_pseudonyms_keep_format_and_links(docs):
    key = b"k" * 32
    assert sorted(pseudonyms.permute(i, 1000, key, "t") for i in range(1000)) == list(range(1000))
    # Made-up personal data.
    text = "Write to ann.lee7@example.com or call +1 (017) 555-7713, card 4111 1111 1111 1111, born 2001-02-28, not 2001-02-30."
    new, n = pseudonyms.pseudonymise(text, key)
    assert n == 4 and len(new) == len(text) and "2001-02-30" in new and "4111" not in new
    assert pseudonyms.pseudonymise(text + text, key)[0] == new + new
    card = re.search(r"card ([0-9 ]{19})", new)[1].replace(" ", "")
    assert pseudonyms._luhn(card[:-1]) == int(card[-1])
    rows = {r.doc_id: r.text for r in pseudonyms.pseudonymise_documents(docs, "k").collect()}
    assert rows[0] is None and rows[3] == "" and rows[15] == BASE


@pytest.mark.parametrize("value", [
    # Made-up personal data and numbers from public examples.
    "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00", "FR1420041010050500013M02606", "NO93 8601 1117 947",
    "+49 30 12345678", "+44 20 7946 0958", "+33 1 23 45 67 89", "+49 (0)30 1234567", "+1 (017) 555-7713",
])
def test_pseudonyms_for_european_accounts_and_phones(value):
    key = b"k" * 32
    new, n = pseudonyms.pseudonymise(value, key)
    assert n == 1 and new != value and re.sub("[0-9A-Z]", "0", new) == re.sub("[0-9A-Z]", "0", value)
    assert pseudonyms.pseudonymise(f"pay {value} BIC or {value}, soon", key) == (f"pay {new} BIC or {new}, soon", 2)
    # What only looks like an account number hides no card behind it.
    assert "4111" not in pseudonyms.pseudonymise("BE12 4111 1111 1111 1111", key)[0]


def test_benchmark_items_with_other_numbers(spark, docs):
    item = "a train leaves the old station with 12 coaches and after 40 km it has lost 12 of its many passengers to the cold"
    found = prose(7, 40) + ". " + item.replace("12", "31").replace("40", "55") + ". " + prose(8, 40)
    torn = item.replace("12 coaches", "31 coaches").replace("lost 12", "lost 77")  # the repeated value no longer repeats
    rows = spark.createDataFrame([(1, found), (2, torn), (3, prose(9, 90)), (4, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(5, item), (6, None), (7, "short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(rows, bench).collect()] == [(1, 5)]


def test_benchmark_items_of_numbers_or_few_words(spark):
    items = ["What is 15 + 27 + 33 - 8?", "Who wrote Hamlet?", "In which year did Ada leave?"]
    rows = spark.createDataFrame([(i, f"{prose(i, 20)} 3) {t} {prose(i + 5, 20)}") for i, t in enumerate([*items, "What is 16 + 28 + 34 - 9?", "Who wrote Faust?"])], "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.share) for r in decontamination.find_benchmark_items(rows, bench).collect()) == [(0, 0, 1), (1, 1, 1), (2, 2, 1)]


def test_benchmark_items_with_other_names_at_sentence_starts(spark):
    item = ("Anna has 12 red apples in her basket. Anna gives 5 of them to her brother Ben. Ben eats 2 of the apples and gives the rest back. "
            "How many apples does Anna have now?")
    other = item.replace("Anna", "Maria").replace("Ben", "Tom").replace("12", "17").replace("5", "6")
    torn = other.replace("Maria gives", "Clara gives").replace("Tom eats", "Paul eats")  # names no longer repeat where the item's do
    rows = spark.createDataFrame([(1, f"{prose(7, 40)}. {other} {prose(8, 40)}"), (2, torn), (3, "Paris is the capital of France.")], "doc_id long, text string")
    bench = spark.createDataFrame([(5, item), (6, "What is the capital of France?")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(rows, bench).collect()] == [(1, 5)]


def test_classifiers_on_held_out_texts(spark):
    tongues = {"xx": "abcdefgh", "yy": "mnopqrst"}
    say = lambda k, i: " ".join("".join(np.random.default_rng(i * 50 + j).choice(list(tongues[k]), 5)) for j in range(30))
    rows = [(i, say("xx" if i % 2 else "yy", i) + (" vile scum" if i % 3 == 0 else ""), "xx" if i % 2 else "yy", int(i % 3 == 0)) for i in range(240)]
    every = spark.createDataFrame([*rows, (900, None, None, None), (901, " 12 ", "xx", None)], "doc_id long, text string, lang string, toxic int")
    known = every.where("doc_id < 150 or doc_id >= 900")
    model = toxicity.train(known, known.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(every, model).where("doc_id between 150 and 899").collect()
    assert all((r.toxicity >= 0.5) == (r.toxic == 1) for r in scored)
    named = language_id.identify_languages(every, language_id.train(known)).collect()
    assert all(r.language == r.lang for r in named if r.doc_id < 900)
    assert {r.language for r in named if r.doc_id >= 900} == {"und"}


def test_one_phone_number_has_one_pseudonym():
    forms = ["+49 30 12345678", "+493012345678", "+49 (30) 1234-5678"]
    new = [pseudonyms.pseudonymise(f"call {f} now", b"k" * 32)[0] for f in forms]
    assert all(n != f"call {f} now" and "+49" in n for n, f in zip(new, forms, strict=True))
    assert len({re.sub("[^0-9]", "", n) for n in new}) == 1


def test_numbers_that_are_no_cards_stay():
    for text in ("Population 1380004385", "no card: 4111 1111 1111 1112", "order 123456789012"):
        assert pseudonyms.pseudonymise(text, b"k" * 32) == (text, 0)


def test_a_missing_key_is_a_new_secret(monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    assert len(pseudonym_key()) == 64 and pseudonym_key() != pseudonym_key()
    monkeypatch.setenv("PSEUDONYM_KEY", "mine")
    assert pseudonym_key() == "mine"


def test_languages_ignore_row_order_and_signs(spark):
    rows = [(i, prose(i, 30) + [" the of and", " der und die"][i % 2], ["en", "de"][i % 2], "") for i in range(60)]
    models = [language_id.train(spark.createDataFrame(r, SCHEMA)) for r in (rows, rows[::-1])]
    assert models[0].temperature == models[1].temperature and np.array_equal(models[0].weights, models[1].weights)
    assert models[0].predict(["½ ②".encode(), None, b"", b"the of"])[0] == ["und", "und", "und", "en"]
