"""Quality rules whose cutoffs keep false rejections below a stated rate.

Every document gets counts of its words, symbols, repeated lines and repeated
word windows. Plain rules reject the shortest and most repetitive texts. For
the rest, cutoffs are learnt for each group of documents (such as a language)
from documents labelled good: each is the strictest one for which an exact
binomial bound still guarantees that at most the stated share of good
documents is rejected. Cutoffs are tested from the loosest to the strictest up
to the first failure. A looser one never rejects more, so a wrong one can only
be chosen if the first wrong one passes, and the doubt need not be divided by
the number of steps. It is divided by groups and measures, so the guarantee
holds for all of them together. A group with too few labels for a cutoff of
its own gets the one learnt over all groups. Everything is built-in Spark
functions, and a text's windows are sorted within its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewbooks.llm.stored import stored

SPACE = " \t\n\x0b\x0c\r"
#: What cutoffs are put on, in thousandths up to 1000; more is worse.
MEASURES = {
    "symbols": "n_symbols * 1000 div greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines * 10000 div greatest(n_words, 1)",
    "repeated_words": "n_repeat_words * 1000 div greatest(n_words, 1)",
}
STEPS = 1001


def _with(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that the text has at least twice."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
    # Equal windows are neighbours once sorted.
    again = _with(F.sort_array(windows), lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
    places = F.array_sort(F.transform(again, lambda x: x["i"]))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
    count = F.aggregate(places, start, lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return F.when(F.size(words) >= 3, count).otherwise(F.lit(0).cast("long"))


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The counts of every text, beside the columns in ``keep``. A word is a
    run of characters other than :data:`SPACE`; null texts have none."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\x09-\\x0D]+"))
    counted = _with(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    without = lambda chars: F.length(F.translate(text, chars, ""))
    return docs.select(
        *keep, counted.alias("w"), without(SPACE).cast("long").alias("word_chars"),
        (F.length(text) - without("#*$%&|<>")).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(*keep, "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")


def allowed_rejections(n: Column, rate: float, doubt: float) -> Column:
    """The most rejections among ``n`` good documents for which the exact
    binomial bound still says, but for ``doubt``, that their rate is below
    ``rate``; -1 if not even none would do."""
    odds = F.log(F.lit(rate / (1 - rate)))
    start = F.struct(F.lit(-1).cast("long").alias("k"), (n * F.log(F.lit(1 - rate))).alias("log_p"), F.lit(0.0).alias("sum"))

    def step(a, i):
        total = a["sum"] + F.exp(a["log_p"])
        return F.struct(F.when(total <= doubt, i).otherwise(a["k"]).alias("k"), (a["log_p"] + F.log((n - i) / (i + 1)) + odds).alias("log_p"), total.alias("sum"))

    upto = F.ceil(n * rate).cast("long")  # the bound can't hold beyond the rate itself
    return F.aggregate(F.sequence(F.lit(0).cast("long"), upto), start, step, lambda a: a["k"])


def cutoffs(good: DataFrame, rate: float, doubt: float) -> DataFrame:
    """``pooled, stratum, measure, cutoff``: reject values above the cutoff.
    ``good`` holds the stratum and measures of documents labelled good. Rows
    with ``pooled`` are learnt over all strata."""
    keys = ["pooled", "stratum", "measure"]
    each = good.select("stratum", F.explode(F.create_map(*(x for m in MEASURES for x in (F.lit(m), F.col(m))))).alias("measure", "value"))
    own = stored(each.groupBy("stratum", "measure", "value").agg(F.count(F.lit(1)).alias("c")), "label_counts")
    pool = own.groupBy("measure", "value").agg(F.sum("c").alias("c")).select(F.lit(True).alias("pooled"), F.lit("").alias("stratum"), "measure", "value", "c")
    counts = own.select(F.lit(False).alias("pooled"), "*").unionByName(pool)
    group = Window.partitionBy(*keys)
    above = group.orderBy(F.desc("value"))
    tried = max(1, counts.select(*keys).distinct().count())
    sized = counts.select("*", F.sum("c").over(group).alias("n"), (F.sum("c").over(above) - F.col("c")).alias("rejected"))
    most = allowed_rejections(F.col("n"), rate / len(MEASURES), doubt / tried)
    limits = sized.select(*keys, "n").distinct().select(*keys, most.alias("most"))
    # Rejections only grow as the cutoff falls: the lowest that passes is the last before the first failure.
    return sized.join(limits, keys).where("rejected <= most").groupBy(*keys).agg(F.min("value").alias("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", rate: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the counts, ``base_failed``
    (fewer than 50 words, or over half of them in repeated windows), ``kept``
    and ``failed_measure`` (the learnt cutoff it broke, if any).

    ``labels`` (doc_id, quality) marks good documents with 1; other labels
    and unlabelled documents play no part in the cutoffs. But for ``doubt``,
    at most ``rate`` of the good documents of any stratum with cutoffs of its
    own are rejected by them; with the default figures and four strata that
    takes some 850 labels. Other strata get the cutoffs learnt over all strata,
    which reject at most ``rate`` of all good documents taken together, though
    it may be more in a single stratum. A null stratum is a stratum of its own.
    Null and empty texts fail for want of words. With too few labels over all
    strata only the plain rules apply.
    """
    counts = text_counts(docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text"), ["doc_id", "stratum"])
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    counts = stored(counts.withColumn("base_failed", failed), "text_counts")
    measured = counts.withColumns({m: F.least(F.lit(STEPS - 1).cast("long"), F.expr(e)) for m, e in MEASURES.items()})
    good = measured.where("not base_failed").join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    limits = stored(cutoffs(good, rate, doubt), "cutoffs")
    most = lambda name: [F.max(F.when(F.col("measure") == m, F.col("cutoff"))).alias(f"{name}_{m}") for m in MEASURES]
    own, pool = limits.where("not pooled").groupBy("stratum").agg(*most("own")), limits.where("pooled").agg(*most("pool"))
    broken = F.coalesce(*(F.when(F.col(m) > F.coalesce(f"own_{m}", f"pool_{m}"), F.lit(m)) for m in MEASURES))
    return measured.join(own, "stratum", "left").crossJoin(pool).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & broken.isNull()).alias("kept"), F.when(~F.col("base_failed"), broken).alias("failed_measure"))
