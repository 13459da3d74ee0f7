"""The corpus pipeline from end to end, on documents made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_text_operators import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "Which of the seven lamps in the old harbour hall was lit first by the keeper ?"


def write(spark, folder, docs, labels):
    texts = [(i, t, "en", "s", len(t or "")) for i, t in docs]
    spark.createDataFrame(texts, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, "Yes")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    foul = "zxqgrot vukblag "
    docs = [(i, prose(i, 60) + (" " + foul * 8 if i % 3 == 0 else "")) for i in range(90)]
    copy = prose(500, 80)
    docs += [(100, copy), (101, copy + " end"), (102, None), (103, ""), (104, prose(7000, 20) + " yes " + prose(7001, 20)),
             (105, prose(7002, 10) + " " + ITEM + " " + prose(7003, 10)), (106, prose(7004, 30) + " ann@mail.example.com")]
    write(spark, tmp_path, docs, [(i, 1, int(i % 3 == 0)) for i in range(90)])
    got = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    texts = dict(docs)
    assert set(got) == {i for i in range(90) if i % 3} | {100, 102, 103, 104, 106}
    assert all(got[i] == (texts[i] or "") for i in got if i != 106)
    assert got[106] != texts[106] and "@mail.example.com" in got[106]


def test_no_documents(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
