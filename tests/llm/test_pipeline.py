"""The whole pipeline over made-up documents with odd rows, stage by stage."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, documents, workdir):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    item, passage = text(20), text(60)
    rows = [(i, text(100)) for i in range(30)] + [(50, None), (51, ""), (60, f"{text(90)}\n{passage}"), (61, f"{text(90)}\n{passage}")]
    rows += [(70, f"{text(9)} {item}"), (80, rows[3][1] + " end"), (81, rows[4][1])]
    docs = documents(rows)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    docs.write.parquet(f"{workdir}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, workdir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "key", "fp", "n"]
        docs = corpus_pipeline.staged(docs, "stage")
        kept.append({r.doc_id: r.text for r in docs.collect()})
    quality, lines, near, decontaminated = kept
    assert quality == dict(rows)
    assert passage in lines[60] and passage not in lines[61] and lines[81] == ""
    assert set(range(30)) | {60, 61, 70} <= set(near) and len({50, 51, 81} & set(near)) == 1
    assert set(near) - set(decontaminated) == {70}
    packed = corpus_pipeline.run(spark, workdir).collect()
    assert {r.doc_id for r in packed} == set(decontaminated)
    assert os.path.isdir(f"{workdir}/documents.parquet")
