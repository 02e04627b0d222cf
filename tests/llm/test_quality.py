"""Co-trained judges: held-out accuracy on labelled documents, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from starshelf.llm.quality import judge_documents, keep_accepted


def test_held_out_accuracy(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(3)) == 0
    rows = judge_documents(docs, labels.where(~held)).join(labels.where(held), "doc_id").collect()
    right = {name: sum((r[f"{name}_score"] >= 0.5) == r[name] for r in rows) / len(rows) for name in ("quality", "toxic")}
    print(right)
    assert min(right.values()) > 0.97
    clean = [r for r in rows if r.quality and not r.toxic]
    assert sum(r.accepted for r in clean) / len(clean) > 0.98
    bad = [r for r in rows if not r.quality or r.toxic]
    assert sum(not r.accepted for r in bad) / len(bad) > 0.9


def test_odd_rows_and_missing_labels(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "some words"), (4, "x" * 100_000)])
    for labels in ([], [(3, 1, None)], [(3, None, None), (4, 1, 0)], [(3, 0, 1), (4, 0, 1)]):
        table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        rows = judge_documents(docs, table).collect()
        assert sorted(r.doc_id for r in rows) == [1, 2, 3, 4] and all(r.accepted for r in rows)
    assert keep_accepted(docs, table).columns == docs.columns
    assert judge_documents(documents([]), table).collect() == []
