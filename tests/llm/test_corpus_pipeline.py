"""Every stage of the corpus pipeline on rows with nulls, repeated ids and copies. All texts are made up."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, drop_contaminated, drop_near_duplicates


@pytest.fixture(scope="module")
def source(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i % 7 > 0), int(i % 5 == 0)) for i in range(60)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, texts[7]), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES], ids=[name for name, _ in STAGES])
def test_stage_takes_odd_and_no_rows(spark, documents, nothing, source, stage):
    odd = documents.union(documents.where("doc_id < 3")).union(documents.where("doc_id = 95").selectExpr(
        "cast(null as long)", *documents.columns[1:]))
    kept = stage(spark, odd, source)
    assert kept.count() > 0 and stage(spark, nothing, source).count() == 0
    if stage is not STAGES[-1][1]:
        assert kept.columns == documents.columns and kept.exceptAll(odd).count() == 0


def test_rows_go_by_their_own_text(spark, texts, source):
    rows = [(1, texts[1]), (1, texts[1]), (1, texts[2]), (2, texts[2]), (None, texts[3]), (3, texts[7]), (3, texts[4]), (None, texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert sorted(r.text for r in drop_near_duplicates(spark, docs, source).collect()) == \
        sorted(texts[i] for i in (1, 2, 3, 7, 4))
    assert sorted(r.text for r in drop_contaminated(spark, docs, source).collect()) == \
        sorted(text for _, text in rows if text != texts[7])
