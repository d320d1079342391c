"""The stages, one after another, on a small corpus made for the test."""

import corpus_pipeline
import pytest
from samples import documents
from test_quality import made_texts


def test_stages(spark, tmp_path):
    texts = made_texts(120, 4)
    texts += [texts[1], texts[3].replace(" ", "\n", 1), texts[5] + " more", texts[7] + " token=abcdefghijklmnop", None, ""]
    rows = documents(spark, texts)
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    rows.selectExpr("doc_id", "cast(doc_id % 2 as int) quality").where("doc_id < 120").write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = rows, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.schema.names == rows.schema.names, name
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, single, apart, clean = kept
    assert sum(k % 2 for k in good if k < 120) >= 58 and sum(k % 2 == 0 for k in good if k < 120) <= 2
    assert set(good) - set(single) >= {120, 121} and set(single) - set(apart) >= {122}
    assert set(clean) == set(apart) and not any("abcdefghijklmnop" in (text or "") for text in clean.values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(clean)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_copies_are_dropped_by_row_where_ids_repeat_or_are_null(spark, stage):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(30)) for name in "abcd")
    rows = [(5, a), (5, a), (None, a), (3, b), (7, b), (7, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert sorted(map(tuple, stage(spark, docs, "").collect()), key=str) == sorted([(5, a), (3, b), (7, c), (None, d)], key=str)
