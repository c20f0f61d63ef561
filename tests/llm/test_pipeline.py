"""The corpus pipeline, stage by stage, on a small made-up corpus."""

from __future__ import annotations

import corpus_pipeline

from .tables import documents, prose


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    item, passage = prose(500, 4), prose(600, 14)
    texts = [prose(i, 20) for i in range(60)]
    texts += ["12345 67890 !!", texts[3].replace("river", "brook", 1), f"{prose(70, 8)} {item} {prose(71, 8)}", f"{prose(72, 20)} {passage}", f"{prose(73, 20)} {passage}"]
    rows = documents(spark, texts).select("doc_id", "text", "lang", "source", "n_chars")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = rows, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage-{number}"))
        docs = spark.read.parquet(str(tmp_path / f"stage-{number}"))
        assert docs.columns == rows.columns + ["copies"] * (name == "mixing")
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(range(65)) - set(kept["language"]) == {60}
    assert len(kept["line dedup"][64]) < len(texts[64]) - 200 and kept["line dedup"][63] == texts[63]
    assert set(kept["near copies"]) >= set(range(60)) - {3}
    assert set(kept["near copies"]) - set(kept["decontamination"]) == {62}
    assert kept["mixing"] and corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept["mixing"])


def test_texts_stay_when_no_language_is_known(spark):
    rows = documents(spark, [prose(1), prose(2), "123 !?", None], langs=[None] * 4)
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, rows, "").collect()} == {0, 1}
