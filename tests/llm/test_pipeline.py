"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import pytest

import corpus_pipeline

from .test_operators import made_up_text

DDL = (
    "doc_id long, text string, lang string, source string, n_chars long, lang_pred int, N_Lines int, mix_pass int,"
    " cut_doc int, copy_id int, __bad_id int, id int"
)
LINE = "All rights reserved by the made-up publisher."
PASSAGE = " ".join(f"question{i}" for i in range(20))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a made-up benchmark item, and documents with columns of clashing names."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {
        1: made_up_text(1, 150), 2: made_up_text(1, 150), 3: made_up_text(1, 150) + " end",
        4: None, 5: "", 6: "123 !?", 7: PASSAGE + " " + made_up_text(7, 30), 8: made_up_text(8, 60),
        **{i: made_up_text(i, 50) + "\n" + LINE for i in (10, 11, 12)},
    }
    rows = [(i, t, None if i == 8 else "en", None if i == 8 else "web", len(t or ""), *[0] * 7) for i, t in texts.items()]
    spark.createDataFrame(rows, DDL).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("a", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        kept.append({r["doc_id"]: r for r in docs.collect()})
    language, lines, copies, clean = kept
    assert set(language) == set(lines) == {1, 2, 3, 7, 8, 10, 11, 12}
    assert language[8]["lang"] == "en"
    assert [i for i in lines if LINE in lines[i]["text"]] == [12]
    assert lines[10]["text"] == made_up_text(10, 50) and lines[10]["n_chars"] == len(lines[10]["text"])
    assert set(copies) == {1, 7, 8, 10, 11, 12}
    assert set(clean) == {1, 8, 10, 11, 12}


def test_mix(spark, tables):
    mix = corpus_pipeline.run(spark, tables)
    rows = mix.collect()
    assert mix.columns[-3:] == ["mix_pass_", "mix_words", "mix_position"]
    assert {r["doc_id"] for r in rows} <= {1, 8, 10, 11, 12} and all(r["mix_words"] > 0 for r in rows)
    positions = [r["mix_position"] for r in rows]
    assert positions == sorted(positions)


def test_no_documents(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
