"""All stages of the corpus pipeline on documents with odd rows and clashing column names. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_all_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rnd = random.Random(2)

    def prose(n):
        return " ".join(rnd.choice(["the", "of", "house", "old", "river", f"w{rnd.randrange(5000)}"]) for _ in range(n))

    passage, clean = prose(70), [prose(60) for _ in range(20)]
    texts = [*clean, clean[0], clean[1] + " more", None, "", "too short", "spam " * 200,
             f"{prose(40)} � é{passage}é {prose(40)}", f"{prose(40)} {passage} {prose(40)}", f"{prose(40)} token=abcdefgh12345678 {prose(10)}"]
    rows = [(i, t, "en", "s", None if t is None else len(t), "h", "b", False, 7, "x") for i, t in enumerate(texts)]
    names = "doc_id long, text string, lang string, source string, n_chars long, h string, blob string, kept boolean, n_words int, secrets string"
    spark.createDataFrame(rows, names).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in (*range(20), 26, 27, 28)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, columns = spark.read.parquet(str(tmp_path / "documents.parquet")), None
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.columns == columns
    left = {r["doc_id"]: r for r in docs.collect()}
    assert set(left) == {*range(20), 26, 27, 28}
    assert all(left[i]["text"] == clean[i] for i in range(20))
    assert passage not in left[26]["text"] + left[27]["text"] and left[26]["text"].count("�") == 1
    assert "abcdefgh12345678" not in left[28]["text"] and "[secret]" in left[28]["text"]
    for r in left.values():
        assert (r["n_chars"], r["h"], r["blob"], r["kept"], r["n_words"], r["secrets"]) == (len(r["text"]), "h", "b", False, 7, "x")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(left)
