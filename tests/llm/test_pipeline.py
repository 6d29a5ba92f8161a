"""Stages of the corpus pipeline on small tables made up for the tests."""

import hashlib

import corpus_pipeline
from tracelake.llm import pieces
from tracelake.llm.common import stored


def test_copies_go_whatever_their_ids(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(80))
    rows = [(1, words("a")), (1, words("a")), (None, words("a")), (None, words("b")), (None, words("b")), (3, words("c")), (2, words("c")), (4, words("d")), (5, None)]
    docs = stored(spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3), "test-copies")
    kept = corpus_pipeline.near_duplicate_stage(spark, docs, "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, words("a")), (None, words("b")), (2, words("c")), (4, words("d")), (5, None)], key=str)
    left = corpus_pipeline.substring_stage(spark, docs, "").collect()
    assert sorted(str(r.text) for r in left) == sorted([words("a"), words("b"), words("c"), words("d"), "None"])


def test_rejected_rows_without_an_id_go(spark):
    docs = corpus_pipeline.keyed(stored(spark.createDataFrame([(None, "x"), (None, "y"), (1, "x"), (1, "y")], "doc_id long, text string"), "test-rejected"))
    assert sorted(((r.doc_id, r.text) for r in corpus_pipeline.without(docs, docs.where("text = 'x'")).collect()), key=str) == [(1, "y"), (None, "y")]


def test_encoded_texts_are_decoded_again(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in corpus_pipeline.encoding_stage(spark, docs, "").collect()}
    ids = {r.doc_id: r.ids for r in docs.select("doc_id", pieces.encode_ids(spark, docs.text).alias("ids")).collect()}
    for i, text in [*enumerate(texts), (-1, "")]:
        assert got[i].ids == ids[i]
        assert got[i].decoded_sha256 == hashlib.sha256(text.replace(pieces.SPACE, " ").encode()).hexdigest()
