"""Encoding and token counts equal those of the libraries that the vocabularies belong to."""

import os

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracelake.llm import pieces, token_counts
from tracelake.llm.common import tokenizer_bytes


def test_pieces_equal_the_library_and_decode_back(texts):
    model = tokenizer_bytes(None, pieces.MODEL_FILE)
    codec, library = pieces.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in texts:
        want = [*library.encode(text), library.eos_id()]
        assert codec.encode(text) == want
        assert codec.decode(want) == library.decode(want) == codec.decode_parts(codec.encode_parts(text))


def test_token_counts_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    counter = token_counts.TokenCounter(tokenizer_bytes(path, ""))
    want = [len(e) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert counter.counts(texts).tolist() == want
    assert counter.counts([]).tolist() == []


def test_columns_take_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    text = F.col("text")
    found = docs.select(pieces.encode_ids(spark, text).alias("ids"), token_counts.count_tokens(spark, text).alias("n"), pieces.encoding_digests(spark, text).alias("d"))
    assert [(r.ids, r.n, r.d.n_tokens) for r in found.collect()] == [([2], 0, 1)] * 2
    back = docs.select(pieces.decode_ids(spark, pieces.encode_ids(spark, F.lit("a b"))).alias("t"))
    assert [r.t for r in back.collect()] == ["a b"] * 2
    assert docs.limit(0).select(pieces.encode_ids(spark, text)).collect() == []
