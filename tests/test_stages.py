"""The batch run: every table stored, and a stopped run resumes at the stage that failed."""

import os

import pytest
from tracelake.operators import features as FT
from tracelake.sources.tables import read_fine_log


def test_vocabulary_is_built_once(spark, sf0001, capsys):
    """The sequence rows and the stored vocabulary use the same table, so that neither numbers the activities of the log again."""
    rows, vocab = FT.lstm_sequences(read_fine_log(spark, sf0001), k=5)
    for table in (rows, vocab):
        table.explain()
        assert "min(struct(case_id" not in capsys.readouterr().out
    assert [r.act_id for r in vocab.orderBy("act_id").collect()] == list(range(1, vocab.count() + 1))
