"""Sorted logs keep every row where no checkpoint folder is set."""

from tracelake import session
from tracelake.operators import log as L
from tracelake.sources.tables import read_fine_log


def test_sorted_log_without_checkpoint_folder(spark, sf001, monkeypatch, scratch):
    monkeypatch.setattr(session, "checkpoint_dir", lambda _spark: None)
    monkeypatch.setattr(session, "output_dir", lambda _spark, name: f"{scratch}/{name}")
    log = read_fine_log(spark, sf001)
    ordinals = sorted(r["ordinal"] for r in L.sort_log(log).select("ordinal").collect())
    assert ordinals == list(range(1, log.count() + 1))
