"""Finding benchmark passages inside documents by Wu-Manber search.

Benchmark texts are cut into windows of consecutive words, and each document is searched for all
windows at once. A table gives, for each block of bytes, how far the search may jump ahead
without missing a window; where it allows no jump, the windows whose leading part ends with that block
are compared directly. Most of a clean document is never looked at.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.common import prepare_workers

WINDOW_WORDS = 13
#: Benchmark text searched for in one pass; a larger benchmark takes several passes over each document.
PASS_BYTES = 16 << 20
FOUND = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"

#: Letters A-Z become lower case; other ASCII characters that are neither letters nor digits separate words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def windows(words: list[bytes], size: int = WINDOW_WORDS) -> set[bytes]:
    """Every run of ``size`` words, or all words of a shorter text, with a blank around each word."""
    return {b" " + b" ".join(words[i : i + size]) + b" " for i in range(max(1, len(words) - size + 1))} if words else set()


class PatternSearch:
    """Wu-Manber tables for patterns of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.reach = min(map(len, patterns))  # only so many leading bytes of a pattern enter the tables
        self.block = max(1, min(12, self.reach // 2))
        self.jump = self.reach - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.bucket: dict[bytes, list[bytes]] = defaultdict(list)
        for p in patterns:
            for end in range(self.block, self.reach + 1):
                block = p[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.jump), self.reach - end)
            self.bucket[p[self.reach - self.block : self.reach]].append(p)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """The start and the pattern of every occurrence."""
        shift, block, jump, reach = self.shift.get, self.block, self.jump, self.reach
        end, size = reach, len(text)
        while end <= size:
            by = shift(text[end - block : end], jump)
            if by:
                end += by
                continue
            for p in self.bucket[text[end - block : end]]:
                if text.startswith(p, end - reach):
                    yield end - reach, p
            end += 1


class BenchmarkSearch:
    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.items_of: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            for w in windows(words_of(text)):
                self.items_of[w] |= {item} - {None}
        by_length = defaultdict(list)
        for w in self.items_of:
            by_length[len(w).bit_length()].append(w)  # a short pattern would shorten the jumps of long ones
        self.searches = [PatternSearch(p) for p in by_length.values()]

    def search(self, text: str | None) -> tuple[int, list[dict], list[str]]:
        """The number of words, the merged spans of words inside occurrences, and the items they come from."""
        words = words_of(text)
        line = b" " + b" ".join(words) + b" "
        found = sorted((at, at + len(p) - 1, p) for s in self.searches for at, p in s.find(line))
        if not found:
            return len(words), [], []
        blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        spans: list[dict] = []
        for first, end, _ in found:
            first, last = (int(x) for x in np.searchsorted(blanks, (first, end)))
            if spans and first <= spans[-1]["last"] + 1:
                spans[-1]["last"] = max(spans[-1]["last"], last - 1)
            else:
                spans.append({"first": first, "last": last - 1})
        return len(words), spans, sorted({i for *_, p in found for i in self.items_of[p]})


_searches: dict[str, BenchmarkSearch] = {}


def _search(key: str, items: bytes) -> BenchmarkSearch:
    """One set of tables for each benchmark part and Python process."""
    if key not in _searches:
        _searches[key] = BenchmarkSearch(pickle.loads(items))
    return _searches[key]


def _search_column(docs: DataFrame, text: Column, items: list[tuple[str | None, str | None]]) -> Column:
    data = docs.sparkSession.sparkContext.broadcast(pickle.dumps(items))
    key = f"{docs.sparkSession.sparkContext.applicationId}-{data._jbroadcast.id()}"

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        search = _search(key, data.value)
        return pd.DataFrame([search.search(t) for t in texts], columns=["n_words", "spans", "items"])

    return found(text)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Adds ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` to every document.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``WINDOW_WORDS`` consecutive words of an item; a
    shorter item is one window, an item without words none. ``n_hit`` counts the document words
    inside any occurrence of a window; ``item_ids`` are the items with an occurring window, as sorted strings.
    A document is contaminated if a twentieth of its words or more are hit. Null and empty texts have no
    words; an item without an id marks words but is not listed; repeated items count once. An empty benchmark marks nothing.
    Columns of ``docs`` with the names of the results are replaced.
    """
    prepare_workers(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("words"))
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    passes = size // pass_bytes + 1
    part = F.pmod(F.xxhash64("words"), F.lit(passes))
    names = [f"_found_{n}" for n in range(passes)]
    found = docs
    for n, name in enumerate(names):
        rows = [tuple(r) for r in items.where(part == n).collect()]
        found = found.withColumn(name, _search_column(docs, F.col(text), rows))
    spans = F.concat(*(F.col(f"{n}.spans") for n in names))
    hit = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"]))))
    out = found.withColumn("n_words", F.col(f"{names[0]}.n_words")).withColumn("n_hit", F.size(hit).cast("long"))
    out = out.withColumn("item_ids", F.array_sort(F.array_distinct(F.concat(*(F.col(f"{n}.items") for n in names)))))
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).drop(*names)
