"""Exact token counts from a compiled finite-state tokenizer.

A merge-type vocabulary is compiled into a deterministic transducer. It reads a word symbol by
symbol; each transition carries the number of tokens by which the count of the part read so far
changes. A state keeps what later tokens can depend on: the longest ending that could still become
part of a token, and the last token and relative count of each prefix inside that ending. States and transitions are compiled when a
text first needs them.

Every text falls into chunks at its white space. The machine is in its start state at both ends
of a chunk, so a chunk's state map is a single number, and composing maps means adding them: one prefix scan over the
chunks of a whole batch gives the count of each text, whatever its length.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.common import Memo, prepare_workers, tokenizer_bytes

VOCABULARY_FILE = "word_bpe_49k.json"
#: What the vocabulary file must ask for: this module compiles these steps and no others.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
LAST = 1 << 12  # added to the symbol that ends a word, which the vocabulary writes with a suffix
#: The characters with the Unicode property White_Space.
WHITE = "[" + "".join(map(chr, [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288])) + "]+"


def byte_symbols() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(rest)}


class CountingTransducer:
    """Counts the tokens of single words given as symbols; the last symbol is shifted by ``LAST``."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.rank = {pair: n for n, pair in enumerate(merges)}
        self.parts: dict[str, tuple[str, str]] = {}
        for left, right in merges:
            self.parts.setdefault(left + right, (left, right))
        self.starts = {token[:n] for token in self.parts for n in range(1, len(token) + 1)}
        self.compatible = lru_cache(1 << 19)(self._compatible)
        self.restart()

    def restart(self) -> None:
        """A state is the dictionary of its transitions; its key "" holds what the state stands for."""
        key = ("", ("",), (0,))
        self.start = {"": key}
        self.states = {key: self.start}

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging both tokens' symbols anew gives the same two: no earlier merge crosses the border."""
        before = len(self.rank)
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            made_left = self.rank[self.parts[left]] if left in self.parts else -1
            made_right = self.rank[self.parts[right]] if right in self.parts else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                before, left = made_left, self.parts[left][1]
            else:  # of equal merges the left one comes first
                before, right = made_right + 1, self.parts[right][0]

    def _compile(self, state: dict, symbol: str) -> tuple[dict, int]:
        """The next state and the change of the count.

        ``tokens[i]`` is the last token of the prefix that ends i symbols into the ending, and that prefix
        has ``behind[i]`` tokens fewer than all that was read. The longer prefix ends with the longest
        token that fits the prefix before that token.
        """
        ending, tokens, behind = state[""]
        read = ending + symbol
        for i, before in enumerate(tokens):
            token = read[i:]
            if (token in self.parts or len(token) == 1) and (not before or self.compatible(before, token)):
                break
        change = 1 - behind[i]
        keep = 0
        while keep < len(read) and read[keep:] not in self.starts:
            keep += 1
        key = (read[keep:], (*tokens, token)[keep:], (*(n + change for n in behind), 0)[keep:])
        return self.states.setdefault(key, {"": key}), change

    def count(self, symbols: str) -> int:
        if len(self.states) > 200_000:
            self.restart()
        state, total = self.start, 0
        for symbol in symbols:
            step = state.get(symbol)
            if step is None:
                step = state[symbol] = self._compile(state, symbol)
            state = step[0]
            total += step[1]
        return total


class TokenCounter:
    """Token counts of whole texts for a vocabulary file with word ends, lower case and dropped white space."""

    def __init__(self, vocabulary: bytes):
        import regex

        spec = json.loads(vocabulary)
        splitter = spec["pre_tokenizer"]["pretokenizers"][0]
        suffix = spec["model"]["end_of_word_suffix"]
        if spec["normalizer"]["normalizers"] != NORMALIZERS or not splitter["invert"] or splitter["behavior"] != "Removed" or not suffix:
            raise ValueError("the vocabulary file asks for steps that are not compiled here")

        def symbols(token: str) -> str:
            return token[: -len(suffix) - 1] + chr(ord(token[-len(suffix) - 1]) + LAST) if token.endswith(suffix) else token

        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.words = CountingTransducer([(symbols(a), symbols(b)) for a, b in merges])
        self.symbol = byte_symbols()
        self.pieces = regex.compile(splitter["pattern"]["Regex"])
        self.white = regex.compile(WHITE)
        self.unusual = regex.compile(r"[\x1c-\x1f]")  # white space for str.split only
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.hints = {t["content"][:2] for t in spec["added_tokens"]}
        self.chunk_maps = Memo(self.chunk_count, limit=800_000)

    def chunk_count(self, chunk: str) -> int:
        """The tokens of a piece of normalized text without white space."""
        total = 0
        for piece in self.pieces.findall(chunk):
            read = "".join(map(self.symbol.__getitem__, piece.encode()))
            total += self.words.count(read[:-1] + chr(ord(read[-1]) + LAST))
        return total

    def chunks(self, text: str) -> tuple[list[str], int]:
        """The chunks of a text, and the number of special tokens written out in it."""
        found = 0
        if self.special and any(h in text for h in self.hints):
            parts = self.special.split(text)
            if found := len(parts) - 1:
                return [c for p in parts for c in self.chunks(p)[0]], found
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower case goes by single characters
        text = text.lower()
        return (self.white.split(text) if self.unusual.search(text) else text.split()), found

    def counts(self, texts: list[str]) -> np.ndarray:
        cut = [self.chunks(t) for t in texts]
        ends = np.cumsum([len(c) for c, _ in cut], dtype=np.int64)
        maps = np.fromiter(map(self.chunk_maps.__getitem__, chain.from_iterable(c for c, _ in cut)), np.int64, int(ends[-1]) if len(cut) else 0)
        scan = np.concatenate([[0], np.cumsum(maps)])
        return np.diff(scan[ends], prepend=0) + np.array([n for _, n in cut], np.int64)


_counters: dict[str, TokenCounter] = {}


def _counter(vocabulary: bytes) -> TokenCounter:
    """One counter for each vocabulary and Python process."""
    key = hashlib.sha256(vocabulary).hexdigest()
    if key not in _counters:
        _counters[key] = TokenCounter(vocabulary)
    return _counters[key]


def count_tokens(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """The number of tokens of each text, without begin and end tokens.

    A special token's name written in a text counts as that one token. A null or empty text has none.
    """
    prepare_workers(spark)
    data = spark.sparkContext.broadcast(tokenizer_bytes(vocabulary, VOCABULARY_FILE))

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(data.value).counts([t or "" for t in texts]))

    return n_tokens(text)
