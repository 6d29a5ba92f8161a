"""Exact encoding and decoding with a merge-type SentencePiece vocabulary.

The encoder never simulates the merges of a whole text. It walks over a word taking the longest
piece that starts at each position (all matches come from one Aho-Corasick pass), keeps a
piece only if it is compatible with the one before it, and steps back where nothing fits; a
bitfield remembers the positions from which no way leads on. Two pieces are compatible if merging
their joint characters anew would give the same two pieces, that is if no merge across their border comes
before the merges that made them. A sequence in which all neighbours are compatible is the
one that merging would have produced.

No piece holds white space after another character, so words are encoded one by one and their
results reused. So are the marks after a word, where no piece joins them to a letter.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.common import Memo, prepare_workers, tokenizer_bytes

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a blank inside pieces
LETTERS = "a-zA-ZÀ-ɏ"
MARKS = ".,;:!?%&)\"'-@"  # often follow a word
RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceCodec:
    """Encodes text to piece ids and back, for models that only escape white space and add one blank in front."""

    def __init__(self, model: bytes, cached_words: int = 150_000, keep: bool = False):
        import ahocorasick
        import sentencepiece

        vocab = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end_id = vocab.eos_id()
        self.names = [vocab.id_to_piece(i) for i in range(vocab.get_piece_size())]
        special = {i for i in range(len(self.names)) if vocab.is_control(i) or vocab.is_unknown(i) or vocab.is_unused(i)}
        self.bytes_of = {i: int(p[3:5], 16) for i, p in enumerate(self.names) if vocab.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes_of.items()}
        self.ids = {p: i for i, p in enumerate(self.names) if i not in special and i not in self.bytes_of}
        self.score = {p: vocab.get_score(i) for p, i in self.ids.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece spans white space: words cannot be encoded one by one")
        self.matches = ahocorasick.Automaton()
        for p in self.ids:
            if len(p) > 1:
                self.matches.add_word(p, (len(p) - 1, p))
        self.matches.make_automaton()
        # The line feed is a word of its own where no piece holds it.
        apart = "" if any("\n" in p for p in self.ids) else "\n"
        word = f"{apart}| +[^ {apart}]*|[^ {apart}]+" if apart else " +[^ ]*|[^ ]+"
        # Nor can a mark that no piece holds right after a letter merge with the word before it: "word," is two words.
        joined = set(re.findall(f"(?<=[{LETTERS}]).", "\n".join(self.ids)))
        marks = "".join(re.escape(c) for c in MARKS if c not in joined)
        self.words = re.compile(f" *[{LETTERS}]++(?=[{marks}])|{word}" if marks else word)
        self.last_merge = lru_cache(None)(self._last_merge)
        self.compatible = lru_cache(1 << 16)(self._compatible)
        self.shorter = lru_cache(1 << 16)(self._shorter)
        self.encoded = Memo(lambda word: " ".join(map(str, self.encode_word(word))), limit=cached_words, keep=keep)
        self.decoded = Memo(self.decode_part, limit=50_000, longest=400)
        self.text_of = {i: p.replace(SPACE, " ") for p, i in self.ids.items()}
        self.plain = {str(i): p.replace(SPACE, " ") for p, i in self.ids.items()} | {str(i): chr(b) for i, b in self.bytes_of.items() if b < 128}

    def merge(self, text: str, down_to: int = 1) -> list[str]:
        """Merges neighbouring characters, the best-scored piece first and the leftmost of equals."""
        parts = list(text)
        while len(parts) > down_to:
            best = max(range(len(parts) - 1), key=lambda i: (self.score.get(parts[i] + parts[i + 1], -1e30), -i))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _last_merge(self, piece: str) -> list[str]:
        """The two parts that a piece was merged from; the piece itself if it is a character or can't be made."""
        parts = self.merge(piece, down_to=2)
        return parts if len(parts) == 2 else [piece]

    def _compatible(self, left: str, right: str) -> bool:
        """Undoes the merges of both pieces, the latest first, and looks for an earlier one across the border."""
        if not left:
            return len(right) == 1 or len(self.last_merge(right)) == 2
        before = -1e30
        while True:
            if self.score.get(left + right, -1e30) > before:
                return False
            left_score = self.score[left] if len(left) > 1 else 1e30
            right_score = self.score[right] if len(right) > 1 else 1e30
            if left_score == right_score == 1e30:
                return True
            if left_score < right_score:
                before, left = left_score, self.last_merge(left)[-1]
            else:  # of equal merges the left one comes first, so one across the border would win
                before, right = right_score - 0.5, self.last_merge(right)[0]

    def _shorter(self, piece: str) -> str:
        """The longest piece that ``piece`` starts with, other than itself; empty if none."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), "")

    def encode_word(self, word: str) -> list[int]:
        word = word.replace(" ", SPACE)
        whole = self.ids.get(word)
        if whole is not None and self.compatible("", word):
            return [whole]
        longest = list(word)
        for end, (back, piece) in self.matches.iter(word):  # of pieces with the same start the longest comes last
            longest[end - back] = piece
        compatible, shorter = self.compatible, self.shorter
        taken, at, failed, last, piece = [], 0, 0, "", longest[0]
        while True:
            after = at + len(piece)
            if compatible(last, piece) and not failed >> after & 1:
                taken.append(piece)
                if after == len(word):
                    break
                at, last, piece = after, piece, longest[after]
                continue
            piece = shorter(piece)
            while not piece:
                failed |= 1 << at
                if not taken:
                    raise ValueError(f"no encoding of {word!r}")
                piece = taken.pop()
                at -= len(piece)
                piece, last = shorter(piece), taken[-1] if taken else ""
        ids = list(map(self.ids.get, taken))
        if None in ids:  # characters outside the vocabulary are written as bytes
            ids = [i for p in taken for i in ([self.ids[p]] if p in self.ids else map(self.byte_ids.__getitem__, p.encode()))]
        return ids

    def decode_word(self, ids: list[int]) -> str:
        out = bytearray()
        for i in ids:
            if i in self.bytes_of:
                out.append(self.bytes_of[i])
            elif self.names[i] in self.ids:
                out += self.names[i].replace(SPACE, " ").encode()
        return out.decode(errors="replace")

    def decode_part(self, ids: str) -> str:
        try:
            return "".join(map(self.plain.__getitem__, ids.split(" ")))
        except KeyError:  # bytes or special ids
            return self.decode_word([int(i) for i in ids.split(" ")])

    def encode_parts(self, text: str) -> list[str]:
        """The ids of each word of a text, as decimal numbers joined by blanks."""
        if not text:
            return []
        return list(map(self.encoded.__getitem__, self.words.findall(" " + text.replace(SPACE, " "))))

    def encode(self, text: str) -> list[int]:
        return self.encode_array(text).tolist()

    def encode_array(self, text: str) -> np.ndarray:
        """The ids of a text, followed by the end id."""
        return np.fromstring(" ".join([*self.encode_parts(text), str(self.end_id)]), np.int32, sep=" ")

    def decode_parts(self, parts: list[str]) -> str:
        """The text of :meth:`encode_parts`, by whole pieces where it holds no bytes of longer characters."""
        if not parts:
            return ""
        try:
            return "".join(map(self.plain.__getitem__, " ".join(parts).split(" "))).removeprefix(" ")
        except KeyError:
            return "".join(map(self.decoded.__getitem__, parts)).removeprefix(" ")

    def decode_array(self, ids: np.ndarray) -> str:
        """The text of an id array, by whole pieces where it holds no bytes but the end id."""
        listed = ids.tolist()
        if listed and listed[-1] == self.end_id:
            listed.pop()
        try:
            return "".join(map(self.text_of.__getitem__, listed)).removeprefix(" ")
        except KeyError:  # bytes or special ids
            return self.decode(listed)

    def decode(self, ids: list[int]) -> str:
        return self.decode_word(ids).removeprefix(" ")


_codecs: dict[str, PieceCodec] = {}


def _codec(model: bytes, **cache) -> PieceCodec:
    """One codec for each model, cache size and Python process. It outlives its task, so a job of many steps should keep it small."""
    key = f"{hashlib.sha256(model).hexdigest()} {cache}"
    if key not in _codecs:
        _codecs[key] = PieceCodec(model, **cache)
    return _codecs[key]


def encode_ids(spark: SparkSession, text: Column, model: str | None = None) -> Column:
    """The ids of a text column as ``array<int>``, ending with the end id; a null text counts as empty."""
    prepare_workers(spark)
    data = spark.sparkContext.broadcast(tokenizer_bytes(model, MODEL_FILE))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        codec = _codec(data.value)
        found = [codec.encode_array(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))

    return ids(text)


def encode_and_decode(spark: SparkSession, text: Column, model: str | None = None) -> Column:
    """The ids of a text column, as ``encode_ids`` gives them, and the digest of the text decoded from them again."""
    prepare_workers(spark)
    data = spark.sparkContext.broadcast(tokenizer_bytes(model, MODEL_FILE))

    @F.arrow_udf("ids array<int>, decoded_sha256 string")
    def both(texts: pa.Array) -> pa.Array:
        codec = _codec(data.value)
        found, digests = [], []
        for t in texts:
            ids = codec.encode_array(t.as_py() or "")
            found.append(ids)
            digests.append(hashlib.sha256(codec.decode_array(ids).encode()).hexdigest())
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))
        return pa.StructArray.from_arrays([ids, pa.array(digests, pa.string())], ["ids", "decoded_sha256"])

    return both(text)


def decode_ids(spark: SparkSession, ids: Column, model: str | None = None) -> Column:
    """The text of a column of id arrays; null and special ids add nothing."""
    prepare_workers(spark)
    data = spark.sparkContext.broadcast(tokenizer_bytes(model, MODEL_FILE))

    @F.pandas_udf("string")
    def text(arrays: pd.Series) -> pd.Series:
        codec = _codec(data.value)
        return pd.Series(["" if a is None else codec.decode([int(i) for i in a if i is not None]) for a in arrays])

    return text(ids)


def encoding_digests(spark: SparkSession, text: Column, model: str | None = None) -> Column:
    """Encodes each text, decodes the ids again and returns their number and both digests.

    ``ids_sha256`` is taken over the decimal ids joined by blanks, ``decoded_sha256`` over the decoded
    text. Any text has a result, however long; a null text counts as empty.
    """
    prepare_workers(spark)
    data = spark.sparkContext.broadcast(tokenizer_bytes(model, MODEL_FILE))

    @F.pandas_udf(RESULT)
    def digests(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(data.value, cached_words=300_000, keep=True)
        end = str(codec.end_id)
        rows = []
        for t in texts:
            parts = codec.encode_parts(t or "")
            ids = " ".join([*parts, end])
            decoded = codec.decode_parts(parts)
            rows.append((ids.count(" ") + 1, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
