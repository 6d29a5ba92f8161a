"""Log probabilities of whole texts by a self-attention model over subword ids.

Words are encoded with a SentencePiece vocabulary. The model reads the ids of all words of a text and predicts each from those before
it, so the probability of a word, seen in training or not, is that of its ids. Pair counts, on which the attention builds, cover all
training texts; its weights are trained on the cluster, each task on all windows of its training texts, and averaged after each round.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm import attention
from tracelake.llm.common import Memo, prepare_workers, stored, tokenizer_bytes

MODEL_FILE = "piece_bpe_32k.model"
SYMBOLS = 1 << 18  # subword ids are smaller; it stands for what comes before a text
COMMON_WORDS = 1 << 17  # words whose ids and counts every task holds; all others are encoded where they occur and looked up by a join
PART = 4096  # weights that are averaged together
ROUNDS = 2
PASS_WINDOWS = 20_000  # windows of a task that one pass of training takes, however Spark cuts its batches
END = b"\n"  # stands for the end of a text; no word holds white space
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().translate(_LOWER).split()


class Subwords:
    """The subword ids of single words; the end of a text has the vocabulary's end id, which no word holds."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.vocab = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.vocab.get_piece_size()
        if self.size > SYMBOLS or self.vocab.eos_id() < 0:
            raise ValueError(f"the vocabulary needs an end id and at most {SYMBOLS} pieces")

    def ids(self, word: bytes) -> list[int]:
        return [self.vocab.eos_id()] if word == END else self.vocab.encode(word.decode(errors="replace"))


Windows = tuple[np.ndarray, np.ndarray, np.ndarray]

_cached: dict[str, object] = {}


def _once(key: str, make):
    """One object for each key and Python process."""
    if key not in _cached:
        _cached[key] = make()
    return _cached[key]


class Reader:
    """Turns words into subword ids and tells the common ones."""

    def __init__(self, subwords: Subwords, common: list[bytes], ids: np.ndarray, length: np.ndarray):
        self.common = {w: i for i, w in enumerate(common)}
        self.ids, self.length, self.begin = ids, length, np.cumsum(length) - length
        self.rare_ids = Memo(subwords.ids, limit=200_000)

    def symbols_of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the place of each word among the common ones (-1: rare)."""
        place = np.fromiter(map(self.common.get, words, repeat(-1)), np.int64, len(words))
        rare = [self.rare_ids[words[i]] for i in np.flatnonzero(place < 0)]
        length, begin = (np.append(x, 0)[place] for x in (self.length, self.begin))
        length[place < 0] = own = np.fromiter(map(len, rare), np.int64, len(rare))
        begin[place < 0] = len(self.ids) + np.cumsum(own) - own
        known = np.concatenate([self.ids, np.fromiter(chain.from_iterable(rare), np.int32, own.sum())])
        return known[np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)], place


def text_lengths(symbol: np.ndarray) -> np.ndarray:
    """How many ids each text has: the last one ends a text, and so does every other of its kind."""
    return np.diff(np.flatnonzero(symbol == symbol[-1]), prepend=-1)


def with_ends(texts: list[str | None]) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts, each text followed by its end, and their numbers."""
    words: list[bytes] = []
    lengths = np.empty(len(texts), np.int64)
    for i, t in enumerate(texts):
        own = words_of(t)
        words += own
        words.append(END)
        lengths[i] = len(own) + 1
    return words, lengths


def training_windows(texts: list[str | None], reader: Reader) -> Windows:
    """What stands before each position of the windows of whole texts, what follows, and which positions count: each token once."""
    symbol, _ = reader.symbols_of(with_ends(texts)[0])
    lengths = text_lengths(symbol)
    _, at, counted = attention.windows(lengths)
    return attention.previous(symbol, lengths, SYMBOLS)[at], symbol[at], counted


def passes(groups: Iterable[Windows], size: int = PASS_WINDOWS) -> Iterator[Windows]:
    """The windows of all groups, ``size`` at a time; the last pass may have fewer."""
    held: Windows | None = None
    for group in groups:
        held = group if held is None else tuple(map(np.concatenate, zip(held, group)))
        while len(held[0]) >= size:
            yield tuple(x[:size] for x in held)
            held = tuple(x[size:] for x in held)
    if held is not None and len(held[0]):
        yield held


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs, counted per task first."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for t in frame["text"]:
                seen.update(words_of(t))
                seen[END] += 1
                if len(seen) > 500_000:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _mean_part(parts: pd.DataFrame) -> pd.DataFrame:
    """The mean of some weights over all tasks, each counting by its windows."""
    values = np.stack([np.frombuffer(v, np.float32) for v in parts["weights"]])
    return pd.DataFrame({"part": parts["part"][:1], "weights": [np.average(values, 0, parts["n"]).astype(np.float32).tobytes()]})


def _train_attention(texts: DataFrame, reader_of: Callable[[], Reader], seen: pd.DataFrame, size: int) -> tuple[attention.Weights, attention.Tree]:
    """Counts pairs of ids over all texts, then trains the attention in rounds of data-parallel passes.

    ``seen`` holds every ``id`` of the texts and how often it occurs (``n``), ``size`` is that of the vocabulary.
    """
    context = texts.sparkSession.sparkContext
    row, group = attention.ranked(seen["id"].to_numpy(), seen["n"].to_numpy(), SYMBOLS)

    def pair_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                symbol, _ = reader_of().symbols_of(with_ends(list(frame["text"]))[0])
                former = group[row[attention.previous(symbol, text_lengths(symbol), SYMBOLS)]]
                at, n = np.unique(former * SYMBOLS + row[symbol], return_counts=True)
                yield pd.DataFrame({"at": at, "n": n})

    pairs = texts.select("text").mapInPandas(pair_counts, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    at = pairs["at"].to_numpy()
    tree = attention.build_tree(row, group, size, at // SYMBOLS, at % SYMBOLS, pairs["n"].to_numpy())
    shared = context.broadcast(tree)

    weights = attention.initial_weights(tree)
    for n in range(ROUNDS):
        sent = context.broadcast(weights)

        def train(frames: Iterator[pd.DataFrame], nth: int = n, sent=sent) -> Iterator[pd.DataFrame]:
            current = sent.value
            windows = 0
            texts_read = (list(frame["text"][i : i + 256]) for frame in frames for i in range(0, len(frame), 256))
            for parts in passes(training_windows(t, reader_of()) for t in texts_read):
                mixed = np.random.RandomState(nth).permutation(len(parts[0]))  # neighbours are of one text
                current = attention.train(current, shared.value, *(x[mixed] for x in parts))
                windows += len(mixed)
            if windows:
                flat = np.concatenate([current[k].ravel() for k in sorted(current)])
                cut = [flat[i : i + PART].tobytes() for i in range(0, len(flat), PART)]
                yield pd.DataFrame({"part": range(len(cut)), "weights": cut, "n": windows})

        trained = texts.select("text").mapInPandas(train, "part int, weights binary, n long")
        mean = sorted(trained.groupBy("part").applyInPandas(_mean_part, "part int, weights binary").collect())
        if mean:
            flat = np.frombuffer(b"".join(r["weights"] for r in mean), np.float32)
            parts = np.split(flat, np.cumsum([weights[k].size for k in sorted(weights)])[:-1])
            weights = {k: p.reshape(weights[k].shape) for k, p in zip(sorted(weights), parts)}
    return weights, tree


def score_texts(docs: DataFrame, learns: Column, model: str | None = None) -> DataFrame:
    """Log probabilities of every text under the word-frequency baseline and under the attention model.

    The rows for which ``learns`` holds are the training texts. Tokens are words between ASCII white space, A-Z in lower case, and
    one end per text. Returns the columns of ``docs`` without ``text``, and ``n_tokens``, ``n_known`` (tokens that occur in the training
    texts), ``train_tokens``, ``base_score`` (log10, counts plus one) and ``score`` (log10). Null texts count as empty and
    have just an end. Without training texts the baseline gives every token the probability one.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    vocabulary = tokenizer_bytes(model, MODEL_FILE)
    training = docs.where(learns).select("text")
    counts = stored(_word_counts(training), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    key = counts.inputFiles()[0] if total["distinct"] else "none"
    pieces, vocabulary_key = spark.sparkContext.broadcast(vocabulary), hashlib.sha256(vocabulary).hexdigest()

    def subwords() -> Subwords:
        return _once(vocabulary_key, lambda: Subwords(pieces.value))

    @F.pandas_udf("array<int>")
    def ids_of(words: pd.Series) -> pd.Series:
        return pd.Series([subwords().ids(bytes(w)) for w in words])

    seen = counts.select("n", F.explode(ids_of("word")).alias("id")).groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    spaces = total["tokens"] + total["distinct"] + 1

    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    common_words = common["word"].to_pylist()
    common_ids = [subwords().ids(w) for w in common_words]
    common_base = np.append(np.log10((common["n"].to_numpy() + 1) / spaces), 0)  # the last one stands for rare words
    lengths_of_common = np.array([len(i) for i in common_ids], np.int64)
    held = spark.sparkContext.broadcast(pickle.dumps((common_words, np.array([i for ids in common_ids for i in ids], np.int32), lengths_of_common)))

    def make_reader() -> Reader:
        return Reader(subwords(), *pickle.loads(held.value))

    def reader_of() -> Reader:
        return _once(key, make_reader)

    weights = spark.sparkContext.broadcast(_train_attention(training, reader_of, seen, subwords().size))

    @F.pandas_udf("n_tokens long, common long, base double, score double, rare array<struct<word:binary,times:int>>")
    def read(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for i in range(0, len(texts), 256):
            words, lengths = with_ends(list(texts[i : i + 256]))
            symbol, place = reader_of().symbols_of(words)
            text_of = np.repeat(np.arange(len(lengths)), lengths)
            known, base = (np.bincount(text_of, x, len(lengths)) for x in (place >= 0, common_base[place]))
            score = attention.log_probabilities(*weights.value, symbol, text_lengths(symbol)) / np.log(10)
            rare: list[Counter] = [Counter() for _ in lengths]
            for at in np.flatnonzero(place < 0):
                rare[text_of[at]][words[at]] += 1
            rows += [(int(n), int(c), b, s, [{"word": w, "times": t} for w, t in r.items()]) for n, c, b, s, r in zip(lengths, known, base, score, rare)]
        return pd.DataFrame(rows, columns=["n_tokens", "common", "base", "score", "rare"])

    others = [c for c in docs.columns if c != "text"]
    scored = stored(docs.select(*others, F.monotonically_increasing_id().alias("_row"), read("text").alias("_read")), "scored-texts")
    rare = scored.select("_row", F.explode("_read.rare").alias("r")).select("_row", "r.*").join(counts, "word", "left").fillna(0, "n")
    rare = rare.groupBy("_row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("_known"),
        F.sum(F.col("times") * F.log10((F.col("n") + 1) / F.lit(spaces))).alias("_base"),
    )
    added = lambda own, more: F.col(f"_read.{own}") + F.coalesce(F.col(more), F.lit(0))
    return scored.join(rare, "_row", "left").select(
        *others,
        F.col("_read.n_tokens").alias("n_tokens"),
        added("common", "_known").alias("n_known"),
        F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        added("base", "_base").alias("base_score"),
        F.col("_read.score").alias("score"),
    )
