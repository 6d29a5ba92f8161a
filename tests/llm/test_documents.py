"""Operators on documents against brute force, on given rows and on small odd ones made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelake.llm import attention, decontamination, jobs, language_model, near_duplicates, quality, resharding, substrings
from tracelake.llm.common import table

ODD = [(None, "a b c d e f", 1), (1, None, 2), (2, "", 3), (3, "one two", 4), (4, "one two", 5), (4, "one two", 5), (5, "x" * 9000, 6)]
ODD_SCHEMA = "doc_id long, text string, n_words int"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, ODD_SCHEMA)


def test_near_duplicates_equal_brute_force(documents):
    grams = {}
    for r in documents.collect():
        w = (r.text or "").lower().split()
        grams[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    holders = defaultdict(list)
    for i, g in grams.items():
        for x in g:
            holders[x].append(i)
    root, links = {i: i for i in grams}, Counter()

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, g in grams.items():
        for j, n in Counter(j for x in g for j in holders[x]).items():
            if i != j and n >= 0.8 * (len(g) + len(grams[j]) - n):
                links[i] += 1
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(documents).collect()}
    assert got == {i: (find(i), links[i]) for i in grams}


def test_near_duplicates_of_odd_rows(odd):
    got = sorted((tuple(r) for r in near_duplicates.near_duplicates(odd).collect()), key=str)
    assert got == sorted([(None, None, 0, 1), (1, 1, 0, 1), (2, 2, 0, 1), (3, 3, 2, 3), (4, 3, 2, 3), (4, 3, 2, 3), (5, 5, 0, 1)], key=str)
    assert near_duplicates.near_duplicates(odd.limit(0)).collect() == []


def test_repeated_passages_stay_once(spark):
    words = lambda seed, n: " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 100003}" for i in range(n))
    rows = [(i, f"{words(i, 60)} {words(1000 + i // 3, 80)} {words(500 + i, 40)}") for i in range(30)] + [(99, None), (98, ""), (97, words(97, 300))]
    got = {r.doc_id: r for r in substrings.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for i in range(0, 30, 3):
        assert sum(got[j].removed_words == 0 for j in range(i, i + 3)) == 1
        assert all(got[j].removed_words == 0 or got[j].removed_words > 50 for j in range(i, i + 3))
    assert [got[i].text for i in (99, 98, 97)] == [None, "", rows[-1][1]]


def test_only_passages_of_over_50_words_go_and_whole(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(2 * n + i, f"{words(f'a{n}-{i}-', 30)}\n{words(f'shared{n}-', n)} {words(f'b{n}-{i}-', 30)}") for n in range(20, 90) for i in range(2)]
    text = dict(rows)
    got = {r.doc_id: r for r in substrings.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for n in range(20, 90):
        pair = sorted((got[2 * n], got[2 * n + 1]), key=lambda r: r.removed_words)
        assert [r.removed_words for r in pair] == [0, n if n > 50 else 0]
        assert pair[0].text == text[pair[0].doc_id]
        assert pair[1].text == text[pair[1].doc_id].replace(words(f"shared{n}-", n) + " ", "" if n > 50 else words(f"shared{n}-", n) + " ")


def test_repeated_passages_equal_brute_force(documents):
    docs = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key")).collect()
    owner = {}
    for r in sorted(docs, key=lambda r: r.key):
        w = (r.text or "").encode().split()
        for i in range(len(w) - 50):
            owner.setdefault(tuple(w[i : i + 51]), r.key)
    got = {r.doc_id: (r.text, r.removed_words) for r in substrings.remove_repeated_passages(documents.select("doc_id", "text")).collect()}
    for r in docs:
        w = (r.text or "").encode().split()
        gone = {j for i in range(len(w) - 50) if owner[tuple(w[i : i + 51])] != r.key for j in range(i, i + 51)}
        text, removed = got[r.doc_id]
        assert removed == len(gone) and (text or "").encode().split() == [x for j, x in enumerate(w) if j not in gone]
        assert gone or text == r.text


def test_texts_stay_whole_around_removed_words(texts):
    for text in texts:
        assert substrings.without_stretches(text, None) == (text, 0)
        words = text.encode().split()
        if len(words) > 8:
            left, removed = substrings.without_stretches(text, np.array([2, 4]), 3)
            assert removed == 5 and left.encode().split() == words[:2] + words[7:]


def test_benchmark_search_equals_brute_force(spark, documents, sf001):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    # Short and empty items are made up for the test.
    more = spark.createDataFrame([(900, "Ontionnt"), (901, ""), (902, None), (None, "of the")], "item_id long, text string")
    items = table(spark, sf001, "benchmark").select("item_id", "text").union(more)
    found = defaultdict(set)
    for r in items.collect():
        w = cut(r.text)
        for i in range(max(1, len(w) - 12) if w else 0):
            found[tuple(w[i : i + 13])].add(r.item_id)
    for r in decontamination.find_benchmark(documents, items, pass_bytes=3000).collect():
        w, hit, ids = cut(r.text), set(), set()
        for n in {len(k) for k in found}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in found:
                    hit.update(range(i, i + n))
                    ids |= found[tuple(w[i : i + n])]
        assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(str(i) for i in ids - {None}))


def test_classifier_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"  # the smaller tables hold a dozen low-quality labels to judge by
    labels = table(spark, folder, "labels")
    judged = quality.classify(table(spark, folder, "documents"), labels.where("doc_id % 3 != 0")).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    good = [r.keep for r in judged if r.quality == 1 and r.toxic == 0]
    low = [r.keep for r in judged if r.quality == 0]
    assert sum(good) >= 0.95 * len(good) and sum(low) <= 0.05 * len(low)


def test_classifier_without_labels_keeps_all(spark, documents, sf001):
    assert quality.classify(documents.limit(20), table(spark, sf001, "labels").limit(0)).where("keep").count() == 20


def test_shards_are_even_and_move_the_fewest_bytes(documents):
    old = F.pmod(F.crc32("source"), F.lit(16))
    rows = documents.select("doc_id", old.alias("old"), resharding.text_size(F.col("text")).alias("size"), resharding.balanced_shard(documents, old, 16).alias("new")).collect()
    counts = Counter(r.new for r in rows)
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    sizes = defaultdict(list)
    for r in rows:
        sizes[r.old].append(r.size)
    room = resharding.capacities({s: len(v) for s, v in sizes.items()}, 16)
    assert sum(r.size for r in rows if r.old != r.new) == sum(sum(sorted(v)[: max(0, len(v) - room[s])]) for s, v in sizes.items())


def test_written_shards_number_their_rows(odd, scratch):
    written = resharding.write_shards(odd, F.col("n_words") % 2, f"{scratch}/shards").collect()
    assert sorted((r.shard, r.slot) for r in written) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2), (1, 3)]


def test_model_beats_the_baseline_on_held_out_texts(documents, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 300)  # so that rare words matter
    scored = language_model.score_texts(documents.select("doc_id", (F.col("doc_id") % 7 == 2).alias("held_out"), "text"), F.col("doc_id") % 7 != 2).where("held_out")
    sums = scored.agg(F.sum("score").alias("model"), F.sum("base_score").alias("base"), F.max("score").alias("most")).first()
    assert sums.base < sums.model < 0 and sums.most < 0


def test_training_takes_every_token_once():
    class Numbers:
        def symbols_of(self, words):
            return np.array([0 if w == language_model.END else int(w) for w in words]), None

    texts = [" ".join(str(1000 * t + i) for i in range(1, n)) for t, n in ((1, 900), (2, 2), (3, 64), (4, 65), (5, 1))]
    got = list(language_model.passes((language_model.training_windows(texts[i : i + 2], Numbers()) for i in (0, 2, 4)), size=7))
    assert [len(before) for before, _, _ in got[:-1]] == [7] * (len(got) - 1)
    taken = Counter((int(b), int(t)) for before, target, counted in got for b, t in zip(before[counted], target[counted]))
    want = Counter()
    for text in texts:
        numbers = [language_model.SYMBOLS, *map(int, text.split()), 0]
        want.update(zip(numbers, numbers[1:]))
    assert taken == want


def test_scores_without_training_texts(odd):
    assert [(r.n_known, r.train_tokens) for r in language_model.score_texts(odd, F.lit(False)).collect()] == [(0, 0)] * len(ODD)


def test_repeated_rows_are_dealt_evenly_too(spark, data_root):
    rows = jobs.balanced_shards(spark, f"{data_root}/odd")
    counts = [r["count"] for r in rows.groupBy("shard").count().collect()]
    assert len(counts) == jobs.SHARDS and max(counts) - min(counts) <= 1
    assert sum(counts) == spark.read.parquet(f"{data_root}/odd/documents.parquet").count()


def test_scores_read_every_subword_of_a_word(spark, texts):
    vocab = language_model.Subwords(language_model.tokenizer_bytes(None, language_model.MODEL_FILE))
    words, lengths = language_model.with_ends(texts)
    common = sorted(set(words))[::2]
    ids = [vocab.ids(w) for w in common]
    reader = language_model.Reader(vocab, common, np.array(sum(ids, []), np.int32), np.array([len(i) for i in ids]))
    symbol, _ = reader.symbols_of(words)
    whole = [vocab.vocab.encode(" ".join(w.decode() for w in language_model.words_of(t)), add_eos=True) for t in texts[:300]]
    assert symbol[: sum(map(len, whole))].tolist() == sum(whole, [])
    assert len(language_model.text_lengths(symbol)) == len(texts)

    # Made-up texts: the second subword of a word depends on the word before it.
    rows = [(i, "red thouea" if i % 2 else "the thouble") for i in range(2000)] + [(2000, "red thouea"), (2001, "red thouble")]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1), F.col("doc_id") < 2000)
    score = {r.doc_id: r.score for r in scored.where("doc_id >= 2000").collect()}
    assert score[2000] > score[2001] + 0.5


def test_probabilities_of_all_ids_add_up_to_one():
    rng = np.random.RandomState(1)
    seen = np.array([2, 5, 6, 9])
    row, group = attention.ranked(seen, np.array([4, 9, 1, 1]), 12)
    tree = attention.build_tree(row, group, 12, rng.randint(0, 6, 40), rng.randint(0, 4, 40), np.ones(40))
    weights = {k: rng.standard_normal(v.shape).astype(np.float32) for k, v in attention.initial_weights(tree).items()}
    ends = [attention.log_probabilities(weights, tree, np.array([5, 9, i]), np.array([3]))[0] for i in range(12)]
    first = attention.log_probabilities(weights, tree, np.array([5, 9]), np.array([2]))[0]
    assert np.isclose(np.exp(ends).sum(), np.exp(first), rtol=1e-4)
