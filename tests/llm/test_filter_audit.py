"""The counts of all filter orders against a document-by-document run of each order."""

import re
from collections import Counter
from itertools import permutations

from tracelake.llm import filter_audit


def brute_force(docs, labels):
    """Runs every order over the documents as stated, one document at a time."""
    docs = [(i, t or "", s or "") for i, t, s in docs]
    good, toxic = ({i for i, q, t in labels if (q, t)[k] == 1} for k in (0, 1))
    failed = []
    for i, text, _part in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        capitals = len(re.findall("[A-Z]", text))
        tests = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), any(t == text and j < i for j, t, _ in docs))
        failed.append({f for f, yes in zip("ABCDE", tests) if yes})
    total = Counter()
    rows = {}
    for order in permutations("ABCDE"):
        for part in {s for _, _, s in docs}:
            left = [n for n, d in enumerate(docs) if d[2] == part]
            everyone = list(left)
            for step, f in enumerate(order, 1):
                gone = [n for n in left if f in failed[n]]
                before = [n for n in everyone if n not in left and f in failed[n]]
                left = [n for n in left if n not in gone]
                total[part, f] += len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), len(before), sum(failed[n] == {f} for n in everyone),
                    sum(docs[n][0] in good for n in gone), sum(docs[n][0] in toxic for n in gone))
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_equals_running_every_order(spark):
    # Texts made up for the test: long and short, repeated, with capitals, symbols and other kinds of white space.
    words = lambda n, name="w": " ".join(f"{name}{i}" for i in range(n))
    texts = [words(60), words(60), words(49), words(50), "a b " * 40, "A" * 10 + words(60), "MANY CAPITALS " * 30, words(55) + " 5 %", None, "", " \t ",
             "x y z", words(60), "\x0b".join(words(51).split()), "é😀 " * 60, "q" * 100_000, "LOUD #1", words(2000, "Z")]
    docs = [(i * 3 % 19, t, ("a", "b", None, "")[i % 4]) for i, t in enumerate(texts)]
    labels = [(i, i % 2, i % 3 % 2) for i in range(12)] + [(99, 1, 1), (14, None, None), (None, 1, 1)]
    table = spark.createDataFrame([(*d, "clash", 7) for d in docs], "doc_id long, text string, source string, part string, n int")
    got = filter_audit.filter_interactions(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == brute_force(docs, labels)


def test_rows_without_an_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text, "a"), (5, text, "b"), (5, text, "b"), (None, None, None)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(5, 0, 0), (5, 1, 0)], "doc_id long, quality int, toxic int")
    got = {r.part: r for r in filter_audit.filter_interactions(docs, labels).where("filter_order = 'EABCD' AND step = 1").collect()}
    assert {p: (r.kept, r.removed, r.good_lost) for p, r in got.items()} == {"a": (0, 1, 0), "b": (1, 1, 1), "": (1, 0, 0)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
