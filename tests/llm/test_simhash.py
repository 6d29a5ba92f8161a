"""SimHash fingerprints and their components against direct computation."""

import random
import re
from itertools import combinations

import xxhash

from tracelake.llm import simhash
from tracelake.llm.components import connected_components


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(fingerprints):
    """The smallest document that each one reaches, by comparing all pairs."""
    root = {d: d for d in fingerprints}
    pairs = [(a, b) for a, b in combinations(sorted(fingerprints), 2) if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2]
    while any(root[a] != root[b] for a, b in pairs):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprint_equals_its_definition(texts):
    for text in [*texts, None, "One", "one TWO", "a b c", "É é " * 3, "word " * 20_000]:
        assert simhash.simhash(text) == plain_simhash(text), text


def test_any_two_flips_keep_a_table():
    for a, b in combinations(range(64), 2):
        assert any(not mask >> a & 1 and not mask >> b & 1 for mask in simhash.covering_masks())
    assert len(simhash.covering_masks()) == 7 and len(simhash.covering_masks(3)) == 15


def test_links_find_every_close_pair(spark):
    # Fingerprints made up for the test: random ones, each with a few that differ in one to four bits, and the extremes.
    rng = random.Random(5)
    values = {0, 3, (1 << 64) - 1, 1 << 63}
    for _ in range(60):
        start = rng.getrandbits(64)
        for _ in range(6):
            values.add(start)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                start ^= 1 << bit
    held = dict(enumerate(rng.sample(sorted(values), len(values))))
    nodes = spark.createDataFrame([((d, simhash.signed(f)),) for d, f in held.items()], "node struct<doc_id long, fingerprint long>")
    got = {r.id.doc_id: r.component.doc_id for r in connected_components(simhash.links(nodes)).collect()}
    want = plain_components(held)
    assert {d: got.get(d, d) for d in held} == want
    assert len(set(want.values())) < len(want)


def test_documents_and_odd_rows(spark, documents):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    want = plain_components({d: plain_simhash(t) for d, t in rows})
    assert {r.doc_id: r.component_id for r in simhash.near_copies(documents).collect()} == want

    odd = [(9, None), (7, ""), (8, " \t"), (None, "lone words here"), (4, "lone words here"), (4, "LONE words here"), (5, "lone\nwords here"), (5, "other")]
    table = spark.createDataFrame([(*r, 1, "x") for r in odd], "doc_id long, text string, fingerprint int, component_id string")
    got = simhash.near_copies(table)
    assert sorted(((r.doc_id, r.component_id) for r in got.collect()), key=str) == [(4, 4), (4, 4), (5, 4), (5, 5), (7, 7), (8, 7), (9, 7), (None, None)]
    assert simhash.near_copies(table.limit(0)).count() == 0
