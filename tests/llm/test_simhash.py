"""Near-duplicate groups agree with comparing every pair of fingerprints."""

import random

import numpy as np
import xxhash

from brewlens.llm import simhash as s
from brewlens.llm.components import connected_components
from brewlens.session import work_area


def brute_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {n: find(n) for n in nodes}


def test_fingerprints(spark):
    rng = random.Random(1)
    texts = [None, "", "  ", "One", "one TWO", "a b c", "É é\tÉ\n x y", "w " * 70000]
    texts += [" ".join(rng.choices("abcdefgh", k=rng.randint(3, 900))) for _ in range(40)]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, SIMHASH int")
    got = [r.simhash % 2**64 for r in s.with_fingerprints(docs).collect()]
    assert got == [brute_fingerprint(t) for t in texts]


def test_links_reach_what_all_pairs_reach(spark):
    rng = random.Random(2)
    prints = {0, 2**64 - 1, 1, 7}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 8])):  # chains of near prints
            prints.add(value)
            for _ in range(rng.choice([1, 2, 3, 4])):
                value ^= 1 << rng.randrange(64)
    signed = [int(np.array(p, np.uint64).view(np.int64)) for p in sorted(prints)]
    table = spark.createDataFrame([(p,) for p in signed], "simhash long")
    expected = brute_components(
        [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3], signed
    )
    for rows in (s.TILE_ROWS, 2):
        links = s.fingerprint_links(table, tile_rows=rows)
        found = {r.node: r.component for r in connected_components(links, work_area(spark)).collect()}
        assert {p: found.get(p, p) for p in signed} == expected


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    names = rng.sample(range(10**6), 300)
    links = list(zip(names[:120], names[1:121])) + [(names[130], n) for n in names[131:250]] + [(5, 5), links_twice := (-3, 9), links_twice]
    table = spark.createDataFrame(links, "a long, b long")
    nodes = {n for pair in links for n in pair} - {5}
    got = {r.node: r.component for r in connected_components(table, work_area(spark)).collect()}
    assert got == brute_components([p for p in links if p[0] != p[1]], nodes)


def test_groups_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(5, text), (3, text), (3, text), (None, text), (8, None), (9, " "), (12, "alone here now"), (None, "no id at all")]
    got = s.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == sorted(
        [("5", "3"), ("3", "3"), ("3", "3"), ("None", "3"), ("8", "8"), ("9", "8"), ("12", "12"), ("None", "None")]
    )
    assert s.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0


def test_job_over_documents(spark, small):
    docs = {r.doc_id: brute_fingerprint(r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    pairs = [(a, b) for a in docs for b in docs if a < b and (docs[a] ^ docs[b]).bit_count() <= 3]
    expected = brute_components(pairs, docs)
    got = s.document_groups(spark, small).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {d: (f"{docs[d]:016x}", expected[d]) for d in docs}


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(5, text, 1), (3, text, 2), (3, text, 2), (None, text.upper(), 3), (8, None, 4), (9, " ", 5), (12, "alone here now", 6)]
    docs = spark.createDataFrame(rows, "id long, text string, simhash int").coalesce(1)
    assert [tuple(r) for r in s.without_near_duplicates(docs).orderBy("simhash").collect()] == [rows[0], rows[4], rows[6]]
    assert s.without_near_duplicates(docs.limit(0)).count() == 0
