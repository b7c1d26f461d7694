"""The audit agrees with applying the filters one after another."""

import random
import re
from collections import Counter
from itertools import permutations

from brewlens.llm import filter_audit as audit

SCHEMA = "doc_id long, text string, source string, list string, id_range string"


def failures(docs):
    """doc id to the filters it fails, by the plain rules."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    out = {}
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[i, source or ""] = {
            name for name, fails in {
                "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text), "E": i > first[text],
            }.items() if fails
        }
    return out


def brute(docs, labels):
    failed, rows = failures(docs), {}
    for part in {p for _, p in failed}:
        mine = {i: f for (i, p), f in failed.items() if p == part}
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, name in enumerate(order, 1):
                fails = {i for i in mine if name in mine[i]}
                gone = fails & left
                left -= gone
                shapley[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), len(fails - gone), sum(f == {name} for f in mine.values()),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone), name,
                ]
        for key in [k for k in rows if k[0] == part]:
            rows[key][-1] = shapley[rows[key][-1]]
    return {k: tuple(v) for k, v in rows.items()}


def found(spark, docs, labels):
    table = spark.createDataFrame([(*d, "clash", "clash") for d in docs], SCHEMA)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    return {tuple(r)[:3]: tuple(r)[3:] for r in audit.audit_filters(table, marks).collect()}


def test_agrees_with_filtering_in_turn(spark):
    rng = random.Random(5)
    docs = [(-4, None, None), (20_000, "", ""), (9, " \x1f " * 60, "s1"), (10, "word " * 200_000, "s1"), (2**40, "é#" * 60, "s2")]
    for i in range(11, 400):
        words = rng.choices(["alpha", "Beta", "GAMMA", "d$", "é", "f|"] + [f"w{k}" for k in range(90)], k=rng.choice([3, 60, 90]))
        docs.append((i * 97, rng.choice([" ", "\n", " \t "]).join(words), f"s{rng.choice([1, 1, 1, 2, 3])}"))
    docs += [(50_000 + i, rng.choice(docs[:40])[1], "s1") for i in range(100)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in docs[::2]} | {77: (1, 1)}
    assert found(spark, docs, labels) == brute(docs, labels)


def test_repeated_and_missing_ids(spark):
    """Rows of one id are one document; so are those without an id."""
    once = [(1, "a #", "s"), (2, "a #", "s")]
    assert found(spark, once * 3, {1: (1, 0)}) == found(spark, once, {1: (1, 0)})
    assert found(spark, [(None, "a", "s"), (None, "b", "s")], {})["s", "ABCDE", 1][:2] == (0, 1)
    assert found(spark, [], {}) == {}


def test_merge_counts_every_combination():
    rng = random.Random(1)
    for _ in range(200):
        lists = {n: sorted(rng.sample(range(60), rng.randrange(40))) for n in "ABC"} | {"D": list(range(rng.randrange(200)))}
        plain = Counter(tuple(n for n in sorted(lists) if i in lists[n]) for i in range(200))
        assert audit.merge(lists) == {k: v for k, v in plain.items() if k}
