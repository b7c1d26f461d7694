"""The manifest agrees with a tree folded in plain Python."""

import hashlib
import itertools

from brewlens.llm.manifest import build_manifest, prove

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, arrived string, tree string, Place int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    texts = [None if v is None else str(v) for v in values]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def fold(nodes):
    """The root over ``nodes`` and, for each, the (digests before, digests after) of every level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            start = i - i % 8
            way.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 8])))
        at = [i // 8 for i in at]
        nodes = [digest(*run) for run in itertools.batched(nodes, 8)]
    return nodes[0], ways


def brute(rows):
    """Rows (id, source, lang, n_chars, text, arrived) to what ``prove`` returns."""
    parts, out = {}, []
    for i, source, lang, n, text, arrived in rows:
        parts.setdefault(lang, []).append((i, leaf(i, source, lang, n, text), leaf(i, source, lang, n, arrived)))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    for members in parts.values():
        members.sort(key=lambda m: (m[0] is not None, m))
    trees = {p: fold([m[1] for m in parts[p]]) for p in order}
    root, tops = fold([trees[p][0] for p in order])
    for part, top in zip(order, tops):
        subroot, ways = trees[part]
        for (i, own, folded), way in zip(parts[part], ways):
            for before, after in way + top:
                folded = digest(before, folded, after)
            out.append((i, own, subroot, root, digest(*itertools.chain(*(way + top))), folded, folded == root))
    return sorted(out, key=str)


def found(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", 9) for r in rows], SCHEMA)
    return sorted((tuple(r) for r in prove(build_manifest(docs, received={"text": "arrived"})).collect()), key=str)


def test_agrees_with_plain_folding(spark):
    rows = [(i, f"s{i % 3}", "en", i, f"Text {i}", f"text {i}" if i % 5 == 0 else f"Text {i}") for i in range(-3, 590)]
    rows += [(i, None, "é", None, None, None) for i in range(9)]  # a last run of one leaf
    rows += [(i, "", None, 0, "", "x") for i in range(64)] + [(5, "s", "", 1, "a", "a")]
    rows += [(7, "s", "de", 1, "same", "same")] * 20 + [(None, "s", "de", 1, "long " * 50_000, "b")]
    for n in range(9):
        rows.append((n, "s", f"lang {n}", 1, "alone", "alone"))
    got = found(spark, rows)
    assert got == brute(rows)
    assert sum(r[-1] for r in got) == sum(r[4] == r[5] for r in rows)


def test_small_and_empty_tables(spark):
    for rows in ([(1, "s", "en", 1, "a", "b")], [(1, "s", "en", 1, "a", "a"), (2, "s", "de", 1, "a", "a")]):
        assert found(spark, rows) == brute(rows)
    assert found(spark, []) == []
