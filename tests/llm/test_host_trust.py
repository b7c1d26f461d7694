"""Page verdicts: rules as plain string tests, and scores as a dense matrix iteration."""

import numpy as np
import pytest

from brewlens.llm import host_trust as h


def plain(url):
    """(host, path, rule, decision) by string operations."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        stop = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
        rest = rest[:stop]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [(len(n + p), n + p, d) for d, n, p in h.RULES if (host == n or host.endswith("." + n)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_urls_and_rules(spark):
    urls = [
        None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/es/1", "https://example.org/es", "http://a.org?x=/es/", "http://xorg/a",
        "http://a.com/de/1#x", "http://a.com/fr/?b", "a://b://c.org/", "http://éÉ.example.org/en/12", "http://org/", "http://org", "x\ny://a.org/\nb",
    ]
    pages = spark.createDataFrame([(i, u, "", "old") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    got = h.judge_pages(pages).orderBy("page_id").collect()
    for row in got:
        host, path, rule, decision = plain(row.url)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (decision or "allow")


def test_scores_match_dense_iteration(spark):
    rng = np.random.default_rng(1)
    pairs = [(f"h{a}", f"h{b}") for a, b in rng.integers(0, 12, (60, 2)) if a != b] + [("h0", "h1")] * 40
    seeds = [("h0", 3, 0), ("h1", 1, 2), ("h5", 0, 4)]
    counts = np.zeros((12, 12))
    for a, b in pairs:
        counts[int(a[1:]), int(b[1:])] += 1
    expected = []
    for kind, matrix in ((1, counts), (2, counts.T)):
        start = np.zeros(12)
        for s in seeds:
            start[int(s[0][1:])] = s[kind]
        start /= start.sum()
        step = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        score = start
        for _ in range(200):
            score = 0.15 * start + 0.85 * score @ step
        expected.append(score)
    links = spark.createDataFrame(pairs, "from_host string, to_host string")
    got = h.host_scores(links, spark.createDataFrame(seeds, "host string, allowed long, blocked long"), tolerance=1e-4).collect()
    for row in got:
        assert (row.trust, row.distrust) == pytest.approx([e[int(row.host[1:])] for e in expected], abs=1e-3)


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    rows = [
        (1, "http://bad.com/de/x", ""),
        (2, "http://farm.net/a", '<a href="http://bad.com/de/x">x</a> <A class=b href=//BAD.com>'),
        (3, "http://good.org/", '<a href="https://friend.net/x">x</a><a href="/own">'),
        (4, "http://friend.net/a", None),
        (5, "http://alone.net/a", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in h.judge_pages(pages).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}
    assert h.judge_pages(pages.limit(0)).count() == 0


def test_job_follows_only_the_links_in_pages(spark, medium, tmp_path):
    rows = [
        (1, "http://bad.com/de/x", ""),
        (2, "http://near.net/a", '<a href="http://bad.com/de/x">x</a>'),
        (3, "http://far.net/a", '<a href="http://near.net/a">x</a>'),
        (4, "http://alone.net/a", '<a href="/own">x</a>'),
        (5, "http://bad.com/de/y", ""),
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r.verdict for r in h.page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "block"}
    judged = h.page_verdicts(spark, medium)
    unlinked = judged.where("host like '%.net'")  # no rule names them, and no page of another host links to or from them
    assert {"page_id", "url", "html"} < set(judged.columns)
    assert [r.verdict for r in unlinked.select("verdict").distinct().collect()] == ["allow"]


def test_distrust_reaches_hosts_many_links_away(spark):
    pages = spark.createDataFrame([(0, "http://bad.com/de/x"), *((i, f"http://h{i}.net/") for i in range(1, 46))], "page_id long, url string")
    links = [("h1.net", "bad.com"), *((f"h{i + 1}.net", f"h{i}.net") for i in range(1, 45))]
    judged = h.judge_pages(pages, spark.createDataFrame(links, "from_host string, to_host string"))
    assert {r.verdict for r in judged.collect()} == {"block"}


def test_close_verdicts_are_those_of_final_scores(spark):
    # Distrust goes round a ring of two and ends up just above the trust, which is there at once.
    links = [("x", "bad"), ("x", "y"), ("y", "x"), *[("good", "x")] * 61, *[("good", "other")] * 39]
    seeds = spark.createDataFrame([("good", 1, 0), ("bad", 0, 1)], "host string, allowed long, blocked long")
    names = ["x", "y", "bad", "good", "other"]
    counts = np.zeros((5, 5))
    for a, b in links:
        counts[names.index(a), names.index(b)] += 1
    final = []
    for matrix, seed in ((counts, 3), (counts.T, 2)):
        step = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        final.append(np.linalg.solve(np.eye(5) - 0.85 * step.T, 0.15 * np.eye(5)[seed]))
    for nudge in (-1e-4, 1e-4):  # the limit lies just beside the final share of x
        limit = final[1][0] / (final[0][0] + final[1][0]) + nudge
        got = {r.host: r for r in h.host_scores(spark.createDataFrame(links, "from_host string, to_host string"), seeds, block_above=limit).collect()}
        assert (got["x"].distrust > limit * (got["x"].trust + got["x"].distrust)) == (nudge < 0)


def test_pages_with_the_names_of_inner_columns(spark):
    names = ["bad", "fit", "page", "trust", "allowed", "Path"]
    pages = spark.createDataFrame([("http://a.net/x", "", *range(6))] * 2, "url string, html string, " + ", ".join(f"{n} int" for n in names))
    got = h.judge_pages(pages)
    assert got.columns == ["url", "html", *names[:-1], "host", "path", "rule", "verdict"]
    assert [tuple(r) for r in got.collect()] == [("http://a.net/x", "", 0, 1, 2, 3, 4, "a.net", "/x", None, "allow")] * 2
