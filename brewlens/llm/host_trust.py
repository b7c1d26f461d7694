"""Allow or block decisions for web pages, from rules and from the links between hosts.

A page that a rule fits takes the longest rule's decision.  For the others
trust flows along links from hosts with allowed pages, and distrust flows
against the direction of links from hosts with blocked pages, both as
personalised PageRank; a host with clearly more distrust than trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.session import WorkArea, work_area

#: (decision, host, path start); a rule holds for the host and all its subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Share of a score that moves along links; the rest returns to the seeds.
DAMPING = 0.85

#: Part of its final value that any host's score may lack at most.
TOLERANCE = 0.01

#: A host whose scores lack no more than this part of themselves is settled, even if they are equal.
ROUNDING = 1e-9

#: A host is blocked if its distrust is over this part of its trust and distrust together.
BLOCK_ABOVE = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; '' without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(rule, decision) of the longest rule that fits, or null."""
    out = F.lit(None).cast("struct<rule:string,decision:string>")
    for decision, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(decision).alias("decision"))).otherwise(out)
    return out


def page_links(pages: DataFrame) -> DataFrame:
    """(from_host, to_host) of every link with a host in the pages' ``html``; links within a host are left out."""
    target = F.explode(F.regexp_extract_all("html", F.lit(r"(?i)<a\s[^>]*?href\s*=\s*[\"']?(?:https?:)?//([^/?#\"'\s>]+)"), 1))
    links = pages.select(url_host(F.col("url")).alias("from_host"), target.alias("to_host"))
    return links.withColumn("to_host", F.translate("to_host", UPPER, LOWER)).where("from_host != '' and from_host != to_host")


def is_bad(trust: Column, distrust: Column, block_above: float) -> Column:
    return distrust > block_above * (trust + distrust)


def host_scores(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    block_above: float = BLOCK_ABOVE,
    work: WorkArea | None = None,
) -> DataFrame:
    """(host, trust, distrust) from ``links`` (from_host, to_host) and ``seeds`` (host, allowed, blocked pages).

    Each kind of score starts as a share of all its seeds' pages.  In every
    round a host passes ``damping`` of what the last round brought it on, to
    the hosts it links to (trust) or that link to it (distrust), in proportion
    to the links, and adds it to its score.  Link counts are summed before they
    are shuffled, and every round is written to the shared folder.

    The rounds go on until no new host is reached, every score lacks at most
    ``tolerance`` of itself, and no host can cross ``block_above`` any more.
    """
    work = work_area(links.sparkSession, work)
    counted = links.groupBy("from_host", "to_host").agg(F.count("*").alias("n"))
    both = counted.select(F.lit("trust").alias("kind"), F.col("from_host").alias("host"), F.col("to_host").alias("to"), "n").unionByName(
        counted.select(F.lit("distrust").alias("kind"), F.col("to_host").alias("host"), F.col("from_host").alias("to"), "n")
    )
    leaving = both.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    arcs = work.materialize(
        both.join(leaving, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("total")).alias("part")), "host_links"
    )
    kinds = F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("allowed").alias("pages")),
        F.struct(F.lit("distrust").alias("kind"), F.col("blocked").alias("pages")),
    ))
    counts = seeds.select("host", kinds.alias("seed")).select("host", "seed.*").where("pages > 0")
    totals = counts.groupBy("kind").agg(F.sum("pages").alias("total"))  # one row a kind
    start = work.materialize(
        counts.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("pages") / F.col("total")).alias("score")), "host_seeds"
    )
    # Each host's weight is the sum of what every round brought it, divided by slow**turn.  If a round adds at most
    # the part `growth` to any weight, later rounds bring at most slow * (1 + growth) of the one before, in units of the weights.
    slow, turn, is_open = damping**0.5, 0, True
    scores = start.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"), F.col("score").alias("step"), F.col("score").alias("weight"))
    while is_open:
        turn += 1
        moved = arcs.join(scores.where("step > 0"), ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), F.lit(0.0).alias("score"), (F.col("part") * F.col("step") * damping).alias("step"), F.lit(0.0).alias("weight")
        )
        every = moved.unionByName(scores.withColumn("step", F.lit(0.0))).groupBy("kind", "host").agg(*(F.sum(c).alias(c) for c in ("score", "step", "weight")))
        added = F.col("step") * slow**-turn
        scores = work.materialize(every.select(
            "kind", "host", (F.col("score") + F.col("step") * (1 - damping)).alias("score"), "step", (F.col("weight") + added).alias("weight"),
            F.when(F.col("step") == 0, 0.0).when(F.col("weight") == 0, float("inf")).otherwise(F.try_divide(added, "weight")).alias("growth"),
        ), "host_scores")
        growth = {r["kind"]: r["growth"] for r in scores.groupBy("kind").agg(F.max("growth").alias("growth")).collect()}
        scores = scores.drop("growth")
        rates = {k: slow * (1 + g) for k, g in growth.items()}
        if all(rate < 1 for rate in rates.values()):
            missing = {k: (1 - damping) * slow**turn * growth[k] * rate / (1 - rate) for k, rate in rates.items()}
            is_open = not open_hosts(scores, missing, tolerance, block_above).isEmpty()
    by_kind = [F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")]
    return scores.groupBy("host").agg(*by_kind)


def open_hosts(scores: DataFrame, missing: dict[str, float], tolerance: float, block_above: float) -> DataFrame:
    """Hosts whose scores or verdict are not final if each score may still grow by ``missing`` of its kind times its weight."""
    sums = [
        F.sum(F.when(F.col("kind") == k, value).otherwise(0.0)).alias(name)
        for k in ("trust", "distrust")
        for name, value in ((k, F.col("score")), (f"{k}_more", F.col("weight") * missing.get(k, 0.0)))
    ]
    trust, distrust, trust_more, distrust_more = map(F.col, ("trust", "distrust", "trust_more", "distrust_more"))
    lacks = lambda part: (trust_more > part * trust) | (distrust_more > part * distrust)
    can_change = is_bad(trust + trust_more, distrust, block_above) != is_bad(trust, distrust + distrust_more, block_above)
    return scores.groupBy("host").agg(*sums).where(lacks(tolerance) | can_change & lacks(ROUNDING))


def judge_pages(
    pages: DataFrame, links: DataFrame | None = None, rules=RULES, block_above: float = BLOCK_ABOVE, work: WorkArea | None = None
) -> DataFrame:
    """``pages`` (with url) plus host, path, rule and verdict, in place of columns of these names.

    ``links`` (from_host, to_host) default to those in the pages' html.  A
    null url or one without ``://`` has host and path ''.  Pages that no rule
    fits and no score reaches are allowed, as are those whose host has as much
    trust as distrust.  Repeated rows stay, and each counts as a page of its host.
    """
    work = work_area(pages.sparkSession, work)
    links = page_links(pages) if links is None else links
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    named = pages.select(F.struct(*kept).alias("page"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = named.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    seeds = ruled.where("fit is not null").groupBy("host").agg(
        F.count_if(F.col("fit.decision") == "allow").alias("allowed"), F.count_if(F.col("fit.decision") == "block").alias("blocked")
    )
    scores = host_scores(links, seeds, block_above=block_above, work=work)
    bad = work.materialize(
        scores.where(is_bad(F.col("trust"), F.col("distrust"), block_above)).select("host", F.lit(True).alias("bad")), "bad_hosts"
    )
    return ruled.join(bad, "host", "left").select(
        "page.*",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.decision", F.when(F.col("bad"), "block"), F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host, path, rule and verdict, from the links in the pages themselves."""
    return judge_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
