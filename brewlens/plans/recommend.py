"""Which three items to recommend? Score, gate, band by style strength, pick."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlens.operators.ordering import top_k, with_positions
from brewlens.operators.rollup import null_safe_join
from brewlens.plans.items import (
    CATALOG_SQL,
    ITEMS_SQL,
    ROLLUP_COLUMNS,
    catalog_of,
    items_for,
    shared_item_table,
    style_bands_of,
)
from brewlens.schema import ASPECTS, ITEM, MIN_ASPECT, MIN_REVIEWS, RARITY_CUTOFF, SCORE_WEIGHTS
from brewlens.session import WorkArea
from brewlens.sources.tables import read_reviews


def score(weights=SCORE_WEIGHTS) -> Column:
    """Weighted sum of item means, terms added in the order given; null if any term is."""
    terms = [F.col(c) if w == 1.0 else F.lit(w) * F.col(c) for c, w in weights]
    return reduce(lambda a, b: a + b, terms)


def passes_gate(min_reviews: int = MIN_REVIEWS, min_aspect: float = MIN_ASPECT) -> Column:
    """At least ``min_reviews`` reviews and every aspect mean at least ``min_aspect``.

    The overall rating is not gated; a null mean fails.
    """
    cond = F.col("nreviews") >= min_reviews
    for c in ASPECTS:
        cond = cond & F.coalesce(F.col(c) >= min_aspect, F.lit(False))
    return cond


def rank_order() -> list[Column]:
    return [F.col("tot").desc_nulls_last(), F.col(ITEM).asc()]


def item_scores(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Every item's means and its weighted score, before any gate."""
    items = items_for(spark, data_dir, work)
    return items.select(*ROLLUP_COLUMNS, score().alias("tot"))


def candidates_of(items: DataFrame) -> DataFrame:
    return items.where(passes_gate()).withColumn("tot", score())


def best_candidates(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Items passing the review and aspect minimums, with their score."""
    items = items_for(spark, data_dir, work)
    return candidates_of(items).select(*ROLLUP_COLUMNS, "tot")


def best_candidates_top30(
    spark: SparkSession, data_dir: str, k: int = 30, work: WorkArea | None = None
) -> DataFrame:
    """The ``k`` highest-scoring candidates, numbered by position."""
    items = items_for(spark, data_dir, work)
    head = top_k(candidates_of(items).select(*ROLLUP_COLUMNS, "tot"), rank_order(), k)
    return head.select("position", *ROLLUP_COLUMNS, "tot")


def uncommon_banded_candidates(items: DataFrame, cutoff: float = RARITY_CUTOFF) -> DataFrame:
    """Candidates whose style has a band and whose style or producer name is uncommon.

    Pass the written item table (``shared_item_table``): its catalogue
    counts, the style bands and the candidates all derive from it, so the
    reviews are scanned and shuffled once.  The style table has one row per style and is joined by
    the adaptive planner (broadcast when small).
    """
    catalog = catalog_of(items)
    bands = style_bands_of(items).where(F.col("band").isNotNull()).select(
        "beer_style", F.col("abv").alias("style_abv"), "band"
    )
    rare = (F.col("style_p") <= cutoff) | (F.col("brewery_p") <= cutoff)
    return candidates_of(catalog).where(F.coalesce(rare, F.lit(False))).join(bands, "beer_style", "inner")


def band_candidates(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """All uncommon candidates per band, ranked by score within the band."""
    cands = uncommon_banded_candidates(shared_item_table(spark, data_dir, work))
    ranked = with_positions(cands, rank_order(), out="rank_in_band", partition_by=["band"], work=work)
    return ranked.select("band", "rank_in_band", ITEM, "beer_style", "brewery_id", "tot", "style_p", "brewery_p")


def recommendations(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """The best uncommon candidate of each style-strength band (at most three rows).

    A row-number filter of 1 per band is planned as a group limit that keeps
    each band's best row per partition before the shuffle, so only a few
    rows per task move.
    """
    cands = uncommon_banded_candidates(shared_item_table(spark, data_dir, work))
    best = cands.withColumn("_rn", F.row_number().over(Window.partitionBy("band").orderBy(*rank_order())))
    return best.where(F.col("_rn") == 1).select(
        "band", ITEM, "beer_name", "brewery_id", "brewery_name", "beer_style",
        "style_abv", "tot", "nreviews", "style_p", "brewery_p",
    )


def style_picks(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """The best candidate of every style; styles without candidates, or even items, stay with nulls.

    Scores that differ by rounding alone are ties, which the smaller item id wins.
    """
    item = F.struct(ITEM, "beer_name", "nreviews", score().alias("tot"))
    order = F.struct(F.round(score(), 9), -F.col(ITEM))  # a null score comes last
    items = shared_item_table(spark, data_dir, work).groupBy("beer_style").agg(
        F.count("*").alias("n_items"),
        F.count_if(passes_gate()).alias("n_candidates"),
        F.max_by(F.when(passes_gate(), item), F.when(passes_gate(), order)).alias("best"),
    )
    styles = read_reviews(spark, data_dir).select("beer_style").distinct()
    return null_safe_join(items, styles, ["beer_style"], "right").select(
        "beer_style", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_items", "n_candidates")), "best.*"
    )


# Reference SQL (DuckDB).

SCORE_SQL = ("review_overall + 0.5 * review_aroma + review_taste + 0.5 * review_appearance"
             " + review_palate")
GATE_SQL = ("nreviews >= 5 AND review_aroma >= 3.5 AND review_appearance >= 3.5"
            " AND review_palate >= 3.5 AND review_taste >= 3.5")
_ROLLUP = ", ".join(ROLLUP_COLUMNS)

ITEM_SCORES_SQL = "WITH " + ITEMS_SQL + f" SELECT {_ROLLUP}, {SCORE_SQL} AS tot FROM item_info"

BEST_CANDIDATES_SQL = "WITH " + ITEMS_SQL + f" SELECT {_ROLLUP}, {SCORE_SQL} AS tot FROM item_info WHERE {GATE_SQL}"

BEST_CANDIDATES_TOP30_SQL = "WITH " + ITEMS_SQL + f""",
c AS (SELECT {_ROLLUP}, {SCORE_SQL} AS tot FROM item_info WHERE {GATE_SQL})
SELECT row_number() OVER (ORDER BY tot DESC NULLS LAST, beer_beerid) AS position, {_ROLLUP}, tot
FROM c ORDER BY tot DESC NULLS LAST, beer_beerid LIMIT 30"""

BANDED_SQL = CATALOG_SQL + f""",
styles AS (SELECT beer_style, avg(CAST(beer_abv AS DECIMAL(38,12))) AS abv FROM item_info GROUP BY beer_style),
banded AS (
  SELECT beer_style, abv AS style_abv,
         CASE WHEN abv <= 5 THEN 'low' WHEN abv > 5 AND abv < 7 THEN 'medium'
              WHEN abv >= 7 THEN 'high' END AS band
  FROM styles
),
picks AS (
  SELECT c.*, {SCORE_SQL} AS tot, b.band, b.style_abv
  FROM catalog c JOIN banded b ON c.beer_style = b.beer_style
  WHERE {GATE_SQL} AND b.band IS NOT NULL AND (c.style_p <= 0.5 OR c.brewery_p <= 0.5)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY band ORDER BY tot DESC NULLS LAST, beer_beerid) AS rank_in_band
  FROM picks
)"""

BAND_CANDIDATES_SQL = "WITH " + BANDED_SQL + """
SELECT band, rank_in_band, beer_beerid, beer_style, brewery_id, tot, style_p, brewery_p FROM ranked"""

RECOMMENDATIONS_SQL = "WITH " + BANDED_SQL + """
SELECT band, beer_beerid, beer_name, brewery_id, brewery_name, beer_style, style_abv, tot, nreviews,
       style_p, brewery_p
FROM ranked WHERE rank_in_band = 1"""

STYLE_PICKS_SQL = "WITH " + CATALOG_SQL + f""",
scored AS (SELECT *, {SCORE_SQL} AS tot, coalesce({GATE_SQL}, false) AS candidate FROM catalog),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY beer_style ORDER BY round(tot, 9) DESC NULLS LAST, beer_beerid) AS place
  FROM scored WHERE candidate),
sizes AS (SELECT beer_style, count(*) AS n_items, count(*) FILTER (candidate) AS n_candidates FROM scored GROUP BY beer_style)
SELECT s.beer_style, coalesce(n_items, 0) AS n_items, coalesce(n_candidates, 0) AS n_candidates, beer_beerid, beer_name, nreviews, tot
FROM (SELECT DISTINCT beer_style FROM clean) s
LEFT JOIN sizes z ON s.beer_style IS NOT DISTINCT FROM z.beer_style
LEFT JOIN ranked r ON s.beer_style IS NOT DISTINCT FROM r.beer_style AND place = 1"""
