"""Column names and the parameters of the analysis."""

from __future__ import annotations

# The 14 columns of a review row, in table order.
REVIEW_COLUMNS = [
    "review_id",
    "brewery_id",
    "brewery_name",
    "review_time",
    "review_overall",
    "review_aroma",
    "review_appearance",
    "review_profilename",
    "beer_style",
    "review_palate",
    "review_taste",
    "beer_name",
    "beer_abv",
    "beer_beerid",
]

# The 13 columns of an exported CSV (no review_id), in file order.
CSV_COLUMNS = REVIEW_COLUMNS[1:]

FEED_COLUMNS = ["review_id", "ingested_at"] + REVIEW_COLUMNS[1:]

RATINGS = ["review_overall", "review_aroma", "review_appearance", "review_palate", "review_taste"]
ASPECTS = ["review_aroma", "review_appearance", "review_palate", "review_taste"]
ITEM_MEASURES = RATINGS + ["beer_abv"]
ITEM_ATTRIBUTES = ["brewery_id", "brewery_name", "beer_style", "beer_name"]

ITEM = "beer_beerid"
PRODUCER = "brewery_id"
STYLE = "beer_style"

# Parameters of the analysis, with the values it uses.
STRONG_ABV = 15.0  # an item is "strong" above this mean ABV
MIN_REVIEWS = 5  # candidates need at least this many reviews
MIN_ASPECT = 3.5  # ... and every aspect mean at least this
LOW_BAND_MAX = 5.0  # style ABV <= 5 is low
HIGH_BAND_MIN = 7.0  # style ABV >= 7 is high, between is medium
RARITY_CUTOFF = 0.5  # uncommon: style_p or brewery_p at most this
# Score weights, in the order the terms are added.
SCORE_WEIGHTS = [
    ("review_overall", 1.0),
    ("review_aroma", 0.5),
    ("review_taste", 1.0),
    ("review_appearance", 0.5),
    ("review_palate", 1.0),
]
GRID_BINS = 35
ELLIPSE_LEVEL = 0.9
ELLIPSE_SEGMENTS = 51
ELLIPSE_LIMITS = (2.5, 5.5)
TOP_STYLE_SWEEP = (3, 5, 7)
MARGINAL_LIMITS = (1.0, 5.0)
MARGINAL_BINS = 30
CHOSEN_STYLES = ["Imperial Stout", "Double / Imperial Stout"]
DATA_MEMBER = "beer_reviews/beer_reviews.csv"
