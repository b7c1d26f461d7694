"""Pairs of names that are the same but for letter case, spaces, Unicode composition and a few letters."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_form(name: str) -> str:
    """The name in composed Unicode, case-folded, with single spaces and none at its ends."""
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).casefold())
    return WHITE_SPACE.sub(" ", folded).strip(" ")


@F.pandas_udf(StringType())
def plain_forms(names: pd.Series) -> pd.Series:
    return names.map(plain_form)


def close_forms(forms: DataFrame, max_distance: int) -> DataFrame:
    """(form_a, form_b, distance) of the different ``form`` values at most ``max_distance`` edits apart, form_a the smaller.

    Such forms become equal when at most so many characters are deleted from each.
    Only forms that share such a remainder are compared.
    """
    cut = forms.select("form", F.col("form").alias("rest"))
    for _ in range(max_distance):
        at = F.explode(F.sequence(F.lit(0), F.length("rest"))).alias("at")  # the last place deletes nothing
        rest = F.concat(F.substring("rest", F.lit(1), F.col("at")), F.substring("rest", F.col("at") + 2, F.length("rest")))
        cut = cut.select("form", "rest", at).select("form", rest.alias("rest")).distinct()
    keys = cut.select("form", F.xxhash64("rest").alias("rest_hash")).distinct()
    a, b = (keys.withColumnRenamed("form", f"form_{side}") for side in "ab")
    pairs = a.join(b, "rest_hash").where("form_a < form_b").select("form_a", "form_b").distinct()
    return pairs.withColumn("distance", F.levenshtein("form_a", "form_b").cast("bigint")).where(F.col("distance") <= max_distance)


def close_names(names: DataFrame, max_distance: int) -> DataFrame:
    """(name_a, name_b, distance) of the distinct ``name`` values whose plain forms are at most ``max_distance`` edits apart."""
    formed = names.select("name", plain_forms("name").alias("form"))
    forms = formed.select("form").distinct()
    same = forms.select(F.col("form").alias("form_a"), F.col("form").alias("form_b"), F.lit(0).cast("bigint").alias("distance"))
    pairs = close_forms(forms, max_distance).unionByName(same)
    a, b = (formed.select(F.col("name").alias(f"name_{side}"), F.col("form").alias(f"form_{side}")) for side in "ab")
    found = pairs.join(a, "form_a").join(b, "form_b").where("name_a != name_b and (form_a != form_b or name_a < name_b)")
    return found.select(F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), "distance")
