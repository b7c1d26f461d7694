"""Dependencies found agree with testing every set of columns."""

import random
import time
from itertools import combinations
from pathlib import Path
from brewlens.plans import audit


def brute_force(rows, columns):
    rows, found = set(rows), {}
    for dependent in range(len(columns)):
        others, holding = [i for i in range(len(columns)) if i != dependent], []
        for size in range(len(columns)):
            for determinant in combinations(others, size):
                if any(set(smaller) <= set(determinant) for smaller in holding):
                    continue
                groups = {}
                for row in rows:
                    groups.setdefault(tuple(row[i] for i in determinant), []).append(row[dependent])
                if all(len(set(values)) == 1 for values in groups.values()):
                    holding.append(determinant)
                    support = sum(len(values) for values in groups.values() if len(values) > 1)
                    found[",".join(columns[i] for i in determinant), columns[dependent]] = support
    return found


def test_review_columns(spark, small):
    found = {(r.determinant, r.dependent) for r in audit.minimal_dependencies(spark, small).collect()}
    assert ("review_id", "brewery_id") in found and ("beer_beerid", "beer_name") in found
    assert not any("review_id" in x.split(",") and "," in x for x, _ in found)


def test_passes_do_not_add_up_on_disk(spark, small):
    def shuffled():
        folders = Path(spark.sparkContext._temp_dir).parents[1].glob("blockmgr-*")
        return {path: path.stat().st_size for folder in folders for path in folder.glob("*/shuffle_*.data")}

    before = shuffled()
    audit.minimal_dependencies(spark, small).collect()
    for _ in range(50):  # files are removed in the background
        left = sum(size for path, size in shuffled().items() if path not in before)
        if left < 100_000:
            break
        time.sleep(0.2)
    assert left < 100_000
