"""The stages keep clean documents, and what they reject or cut is gone."""

import corpus_pipeline as p
from brewlens.llm.contamination import mark_contamination


def test_stages_over_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    done = p.run(spark, medium)
    assert done.columns[: len(docs.columns)] == docs.columns and done.where("not restored").count() == 0
    left = {r.doc_id for r in done.select("doc_id").collect()}
    clean = [i for i, r in labels.items() if r.quality == 1 and r.toxic == 0]
    bad = [i for i, r in labels.items() if r.quality == 0]
    assert sum(i in left for i in clean) > 0.8 * len(clean) and sum(i in left for i in bad) < 0.1 * len(bad)
    benchmark = spark.read.parquet(f"{medium}/benchmark.parquet")
    assert mark_contamination(docs, benchmark).where("n_hit > 0").count() > 0
    assert mark_contamination(done, benchmark).where("n_hit > 0").count() == 0


def test_columns_with_the_names_of_results(spark, small):
    docs = spark.createDataFrame(
        [(1, "one two three four five six seven eight nine ten rest", 7, "a", "b"), (None, None, 8, "c", "d")],
        "doc_id long, text string, n_hit int, Quality string, was_cut string",
    )
    for _, stage in p.STAGES[:-1]:
        after = stage(spark, docs, small)
        assert after.columns == docs.columns
        assert {tuple(r) for r in after.collect()} <= {tuple(r) for r in docs.collect()}
        assert stage(spark, docs.limit(0), small).count() == 0
    assert p.encode_pieces(spark, docs.limit(0), small).count() == 0
