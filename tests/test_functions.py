"""Column helpers: null rules and order-independent means."""

from pyspark.sql import functions as F

from brewlens.functions.nulls import exact_avg, strict_avg


def test_exact_avg_does_not_depend_on_partitioning(spark):
    # made-up values whose double sum changes with the order of addition
    values = [0.1, 0.2, 0.3, 4.62, 4.7, 1e-3, 7.77] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double")
    means = {
        df.repartition(n, F.rand(seed)).agg(exact_avg("x").alias("m")).first()["m"]
        for n, seed in [(1, 0), (3, 1), (7, 2), (13, 3)]
    }
    assert len(means) == 1
    assert abs(means.pop() - sum(values) / len(values)) < 1e-12


def test_strict_avg_is_null_with_a_missing_value(spark):
    df = spark.createDataFrame([(1, 2.0), (1, None), (2, 3.0)], "k int, x double")
    got = dict((r["k"], r["m"]) for r in df.groupBy("k").agg(strict_avg("x").alias("m")).collect())
    assert got == {1: None, 2: 3.0}


def test_tail_probabilities_of_very_many_degrees_of_freedom():
    """Student's t is then the normal distribution, and F on 1 degree its square."""
    import math

    from brewlens.functions.stats import f_upper_p, t_two_sided_p

    for t in (0.5, 1.0, 2.0, 5.0):
        normal = math.erfc(t / math.sqrt(2))
        assert math.isclose(t_two_sided_p(t, 1e12), normal, rel_tol=1e-9)
        assert math.isclose(f_upper_p(t * t, 1, 1e12), normal, rel_tol=1e-9)


def test_tail_probabilities_with_a_closed_form():
    import math

    from brewlens.functions.stats import f_upper_p, t_two_sided_p

    for t in (0.01, 0.7, 1.0, 3.0, 40.0):
        assert math.isclose(t_two_sided_p(t, 1), 1 - 2 / math.pi * math.atan(t), rel_tol=1e-9)
        assert math.isclose(t_two_sided_p(t, 2), 1 - t / math.sqrt(2 + t * t), rel_tol=1e-9)
        for d2 in (1, 7, 300, 1e6):
            assert math.isclose(f_upper_p(t, 2, d2), (1 + 2 * t / d2) ** (-d2 / 2), rel_tol=1e-8)
