"""Order statistics: percentiles and global positions agree with direct computation."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from salesline.operators.ordering import column_percentiles, global_position


def test_percentiles_agree_with_numpy(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, 1.0, 2.0, 2.0, 3.0, rng.random()]), float(rng.randint(0, 5)), None)
            for _ in range(3000)] + [(10.0, 1.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    probs, names = [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    ranged = {r.column_name: r for r in column_percentiles(df, ["a", "b", "c"], probs, names).collect()}
    for col, i in (("a", 0), ("b", 1)):
        values = np.array([r[i] for r in rows if r[i] is not None])
        want = np.percentile(values, [25, 50, 75])
        got = ranged[col]
        assert np.allclose([got.q25, got.q50, got.q75], want, rtol=1e-12)
    assert ranged.get("c") is None or ranged["c"].q50 is None


def test_percentiles_from_narrowed_brackets(spark):
    """A coarse sketch and few values read at once: brackets are narrowed several times, around hot values too."""
    rng = random.Random(8)
    values = [(float(rng.randrange(10**6)), rng.choice([0.0, 0.0, 0.0, 1.0, rng.random()]), i / 3) for i in range(20_000)]
    probs = [0.0, 0.2, 0.5, 0.7501, 1.0]
    df = spark.createDataFrame(values, "a double, b double, c double").repartition(5)
    found = column_percentiles(df, ["a", "b", "c"], probs, [f"p{i}" for i in range(5)], accuracy=100, most=50)
    for i, row in enumerate(sorted(found.collect())):
        assert np.allclose(row[1:], np.percentile([v[i] for v in values], [100 * p for p in probs]), rtol=1e-12)


def test_percentiles_of_few_values(spark):
    for n in (2, 10, 618):
        df = spark.range(n).select((F.col("id") * F.col("id")).cast("double").alias("x"))
        found = column_percentiles(df, ["x"], [0.25, 0.75], ["low", "high"]).first()
        assert np.allclose(found[1:], np.percentile([i * i for i in range(n)], [25, 75]), rtol=1e-12)


def test_small_median_example(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 10)], "x double")
    assert column_percentiles(df, ["x"], [0.5], ["m"]).first().m == 2.5


def test_global_position_is_a_dense_numbering(spark):
    rng = random.Random(3)
    keys = rng.sample(range(100000), 5000)
    df = spark.createDataFrame([(k, f"k{k % 7}") for k in keys], "k long, g string")
    got = {r.k: r.position for r in global_position(df, ["g", "k"], "position", partitions=7).collect()}
    want = {k: i + 1 for i, (g, k) in enumerate(sorted((f"k{k % 7}", k) for k in keys))}
    assert got == want
