"""Values at the edges: exact means, plain numbers, wide rows, and the shared work folder."""

from __future__ import annotations

from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from salesline.operators.enrichment import client_tiers
from salesline.operators.profile import describe_numeric
from salesline.session import checkpoint_root


def test_means_are_not_rounded(spark):
    rows = [("A", 1, Decimal(n)) for n in ("0.0001", "0.0001", "0.0002")]
    sales = spark.createDataFrame(rows, "client_id string, sale_id bigint, net decimal(18,4)")
    assert client_tiers(sales).first().avg_net == pytest.approx(0.0004 / 3, rel=1e-12)
    assert describe_numeric(sales, ["net"]).first()["mean"] == pytest.approx(0.0004 / 3, rel=1e-12)


def test_a_mean_just_under_an_edge_stays_in_the_lower_tier(spark):
    sales = spark.range(30_000).select(F.lit("A").alias("client_id"), F.col("id").alias("sale_id"),
                                       F.when(F.col("id") == 0, Decimal("1259.7089")).otherwise(Decimal("1259.7090"))
                                       .cast("decimal(18,4)").alias("net"))
    assert client_tiers(sales).first().volume_tier == "PEQUENO"


def test_a_cluster_needs_a_shared_work_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
