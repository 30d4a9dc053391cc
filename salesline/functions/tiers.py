"""Binning helpers for client tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesline.config import Tiers


def tier_label(value, tiers: Tiers) -> Column:
    """Label of the left-closed bin holding ``value``; below the first edge or null -> null.

    The bins are uneven, so this is a ``when`` chain rather than ``width_bucket``.
    """
    value = F.col(value) if isinstance(value, str) else value
    expr = None
    for edge, label in reversed(list(zip(tiers.edges, tiers.labels))):
        cond = value >= F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
