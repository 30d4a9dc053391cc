"""Scratch scopes remove only the folders made inside them."""

from __future__ import annotations

import os

from salesline.session import Scratch
from salesline.sources.sinks import materialize


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_scratch_removes_only_its_own_folders(spark):
    df = spark.range(10)
    kept = materialize(df, "outside")
    kept_path = _local(kept.inputFiles()[0].rsplit("/", 1)[0])
    with Scratch(spark) as scope:
        inner = materialize(df, "inside")
        assert inner.count() == 10
        inner_path = scope.paths[0]
        assert os.path.isdir(_local(inner_path))
    assert not os.path.exists(_local(inner_path))
    assert os.path.isdir(kept_path)
    assert kept.count() == 10
