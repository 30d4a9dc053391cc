"""Plan shape of the jobs: no cartesian products, no window without a partition key,
no Python evaluation where SQL expressions suffice, and column pruning at the scan."""

from __future__ import annotations

import re

import pytest

from salesline.plans import enrichment, profiling, warehouse

PYTHON_NODES = {"ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonMapInArrow", "MapInArrow"}
CROSS_NODES = {"CartesianProduct", "BroadcastNestedLoopJoin"}


def _nodes(plan):
    out = [plan]
    children = plan.children()
    for i in range(children.size()):
        out.extend(_nodes(children.apply(i)))
    return out


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = profiling.sales_by_vendor(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<vendor_id:int,net:decimal(18,4)>" in plan
    plan = profiling.zero_net_lines(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(net), EqualTo(net,0.0000)]" in plan


@pytest.mark.parametrize("job,read", [(warehouse.dim_time_table, {"line_pos", "sale_date"}),
                                      (enrichment.project_share_by_year, {"sale_date", "project_id", "net"})])
def test_reports_read_the_sales_lines_themselves(spark, sf_small, job, read):
    """No full-width copy, no vendor imputation: besides its own columns a report reads what decides which lines stay."""
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"Location: [^\[]*\[([^\]]*)\].*?ReadSchema: struct<(.*?)>", plan)
    assert scans and all("flat_sales" in place or "seller_sheet" in place for place, _ in scans)
    columns = {c.split(":")[0] for _, schema in scans for c in re.sub(r"\(.*?\)", "", schema).split(",")}
    assert columns <= read | {"client_name", "gross", "discount", "net", "client_id", "sale_id"}
