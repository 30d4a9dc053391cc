"""Vendor imputation from sales evidence.

A line without a vendor gets the vendor who sold most in its context: the
same client (over all dates) and the same year and warehouse. With counts
``a(v)`` of vendor ``v`` among the ``A`` lines of the year and warehouse,
and ``b(v)`` among the client's ``B`` lines, the score is
``50 * (a/A + b/B)``; the highest wins, ties to the lowest vendor code.

Instead of scanning the table once per missing vendor, the evidence is two
aggregates (one row per period and vendor, one per client and vendor). The
candidates of a context are an equi-join of the distinct contexts with those
aggregates, so the work per context is bounded by the vendors it has seen;
where just the winner counts, it is bounded by the client's own vendors. Only
the lines with a missing vendor are joined back.

Ranking uses the exact integer ``a*B + b*A`` (a DECIMAL(38,0), so it cannot
overflow), not the rounded score, so rounding never decides a tie.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesline.operators.graph import connected_components
from salesline.sources.sinks import materialize

EXACT = "decimal(38,0)"
CONTEXT = ["client_id", "year", "warehouse_id"]


def _evidence(df: DataFrame) -> DataFrame:
    """Lines with a client name, with the year of the sale."""
    return df.where(F.col("client_name").isNotNull()).withColumn("year", F.year("sale_date"))


def _vendor_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, vendor, null vendor included): lines with a sale code and the group's total lines.

    The group total counts every line of the group, null vendors included.
    """
    rows = df
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    per_vendor = rows.groupBy(*keys, "vendor_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("sale_id").alias("lines"))
    # At most (vendors + 1) rows per group after the aggregation.
    return per_vendor.withColumn("group_lines", F.sum("_rows").over(Window.partitionBy(*keys))).drop("_rows")


def _shares(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, non-null vendor): lines, the group's total lines and the share in percent."""
    return (
        _vendor_counts(df, keys)
        .where(F.col("vendor_id").isNotNull())
        .withColumn("share", F.lit(100.0) * F.col("lines") / F.col("group_lines"))
        .select(*keys, "vendor_id", "lines", "group_lines", "share")
    )


def vendor_share_by_period(df: DataFrame) -> DataFrame:
    """Each vendor's percentage of the lines of a (year, warehouse)."""
    return _shares(_evidence(df), ["year", "warehouse_id"])


def vendor_share_by_client(df: DataFrame) -> DataFrame:
    """Each vendor's percentage of a client's lines over all dates."""
    return _shares(_evidence(df), ["client_id"])


def _fine_counts(ev: DataFrame) -> DataFrame:
    """Lines and lines with a sale code per (client, year, warehouse, vendor), nulls kept as keys.

    Every other evidence table is a roll-up of this one, so the lines are
    scanned and shuffled once. It is stored because it feeds several
    branches (contexts, period and client evidence, their totals).
    """
    return materialize(ev.groupBy(*CONTEXT, "vendor_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("sale_id").alias("lines")), "vendor_evidence")


def _rolled_up(fine: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, vendor): lines with a sale code and the group's total lines (null vendors included)."""
    rows = fine
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    per_vendor = rows.groupBy(*keys, "vendor_id").agg(
        F.sum("_rows").alias("_rows"), F.sum("lines").alias("lines"))
    # At most (vendors + 1) rows per group after the roll-up.
    return per_vendor.withColumn("group_lines", F.sum("_rows").over(Window.partitionBy(*keys))).drop("_rows")


def vendor_scores(df: DataFrame) -> DataFrame:
    """Every candidate vendor of each context with a missing vendor, scored and ranked."""
    return _ranked_candidates(_fine_counts(_evidence(df))).select(
        "client_id", "year", "warehouse_id", "vendor_id", "score", "rank")


def imputation_audit(df: DataFrame) -> DataFrame:
    """Per context with a missing vendor: its missing lines, the winner, the runner-up and the margin.

    ``tied`` marks a winner chosen by the lowest-code rule among exactly
    equal scores. Contexts without candidates keep a null vendor.
    """
    fine = _fine_counts(_evidence(df))
    ranked = _ranked_candidates(fine)
    first = ranked.where(F.col("rank") == 1).select(*CONTEXT, "vendor_id", "score", F.col("_key").alias("_k1"))
    second = ranked.where(F.col("rank") == 2).select(
        *CONTEXT, F.col("vendor_id").alias("runner_up_vendor"), F.col("score").alias("runner_up_score"),
        F.col("_key").alias("_k2"))
    missing = fine.where(F.col("vendor_id").isNull()).dropna(subset=CONTEXT).groupBy(*CONTEXT).agg(
        F.sum("_rows").alias("missing_lines"))
    # One row per context on every side.
    out = missing.join(first, CONTEXT, "left").join(second, CONTEXT, "left")
    return out.select(
        "client_id", F.col("year").cast("int").alias("year"), "warehouse_id", "missing_lines", "vendor_id",
        "score", "runner_up_vendor", "runner_up_score",
        (F.col("score") - F.col("runner_up_score")).alias("margin"),
        F.coalesce(F.col("_k1") == F.col("_k2"), F.lit(False)).alias("tied"),
    )


def _ranked_candidates(fine: DataFrame) -> DataFrame:
    """Candidates of every context with their score, exact ranking key ``_key`` and rank."""
    contexts = fine.where(F.col("vendor_id").isNull()).select(*CONTEXT).dropna().distinct()
    period = _rolled_up(fine, ["year", "warehouse_id"])
    client = _rolled_up(fine, ["client_id"])
    # Totals come from all lines, so a group whose lines all lack a vendor still has one.
    period_totals = period.select("year", "warehouse_id", F.col("group_lines").alias("period_lines")).distinct()
    client_totals = client.select("client_id", F.col("group_lines").alias("client_lines")).distinct()
    period = period.where(F.col("vendor_id").isNotNull())
    client = client.where(F.col("vendor_id").isNotNull())

    from_period = contexts.join(
        period.select("year", "warehouse_id", "vendor_id", F.col("lines").alias("a")),
        ["year", "warehouse_id"]).withColumn("b", F.lit(0).cast("long"))
    from_client = contexts.join(
        client.select("client_id", "vendor_id", F.col("lines").alias("b")),
        ["client_id"]).withColumn("a", F.lit(0).cast("long"))
    cols = [*CONTEXT, "vendor_id", "a", "b"]
    cand = (
        from_period.select(*cols).unionByName(from_client.select(*cols))
        .groupBy(*CONTEXT, "vendor_id").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .where(F.col("a") + F.col("b") > 0)
    )
    # A context's own line is in both groups, so A >= 1 and B >= 1.
    cand = cand.join(period_totals, ["year", "warehouse_id"]).join(client_totals, ["client_id"])
    big_a, big_b = F.col("period_lines"), F.col("client_lines")
    exact = F.col("a").cast(EXACT) * big_b.cast(EXACT) + F.col("b").cast(EXACT) * big_a.cast(EXACT)
    score = F.lit(50.0) * (F.col("a") / big_a + F.col("b") / big_b)
    # Candidates of one context: at most the vendors seen in its evidence.
    # A and B are constant within a context, so a*B + b*A ranks exactly.
    w = Window.partitionBy(*CONTEXT).orderBy(F.col("_key").desc(), F.col("vendor_id").asc())
    return (
        cand.withColumn("score", score)
        .withColumn("_key", exact)
        .withColumn("rank", F.row_number().over(w))
        .withColumn("year", F.col("year").cast("int"))
    )


def best_vendors(df: DataFrame) -> DataFrame:
    """The top-ranked vendor of each context with a missing vendor; none for a context without candidates.

    Only the client's own vendors and the busiest vendor of the period are scored. Of the vendors
    who never sold to the client, those with fewer lines in the period score less than the busiest
    one, whether or not that one has sold to the client. So a context costs as much as its client has
    vendors, however many work in the period.
    """
    fine = _fine_counts(_evidence(df))
    contexts = fine.where(F.col("vendor_id").isNull()).select(*CONTEXT).dropna().distinct()
    period, client = _rolled_up(fine, ["year", "warehouse_id"]), _rolled_up(fine, ["client_id"])
    # The line without a vendor is in both groups, so their rows for the null vendor give all totals.
    unknown = F.col("vendor_id").isNull()
    contexts = (contexts.join(period.where(unknown).select("year", "warehouse_id", F.col("group_lines").alias("period_lines")), ["year", "warehouse_id"])
                .join(client.where(unknown).select("client_id", F.col("group_lines").alias("client_lines")), "client_id"))
    seen = period.where(~unknown & (F.col("lines") > 0)).select("year", "warehouse_id", "vendor_id", F.col("lines").alias("a"))
    own = client.where(~unknown & (F.col("lines") > 0)).select("client_id", "vendor_id", F.col("lines").alias("b"))
    busiest = seen.groupBy("year", "warehouse_id").agg(F.min(F.struct((-F.col("a")).alias("a"), "vendor_id")).alias("top")).select(
        "year", "warehouse_id", "top.vendor_id", (-F.col("top.a")).alias("a"), F.lit(0).cast("long").alias("b"))
    scored = (contexts.join(own, "client_id").join(seen, ["year", "warehouse_id", "vendor_id"], "left").fillna(0, ["a"])
              .unionByName(contexts.join(busiest, ["year", "warehouse_id"])))
    key = (F.col("a").cast(EXACT) * F.col("client_lines").cast(EXACT) + F.col("b").cast(EXACT) * F.col("period_lines").cast(EXACT))
    return scored.groupBy(*CONTEXT).agg(F.min(F.struct((-key).alias("key"), "vendor_id"))["vendor_id"].alias("vendor_id"))


def impute_vendor(df: DataFrame) -> DataFrame:
    """Fill each null vendor with its context's top-ranked candidate.

    Lines without a client name are neither evidence nor output. Filled
    vendors are not evidence; a context without candidates (or with a null
    client, year or warehouse) keeps a null vendor.
    """
    ev = df.where(F.col("client_name").isNotNull())
    winners = best_vendors(ev).withColumnRenamed("vendor_id", "_winner")
    known = ev.where(F.col("vendor_id").isNotNull())
    missing = ev.where(F.col("vendor_id").isNull()).withColumn("year", F.year("sale_date"))
    filled = (
        missing.join(winners, CONTEXT, "left")
        .withColumn("vendor_id", F.col("_winner"))
        .select(*df.columns)
    )
    return known.select(*df.columns).unionByName(filled)


def _sequential_fill(pending: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Fill one component's missing vendors in line order, each fill becoming evidence.

    ``counts`` holds the component's starting evidence: per node (a period or
    a client) and vendor the lines with a sale code, and the node's total.
    """
    lines: dict[str, dict[int, int]] = {}
    totals: dict[str, int] = {}
    for node, vendor, n, total in counts[["node", "vendor_id", "lines", "total"]].itertuples(index=False):
        totals[node] = int(total)
        if vendor is not None and not pd.isna(vendor):
            lines.setdefault(node, {})[int(vendor)] = int(n)
    out_pos, out_vendor = [], []
    for pos, period, client, has_sale in pending.sort_values("line_pos")[
            ["line_pos", "period", "client", "has_sale"]].itertuples(index=False):
        a, b = lines.get(period, {}), lines.get(client, {})
        big_a, big_b = totals[period], totals[client]
        best, best_key = None, None
        for v in set(a) | set(b):
            av, bv = a.get(v, 0), b.get(v, 0)
            if av + bv <= 0:
                continue
            key = av * big_b + bv * big_a
            if best is None or key > best_key or (key == best_key and v < best):
                best, best_key = v, key
        out_pos.append(pos)
        out_vendor.append(best)
        if best is not None and has_sale:
            lines.setdefault(period, {})[best] = a.get(best, 0) + 1
            lines.setdefault(client, {})[best] = b.get(best, 0) + 1
    return pd.DataFrame({"line_pos": pd.Series(out_pos, dtype="int64"),
                         "_filled": pd.Series(out_vendor, dtype="Int32")})


def impute_vendor_sequential(df: DataFrame, order_col: str = "line_pos") -> DataFrame:
    """Fill missing vendors one at a time in line order, filled vendors counting as evidence.

    Lines only influence each other through a shared period or client, so
    the missing-vendor lines are split into connected components of the
    period-client graph and each component is replayed in order by one
    Python task, seeded with that component's pre-aggregated counts. The
    order dependence is inherent: a component is never split, so one large
    component is one task. ``impute_vendor`` (order-free) has no such limit.
    """
    ev = _evidence(df)
    period_node = F.concat_ws(":", F.lit("p"), F.col("year").cast("string"), F.col("warehouse_id").cast("string"))
    client_node = F.concat(F.lit("c:"), F.col("client_id"))
    pending = ev.where(F.col("vendor_id").isNull() & F.col("client_id").isNotNull()
                       & F.col("year").isNotNull() & F.col("warehouse_id").isNotNull()).select(
        F.col(order_col).alias("line_pos"), period_node.alias("period"), client_node.alias("client"),
        F.col("sale_id").isNotNull().alias("has_sale"))
    comps = connected_components(pending.select(F.col("period").alias("src"), F.col("client").alias("dst")))
    pending = pending.join(comps.select(F.col("node").alias("period"), F.col("component").alias("_pc")), "period")

    period = _vendor_counts(ev, ["year", "warehouse_id"]).select(
        period_node.alias("node"), "vendor_id", "lines", F.col("group_lines").alias("total"))
    client = _vendor_counts(ev, ["client_id"]).select(
        client_node.alias("node"), "vendor_id", "lines", F.col("group_lines").alias("total"))
    counts = period.unionByName(client).join(
        comps.select("node", F.col("component").alias("_cc")), "node")

    filled = pending.groupBy("_pc").cogroup(counts.groupBy("_cc")).applyInPandas(
        _sequential_fill, schema="line_pos long, _filled int")
    out = ev.join(filled.withColumnRenamed("line_pos", order_col), order_col, "left")
    return out.withColumn("vendor_id", F.coalesce(F.col("vendor_id"), F.col("_filled"))).select(*df.columns)
