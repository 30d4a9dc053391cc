"""Enrichment of clean sales lines and the summaries built on it.

Everything here is a projection with JVM-side map literals, except two
joins: the vendor names (one row per vendor code) and the client tiers
(one row per client, aggregated before the join). Neither side repeats a
key, so the joins keep the line count; adaptive execution broadcasts them
when their measured size is small and splits a hot client's partition when
it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesline.config import ENRICHMENT, TARGETS, EnrichmentRules, TargetRules
from salesline.functions.calendar import calendar_columns
from salesline.functions.locations import (department_name, project_flag, project_location,
                                           vendor_department, warehouse_name)
from salesline.functions.products import product_type, unit_price
from salesline.functions.tiers import tier_label
from salesline.operators.profile import exact_mean
from salesline.schemas import ENRICHED_COLUMNS, MONEY_SUM
from salesline.sources.sinks import materialize


def vendor_names(sheet: DataFrame) -> DataFrame:
    """One name per vendor code: the one on the sheet's last row for it, even if null."""
    return sheet.groupBy("vendor_id").agg(F.max_by("vendor_name", "row_no").alias("vendor_name"))


def client_tiers(clean: DataFrame, rules: EnrichmentRules = ENRICHMENT) -> DataFrame:
    """Per client code as it stands: lines, mean net per line and both tiers."""
    stats = clean.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count("sale_id").alias("lines"),
        exact_mean("net").alias("avg_net"),
    )
    return stats.withColumns({
        "frequency_tier": tier_label("lines", rules.frequency_tiers),
        "volume_tier": tier_label("avg_net", rules.volume_tiers),
    })


def _attach_vendor_names(df: DataFrame, names: DataFrame, rules: EnrichmentRules) -> DataFrame:
    """Vendor name by code; an absent or null code gets the unknown-vendor label."""
    lookup = names.select("vendor_id", F.col("vendor_name").alias("_vname"), F.lit(True).alias("_listed"))
    joined = df.join(lookup, "vendor_id", "left")
    return joined.withColumn(
        "vendor_name",
        F.when(F.col("_listed"), F.col("_vname")).otherwise(F.lit(rules.unknown_vendor_name)),
    ).drop("_vname", "_listed")


def enrich_keep_project_code(clean: DataFrame, sheet: DataFrame, rules: EnrichmentRules = ENRICHMENT,
                             tiers: DataFrame | None = None) -> DataFrame:
    """Every enrichment step but the final upper-casing of the project code.

    ``tiers``: the lines' ``client_tiers``, if the caller has a cheaper way to them than ``clean``.
    """
    cal = calendar_columns("sale_date", rules.month_names)
    out = clean.withColumns({
        "weekday": cal["weekday"], "week": cal["week"], "month": cal["month"],
        "year": cal["year"], "quarter": cal["quarter"], "month_name": cal["month_name"],
        "unit_price": unit_price("gross", "quantity"),
        "product_type": product_type("product_id", rules),
        "warehouse_name": warehouse_name("warehouse_id", rules),
        "department_id": vendor_department("vendor_id"),
    }).withColumn("department_name", department_name("department_id", rules))
    out = _attach_vendor_names(out, vendor_names(sheet), rules)

    tiers = client_tiers(clean, rules) if tiers is None else tiers
    out = out.join(tiers.select("client_id", "frequency_tier", "volume_tier"), "client_id", "left")

    aliases = rules.client_aliases
    client = F.col("client_id")
    merged = None
    for alias, canonical in aliases.items():
        merged = (F.when(client == alias, F.lit(canonical)) if merged is None
                  else merged.when(client == alias, F.lit(canonical)))
    out = out.withColumn("client_id", merged.otherwise(client) if merged is not None else client)
    out = out.withColumn(
        "frequency_tier",
        F.when(F.col("client_id") == rules.anonymous_client, F.lit(rules.anonymous_frequency_tier))
        .otherwise(F.col("frequency_tier")))
    out = out.withColumns({
        "project_location": project_location("project_id", "department_name", rules),
        "is_project": project_flag("project_id", rules),
    })
    return out.select(*ENRICHED_COLUMNS)


def enrich_sales(clean: DataFrame, sheet: DataFrame, rules: EnrichmentRules = ENRICHMENT,
                 tiers: DataFrame | None = None) -> DataFrame:
    """Add calendar, product, vendor, location, client-tier and project attributes."""
    # Most lines have the plain code. Upper-casing a text is slow, as it follows the rules of all languages.
    plain = F.col("project_id") == rules.plain_project
    return enrich_keep_project_code(clean, sheet, rules, tiers).withColumn(
        "project_id", F.when(plain, F.lit(rules.plain_project.upper())).otherwise(F.upper("project_id")))


def project_rollup(enriched: DataFrame) -> DataFrame:
    """Per project code: total net (0 if none) and most frequent location (smallest on a tie)."""
    return enriched.groupBy("project_id").agg(
        F.coalesce(F.sum("net"), F.lit(0).cast(MONEY_SUM)).alias("net"),
        F.mode("project_location", deterministic=True).alias("project_location"),
    )


def location_mismatch(enriched: DataFrame) -> DataFrame:
    """Lines whose vendor department differs from the warehouse location (null counts as different)."""
    differs = F.coalesce(F.col("department_name") != F.col("warehouse_name"), F.lit(True))
    return enriched.where(differs).select("line_pos", "vendor_id", "department_name", "warehouse_name")


def monthly_objectives(enriched: DataFrame, rules: TargetRules = TARGETS) -> DataFrame:
    """Monthly target per department: the month's net, dated by its first line, with a band."""
    keys = ["year", "month_name", "department_id"]
    rows = enriched
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    targets = rows.groupBy(*keys).agg(
        F.min_by("sale_date", "line_pos").alias("sale_date"),
        F.coalesce(F.sum("net"), F.lit(0).cast(MONEY_SUM)).alias("target"),
        F.min("line_pos").alias("first_pos"),
    )
    low = F.lit(rules.low).cast("decimal(2,1)")
    high = F.lit(rules.high).cast("decimal(2,1)")
    return targets.withColumns({
        "target_min": (F.col("target") * low).cast("decimal(30,5)"),
        "target_max": (F.col("target") * high).cast("decimal(30,5)"),
    })


def tier_counts(tiers: DataFrame, rules: EnrichmentRules = ENRICHMENT) -> DataFrame:
    """Clients per frequency tier and per volume tier; all six tiers always present."""
    specs = [("frequency", "frequency_tier", rules.frequency_tiers.labels),
             ("volume", "volume_tier", rules.volume_tiers.labels)]
    aggs, structs = [], []
    for kind, col, labels in specs:
        for label in labels:
            name = f"{kind}_{label}"
            aggs.append(F.count_if(F.col(col) == label).alias(name))
            structs.append(F.struct(F.lit(kind).alias("tier_kind"), F.lit(label).alias("tier"),
                                    F.col(name).alias("clients")))
    return tiers.agg(*aggs).select(F.inline(F.array(*structs)))


def objective_attainment(enriched: DataFrame, rules: TargetRules = TARGETS) -> DataFrame:
    """A month's net per department against the band of the same month one year earlier.

    status is 'below' under the previous year's minimum, 'above' over its
    maximum and 'within' otherwise; months without a previous-year target
    are left out.
    """
    # A row for each month and department: stored, so that the lines are read once for both sides.
    months = materialize(monthly_objectives(enriched, rules), "objectives")
    current = months.select(
        "year", "month_name", "department_id", F.col("target").alias("net"))
    previous = months.select(
        (F.col("year") + 1).alias("year"), "month_name", "department_id", "target_min", "target_max")
    # One row per (year, month, department) on each side.
    joined = current.join(previous, ["year", "month_name", "department_id"])
    # A negative target turns its band upside down.
    status = (F.when(F.col("net") < F.least("target_min", "target_max"), F.lit("below"))
              .when(F.col("net") > F.greatest("target_min", "target_max"), F.lit("above")).otherwise(F.lit("within")))
    return joined.withColumn("status", status)


def product_line_sales_by_year(enriched: DataFrame) -> DataFrame:
    """Per year and product line: lines, distinct products and net."""
    return enriched.where(F.col("year").isNotNull()).groupBy("year", "product_line").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
        F.coalesce(F.sum("net"), F.lit(0).cast(MONEY_SUM)).alias("net"),
    )
