"""Repairs of flat sales lines.

Each step is a narrow projection or filter except the vendor imputation
(see ``imputation``). ``clean_sales`` chains them in the order that matters:
zero-value sales still count as evidence when vendors are imputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesline.config import CLEANING, CleaningRules
from salesline.operators.imputation import impute_vendor
from salesline.operators.relational import drop_zero_sales
from salesline.schemas import MONEY


def mark_service_lines(df: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """Product line becomes SERVICIO where the product code starts with the service prefix."""
    return df.withColumn(
        "product_line",
        F.when(F.col("product_id").startswith(rules.service_prefix), F.lit(rules.service_line))
        .otherwise(F.col("product_line")))


def fill_defaults(df: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """Mark service lines, then fill null product line, project and invoiced amount."""
    return mark_service_lines(df, rules).withColumns({
        "product_line": F.coalesce("product_line", F.lit(rules.unknown_line)),
        "project_id": F.coalesce("project_id", F.lit(rules.plain_project)),
        "invoiced": F.coalesce("invoiced", F.lit(rules.invoiced_default).cast(MONEY)),
    })


def drop_missing_client_names(df: DataFrame) -> DataFrame:
    """Lines without a client name cannot be attributed; they are dropped."""
    return df.where(F.col("client_name").isNotNull())


def repair_fx_rate(df: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """Rates outside the closed band, or null, become the standard rate (not a clamp)."""
    fx = F.col("fx_rate")
    return df.withColumn(
        "fx_rate",
        F.when(fx.between(F.lit(rules.fx_low), F.lit(rules.fx_high)), fx)
        .otherwise(F.lit(rules.fx_default)))


def zero_small_discounts(df: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """Discounts strictly between the floor (-1) and 0 become 0; all else stays."""
    d = F.col("discount")
    return df.withColumn(
        "discount",
        F.when((d > F.lit(rules.small_discount_floor)) & (d < 0), F.lit(0).cast(MONEY)).otherwise(d))


def clean_sales(df: DataFrame, rules: CleaningRules = CLEANING, impute: bool = True) -> DataFrame:
    """The cleaning chain: defaults, client names, vendors, rates, zero sales, discounts.

    Imputation only fills ``vendor_id`` and keeps every row, so a caller that
    does not read vendors may pass ``impute=False`` and get the same rows and
    other values without the imputation's aggregations and joins.
    """
    out = fill_defaults(df, rules)
    out = drop_missing_client_names(out)
    if impute:
        out = impute_vendor(out)
    out = repair_fx_rate(out, rules)
    out = drop_zero_sales(out)
    out = zero_small_discounts(out, rules)
    return out.select(*df.columns)
