"""The star schema: six dimensions and two facts built from enriched lines.

Every builder also returns ``first_pos``, the smallest ``line_pos`` behind
each row, so that a load can keep, among rows sharing a primary key, the
one whose first line came first. Builders are aggregations (partial on the
map side); the only window is the identity numbering of the objectives,
done with the range-partitioned ``global_position``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesline.functions.calendar import calendar_columns
from salesline.operators.ordering import global_position
from salesline.schemas import MONEY_SUM
from salesline.sources.sinks import materialize

FIRST = "first_pos"


def _first_non_null(col: str):
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("line_pos")))


def dim_client(enriched: DataFrame) -> DataFrame:
    """One row per client: first non-null name and tiers (each on its own), first and last purchase."""
    return enriched.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        _first_non_null("client_name").alias("client_name"),
        _first_non_null("volume_tier").alias("volume_tier"),
        _first_non_null("frequency_tier").alias("frequency_tier"),
        F.min("sale_date").alias("first_purchase"),
        F.max("sale_date").alias("last_purchase"),
        F.min("line_pos").alias(FIRST),
    )


def _distinct_with_first(enriched: DataFrame, cols: Sequence[str]) -> DataFrame:
    return enriched.groupBy(*cols).agg(F.min("line_pos").alias(FIRST))


def dim_vendor(enriched: DataFrame) -> DataFrame:
    """Distinct (vendor code, name) pairs; null is a value."""
    return _distinct_with_first(enriched, ["vendor_id", "vendor_name"])


def dim_department(enriched: DataFrame) -> DataFrame:
    """Distinct (department code, name) pairs; null is a value."""
    return _distinct_with_first(enriched, ["department_id", "department_name"])


def dim_product(enriched: DataFrame) -> DataFrame:
    """Distinct (code, name, line, type); a code spelt two ways gives two rows."""
    return _distinct_with_first(enriched, ["product_id", "product_name", "product_line", "product_type"])


def dim_project(enriched: DataFrame) -> DataFrame:
    """Per project code: most frequent location and total net truncated to a whole number."""
    return enriched.groupBy("project_id").agg(
        F.mode("project_location", deterministic=True).alias("project_location"),
        F.coalesce(F.sum("net"), F.lit(0).cast(MONEY_SUM)).cast("bigint").alias("net"),
        F.min("line_pos").alias(FIRST),
    )


def dim_time(enriched: DataFrame) -> DataFrame:
    """One calendar row per date that has sales (not a dense calendar)."""
    dates = enriched.where(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(
        F.min("line_pos").alias(FIRST))
    cal = calendar_columns("sale_date")
    return dates.select("sale_date", *[cal[c].alias(c) for c in
                                       ("weekday", "week", "month_name", "month", "quarter", "year")], FIRST)


FACT_SALES_KEYS = ["sale_id", "sale_date", "project_id", "department_id", "client_id", "vendor_id",
                   "product_id", "is_project"]
FACT_SALES_COLUMNS = ["sale_id", "sale_date", "quantity", "unit_price", "gross", "discount", "invoiced",
                      "net", "cash", "credit", "is_project", "project_id", "department_id", "client_id",
                      "vendor_id", "product_id"]


def fact_sales(enriched: DataFrame) -> DataFrame:
    """Lines summed per sale, date, project, department, client, vendor, product and flag.

    Lines with a null in any key are left out; tax is not kept; the unit
    price is the plain mean of the lines' unit prices.
    """
    # Hardly any two lines make one row, so the lines themselves are shuffled: they are narrower than
    # partial sums, and those of a sale, which stand together and are much alike, stay together.
    rows = enriched.repartition("sale_id")
    for k in FACT_SALES_KEYS:
        rows = rows.where(F.col(k).isNotNull())
    zero = F.lit(0).cast(MONEY_SUM)
    out = rows.groupBy(*FACT_SALES_KEYS).agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
        F.avg("unit_price").alias("unit_price"),
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("gross", "discount", "invoiced", "net", "credit")],
        F.coalesce(F.sum("cash"), zero).cast("bigint").alias("cash"),
        F.min("line_pos").alias(FIRST),
    )
    return out.select(*FACT_SALES_COLUMNS, FIRST)


def fact_objective(objectives: DataFrame) -> DataFrame:
    """Monthly targets as whole numbers, numbered 1, 2, 3... by (year, month name, department)."""
    numbered = global_position(objectives, ["year", "month_name", "department_id"], "objective_id")
    return numbered.select(
        F.col("objective_id").cast("bigint"), "department_id", "sale_date", "month_name",
        *[F.col(c).cast("bigint").alias(c) for c in ("target", "target_min", "target_max")],
        F.col(FIRST),
    )


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its name, primary key, not-null and foreign-key columns."""

    name: str
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    # (column, referenced table, referenced key column) triples
    foreign: tuple[tuple[str, str, str], ...] = ()


WAREHOUSE_TABLES = (
    TableSpec("dim_client", ("client_id",)),
    TableSpec("dim_vendor", ("vendor_id",)),
    TableSpec("dim_department", ("department_id",)),
    TableSpec("dim_product", ("product_id",)),
    TableSpec("dim_project", ("project_id",)),
    TableSpec("dim_time", ("sale_date",)),
    TableSpec("fact_sales", ("sale_id", "product_id"),
              not_null=("sale_id", "client_id", "vendor_id", "product_id"),
              foreign=(("project_id", "dim_project", "project_id"),
                       ("department_id", "dim_department", "department_id"),
                       ("client_id", "dim_client", "client_id"),
                       ("vendor_id", "dim_vendor", "vendor_id"),
                       ("product_id", "dim_product", "product_id"),
                       ("sale_date", "dim_time", "sale_date"))),
    TableSpec("fact_objective", ("objective_id",),
              foreign=(("department_id", "dim_department", "department_id"),
                       ("sale_date", "dim_time", "sale_date"))),
)


def build_tables(enriched: DataFrame, objectives: DataFrame) -> dict[str, DataFrame]:
    """All eight tables, before duplicate keys are resolved, each with ``first_pos``."""
    return {
        "dim_client": dim_client(enriched),
        "dim_vendor": dim_vendor(enriched),
        "dim_department": dim_department(enriched),
        "dim_product": dim_product(enriched),
        "dim_project": dim_project(enriched),
        "dim_time": dim_time(enriched),
        "fact_sales": fact_sales(enriched),
        "fact_objective": fact_objective(objectives),
    }


def _key_null(keys: Sequence[str]):
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-row frame: rows whose key has a null or is shared with another row."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.when(_key_null(keys) | (F.col("_n") > 1), F.col("_n"))),
                                 F.lit(0)).cast("long").alias("violations"))


def foreign_key_violations(df: DataFrame, tables: dict[str, DataFrame], spec: "TableSpec") -> DataFrame:
    """Rows of a fact, per foreign-key column, whose value the referenced table lacks.

    One scan of the fact counts the distinct (column, key) pairs, and one join finds those without
    a referenced row. Keys are compared as text, in which values of one type differ as they do.
    """
    def pairs(column: str, key: str):
        return F.struct(F.lit(column).alias("column"), F.col(key).cast("string").alias("key"))
    used = (df.select(F.inline(F.array(*[pairs(c, c) for c, _, _ in spec.foreign]))).where("key is not null")
            .groupBy("column", "key").agg(F.count(F.lit(1)).alias("n")))
    known = None
    for column, dim, key in spec.foreign:
        keys = tables[dim].select(pairs(column, key).alias("p")).select("p.*").distinct()
        known = keys if known is None else known.union(keys)
    lost = used.join(known, ["column", "key"], "left_anti").groupBy("column").agg(F.sum("n").alias("n"))
    columns = F.array(*[F.lit(c) for c, _, _ in spec.foreign])
    # One row for each foreign-key column on either side.
    return df.sparkSession.range(1).select(F.explode(columns).alias("column")).join(lost, "column", "left").select(
        F.lit(spec.name).alias("table_name"), F.concat(F.lit("fk:"), "column").alias("check_name"),
        F.coalesce("n", F.lit(0)).cast("long").alias("violations"))


def integrity_checks(tables: dict[str, DataFrame], specs=WAREHOUSE_TABLES) -> DataFrame:
    """Primary-key, not-null and foreign-key violation counts of every table.

    One row per (table_name, check_name), zero counts included. A null
    foreign key passes.
    """
    parts = []
    for spec in specs:
        df = tables[spec.name]
        parts.append(key_violations(df, spec.key).select(
            F.lit(spec.name).alias("table_name"), F.lit("pk").alias("check_name"), "violations"))
        if spec.not_null:
            nn = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.not_null])
            parts.append(nn.select(F.inline(F.array(*[
                F.struct(F.lit(spec.name).alias("table_name"), F.lit(f"notnull:{c}").alias("check_name"),
                         F.col(c).alias("violations")) for c in spec.not_null]))))
        if spec.foreign:
            parts.append(foreign_key_violations(df, tables, spec))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: str = FIRST) -> DataFrame:
    """Drop rows with a null key; among rows sharing a key keep the one with the smallest ``order``.

    ``df`` is a stored table. Only its keys are shuffled, and the whole rows of keys that several rows share.
    """
    others = [c for c in df.columns if c not in keys]
    rows = df.where(~_key_null(keys))
    shared = materialize(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*keys), "shared_keys")
    picked = rows.join(shared, list(keys), "left_semi").groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"))
    first = picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
    return rows.join(shared, list(keys), "left_anti").select(*df.columns).union(first.select(*df.columns))


def reconcile(enriched: DataFrame) -> DataFrame:
    """Per month, the net of the lines and where it went: loaded, left out for a null key, or lost to a shared key."""
    complete = ~_key_null(FACT_SALES_KEYS)
    # Every fact's lines in one row, those with a null key included.
    groups = materialize(enriched.groupBy(*FACT_SALES_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net").alias("net"), F.min("line_pos").alias(FIRST)), "facts")
    spec = next(t for t in WAREHOUSE_TABLES if t.name == "fact_sales")
    stored = keep_first_per_key(groups.where(complete), spec.key)
    net = F.col("net")
    moves = groups.select("sale_date", "lines", net.alias("source_net"), F.lit(None).alias("loaded_net"),
                          F.when(~complete, net).alias("null_key_net"), F.when(complete, net).alias("conflict_net"))
    moves = moves.union(stored.select("sale_date", F.lit(0), F.lit(None), net, F.lit(None), -net))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c)
            for c in ("source_net", "loaded_net", "null_key_net", "conflict_net")]
    return moves.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.sum("lines").alias("lines"), *sums)


def rows_to_append(name: str, new: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``new`` whose key the ``stored`` table lacks.

    Objectives are known by department and month, and numbered on from the highest stored number.
    """
    if name != "fact_objective":
        spec = next(t for t in WAREHOUSE_TABLES if t.name == name)
        return new.join(stored.select(*spec.key), list(spec.key), "left_anti").select(*new.columns)
    month = ["department_id", F.trunc("sale_date", "month").alias("month")]
    fresh = new.select("*", month[1]).join(stored.select(*month), ["department_id", "month"], "left_anti")
    last = stored.agg(F.max("objective_id")).first()[0] or 0
    numbered = global_position(fresh.select(*new.columns), ["objective_id"], "position")
    return numbered.withColumn("objective_id", F.col("position") + F.lit(last)).select(*new.columns)
