"""Order statistics without gathering a whole column into one task.

A global ``row_number()`` or an exact ``percentile`` puts every row (or
every distinct value) of a column into a single task. These helpers get the
same answers with a range-partitioned layout instead:

1. range-partition the rows on the ordering key (balanced by sampling);
2. total each partition's weight (one number per partition);
3. turn those totals into per-partition offsets (a prefix sum over that short list);
4. add a running total inside each partition.

The range-partitioned rows are stored in the shared checkpoint folder
before they are used twice, so a recomputed task cannot see other partition
boundaries than the offsets were computed from.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesline.sources.sinks import materialize

_PART = "_range_part"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_weight_before(df: DataFrame, order: Sequence[str | Column], weight: str | None = None,
                          groups: Sequence[str] = (), out: str = "_before",
                          partitions: int | None = None) -> DataFrame:
    """Add ``out``: the total ``weight`` (1 per row if None) of the rows strictly
    before each row, in ``order`` within its ``groups``.

    The ordering must be total (no ties) for the result to be well defined,
    and group values must not be null.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    wcol = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    n = _partitions(df, partitions)
    tagged = materialize(
        df.withColumn("_w", wcol)
        .repartitionByRange(n, *[F.col(g) for g in groups], *order_cols)
        .withColumn(_PART, F.spark_partition_id()),
        "range_partitioned",
    )
    # One total per (group, range partition): a list bounded by the partition
    # count times the groups, turned into running offsets on the driver.
    totals = sorted(
        tagged.groupBy(*groups, _PART).agg(F.sum("_w").alias("_part_w")).collect(),
        key=lambda r: (tuple((v is None, v) for v in r[:len(groups)]), r[_PART]))
    rows, running, current = [], 0, None
    for r in totals:
        key = tuple(r[g] for g in groups)
        if key != current:
            current, running = key, 0
        rows.append((*key, r[_PART], running))
        running += r["_part_w"]
    schema = tagged.select(*groups, _PART).schema.add("_offset", "long")
    offsets = df.sparkSession.createDataFrame(rows, schema)
    inside = Window.partitionBy(*groups, _PART).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    # offsets has one row per (group, range partition), so it is broadcast.
    return (
        tagged.withColumn("_run", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
        .join(F.broadcast(offsets), [*groups, _PART])
        .withColumn(out, F.col("_offset") + F.col("_run"))
        .drop("_w", "_run", "_offset", _PART)
    )


def global_position(df: DataFrame, order: Sequence[str | Column], out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Number the rows 1, 2, 3... in ``order`` (which must be a total order)."""
    return running_weight_before(df, order, None, (), "_before", partitions).withColumn(
        out, F.col("_before") + 1).drop("_before")


def column_percentiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], names: Sequence[str],
                       accuracy: int = 10_000, most: int = 50_000) -> DataFrame:
    """Interpolated percentiles of each column's non-null values: (column_name, *names), without columns that have none.

    For ``count`` values sorted ascending, percentile ``p`` sits at 0-based position ``(count - 1) * p``;
    between two order statistics it is linearly interpolated.

    Nothing is sorted. Approximate ranks put a bracket around each percentile, which holds a few
    values in ``accuracy``; it is narrowed again while it holds more than ``most``. Only the values
    inside the brackets are then counted one by one and read here.
    """
    x = {c: F.col(c).cast("double") for c in cols}
    margin = 3 / accuracy

    def around(share: float) -> list[float]:
        return [max(0.0, share - margin), min(1.0, share + margin)]
    edges = [e for p in probs for e in around(p)]
    row = df.agg(*[F.count(c) for c in cols], *[F.percentile_approx(x[c], edges, accuracy) for c in cols]).first()
    found = [{"column": c, "position": (n - 1) * p, "low": q[2 * i], "high": q[2 * i + 1]}
             for c, n, q in zip(cols, row[:len(cols)], row[len(cols):]) if n for i, p in enumerate(probs)]

    def inside(t: dict) -> Column:
        return x[t["column"]].between(t["low"], t["high"])

    wide = found
    while wide:
        counts = df.agg(*[e for t in wide for e in (F.count_if(x[t["column"]] < t["low"]), F.count_if(inside(t)),
                                                    F.max(F.when(x[t["column"]] < t["low"], x[t["column"]])),
                                                    F.min(F.when(x[t["column"]] > t["high"], x[t["column"]])))]).first()
        for i, t in enumerate(wide):
            t["below"], t["inside"], t["previous"], t["next"] = counts[4 * i:4 * i + 4]
        wide = [t for t in wide if t["inside"] > most and t["low"] < t["high"]]
        if wide:
            closer = df.agg(*[F.percentile_approx(F.when(inside(t), x[t["column"]]),
                                                  around((t["position"] - t["below"]) / t["inside"]), accuracy) for t in wide]).first()
            # A bracket that its own values cannot narrow holds few different ones.
            moved = [(t, q) for t, q in zip(wide, closer) if q != [t["low"], t["high"]]]
            for t, q in moved:
                t["low"], t["high"] = q
            wide = [t for t, _ in moved]

    open_ = [t for t in found if t["low"] < t["high"]]
    values: dict[int, list[tuple[float, int]]] = {i: [] for i in range(len(open_))}
    if open_:
        hits = F.array(*[F.when(inside(t), F.struct(F.lit(i).alias("t"), x[t["column"]].alias("v"))) for i, t in enumerate(open_)])
        for t, v, n in df.select(F.explode(hits).alias("h")).where("h is not null").groupBy("h.t", "h.v").count().collect():
            values[t].append((v, n))

    def at(t: dict, rank: int) -> float:
        """The value at a 0-based place in the order of the column."""
        place = t["below"]
        # Among few values, the bracket may start one place too late.
        if rank < place:
            return t["previous"]
        for v, n in sorted(values[open_.index(t)]) if t in open_ else [(t["low"], t["inside"])]:
            place += n
            if rank < place:
                return v
        return t["next"]

    rows: dict[str, list] = {}
    for t in found:
        rank = math.floor(t["position"])
        low, part = at(t, rank), t["position"] - rank
        rows.setdefault(t["column"], [t["column"]]).append(low + (at(t, rank + 1) - low) * part if part else low)
    schema = ", ".join(["column_name string", *[f"{n} double" for n in names]])
    return df.sparkSession.createDataFrame(list(rows.values()), schema)
