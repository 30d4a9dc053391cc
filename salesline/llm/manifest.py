"""Merkle manifest of a table: one digest for all rows, and a proof for each row.

Every row is a leaf. The leaves of one tree value (such as a source) are ordered by key, and every
16 neighbours are hashed into a node of the next level until one is left, the subroot. The
subroots are hashed in the same way into the root. Whoever holds the root can check a single row
with the digests that stand beside its path.

The work is cut into blocks of 4096 neighbours (three levels of nodes). A block's own levels are hashed once on the way
up, which gives the nodes of the levels above; these are cut into blocks again. On the way down
each block meets the digests that stand beside its own path to the root, and one grouped task
finishes the levels below, joins the proofs and folds the received rows into roots.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.operators.ordering import global_position
from salesline.sources.sinks import materialize

FANOUT = 16
#: Digests to the left and right of a path, one pair for each level.
PATH = "array<struct<left: string, right: string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*values: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; a null as ``-``."""
    def written(value):
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, values)), 256)


def levels_of(group: pd.DataFrame, height: int) -> list[list[str]]:
    """The nodes of a block and ``height`` levels above them; fewer where the block is a whole tree and has a single top earlier."""
    out, whole = [group["digest"].tolist()], group["n"].iloc[0] <= FANOUT ** height
    while len(out[-1]) > 1 if whole else len(out) <= height:
        out.append([digest("".join(out[-1][i:i + FANOUT])) for i in range(0, len(out[-1]), FANOUT)])
    return out


def path_of(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """The digests beside the path from node ``at`` to the top of its block."""
    out = []
    for nodes in levels[:-1]:
        start = at - at % FANOUT
        out.append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + FANOUT])))
        at //= FANOUT
    return out


def fold(node: str, path: list[tuple[str, str]]) -> str:
    """The root that a node and the digests beside its path give."""
    for left, right in path:
        node = digest(left + node + right)
    return node


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` (tree, at, n, digest) and the tops of its blocks, again and again, until each tree has one node."""
    def top(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("at")
        tree, at, n = (group[c].iloc[0] for c in ("tree", "at", "n"))
        return pd.DataFrame({"tree": [tree], "at": [at // block], "n": [-(-n // block)],
                             "digest": [levels_of(group, height)[-1][0]]})

    block, out = FANOUT ** height, [nodes]
    while (out[-1].agg(F.max("n")).first()[0] or 0) > 1:
        blocks = out[-1].select("tree", "at", "n", "digest").groupBy("tree", _block(height))
        out.append(materialize(blocks.applyInPandas(top, "tree string, at bigint, n bigint, digest string"), "manifest-nodes"))
    return out


def _block(height: int) -> Column:
    return F.expr(f"at div {FANOUT ** height}").alias("block")


def _with_outer(nodes: DataFrame, outer: DataFrame, height: int, finish, schema: str) -> DataFrame:
    """Bring the nodes of each block together with the one row of ``outer`` that leads from its top to the root."""
    return nodes.groupBy("tree", _block(height)).cogroup(
        outer.groupBy("tree", F.col("at").alias("block"))).applyInPandas(finish, schema)


def _descend(levels: list[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """``outer`` (tree, at, subroot, root, path) for the single top of each tree, to the same for each node of ``levels[0]``."""
    def finish(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        group, top = group.sort_values("at"), above.iloc[0]
        known, beyond = levels_of(group, height), list(top["path"])
        paths = [[dict(zip(("left", "right"), x)) for x in path_of(known, i)] + beyond for i in range(len(group))]
        return pd.DataFrame({"tree": group["tree"].tolist(), "at": group["at"].tolist(), "subroot": top["subroot"],
                             "root": top["root"], "path": paths})

    for nodes in reversed(levels[:-1]):
        outer = _with_outer(nodes, outer, height, finish, f"tree string, at bigint, subroot string, root string, path {PATH}")
    return outer


def prove(documents: DataFrame, *, columns: list[str], tree: str, key: str, received: Column | None = None,
          with_paths: bool = False, height: int = 3) -> DataFrame:
    """Digests and proof of every row of ``documents``.

    ``columns`` make up a leaf; ``tree`` names the column whose values have a subroot each (null
    first, then by bytes) and ``key`` the one that orders their rows (nulls first, equal keys by
    digest, so repeated rows are leaves of their own). ``received`` is the digest of each row as
    someone else holds it, by default the row's own.

    Returns ``key``, leaf, subroot, root, proof_sha256 (digest of all digests beside the path),
    folded_root (from the received digest and the proof), verified (whether that is the root) and,
    if asked for, the ``path`` itself. A block is ``height`` levels high. An empty table gives no rows.
    """
    leaf = leaf_digest(*columns)
    leaves = materialize(documents.select(
        F.coalesce(F.concat(F.lit(":"), F.col(tree).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
        leaf.alias("digest"), (leaf if received is None else received).alias("received")), "manifest-leaves")
    placed = global_position(leaves, ["tree", "key", "digest"])
    sizes = placed.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    nodes = materialize(placed.join(sizes, "tree").withColumn("at", F.col("position") - F.col("first")).drop("position", "first"), "manifest-rows")

    levels = _climb(nodes, height)
    subroots = materialize(global_position(levels[-1].select(F.col("tree").alias("name"), "digest"), ["name"]), "manifest-subroots")
    over = _climb(subroots.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("at"), F.lit(subroots.count()).cast("long").alias("n"), "digest"), height)
    no_path = F.array().cast(PATH).alias("path")
    root = over[-1].select("tree", "at", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), no_path)
    outer = (_descend(over, root, height).join(subroots.withColumn("at", F.col("position") - 1), "at")
             .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("digest").alias("subroot"), "root", "path"))

    def finish(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        group, top = group.sort_values("at"), above.iloc[0]
        known = levels_of(group, height)
        beyond = [(x["left"], x["right"]) for x in top["path"]]
        rest = "".join(left + right for left, right in beyond)
        paths = [path_of(known, i) for i in range(len(group))]
        out = pd.DataFrame({
            "key": group["key"].tolist(), "leaf": group["digest"].tolist(), "subroot": top["subroot"], "root": top["root"],
            "proof_sha256": [digest("".join(a + b for a, b in p) + rest) for p in paths],
            "folded_root": [fold(x, p + beyond) for x, p in zip(group["received"], paths)]})
        if with_paths:
            out["path"] = [[{"left": a, "right": b} for a, b in p + beyond] for p in paths]
        return out

    schema = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proved = _with_outer(nodes.withColumn("key", F.col("key").cast("string")), _descend(levels[1:], outer, height), height, finish,
                         schema + f", path {PATH}" * with_paths)
    return proved.select(F.col("key").cast(documents.schema[key].dataType).alias(key), *proved.columns[1:6],
                         (F.col("folded_root") == F.col("root")).alias("verified"), *proved.columns[6:])
