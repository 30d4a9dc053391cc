"""Manifest proofs against a tree that is built in one piece."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from salesline.llm.manifest import leaf_digest, prove

SCHEMA = "id bigint, source string, text string, root string, at string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def whole_tree(rows: list[tuple]) -> tuple[str, dict[str, str]]:
    """The root, and each leaf's subroot."""
    subroots, of_leaf = [], {}
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        leaves = [x for _, x in sorted((-1 if r[0] is None else r[0], digest(*map(written, r[:3]))) for r in rows if r[1] == source)]
        subroots.append(levels(leaves)[-1][0])
        of_leaf |= dict.fromkeys(leaves, subroots[-1])
    return levels(subroots)[-1][0], of_leaf


def check(spark, rows: list[tuple], **options):
    table = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(3)
    changed = leaf_digest("id", "source", F.when(F.col("id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    found = prove(table, columns=["id", "source", "text"], tree="source", key="id", received=changed, with_paths=True, **options).collect()
    root, of_leaf = whole_tree(rows)
    assert sorted(r.leaf for r in found) == sorted(digest(*map(written, r)) for r in rows)
    texts = {digest(*map(written, r)): r for r in rows}
    for r in found:
        node = r.leaf
        for left, right in r.path:
            node = digest(left, node, right)
        assert node == root == r.root and r.subroot == of_leaf[r.leaf]
        assert r.proof_sha256 == digest(*(left + right for left, right in r.path))
        id, _, text = texts[r.leaf]
        assert r.verified == (id is None or id % 5 != 0 or text is None or text == text.lower()) == (r.folded_root == root)


def test_proofs_of_trees_of_all_sizes(spark):
    """One hot source of several blocks, full and partly filled runs, lone leaves, nulls and repeated rows."""
    rows = [(i, "hot", f"Text {i}") for i in range(600)] + [(i, f"s{i % 30:02}", "é") for i in range(700, 1100)]
    rows += [(1, None, None), (2, None, "X"), (2, None, "X"), (None, "ü", "x"), (3, "", "")]
    check(spark, rows, height=1)
    check(spark, rows, height=2)
    check(spark, rows)


def test_one_row_and_no_rows(spark):
    check(spark, [(5, None, "One")])
    assert prove(spark.createDataFrame([], SCHEMA), columns=["id", "text"], tree="source", key="id").collect() == []
