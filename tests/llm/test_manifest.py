"""Merkle manifests against a plain tree built in memory, with proofs of changed rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from coinledger.llm import manifest


def joined(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def value(v) -> str:
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def plain_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([joined(*last[i:i + 8]) for i in range(0, len(last), 8)])
    return levels


def plain_proof(levels: list[list[str]], k: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        start = k - k % 8
        steps.append(("".join(nodes[start:k]), "".join(nodes[k + 1:start + 8])))
        k //= 8
    return steps


def plain_manifest(rows: list[tuple]) -> dict:
    """Proofs by row id of rows ``(id, text, group)``: group root, root and steps."""
    key = lambda group: (group is not None, (group or "").encode())
    order = sorted({r[2] for r in rows}, key=key)
    groups = {g: sorted((r for r in rows if r[2] == g), key=lambda r: r[0]) for g in order}
    trees = {g: plain_levels([joined(value(r[0]), value(r[1])) for r in groups[g]]) for g in order}
    top = plain_levels([trees[g][-1][0] for g in order])
    return {r[0]: (trees[g][-1][0], top[-1][0], plain_proof(trees[g], k) + plain_proof(top, place))
            for place, g in enumerate(order) for k, r in enumerate(groups[g])}


def proofs_of(spark, rows: list[tuple], schema="id long, text string, `my.group` string, `doc.x` int"):
    leaves = spark.createDataFrame([(*r, 1) for r in rows], schema).repartition(3).select(
        "*", manifest.digest(F.col("id"), F.col("text")).alias("leaf"))
    return manifest.proofs(manifest.build_manifest(leaves, "my.group", "id", ["id", "doc.x"]))


@pytest.mark.parametrize("rows", [
    [(1, "only", "a")],
    [(i, None if i % 7 == 0 else "é" * (i % 5), [None, "a", "ß", "aa"][i * i % 4]) for i in range(90)],
    [(i, str(i), f"g{i}") for i in range(20)],
    # One group over several blocks, the last of them nearly empty.
    [(i, "", "hot" if i <= manifest.BLOCK * 2 else "b") for i in range(manifest.BLOCK * 2 + 30)],
])
def test_proofs_equal_a_plain_tree(spark, rows):
    want = plain_manifest(rows)
    got = proofs_of(spark, rows).withColumn("up", manifest.folded(F.col("leaf"), F.col("steps"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, [tuple(s) for s in r.steps]) == want[r.doc.id]
        assert r.up == r.root


def test_a_changed_row_leads_to_another_root(spark):
    found = proofs_of(spark, [(i, "Text", "a") for i in range(10)])
    changed = manifest.folded(manifest.digest(F.col("doc.id"), F.lit("text")), F.col("steps"))
    assert found.where(changed == F.col("root")).count() == 0


def test_empty_tables_repeated_rows_and_long_texts(spark):
    assert proofs_of(spark, []).collect() == []
    got = proofs_of(spark, [(1, "x", None), (1, "x", None), (None, "y" * 3_000_000, None)]).collect()
    assert len(got) == 3 and {r.root for r in got} == {got[0].subroot}


@pytest.mark.parametrize("leaves", [*range(1, 20), 63, 64, 65, 513])
def test_places_in_the_log(leaves):
    levels = manifest.levels_above(leaves)
    log = manifest.completion_log([str(i) for i in range(leaves)], levels)
    nodes, places = [str(i) for i in range(leaves)], []
    for level in range(levels + 1):
        found = manifest.log_places(level, leaves, levels).tolist()
        assert [log[p] for p in found] == nodes
        places += found
        nodes = [joined(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    assert sorted(places) == list(range(len(log)))


def test_registered_columns(spark, sf0001):
    rows = manifest.verified_documents(spark, sf0001)
    assert rows.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    kept = {r.verified: r["count"] for r in rows.groupBy("verified").count().collect()}
    assert 0.2 < kept[False] / (kept[False] + kept[True]) < 0.45
