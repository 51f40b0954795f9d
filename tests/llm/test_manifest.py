"""The Merkle manifest against a plain recursive tree, and the detection of changed rows."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from sparkwright.llm.manifest import build_manifest, fold, proof_digest, prove, row_digest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """Root of the nodes and the siblings on each one's path, joined."""
    proofs, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = nodes[at - at % 16:at - at % 16 + 16]
            proofs[i] += "".join(run[:at % 16] + run[at % 16 + 1:])
        nodes = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    key = lambda r: (r[0] is not None, (r[0] or "").encode())
    groups = []
    for _, own in groupby(sorted(rows, key=key), key):
        own = sorted((r[1] is not None, r[1] or 0, plain_leaf(*r)) for r in own)
        groups.append(([r[2] for r in own], *plain_tree([r[2] for r in own])))
    root, above = plain_tree([g[1] for g in groups])
    return sorted((leaf, subroot, root, h(proof + top)) for (leaves, subroot, proofs), top in zip(groups, above)
                  for leaf, proof in zip(leaves, proofs))


def manifest_of(frame):
    return build_manifest(frame.withColumn("leaf", row_digest("source", "doc_id", "text")), "source", "doc_id", "leaf")


ODD = [(None, 5, "null source"), ("", 6, "empty source"), ("é", None, None), ("é", 7, ""), ("Z", 1, "x" * 100_000)]
CASES = {
    "sources of many sizes": [(f"s{i}", j, f"text {j}é") for i, n in enumerate([1, 2, 15, 16, 17, 256, 257, 700]) for j in range(n)] + ODD,
    "repeated rows": [("a", 1, "same")] * 40 + ODD * 2,
    "more than sixteen sources": [(f"s{i:03}", 1, "t") for i in range(40)],
    "one row": [("a", 1, "only")],
    "no row": [],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_matches_a_plain_tree(spark, rows):
    manifest = manifest_of(spark.createDataFrame(rows, "source string, doc_id long, text string").repartition(5))
    proved = prove(manifest).select("leaf", "subroot", fold("leaf", "path").alias("root"), proof_digest("path").alias("proof"))
    got = sorted(map(tuple, proved.collect()))
    assert got == (plain_manifest(rows) if rows else [])
    assert {r[2] for r in got} == ({manifest.root} if rows else set())


def test_a_few_requests_are_proved_alone_and_changes_show(spark):
    rows = [(f"s{i % 3}", i, f"Text {i}", i, "kept") for i in range(600)]
    frame = spark.createDataFrame(rows, "source string, doc_id long, text string, rank int, `a.b` string")
    manifest = manifest_of(frame)
    leaves = manifest.groups.leaves
    proved = prove(manifest, leaves.where("row.doc_id IN (7, 8, 599)"))
    changed = proved.withColumn("now", row_digest("source", "doc_id", F.when(F.col("doc_id") != 8, F.col("text")).otherwise("text 8")))
    got = {r.doc_id: (r.root == manifest.root, r.rank, r["a.b"]) for r in changed.withColumn("root", fold("now", "path")).collect()}
    assert got == {7: (True, 7, "kept"), 8: (False, 8, "kept"), 599: (True, 599, "kept")}
