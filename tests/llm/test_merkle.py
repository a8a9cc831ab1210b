"""Merkle manifests against trees built in plain Python. The rows are made up, some odd on purpose."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from kestrel.llm.merkle import document_manifest, folded, manifest, row_hash

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes, proofs):
    """Top of a tree; ``nodes`` are (hash, keys of the leaves below)."""
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for i, (_, keys) in enumerate(run):
                for key in keys:
                    proofs[key] += [h for j, (h, _) in enumerate(run) if j != i]
            above.append((digest(*[h for h, _ in run]), [k for _, keys in run for k in keys]))
        nodes = above
    return nodes[0]


def made_up(count):
    names = [None, "", "a", "é", "Z"] + [f"s{i:02}" for i in range(15)]
    rows = [(i, names[i % 20] if i % 3 else "hot", None if i % 7 == 0 else "en", i, f"Text {i} É", "x") for i in range(count)]
    return [*rows, (count, "alone", "en", 0, "", "x"), (count + 1, None, None, None, None, None)]


def test_proofs_match_a_tree_built_by_hand(spark, scratch):
    rows = made_up(900)  # the hot group has three levels
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in document_manifest(spark, scratch).collect()}
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((digest(*map(field, row[:5])), [row[0]]))
    proofs = defaultdict(list)
    tops = [climb(groups[name], proofs) for name in sorted(groups, key=lambda n: (n is not None, (n or "").encode()))]
    subroot = {key: top for top, keys in tops for key in keys}
    root = climb(tops, proofs)[0]
    assert len(got) == len(rows)
    for nodes in groups.values():
        for leaf, (key,) in nodes:
            r = got[key]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot[key], root, digest(*proofs[key]))
            assert r.verified == (r.folded_root == root)
    changed = {r.doc_id for r in got.values() if not r.verified}
    assert 100 < len(changed) < 300


def test_odd_tables(spark):
    rows = spark.createDataFrame([(None, "g"), (1, "g"), (1, "g"), (2, None)], "id long, g string")
    hashed = rows.withColumn("hash", row_hash(F.col("id"), F.col("g"))).withColumn("path", F.lit("kept out"))
    proven = manifest(hashed, "g", ["id"])
    assert proven.count() == 4
    assert proven.where(folded(F.col("hash"), F.col("path")) == F.col("root")).count() == 4
    assert proven.select("root").distinct().count() == 1
    assert manifest(hashed.limit(0), "g", ["id"]).count() == 0
    lone = manifest(hashed.where("id = 2"), "g", ["id"]).first()
    assert lone.path == [] and lone.hash == lone.subroot == lone.root
