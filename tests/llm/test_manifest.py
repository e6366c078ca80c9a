"""Merkle trees against a plain computation level by level."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from tillsight.llm.manifest import folded, merkle_proofs, row_digest, table_manifest


def plain_hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_proofs(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the leaves, and what stands before and after each leaf's path at every level."""
    nodes, at, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = k // 3 * 3
            proofs[leaf].append(("".join(nodes[run:k]), "".join(nodes[k + 1:run + 3])))
            at[leaf] = k // 3
        nodes = [plain_hash(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], proofs


def check(manifest, names):
    """Compare with the plain trees; ``names`` lists the trees in their order."""
    trees = {}
    # equal leaves stand in one run here
    for r in sorted(manifest, key=lambda r: (r.id is not None, r.id or 0, r.digest, *map(len, r.before[:1]))):
        trees.setdefault(r.source, []).append(r)
    plain = {s: plain_proofs([r.digest for r in rows]) for s, rows in trees.items()}
    root, upper = plain_proofs([plain[s][0] for s in names])
    assert set(names) == set(trees)
    for s, rows in trees.items():
        for r, proof in zip(rows, plain[s][1], strict=True):
            assert r.subroot == plain[s][0] and r.root == root == r.folded
            assert list(zip(r.before, r.after, strict=True)) == proof + upper[names.index(s)]


def test_trees_of_all_sizes(spark):
    # 800 leaves take two blocks of levels; the last block of 487 leaves holds one
    sizes = {None: 3, "a": 800, "b": 1, "é": 487, "z": 244}
    rows = [(k, s, plain_hash(str(k), str(s)), "other") for s, n in sizes.items() for k in range(n)]
    rows += [(None, "z", plain_hash("x"), None), (5, "z", plain_hash("x"), None), (5, "z", plain_hash("x"), None)]
    frame = spark.createDataFrame(rows, "id long, source string, digest string, size string")
    manifest = table_manifest(frame.repartition(7), "source", ["id"], "digest")
    assert manifest.columns[:4] == frame.columns
    check(manifest.withColumn("folded", folded("digest")).collect(), [None, "a", "b", "z", "é"])


def test_digest_of_a_row(spark):
    row = spark.createDataFrame([(7, None, "é:")], "a long, b string, c string").select(
        row_digest("a", "b", "c").alias("d")).first()
    assert row.d == plain_hash("1:7", "-", "3:é:")


def test_altered_row_fails(spark):
    frame = spark.createDataFrame([(k, "t", plain_hash(str(k))) for k in range(10)], "id long, t string, digest string")
    proofs = merkle_proofs(frame, "t", ["id"], "digest")
    wrong = F.when(F.col("id") == 4, plain_hash("9")).otherwise(F.col("digest"))
    failed = proofs.filter(folded(wrong) != F.col("root")).collect()
    assert [r.id for r in failed] == [4]


def test_empty_table(spark):
    frame = spark.createDataFrame([], "id long, t string, digest string")
    assert table_manifest(frame, "t", ["id"], "digest").count() == 0
