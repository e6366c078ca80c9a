"""Merkle trees over table rows: a digest for each tree, and for each row the proof that it belongs there.

Rows of a tree are its leaves, in order; every :data:`FANOUT` neighbours have one
parent.  The trees are computed by time-forward processing.  Nodes are labelled
by (level, place), and every node waits in a priority queue for the digests that
its children send to its label.  A second sweep in reversed order sends each
node's proof down to its children.

A tree is cut into blocks of :data:`LEVELS` levels.  Within a block the queue is
a heap in a task; between blocks it is a stored table that Spark deals out by
label, so that a tree of any size is spread over all tasks.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tillsight.llm.tables import stored

FANOUT, LEVELS = 3, 5
SPAN = FANOUT ** LEVELS


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and the value; null as ``-``."""
    def part(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def forward(leaves: list[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """The digests that each node of a block gets from its children, by (level, place).

    ``levels`` is the height of the block; the block's own digest lies at
    ``(levels + 1, 0)``.
    """
    queue = [(1, at // FANOUT, at, digest) for at, digest in enumerate(leaves)]
    heapify(queue)
    got: dict[tuple[int, int], list[str]] = {}
    while queue:
        level, place, at, digest = heappop(queue)
        node = got.setdefault((level, place), [])
        node.append(digest)
        if level <= levels and not (queue and queue[0][:2] == (level, place)):
            heappush(queue, (level + 1, place // FANOUT, place, _joined(node)))
    return got


def _height(leaves: int) -> int:
    """Levels above the leaves of a tree within one block."""
    levels = 0
    while leaves > 1 and levels < LEVELS:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their place in the tree (``_at``) and its number of leaves (``_size``).

    Places are counted within the sorted ranges that Spark deals out, so a
    tree with most of the rows needs no task of its own.
    """
    ranges = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    line = stored(ranges.withColumn("_line", F.monotonically_increasing_id()), "leaves")
    line = line.withColumn("_range", F.shiftright("_line", 33))
    counts = line.groupBy(F.col(tree).alias("_tree"), F.col("_range").alias("_in")).agg(
        F.min("_line").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_tree")   # at most a row for each range
    before = whole.orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_tree", "_in", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first"))
                           .alias("_shift"), F.sum("_rows").over(whole).alias("_size"))
    return (line.join(counts, (F.col("_range") == F.col("_in")) & F.col(tree).eqNullSafe(F.col("_tree")))
            .withColumn("_at", F.col("_line") + F.col("_shift")).drop("_line", "_range", "_tree", "_in", "_shift"))


def _parents(nodes: DataFrame) -> DataFrame:
    """The nodes that stand :data:`LEVELS` levels higher, or the root of a smaller tree."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("_at")
        size = table["_size"][0].as_py()
        levels = _height(size)
        top = forward(table["_digest"].to_pylist(), levels)[levels + 1, 0][0]
        return pa.table({"_tree": table["_tree"][:1], "_at": pa.array([table["_at"][0].as_py() // SPAN]),
                         "_size": pa.array([-(-size // SPAN)]), "_digest": [top]})

    return (nodes.groupBy("_tree", F.floor(F.col("_at") / SPAN)).applyInArrow(
        run, nodes.select("_tree", "_at", "_size", "_digest").schema))


_LISTS = pa.list_(pa.string())


def _with_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their siblings at every level, given the proofs of their block's top node."""
    kept = [c for c in nodes.columns if c != "_block"]
    lists = ArrayType(StringType())
    schema = nodes.select(*kept).schema.add("before", lists).add("after", lists).add("root", "string")

    def run(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("_at").select(kept)
        levels = _height(block["_size"][0].as_py())
        got = forward(block["_digest"].to_pylist(), levels)
        proofs = {(levels + 1, 0, 0): (top["before"][0].as_py(), top["after"][0].as_py())}
        for level, place in sorted(got, reverse=True):
            if level <= levels:
                before, after = proofs[level + 1, place // FANOUT, place]
                node = got[level, place]
                for k in range(len(node)):
                    proofs[level, place, place * FANOUT + k] = (
                        ["".join(node[:k]), *before], ["".join(node[k + 1:]), *after])
        mine = [proofs[1, at // FANOUT, at] for at in range(block.num_rows)]
        for name, side in (("before", 0), ("after", 1)):
            block = block.append_column(name, pa.array([p[side] for p in mine], _LISTS))
        return block.append_column("root", pa.array([top["root"][0].as_py()] * block.num_rows, pa.string()))

    return (nodes.withColumn("_block", F.floor(F.col("_at") / SPAN)).groupBy("_tree", "_block")
            .cogroup(above.groupBy("_tree", "_at")).applyInArrow(run, schema))


def merkle_proofs(rows: DataFrame, tree: str, order: list[str], digest: str) -> DataFrame:
    """``rows`` with the ``root`` of their tree and their siblings ``before`` and ``after`` them.

    Column ``tree`` names each row's tree (null is one, too), ``order`` its
    place and ``digest`` its digest as text.  ``before`` and ``after`` have an
    entry for each level from the leaf up: the digests beside the path, empty
    for a lone node.  A tree of one row has its digest as root and no levels.
    Repeated rows are leaves of their own; ties in ``order`` are broken by
    digest.  An empty table gives no rows.  Other columns stay as they are;
    their names must not start with ``_`` or be those of the new ones.
    """
    leaves = stored(_numbered(rows, tree, [*order, digest]).withColumn("_tree", F.col(tree))
                    .withColumn("_digest", F.col(digest)), "leaves")
    passes = [leaves]
    while passes[-1].filter("_size > 1").limit(1).count():
        passes.append(stored(_parents(passes[-1]), "nodes"))
    none = F.array().cast("array<string>")
    proofs = passes.pop().withColumns({"before": none, "after": none, "root": F.col("_digest")})
    while passes:
        proofs = _with_proofs(passes.pop(), proofs)
        if passes:
            proofs = stored(proofs, "proofs")
    return proofs.drop("_tree", "_digest", "_at", "_size")


def folded(digest: str | Column, before: str = "before", after: str = "after") -> Column:
    """The root that follows from a digest and its siblings."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(F.arrays_zip(F.col(before).alias("before"), F.col(after).alias("after")), start,
                       lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def table_manifest(rows: DataFrame, tree: str, order: list[str], digest: str) -> DataFrame:
    """``rows`` with the root of their tree (``subroot``) and their proof up to one ``root`` over all trees.

    The trees' roots are the leaves of the upper tree, ordered by name (null
    first).  For everything else see :func:`merkle_proofs`.
    """
    within = stored(merkle_proofs(rows, tree, order, digest), "proofs")
    roots = within.select(F.lit(0).alias("all"), F.col(tree).alias("name"), F.col("root").alias("digest")).distinct()
    upper = merkle_proofs(roots, "all", ["name"], "digest").select(
        F.col("name").alias("_name"), F.col("before").alias("_before"), F.col("after").alias("_after"),
        F.col("root").alias("_root"))
    return (within.withColumnRenamed("root", "subroot").join(upper, F.col(tree).eqNullSafe(F.col("_name")))
            .withColumns({"before": F.concat("before", "_before"), "after": F.concat("after", "_after"),
                          "root": F.col("_root")}).drop("_name", "_before", "_after", "_root"))
