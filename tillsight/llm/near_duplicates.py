"""Groups of near-duplicate documents by exact Jaccard similarity of word shingles.

The join is size-aware.  Two sets that reach the threshold differ in few
shingles, so

* small sets are enumerated: a set emits every subset that is left after
  removing as many shingles as a partner may differ by, and two similar small
  sets share such a subset;
* large sets are scanned through inverted lists: the hash range is cut into
  more blocks than two similar sets can differ in, and the content of each
  block is one entry, so at least one list holds both sets.  A block holds
  about five shingles: a passage that many documents share does not fill the
  lists as single shingles would.

The boundary between the two is the one of least cost for the sizes at hand.
Lists only propose candidates.  Documents with one common passage meet in them as
well, so the sketches of a list's documents are compared first: the number of
shingles in each of many hash ranges bounds how much two sets differ.  Every link
is decided on whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import stored
from tillsight.llm.words import LOWER, mix, text_words
from tillsight.operators.components import connected_components
from tillsight.operators.joins import spread_join

#: Sets up to this size may be enumerated; their shingles are kept beside the list entries.
SMALL = 24
#: Shingles and sets that one comparison task holds of each of two blocks.
BLOCK_SHINGLES, BLOCK_SETS = 250_000, 1000
#: Shingles for each range of a sketch, at most, and the number of ranges of a small set as a power of 2.
PER_RANGE, LEAST_RANGES = 8, 5
#: List entries that are matched together.
BUCKET = 500_000
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text is one shingle."""
    if not len(words):
        return words
    width = min(size, len(words))
    out = words[:len(words) - width + 1] + np.uint64(width)
    for k in range(1, width):
        out = mix(out) * np.uint64(3) + words[k:len(words) - width + 1 + k]
    return np.unique(mix(out))


def most_different(total: int, percent: int) -> int:
    """Shingles in which two linked sets of ``total`` shingles together can differ."""
    return total - 2 * -(-percent * total // (100 + percent))


def _totals(n: int, percent: int) -> range:
    """Sizes that a set of n shingles can have together with a linked one."""
    return range(n - (-percent * n // 100), n + 100 * n // percent + 1)


def _widths(limit: int) -> np.ndarray:
    out = [2]
    while out[-1] < limit:
        out.append(max(out[-1] + 1, out[-1] * 8 // 5))
    return np.array(out)


def list_entries(s: np.ndarray, percent: int, above: int = 0) -> np.ndarray:
    """Inverted-list entries of a set for partners with which it has over ``above`` shingles."""
    n = len(s)
    totals = [t for t in (_totals(n, percent)[0], *_totals(n, percent)[-2:]) if t > above]
    if not totals:
        return s[:0]
    # the difference bound rises with the total but for a step of one between odd and even
    low = most_different(max(above + 1, _totals(n, percent)[0]), percent)
    most = max(most_different(t, percent) for t in totals)
    widths = _widths(2 * most + 4)
    first, last = np.searchsorted(widths, [max(low, 1), most + 1])
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(s + _GOLD))))
    out, sparse = [], False
    for width in map(int, widths[first:last + 1]):
        cuts = np.searchsorted(s, (np.arange(1, width) * (2.0 ** 64 / width)).astype(np.uint64))
        cuts = np.concatenate(([0], cuts, [n]))
        full = cuts[1:] > cuts[:-1]
        block = np.arange(width, dtype=np.uint64) * _GOLD + np.uint64(width)
        out.append(mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(block))[full])
        sparse |= width - int(full.sum()) >= width - min(most, width - 1)
    if sparse:   # equal blocks may all be empty: such sets also meet in lists of single shingles
        out.append(mix(s[:n - (-(-percent * n // 100)) + 1] ^ _GOLD))
    return np.concatenate(out)


def subset_entries(s: np.ndarray, percent: int, most_total: int) -> np.ndarray:
    """Hashes of the subsets by which a small set meets partners up to a total size."""
    totals = [t for t in _totals(len(s), percent) if t <= most_total]
    if not totals:
        return s[:0]
    parts = mix(s + _GOLD)
    whole = parts.sum(dtype=np.uint64)
    gone = max(most_different(t, percent) for t in totals)
    left = [whole - np.uint64(sum(map(int, c)) % (1 << 64))
            for k in range(gone + 1) for c in combinations(parts, k)]
    return mix(np.array(left, np.uint64) ^ np.uint64(0x5EED))


def _lists(arrays: list[np.ndarray], kind: type = np.int64) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays or [np.empty(0, kind)]).view(kind)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def sketch(s: np.ndarray) -> np.ndarray:
    """Number of shingles (255 for more) in each of 2**k equal hash ranges; k rises with the size of the set."""
    power = max(LEAST_RANGES, (len(s) // PER_RANGE).bit_length())
    counts = np.bincount((s >> np.uint64(64 - power)).astype(np.int64), minlength=1 << power)
    return np.minimum(counts, 255).astype(np.uint8)


def _pieces(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def shingle_features(docs: DataFrame, size: int) -> DataFrame:
    """Per row: doc_id, number of shingles, 128-bit fingerprint, small sets, sketch."""
    def run(batches):
        for batch in _pieces(batches):
            sets = [shingles(w, size) for w in text_words(batch["text"].to_pylist(), LOWER)]
            prints = [(int(mix(s).sum(dtype=np.uint64)), int(mix(s ^ _GOLD).sum(dtype=np.uint64)))
                      for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(np.array([p[i] for p in prints], np.uint64).view(np.int64))
                  for i in (0, 1)),
                _lists([s if len(s) <= SMALL else s[:0] for s in sets]),
                pa.array([sketch(s).tobytes() for s in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "print_a", "print_b", "small", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, print_a long, print_b long, "
             "small array<long>, sketch binary")


def enumeration_bound(sizes: dict[int, int], percent: int) -> int:
    """The total size of two sets up to which subsets cost less than inverted lists.

    ``sizes`` counts the small sets by size.  A subset or list entry costs one
    row.  Lists of small sets have few blocks, some empty, and such sets also
    meet in lists of single shingles, where a pair costs a row as well.
    """
    def cost(bound: int) -> float:
        total, sparse = 0.0, 0.0
        for n, count in sizes.items():
            totals = _totals(n, percent)
            small = [most_different(t, percent) for t in totals if t <= bound]
            if small:
                total += count * sum(float(np.prod(range(n - k + 1, n + 1)) / np.prod(
                    range(1, k + 1))) for k in range(max(small) + 1))
            if totals[-1] > bound:
                width = most_different(totals[-1], percent) + 2
                total += count * width
                sparse += count * min(1.0, width * np.exp(-n / width)) ** 2
        return total + sparse ** 2 / 2

    most = SMALL + -(-percent * SMALL // 100)
    return min(range(0, most + 1), key=cost)


def _packed(ids: np.ndarray, entries: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """List entries of many documents, dealt into buckets by their hash: a row holds those of one bucket as bytes."""
    keys = np.concatenate([np.empty(0, np.uint64), *entries])
    owner = np.repeat(ids, list(map(len, entries)))
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    keys, owner = (keys // np.uint64(buckets)).astype(np.uint32)[order], owner[order]
    names, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts, len(keys))[1:]
    return pa.RecordBatch.from_arrays([pa.array(names), *(
        pa.array([x[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()) for x in (keys, owner))],
        ["bucket", "keys", "owners"])


_PACKED = "bucket long, keys binary, owners binary"


def _large_entries(docs: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """Packed entries of the large sets; of copies in one batch only the smallest doc_id sends any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches, 2000):
            batch = batch.sort_by("doc_id")
            sets: dict[int, tuple[int, np.ndarray]] = {}
            for doc_id, words in zip(batch["doc_id"].to_pylist(), text_words(batch["text"].to_pylist(), LOWER), strict=True):
                s = shingles(words, size)
                if len(s) > SMALL:
                    sets.setdefault(int(mix(s).sum(dtype=np.uint64)), (doc_id, s))
            yield _packed(np.array([i for i, _ in sets.values()], np.int64),
                          [list_entries(s, percent) for _, s in sets.values()], buckets)

    return docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null").mapInArrow(run, _PACKED)


def _small_entries(features: DataFrame, percent: int, bound: int, buckets: int) -> DataFrame:
    """Packed entries of the small sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            sets = [np.array(s, np.int64).view(np.uint64) for s in batch["small"].to_pylist()]
            yield _packed(batch["doc_id"].to_numpy(), [np.concatenate((
                subset_entries(s, percent, bound), list_entries(s, percent, bound))) for s in sets], buckets)

    return features.filter("doc_id is not null and size(small) > 0").select("doc_id", "small").mapInArrow(run, _PACKED)


def _entries(docs: DataFrame, features: DataFrame, left_out: DataFrame, size: int, percent: int, bound: int,
             buckets: int) -> DataFrame:
    """Packed entries of all sets but those of the documents in ``left_out`` (doc_id)."""
    docs, features = (rows.withColumn("doc_id", F.col("doc_id").cast("long")).join(left_out, "doc_id", "left_anti")
                      for rows in (docs.select("doc_id", "text"), features))
    return _large_entries(docs, size, percent, buckets).union(_small_entries(features, percent, bound, buckets))


def _strips(count: int, rows: int = 128) -> Iterator[slice]:
    """Rows of a square table in strips, so that only a strip needs wide numbers at a time."""
    return (slice(at, min(at + rows, count)) for at in range(0, count, rows))


def _common(lists: pa.ListArray) -> np.ndarray:
    """Number of common values of each two lists."""
    count = len(lists)
    owner = np.repeat(np.arange(count), lists.value_lengths().to_numpy(zero_copy_only=False))
    values, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    shared = np.bincount(column, minlength=len(values)) > 1
    keep = shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((count, count), np.int32)
    width = 1024
    for at in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [at, at + width])
        part = np.zeros((count, width), np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        for rows in _strips(count):
            common[rows] += (part[rows] @ part.T).astype(np.int32)
    return common


def _possible(table: pa.Table, percent: int) -> pa.Table:
    """Members that their sketches do not exclude from every link in the group.

    Two sets differ in at least as many shingles as their numbers of shingles by
    hash range do.  A longer sketch is summed up to the ranges of a shorter one.
    """
    table = table.sort_by("n")
    sizes = table["n"].to_numpy()
    counts = [np.frombuffer(x, np.uint8) for x in table["sketch"].to_pylist()]
    ranges = np.array(list(map(len, counts)))
    most = np.searchsorted(sizes, 100 * sizes // percent, "right")   # larger sets are not linked
    may = np.zeros(len(sizes), bool)
    for width in np.unique(ranges):
        first, last = np.searchsorted(ranges, [width, width + 1])
        rows = np.array([c.reshape(width, -1).sum(1, dtype=np.int32) for c in counts[first:most[last - 1]]])
        for i in range(first, last):
            others = slice(i + 1, most[i])
            differ = np.abs(rows[i + 1 - first:most[i] - first] - rows[i - first]).sum(1)
            total = sizes[i] + sizes[others]
            fits = differ <= total - 2 * -(-percent * total // (100 + percent))
            may[others] |= fits
            may[i] |= fits.any()
    return table.select(["doc_id", "pivot"]).filter(pa.array(may))


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """A spanning forest of the links among the sets of one comparison task."""
    ids, sizes = table["doc_id"].to_numpy(), table["n"].to_numpy()
    common = _common(table["shingles"].combine_chunks())
    links = np.empty(common.shape, bool)
    for rows in _strips(len(ids)):
        links[rows] = (100 + percent) * common[rows].astype(np.int64) >= percent * (sizes[rows, None] + sizes)
    by_rank = np.argsort(ids, kind="stable")
    label = np.argsort(by_rank)
    while True:
        new = np.concatenate([np.where(links[rows], label, label[rows, None]).min(1) for rows in _strips(len(ids))])
        if (new == label).all():
            break
        label = new
    root = ids[by_rank[label]]
    other = root != ids
    return pa.table({"a": ids[other], "b": root[other]})


def _met(table: pa.Table) -> pa.Table:
    """(doc_id, pivot) of the documents in a bucket that share an entry; pivot is the smallest with it."""
    keys, owners = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("keys", np.uint32), ("owners", np.int64)))
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    pivots = owners[np.flatnonzero(new)][np.cumsum(new) - 1]
    pairs = np.unique(np.stack((owners, pivots), 1)[owners > pivots], axis=0)
    return pa.table({"doc_id": pairs[:, 0], "pivot": pairs[:, 1]})


def _in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows of (doc_id, pivot) with their sets, dealt so that each two that may be linked meet.

    A group is cut into blocks of bounded size; ``i`` and ``j`` name two blocks.
    Linked sets have similar sizes, so a group of several blocks is first cut
    into bands of sizes, and each set goes to its own band and the next one.
    """
    def parts(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(
            F.count("*") / BLOCK_SETS)).alias("parts")).filter("parts > 1")

    sized = members.join(sets.select("doc_id", "n"), "doc_id")
    band = F.floor(F.log("n") / (1.0001 * log(100 / percent)))
    banded = (spread_join(sized, parts(sized, "pivot"), "pivot")
              .withColumn("band", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(-1).cast("long")))
                                            .otherwise(F.array(band, band + 1)))).drop("parts"))
    large = parts(banded.filter("band >= 0"), "pivot", "band").withColumn("group", F.xxhash64("pivot", "band"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    return (spread_join(banded.withColumn("group", F.xxhash64("pivot", "band")), large.select("group", "parts"),
                        "group")
            .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own)
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select("doc_id", "pivot", "band", F.least("own", "with").alias("i"),
                    F.greatest("own", "with").alias("j")).join(sets, "doc_id"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text, ...).

    Words are lower-cased (A-Z); a document's set holds its distinct shingles of
    ``size`` words, or the whole sequence if it has fewer.  Two documents are
    linked if their sets have a Jaccard similarity of ``percent`` / 100 or more;
    component_id is the smallest doc_id reachable over links.  A text that is
    null or has no word has no shingles and no links.  Rows without doc_id take
    the component of their text's copies, if any has an id.  Further columns of
    ``docs`` are ignored.

    Copies count as one set.  Sets that meet in a list are compared in blocks,
    within the group of the list's smallest document, so no task holds a whole
    group and pairs never become rows.
    """
    features = stored(shingle_features(docs, size), "shingles")
    sizes = {r[0]: r[1] for r in features.filter(F.size("small") > 0)
             .groupBy("n_shingles").count().collect()}   # at most SMALL rows
    bound = enumeration_bound(sizes, percent)
    # a set has about as many entries as it may have other shingles, for each of two widths
    total = (features.agg(F.sum("n_shingles")).first()[0] or 0) * (100 - percent) // 50
    buckets = 1 + total // BUCKET

    rows = features.select("doc_id", "n_shingles", F.struct("print_a", "print_b", "n_shingles").alias("print"))
    repeated = (rows.filter("n_shingles > 0").groupBy("print")
                .agg(F.min("doc_id").alias("node"), F.count("*").alias("rows")).filter("rows > 1"))
    classes = stored(spread_join(rows, repeated.select("print", "node"), "print")
                     .select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")), "classes")

    # copies of one text would meet in all their lists; only one of them sends entries
    copies = classes.filter("doc_id <> node").select("doc_id").distinct()
    only_copies = stored(copies.join(classes.filter("doc_id = node"), "doc_id", "left_anti"), "copies")
    met = _entries(docs, features, only_copies, size, percent, bound, buckets).groupBy("bucket").applyInArrow(
        _met, "doc_id long, pivot long").distinct()
    met = stored(met.join(copies, "doc_id", "left_anti"), "candidates")
    members = met.union(met.select("pivot", "pivot").distinct())

    sketches = features.select("doc_id", F.col("n_shingles").alias("n"), "sketch")
    members = stored(_in_blocks(members, sketches, percent).groupBy("pivot", "band", "i", "j").applyInArrow(
        lambda t: _possible(t, percent), "doc_id long, pivot long").distinct(), "members")

    def sets(batches):
        for batch in _pieces(batches):
            found = [shingles(w, size) for w in text_words(batch["text"].to_pylist(), LOWER)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in found], pa.int64()), _lists(found)],
                ["doc_id", "n", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    whole = stored(texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(
        sets, "doc_id long, n long, shingles array<long>"), "sets")
    edges = _in_blocks(members, whole, percent).groupBy("pivot", "band", "i", "j").applyInArrow(
        lambda t: _linked(t, percent), "a long, b long")

    joined = connected_components(edges, "a", "b")
    return classes.join(joined, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, similarity 0.85 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), 4, 85)
