"""Removal of long passages that stand more than once in a corpus.

Every byte inside a string of a given length that also starts elsewhere goes.
Equal strings are neighbours in the sorted order of all suffixes, which is found
by deep-shallow sorting: a multikey quicksort orders suffixes by their first
bytes, and blind tries order those that agree for longer.

Only suffixes that may have an equal are sorted, and each sort is one bounded
group.  A suffix belongs to the least hash among the shorter strings ("grams")
inside its first bytes, so equal strings have the same one.  Neighbouring
suffixes that belong to the same gram form a piece of text.  Pieces whose hash occurs
once are done; equal pieces are counted and only one of them is sorted.  Where
very many different pieces share a hash, their strings are counted one by one by
a hash of the whole string, which Spark sums up in every task first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import stored
from tillsight.llm.words import mix

#: Different pieces that are sorted together at most.
GROUP = 1000
#: Bytes that the quicksort compares, and how many it takes as one character.
SHALLOW, WIDE = 16, 8
_BASE = 0xD6E8FEB86659FD93
_BYTE = np.random.default_rng(400).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Hashes:
    """Hashes of any part of some bytes, from sums over their beginnings."""

    power, inverse = _powers(_BASE, 0), _powers(_BASE, 0)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(self.power):
            Hashes.power = _powers(_BASE, len(data) + 1)
            Hashes.inverse = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self.power[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hashes of the parts of ``size`` bytes from ``start`` on."""
        return mix((self.sums[start + size] - self.sums[start]) * self.inverse[start] + np.uint64(7) * np.uint64(size))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:len(values) - step], values[step:])
        have += step
    return values


def pieces(data: np.ndarray, length: int, window: int = 1 << 18) -> np.ndarray:
    """Columns start, suffixes, key and print of the pieces of one text, ``window`` suffixes at a time."""
    out = [np.empty((4, 0), np.int64)]
    place = np.uint64((1 << (window + length).bit_length()) - 1)
    for at in range(0, len(data) - length + 1, window):
        hashes = Hashes(data[at:at + window + length - 1])
        gram = length // 2
        grams = hashes(np.arange(len(hashes.sums) - gram), gram)
        # the last bits hold the place, so that of equal grams the first counts
        least = _least(grams & ~place | np.arange(len(grams), dtype=np.uint64), length - gram + 1) & place
        first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        count = np.diff(np.append(first, len(least)))
        out.append(np.stack((first + at, count, grams[least[first]].view(np.int64),
                             hashes(first, count + length - 1).view(np.int64))))
    return np.concatenate(out, 1)


def _blind_trie(strings: list[bytes]) -> Iterator[list[int]]:
    """The strings' numbers in sorted order, equal strings together.

    An inner node holds the place of a byte and a child for each value of it;
    bytes between the places are not looked at on the way down.  The leaf at
    the end tells where a string leaves the path.
    """
    size = len(strings[0])
    root: tuple = (strings[0], [0])
    for k, text in enumerate(strings[1:], 1):
        node = root
        while isinstance(node[1], dict):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        differ = int.from_bytes(node[0], "big") ^ int.from_bytes(text, "big")
        if not differ:
            node[1].append(k)
            continue
        place = size - (differ.bit_length() + 7) // 8
        above, node, other = None, root, node[0]
        while isinstance(node[1], dict) and node[0] < place:
            above, node = node, node[1][text[node[0]]]
        leaf = (text, [k])
        if isinstance(node[1], dict) and node[0] == place:
            node[1][text[place]] = leaf
            continue
        node = (place, {other[place]: node, text[place]: leaf})
        if above:
            above[1][text[above[0]]] = node
        else:
            root = node
    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node[1], dict):
            stack.extend(node[1][c] for c in sorted(node[1], reverse=True))
        else:
            yield node[1]


def sorted_suffixes(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int]]]:
    """All (text, start) with ``length`` bytes to come, sorted by these bytes, equal ones together."""
    stack = [([(t, at) for t, text in enumerate(texts) for at in range(len(text) - length + 1)], 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) == 1:
            yield group
        elif len(group) == 2:
            first, second = (texts[t][at:at + length] for t, at in group)
            yield from [group] if first == second else [[g] for g in (group if first < second else group[::-1])]
        elif depth >= min(SHALLOW, length):
            for same in _blind_trie([texts[t][at:at + length] for t, at in group]):
                yield [group[k] for k in same]
        elif group:
            end = min(depth + WIDE, length)
            chars = [texts[t][at + depth:at + end] for t, at in group]
            pivot = chars[len(chars) // 2]
            stack += (([g for g, c in zip(group, chars, strict=True) if c > pivot], depth),
                      ([g for g, c in zip(group, chars, strict=True) if c == pivot], end),
                      ([g for g, c in zip(group, chars, strict=True) if c < pivot], depth))


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order; those that touch or overlap become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _repeated(table: pa.Table, length: int) -> pa.Table:
    """Spans that recur among the pieces of one group."""
    many = table["many"].to_pylist()
    found: dict[int, list[tuple[int, int]]] = {}
    for same in sorted_suffixes(table["piece"].to_pylist(), length):
        if len(same) > 1:
            for k, at in same:
                if not many[k]:   # the others are known to go as a whole
                    found.setdefault(k, []).append((at, at + length))
    rows = [(k, *span) for k, spans in found.items() for span in _joined(spans)]
    who, start, end = (np.array([r[i] for r in rows], np.int64) for i in range(3))
    out = table.select(["doc_id", "mark"]).take(pa.array(who))
    start, end = start + table["start"].to_numpy()[who], end + table["start"].to_numpy()[who]
    return out.append_column("start", pa.array(start)).append_column("end", pa.array(end))


_SPANS = "array<struct<start: long, end: long>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _kept(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    ends = [0, *(end for _, end in spans)]
    return b"".join(data[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(data)], strict=True))


def _pairs(spans: list[dict] | None) -> list[tuple[int, int]]:
    return [(s["start"], s["end"]) for s in spans or ()]


def _examined(docs: DataFrame, work: DataFrame, length: int) -> DataFrame:
    """Finished documents, and the pieces and strings to sort or count of the others.

    ``known`` spans go in any case.  ``asked`` pieces are given out as text, or
    as a hash for each string where their group is too large (``hot``).
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("mark", pa.int64()), ("n_bytes", pa.int64()), ("removed", _SPANS_TYPE),
        ("kept", pa.binary()), ("open", pa.bool_()),
        ("pieces", pa.list_(pa.struct([("key", pa.int64()), ("start", pa.int64()), ("many", pa.bool_()),
                                       ("piece", pa.binary())]))),
        ("strings", pa.list_(pa.struct([("key", pa.int64()), ("print", pa.int64()), ("start", pa.int64()),
                                        ("many", pa.bool_())])))])

    def one(doc_id, mark, text, known, asked) -> dict:
        data, spans = (text or "").encode("utf-8", "surrogatepass"), _joined(_pairs(known))
        sort, count = [], []
        for a in asked or ():
            start, size = a["start"], a["n"] + length - 1
            if a["hot"]:
                hashes = Hashes(np.frombuffer(data, np.uint8, size, start))
                at = np.arange(a["n"])
                strings = hashes(at, length).view(np.int64).tolist()
                keys = hashes(at, length // 2).view(np.int64).tolist()
                count += ({"key": k, "print": s, "start": start + i, "many": a["many"]}
                          for i, (k, s) in enumerate(zip(keys, strings, strict=True)))
            else:
                sort.append({"key": a["key"], "start": start, "many": a["many"], "piece": data[start:start + size]})
        is_open = any(not a["many"] for a in asked or ())
        return {"doc_id": doc_id, "mark": mark, "n_bytes": len(data), "removed": spans, "open": is_open,
                "kept": data if is_open else _kept(data, spans), "pieces": sort, "strings": count}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                columns = (c.to_pylist() for c in batch.slice(at, 500).columns)
                yield pa.RecordBatch.from_pylist([one(*row) for row in zip(*columns, strict=True)], schema)

    same = docs["doc_id"].eqNullSafe(work["id"]) & (docs["mark"] == work["of"])
    return docs.join(work, same, "left").select(docs["doc_id"], docs["mark"], "text", "known", "asked").mapInArrow(
        run, f"doc_id long, mark long, n_bytes long, removed {_SPANS}, kept binary, open boolean, "
             "pieces array<struct<key: long, start: long, many: boolean, piece: binary>>, "
             "strings array<struct<key: long, print: long, start: long, many: boolean>>")


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` (doc_id, text, ...) without passages of ``length`` or more bytes that stand elsewhere, too.

    Texts are taken as UTF-8.  A byte goes if a string of ``length`` bytes
    around it also starts at another place, in the same document or another;
    every occurrence goes, the first included.  Returns for each row doc_id,
    ``n_bytes``, the ``removed`` spans (start, end) and the ``kept`` bytes.
    Null texts are empty and shorter ones never change.  Repeated rows count as
    copies, with or without a doc_id.  Further columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pieces(np.frombuffer((t or "").encode("utf-8", "surrogatepass"), np.uint8), length)
                     for t in batch["text"].to_pylist()]
            ends = pa.array(np.cumsum([0, *(p.shape[1] for p in found)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["mark"], pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                    [pa.array(c) for c in np.concatenate([np.empty((4, 0), np.int64), *found], 1)],
                    ["start", "n", "key", "print"]))], ["doc_id", "mark", "cuts"])

    all_pieces = stored(docs.mapInArrow(
        cut, "doc_id long, mark long, cuts array<struct<start: long, n: long, key: long, print: long>>"), "pieces")
    flat = all_pieces.selectExpr("doc_id", "mark", "inline(cuts)")
    again = flat.groupBy("key").agg(F.count("*").alias("all")).filter("all > 1").select("key")
    again = stored(again, "keys")   # then Spark can split the join where a key has very many pieces
    met = stored(flat.join(again, "key"), "met")

    kinds = stored(met.groupBy("key", "print").agg(
        F.count("*").alias("all"), F.min(F.struct("doc_id", "mark", "start", "n")).alias("first")), "kinds")
    several = kinds.groupBy("key").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    known = met.join(kinds.filter("all > 1").select("key", "print"), ["key", "print"]).select(
        "doc_id", "mark", F.struct("start", (F.col("start") + F.col("n") + length - 1).alias("end")).alias("known"))
    asked = kinds.join(several, "key").select("first.doc_id", "first.mark", F.struct(
        "first.start", "first.n", "key", (F.col("all") > 1).alias("many"), (F.col("kinds") > GROUP).alias("hot"))
        .alias("asked"))
    work = known.unionByName(asked, allowMissingColumns=True).groupBy(
        F.col("doc_id").alias("id"), F.col("mark").alias("of")).agg(
        F.collect_list("known").alias("known"), F.collect_list("asked").alias("asked"))
    seen = stored(_examined(docs, work, length), "examined")

    sort = seen.selectExpr("doc_id", "mark", "inline(pieces)")
    spans = sort.groupBy("key").applyInArrow(lambda t: _repeated(t, length), "doc_id long, mark long, start long, end long")
    strings = seen.selectExpr("doc_id", "mark", "inline(strings)")
    twice = strings.groupBy("key", "print").agg(F.count("*").alias("all")).filter("all > 1").drop("all")
    counted = strings.filter("not many").join(twice, ["key", "print"]).select(
        "doc_id", "mark", "start", (F.col("start") + length).alias("end"))
    found = spans.union(counted).groupBy(F.col("doc_id").alias("id"), F.col("mark").alias("of")).agg(
        F.collect_list(F.struct("start", "end")).alias("found"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_joined(_pairs(a) + _pairs(b)) for a, b in zip(
                batch["removed"].to_pylist(), batch["found"].to_pylist(), strict=True)]
            kept = [_kept(data, s) for data, s in zip(batch["kept"].to_pylist(), spans, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(spans, _SPANS_TYPE),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    columns = ("doc_id", "n_bytes", "removed", "kept")
    rest = seen.filter("open").select("mark", *columns)
    rest = rest.join(found, rest["doc_id"].eqNullSafe(found["id"]) & (rest["mark"] == found["of"]), "left").select(
        *columns, "found").mapInArrow(finish, f"doc_id long, n_bytes long, removed {_SPANS}, kept binary")
    return seen.filter("not open").select(*columns).union(rest)


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """What is removed from each document as a passage of 400 bytes or more that stands elsewhere, too."""
    found = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), 400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
