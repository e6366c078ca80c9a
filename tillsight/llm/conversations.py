"""Repair of conversations whose turns are missing, empty, repeated, cut off or misattributed.

A whole conversation is empty, or alternates between user and assistant, starts
with the user, ends with the assistant, and may open with one system message.
Each message can be kept, given to the other speaker or deleted, and empty
messages can be inserted.  The cheapest edits are the shortest path through a
lattice of (messages read, last speaker), searched from both ends.

A conversation streams through one task in order of its turns.  The task holds
one letter for each message, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1   # costs; CUT_OFF is added where a cut-off text stays
ORDER = ("turn", "role", "text")

# last speaker: none yet, system, user, assistant
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}


def _keeps(last: int, initial: str) -> int | None:
    """The last speaker after a message by ``initial`` is kept, or None if it can't stand there."""
    if initial == "s" and last == _NONE:
        return _SYSTEM
    now = _NEXT[last]
    return now if initial == _NAMES[now][0] else None


def _edits(codes: str, at: int, last: int) -> Iterator[tuple[str, int, int, int]]:
    """(edit, cost, messages read, last speaker) of every edit at a node, by letter."""
    code = codes[at:at + 1]
    if code:
        yield "D", DELETE, at + 1, last
    yield "I", INSERT, at, _NEXT[last]
    if code and code != "-":
        extra = CUT_OFF if code.isupper() else 0
        kept = _keeps(last, code.lower())
        if kept is not None:
            yield "K", KEEP + extra, at + 1, kept
        yield "R", REROLE + extra, at + 1, _NEXT[last]


def _edits_into(codes: str, at: int, last: int) -> Iterator[tuple[int, int, int]]:
    """(cost, messages read, last speaker) of every node with an edit that leads here."""
    for before in range(4):
        for start in {at, max(at - 1, 0)}:
            for _, cost, to, now in _edits(codes, start, before):
                if (to, now) == (at, last):
                    yield cost, start, before


def least_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones the least in ASCII order.

    ``codes`` has a letter for each message: its speaker's initial (another
    letter if it can't be kept), in upper case if the text is cut off, or ``-``
    if the message must go.  Two searches settle nodes from the start and from
    the ends.  They go on until no path of the least cost can be missing, so
    that every crossing from one side to the other is known.
    """
    ends = [(len(codes), _NONE), (len(codes), _ASSISTANT)]
    heaps = [[(0, (0, _NONE))], [(0, end) for end in ends]]
    seen: list[dict] = [{(0, _NONE): 0}, dict.fromkeys(ends, 0)]
    done: list[dict] = [{}, {}]
    best = DELETE * len(codes)
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side][node] = cost
        if node in seen[1 - side]:
            best = min(best, cost + seen[1 - side][node])
        steps = ((c, (i, s)) for c, i, s in _edits_into(codes, *node)) if side else (
            (c, (i, s)) for _, c, i, s in _edits(codes, *node))
        for more, other in steps:
            if cost + more < seen[side].get(other, best + 1):
                seen[side][other] = cost + more
                heappush(heaps[side], (cost + more, other))

    there, back = done[0], done[1] | dict.fromkeys(ends, 0)
    good: set = set()   # nodes before a crossing on a cheapest path

    def leads_on(node: tuple[int, int], cost: int) -> bool:
        return cost + back.get(node, best + 1) == best or node in good and there[node] == cost

    for node in sorted(there, key=lambda n: (-n[0], -there[n])):
        if any(leads_on((i, s), there[node] + c) for _, c, i, s in _edits(codes, *node)):
            good.add(node)
    node, cost, letters = (0, _NONE), 0, []
    while node not in ends or cost < best:
        edit, more, *to = next(e for e in _edits(codes, *node) if leads_on(tuple(e[2:]), cost + e[1]))
        node, cost = tuple(to), cost + more
        letters.append(edit)
    return best, "".join(letters)


_known_edits = lru_cache(1 << 14)(least_edits)   # short conversations often have the same letters


class _Conversation:
    """What is counted of one conversation while its messages pass by in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.codes, self.seen = conv_id, [], set()
        self.first = self.turn = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.initial: str | None = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        initial, said = role[:1], text.rstrip(SPACE)
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        mark = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        code = initial if initial and initial in "sua" else "x"
        if not said:
            self.blank += 1
            code = "-"
        elif mark in self.seen:
            self.duplicate += 1
            code = "-"
        elif said[-1] not in ".!?":
            self.truncated += 1
            code = code.upper()
        self.seen.add(mark)
        self.codes.append(code)

    def row(self) -> tuple:
        codes = "".join(self.codes)
        cost, audit = (_known_edits if len(codes) <= 32 else least_edits)(codes)
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit


_AUDIT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
_MESSAGES = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)


def _messages(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                       *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))


def conversation_audits(rows: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``rows`` (conv_id, turn, role, text).

    Messages are ordered by turn (nulls first), then role and text.  The first
    fault of a message counts: ``blank`` (only white space), ``duplicate``
    (same role and text earlier in the conversation) or ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end).  ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours that may not follow each other.  ``audit`` has a
    letter for each edit: K keep, R give to the other speaker, D delete,
    I insert.  A null role or text counts as one blank; messages without
    conv_id form one conversation.  An empty table gives no rows; further
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, out = None, []
        for batch in batches:
            for conv_id, *message in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or conv_id != now.conv_id:
                    if now:
                        out.append(now.row())
                    now = _Conversation(conv_id)
                now.add(*message)
            yield _batch(out, _AUDIT)
            out = []
        if now:
            yield _batch([now.row()], _AUDIT)

    return (_messages(rows).repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
            .mapInArrow(run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                             "cost long, audit string"))


def repaired_conversations(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The messages (conv_id, place, role, text) after the edits that ``audits`` has for ``rows``.

    Each conversation lies whole and in order in one partition; ``place``
    counts from 0.  A conversation whose messages are all deleted has no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, at, last, place, out = None, "", 0, _NONE, 0, []

        def put(role: str | None, text: str) -> None:
            nonlocal last, place
            last = _keeps(last, role[:1]) if role else _NEXT[last]
            out.append((conv_id, place, role or _NAMES[last], text))
            place += 1

        def inserts() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                put(None, "")
                at += 1

        for batch in batches:
            for conv, audit, _, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if audit is not None:   # comes before the messages of its conversation
                    inserts()
                    conv_id, edits, at, last, place = conv, audit, 0, _NONE, 0
                    continue
                inserts()
                if edits[at] != "D":
                    put(role if edits[at] == "K" else None, text)
                at += 1
            yield _batch(out, _MESSAGES)
            out.clear()
        inserts()
        yield _batch(out, _MESSAGES)

    messages = _messages(rows).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conv_id", "audit")
    return (heads.unionByName(messages, allowMissingColumns=True).select("conv_id", "audit", *ORDER)
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
            .mapInArrow(run, "conv_id long, place long, role string, text string"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; takes ``repaired_conversations``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
        conv_id, digest, out = None, None, []
        for batch in batches:
            for conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if digest:
                        out.append((conv_id, digest.hexdigest()))
                    conv_id, digest = conv, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield _batch(out, schema)
            out = []
        if digest:
            yield _batch([(conv_id, digest.hexdigest())], schema)

    return messages.mapInArrow(run, "conv_id long, sha256 string")
