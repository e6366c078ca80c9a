"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from heapq import heappop, heappush

from tillsight.llm.conversations import (
    conversation_audits, conversation_digests, least_edits, repaired_conversations)


def plain_least(codes: str) -> tuple[int, str]:
    """The least (cost, letters) by trying edits in order of both, speakers written out."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, said = heappop(heap)
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", said):
            return cost, audit
        if not re.fullmatch("(s?(ua)*u?)?", said):
            continue
        if len(said) <= 2 * len(codes) + 2:
            for who in "ua":
                heappush(heap, (cost + 2, audit + "I", at, said + who))
        if at < len(codes):
            heappush(heap, (cost + 3, audit + "D", at + 1, said))
            code = codes[at]
            if code != "-":
                extra = int(code.isupper())
                heappush(heap, (cost + extra, audit + "K", at + 1, said + code.lower()))
                for who in "ua":
                    heappush(heap, (cost + extra + 2, audit + "R", at + 1, said + who))


def test_least_edits_match_all_edits():
    for n in range(4):
        for codes in itertools.product("suaU-", repeat=n):
            assert least_edits("".join(codes)) == plain_least("".join(codes)), codes
    picks = random.Random(5)
    for _ in range(25):
        codes = "".join(picks.choice("suauauaSUAX-") for _ in range(picks.randrange(4, 6)))
        assert least_edits(codes) == plain_least(codes), codes


def test_long_conversation_takes_linear_time():
    cost, audit = least_edits("ua" * 20_000 + "u")
    assert cost == 2 and audit == "K" * 40_001 + "I"


SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def test_faults_and_repair(spark):
    # made-up chat turns
    rows = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hi?"), (1, 2, "user", "Hi?"), (1, 5, "user", "So!"),
            (1, 6, "assistant", "cut o"), (2, None, None, None), (None, 3, "user", "Who?"),
            (None, 4, "assistant", "Me. \n"), (3, 7, "", "x."), (3, 9, "tool", "\x0b")]
    picks = random.Random(3)
    picks.shuffle(rows)
    frame = spark.createDataFrame([(*r, "clashes") for r in rows], SCHEMA)
    audits = conversation_audits(frame)
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    # the second message is a copy and goes; the third user message is kept between inserted or changed ones
    assert got[1] == (2, 0, 1, 1, 2, *least_edits("su-uA"))
    assert got[2] == (0, 1, 0, 0, 0, 3, "D")
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[3] == (1, 1, 0, 0, 1, *least_edits("x-"))
    fixed = repaired_conversations(frame, audits)
    texts = {}
    for r in sorted(fixed.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    assert texts[None] == [("user", "Who?"), ("assistant", "Me. \n")] and 2 not in texts
    for messages in texts.values():
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in messages))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(fixed).collect()}
    assert digests == {k: hashlib.sha256("\n".join(f"{a}:{b}" for a, b in v).encode()).hexdigest()
                       for k, v in texts.items()}


def test_empty_table(spark):
    frame = spark.createDataFrame([], SCHEMA)
    audits = conversation_audits(frame)
    assert audits.count() == 0 and conversation_digests(repaired_conversations(frame, audits)).count() == 0
