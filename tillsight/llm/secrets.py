"""Secrets in texts, also below layers of encoding.

A text is scanned for assigned credentials, cloud access keys and long
hexadecimal keys.  Then a worklist unwraps URL escapes, Unicode escapes, base64
and compressed data wherever they occur, scans every layer so found, and unwraps
it again until nothing new appears.  Spans always refer to the original text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import lzma
import re
import zlib
from collections.abc import Callable, Generator, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.spans import count_of_kind, spans_text

#: (kind, pattern, group that is measured, least length); kinds in the order of reports.
DETECTORS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = tuple(d[0] for d in DETECTORS)

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"\\(?:u\{([0-9A-Fa-f]{1,6})\}|u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
#: A run and the whole lines of such characters that follow it, up to the padding or the end line of a PEM block.
_BASE64 = re.compile(r"""[A-Za-z0-9+/_-]{16,}+(?:\r?\n[\x20\t]*+(?!-----)[A-Za-z0-9+/_-]++(?=[=\r\n"'<,;)]|\Z))*+={0,2}""")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
_UNPACKERS = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"x", zlib.decompressobj),
              (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ", lzma.LZMADecompressor))
#: Bytes of one unpacked piece, how far two pieces overlap, and the longest encoded run that one piece holds.
PIECE, OVERLAP, LONGEST_RUN = 1 << 22, 1 << 12, 1 << 24
_ENCODED = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=%\\{}\r\n"
_RUN, _STANDARD = _ENCODED[:66] + b"\r\n", bytes.maketrans(b"-_", b"+/")
_RUN_START = re.compile(rb"[A-Za-z0-9+/_-]{16,}")

Spans = set[tuple[int, int, int]]


class Layer:
    """A decoded text; ``begin`` and ``end`` place each character in the original text."""

    def __init__(self, text: str, begin: np.ndarray | None, end: np.ndarray | None):
        self.text, self.begin, self.end = text, begin, end

    def place(self, start: int, end: int) -> tuple[int, int]:
        if self.begin is None:
            return start, end
        return int(self.begin[start]), int(self.end[end - 1])


def _scan(layer: Layer) -> Spans:
    return {(*layer.place(m.start(), m.end())[:1], kind, layer.place(m.start(), m.end())[1])
            for kind, (_, pattern, group, least) in enumerate(DETECTORS)
            for m in pattern.finditer(layer.text) if m.end(group) - m.start(group) >= least}


def _substituted(layer: Layer, pattern: re.Pattern, decode) -> Iterator[Layer]:
    """The whole layer with every match of ``pattern`` decoded."""
    texts, begins, ends, at = [], [], [], 0
    whole = np.arange(len(layer.text) + 1)
    for m in pattern.finditer(layer.text):
        for text, start, end in ((layer.text[at:m.start()], None, None), *decode(m)):
            texts.append(text)
            begins.append(whole[at:m.start()] if start is None else np.full(len(text), start))
            ends.append(whole[at + 1:m.start() + 1] if start is None else np.full(len(text), end))
        at = m.end()
    if at:
        texts.append(layer.text[at:])
        begin = np.concatenate([*begins, whole[at:-1]])
        end = np.concatenate([*ends, whole[at + 1:]])
        if layer.begin is not None:
            begin, end = layer.begin[begin], layer.end[end - 1]
        yield Layer("".join(texts), begin, end)


def _url(m: re.Match) -> Iterator[tuple[str, int, int]]:
    data = bytes.fromhex(m[0].replace("%", ""))
    try:
        text = data.decode()
    except UnicodeDecodeError:
        text = data.decode("latin-1")
        data = None
    at = m.start()
    for c in text:
        size = 3 * (len(c.encode()) if data is not None else 1)
        yield c, at, at + size
        at += size


def _unicode(m: re.Match) -> Iterator[tuple[str, int, int]]:
    code = int(m[1] or m[2] or m[3], 16)
    yield chr(code) if code < 0x110000 else "\ufffd", m.start(), m.end()


def _readable(data: bytes) -> str | None:
    """The text that ``data`` encodes, or None if it is no text."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if text and all(c.isprintable() or c.isspace() for c in text) else None


def _inflated(source: Callable[[], Iterable[bytes]], unpacker: Callable) -> Iterator[bytes]:
    """The decompressed bytes of a source, in pieces."""
    tool = unpacker()
    try:
        for data in source():
            while not tool.eof:
                piece = tool.decompress(data, PIECE)
                data = getattr(tool, "unconsumed_tail", b"")
                if not piece:
                    break
                yield piece
    except (zlib.error, OSError, lzma.LZMAError, EOFError, ValueError):
        pass


def _from_base64(source: Callable[[], Iterable[bytes]], start: int) -> Iterator[bytes]:
    """The bytes that the base64 run at ``start`` of a source encodes, in pieces."""
    rest = b""
    for piece in source():
        if start >= len(piece):
            start -= len(piece)
            continue
        piece, start = piece[start:], 0
        after = piece.lstrip(_RUN)
        rest += piece[:len(piece) - len(after)].translate(_STANDARD, b"\r\n")
        if after:
            break
        whole = len(rest) // 4 * 4
        yield base64.b64decode(rest[:whole])
        rest = rest[whole:]
    rest = rest[:len(rest) - (len(rest) % 4 == 1)]
    yield base64.b64decode(rest + b"=" * (-len(rest) % 4))


def _unpacked(source: Callable[[], Iterable[bytes]], plain: bool = False) -> Iterator[bytes]:
    """Data without any of its layers of compression, in overlapping pieces.

    Data that has none yields nothing unless ``plain``.  Pieces keep a small text
    from filling the memory.  An encoded run at the end of a piece moves to the
    next one; one too long for that is decoded as a stream.
    """
    seen = set()
    while True:
        head = next(iter(source()), b"")
        unpacker = next((u for magic, u in _UNPACKERS if head.startswith(magic)), None)
        if unpacker is None or head in seen:   # data can unpack to itself
            break
        inner = partial(_inflated, source, unpacker)
        first = list(islice(inner(), 2))
        if not first:
            break
        seen.add(head)
        source = inner if len(first) > 1 else partial(list, first)
    if not seen and not plain:
        return
    kept, read, streamed = b"", 0, False
    for piece in source():
        kept += piece
        read += len(piece)
        end = len(kept.rstrip(_ENCODED))
        streamed = streamed and end == 0
        if len(kept) - end > LONGEST_RUN and not streamed:
            run = _RUN_START.search(kept, end)
            if run:
                yield from _unpacked(partial(_from_base64, source, read - len(kept) + run.start()), True)
            streamed = True
        if streamed:
            end = len(kept)
        if end > OVERLAP:
            yield kept[:end]
            kept = kept[end - OVERLAP:]
    yield kept


def _runs(m: re.Match) -> Generator[list[tuple[int, int]], bool, None]:
    """Places of the lines of each run that a match may hold; send whether the run could be decoded.

    Tools wrap at a fixed width, so lines between the first and the last are
    equally long.  Lines of a decoded run are not tried again.
    """
    lines = [x.span() for x in _LINE.finditer(m.string, m.start(), m.end())]
    size = [b - a for a, b in lines] + [0]
    at = 0
    while at < len(lines):
        last = at + 1
        while last < len(lines) and size[last] == size[at + 1]:
            last += 1
        longer = last + (last < len(lines) and size[last] < size[at + 1])
        for end in sorted({longer, last, last - 1, at + 1}, reverse=True):
            if end > at and size[at] >= 16 and (yield lines[at:end]):
                at = end
                break
        else:
            at += 1


def _encoded(layer: Layer) -> Iterator[Layer]:
    """Base64 runs of a layer, also over several lines, as text or as compressed text."""
    for m in _BASE64.finditer(layer.text):
        runs, decoded = _runs(m), None
        while True:
            try:
                lines = runs.send(decoded)
            except StopIteration:
                break
            decoded = False
            for found in _decoded(layer, lines, m.end()):
                decoded = True
                yield found


def _decoded(layer: Layer, lines: list[tuple[int, int]], stop: int) -> Iterator[Layer]:
    """The text in the base64 run that ``lines`` make up; its padding ends at ``stop`` if it has any."""
    run = "".join(layer.text[a:b] for a, b in lines).translate({45: 43, 95: 47})
    if len(run) % 4 == 1:
        return
    try:
        data = base64.b64decode(run + "=" * (-len(run) % 4))
    except binascii.Error:
        return
    end = lines[-1][1]
    if layer.text[end:stop].strip("=") == "":
        end = stop
    text = _readable(data)
    if text is not None:
        place = np.concatenate([np.arange(a, b) for a, b in lines])
        starts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)   # first bytes of characters
        ends = np.append(starts[1:], len(data))
        begin, until = place[starts * 4 // 3], place[np.minimum(-(-ends * 4 // 3), len(place)) - 1] + 1
        if layer.begin is not None:
            begin, until = layer.begin[begin], layer.end[until - 1]
        yield Layer(text, begin, until)
        return
    start, end = layer.place(lines[0][0], end)
    for piece in _unpacked(lambda: [data]):
        text = piece.decode("utf-8", "replace")
        yield Layer(text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text)))


def find_secrets(text: str) -> tuple[Spans, Spans]:
    """Spans (start, kind, end) of the text itself, and those of all its layers."""
    base = _scan(first := Layer(text, None, None))
    found, todo, seen = set(base), [iter([first])], set()
    while todo:
        layer = next(todo[-1], None)
        if layer is None:
            todo.pop()
            continue
        key = (hash(layer.text), len(layer.text), *(layer.place(0, len(layer.text)) if layer.text else ()))
        if key in seen:   # a layer that unwraps to itself, or was reached another way
            continue
        seen.add(key)
        if layer is not first:
            found |= _scan(layer)
        todo.append(_encoded(layer))
        if "%" in layer.text:
            todo.append(_substituted(layer, _URL, _url))
        if "\\" in layer.text:
            todo.append(_substituted(layer, _UNICODE, _unicode))
    return base, found


_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()),
                                   T.StructField("start", T.LongType()),
                                   T.StructField("end", T.LongType())]))
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@F.arrow_udf(T.StructType([T.StructField("base", _SPANS), T.StructField("all", _SPANS)]))
def _secrets(texts: pa.Array) -> pa.Array:
    columns = ([], [])
    for text in texts:
        for column, spans in zip(columns, find_secrets(text.as_py() or ""), strict=True):
            column.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(spans)])
    return pa.StructArray.from_arrays([pa.array(c, _ARROW) for c in columns], ["base", "all"])


def secret_spans(text: str | Column) -> Column:
    """Struct of two arrays of (kind, start, end): found in the text itself, and in all layers.

    Offsets count code points of the original text; a secret inside compressed
    data spans the whole encoded run.  A null or empty text has none.
    """
    return _secrets(text)


def secrets_of_documents(spark, sf_dir: str) -> DataFrame:
    """Number, digest and places of the secrets in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", secret_spans("text").alias("s"))
    return found.select(
        "doc_id", *(count_of_kind("s.base", k).alias(f"n_{k}") for k in KINDS),
        F.sha2(spans_text("s.base"), 256).alias("base_sha256"), spans_text("s.all").alias("spans"))
