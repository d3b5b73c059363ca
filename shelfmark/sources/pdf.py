"""Extract the text layer of a simple PDF, page by page.

Supports classic ``xref`` tables, uncompressed or Flate-encoded content and single-byte fonts. Anything
else raises ``UnreadablePdf`` with the reason, so the caller can fall back to a layout model.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

# Takes a file's bytes and returns the text of each page, or raises ``UnreadablePdf``.
PdfReader = Callable[[bytes], list[str]]

# Maps PDF font encodings to Python codecs.
CODECS = {"/WinAnsiEncoding": "cp1252", "/MacRomanEncoding": "mac_roman"}

# Backslash escapes in literal strings; an escaped newline is a line continuation.
ESCAPES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}

TOKEN_PATTERN = re.compile(
    rb"""(?:[\s\0]|%[^\r\n]*)*+
    (?: \((?P<string>(?:[^\\()]++|\\.)*+)\) | (?P<nested>\() | (?P<open><<|\[) | (?P<close>>>|\])
      | <(?P<hex>[\s0-9A-Fa-f]*)> | (?P<pointer>\d+)\s+\d+\s+R\b | (?P<number>[-+]?(?:\d+\.?\d*|\.\d+))
      | (?P<name>/[^\s\0()<>\[\]{}/%]*) | (?P<keyword>[^\s\0()<>\[\]{}/%]+) | (?P<end>\Z) )""",
    re.VERBOSE | re.DOTALL,
)
ESCAPE_PATTERN = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.DOTALL)
PARENTHESIS_PATTERN = re.compile(rb"\\.|[()]", re.DOTALL)
OBJECT_START_PATTERN = re.compile(rb"\s*(\d+)\s+\d+\s+obj")
XREF_SECTION_PATTERN = re.compile(rb"\s*xref(.*?)trailer", re.DOTALL)
INLINE_IMAGE_END_PATTERN = re.compile(rb"\sEI(?=\s|\Z)")


class UnreadablePdf(Exception):
    """The PDF is corrupt or uses an unsupported feature that requires a layout model."""


class IndirectReference(NamedTuple):
    number: int


def page_texts(data: bytes) -> list[str]:
    """Extract the text of each page in page-tree order, inserting a newline at each line break."""
    try:
        document = _Document(data)
        return [
            _extract_text(document.content(page), document.codecs(page))
            for page in document.pages()
        ]
    except (
        ValueError,
        LookupError,
        TypeError,
        AttributeError,
        OverflowError,
        zlib.error,
    ) as error:
        raise UnreadablePdf(f"damaged: {error!r}") from error


def _parse_statements(
    data: bytes, position: int = 0
) -> Iterator[tuple[list, str, int]]:
    """Yield ``(operands, keyword, end offset)`` for each statement.

    PDF strings become bytes, names become str with the leading slash, arrays become lists and dictionaries dicts.
    """
    stack: list[list] = [[]]
    while (token := TOKEN_PATTERN.match(data, position)).lastgroup != "end":
        kind, position = token.lastgroup, token.end()
        value: Any = token[kind]
        if kind == "nested":
            kind = "string"
            position = _find_string_end(data, position)
            value = data[token.end() : position - 1]
        if kind == "open":
            stack.append([])
        elif kind == "keyword" and len(stack) == 1:
            yield stack.pop(), value.decode("latin-1"), position
            stack.append([])
            position = (
                INLINE_IMAGE_END_PATTERN.search(data, position).end()
                if value == b"ID"
                else position
            )
        elif kind == "close":
            values = stack.pop()
            stack[-1].append(
                values if value == b"]" else dict(zip(values[::2], values[1::2]))
            )
        else:
            stack[-1].append(_parse_scalar(kind, value))


def _find_string_end(data: bytes, position: int) -> int:
    depth = 1
    for match in PARENTHESIS_PATTERN.finditer(data, position):
        depth += (match[0] == b"(") - (match[0] == b")")
        if depth == 0:
            return match.end()
    raise ValueError("a string is never closed")


def _parse_scalar(kind: str, raw: bytes) -> Any:
    if kind == "string":
        return ESCAPE_PATTERN.sub(_decode_escape, raw)
    if kind == "hex":
        digits = "".join(raw.decode().split())
        return bytes.fromhex(digits + "0" * (len(digits) % 2))
    if kind == "pointer":
        return IndirectReference(int(raw))
    return float(raw) if kind == "number" else raw.decode("latin-1")


def _decode_escape(escape: re.Match) -> bytes:
    octal, character = escape.groups()
    return bytes([int(octal, 8) % 256]) if octal else ESCAPES.get(character, character)


def _extract_text(content: bytes, codecs: dict[str, str]) -> str:
    parts, codec, current_y = [], "cp1252", None
    for operands, operator, _ in _parse_statements(content):
        if operator in ("T*", "'", '"') or (
            operator in ("Td", "TD") and operands[1] != 0
        ):
            parts.append("\n")
        elif operator == "Tm" and operands[5] != current_y:
            parts.append("\n")
            current_y = operands[5]
        elif operator == "Tf":
            codec = codecs.get(operands[0], codec)
        if operator in ("Tj", "TJ", "'", '"'):
            text_items = operands[-1] if operator == "TJ" else operands[-1:]
            parts.extend(
                item.decode(codec, "replace")
                for item in text_items
                if isinstance(item, bytes)
            )
    return "".join(parts)


class _Document:
    """Resolves PDF objects through the ``xref`` tables, using the latest entry for each object."""

    def __init__(self, data: bytes):
        self.data = data
        self.offsets = {}
        self.trailer = {}
        self.objects = {}
        xref_offset = int(data[data.rindex(b"startxref") :].split()[1])
        visited = set()
        while xref_offset is not None and xref_offset not in visited:
            visited.add(xref_offset)
            section = XREF_SECTION_PATTERN.match(data, int(xref_offset))
            if not section:
                raise UnreadablePdf("no classic xref table")
            object_number = 0
            for fields in filter(None, map(bytes.split, section[1].splitlines())):
                if len(fields) == 3:
                    self.offsets.setdefault(object_number, int(fields[0]))
                object_number = (
                    object_number + 1 if len(fields) == 3 else int(fields[0])
                )
            trailer = next(_parse_statements(data, section.end()), None)[0][0]
            self.trailer = {**trailer, **self.trailer}
            xref_offset = trailer.get("/Prev")
        if "/Encrypt" in self.trailer:
            raise UnreadablePdf("encrypted")

    def follow(self, value: Any) -> Any:
        """Resolve ``value`` if it is an indirect reference. Stream dictionaries store their data offset in ``start``."""
        if not isinstance(value, IndirectReference):
            return value
        if value not in self.objects:
            header = OBJECT_START_PATTERN.match(self.data, self.offsets[value.number])
            if not header or int(header[1]) != value.number:
                raise ValueError(f"object {value.number} is not at its offset")
            (obj, *_), keyword, end = next(
                _parse_statements(self.data, header.end()), None
            )
            if keyword == "stream":
                obj["start"] = self.data.index(b"\n", end) + 1
            self.objects[value] = obj
        return self.objects[value]

    def pages(self) -> Iterator[dict]:
        stack = [(self.follow(self.trailer["/Root"])["/Pages"], {})]
        visited = set()
        while stack:
            reference, resources = stack.pop()
            if reference in visited:
                raise ValueError("the page tree loops")
            visited.add(reference)
            node = {"/Resources": resources, **self.follow(reference)}
            if "/Kids" in node:
                stack.extend(
                    (child, node["/Resources"])
                    for child in reversed(self.follow(node["/Kids"]))
                )
            else:
                yield node

    def content(self, page: dict) -> bytes:
        streams = self.follow(page.get("/Contents", []))
        return b"\n".join(
            map(self._stream_data, streams if isinstance(streams, list) else [streams])
        )

    def codecs(self, page: dict) -> dict[str, str]:
        fonts = self.follow(self.follow(page["/Resources"]).get("/Font", {}))
        return {name: self._codec(self.follow(font)) for name, font in fonts.items()}

    def _codec(self, font: dict) -> str:
        encoding = self.follow(font.get("/Encoding", "/WinAnsiEncoding"))
        if isinstance(encoding, dict) and "/Differences" not in encoding:
            encoding = encoding.get("/BaseEncoding", "/WinAnsiEncoding")
        if isinstance(encoding, dict) or encoding not in CODECS:
            raise UnreadablePdf("a font has its own encoding")
        return CODECS[encoding]

    def _stream_data(self, reference: Any) -> bytes:
        stream = self.follow(reference)
        data = self.data[
            stream["start"] : stream["start"] + int(self.follow(stream["/Length"]))
        ]
        filters = self.follow(stream.get("/Filter", []))
        for name in filters if isinstance(filters, list) else [filters]:
            if name != "/FlateDecode":
                raise UnreadablePdf(f"content uses {name}")
            data = zlib.decompress(data)
        return data
