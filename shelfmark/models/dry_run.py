"""Stub layout, cleaning and embedding models for dry-running a build without incurring model costs."""

from __future__ import annotations

import json
import uuid
from itertools import groupby
from operator import itemgetter

from shelfmark.functions.prompts import CLEANING_PROMPT
from shelfmark.functions.text import HEADING_PREFIXES, PAGE_BREAK, WHITESPACE
from shelfmark.models.hashing import HashingEmbedder
from shelfmark.models.hosted import RequestRefused
from shelfmark.sources.pdf import UnreadablePdf, page_texts

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
SCANNED_PAGE = "Scanned page"


def first_line_layout(content: bytes) -> list[dict]:
    """Parse each page's first line as its header and the rest as text. Scanned pages get the ``SCANNED_PAGE`` placeholder."""
    placeholder = SCANNED_PAGE if content.startswith((PNG_SIGNATURE, b"%PDF-")) else ""
    pages = [(text or placeholder).partition("\n") for text in _extract_pages(content)]
    if not pages:
        raise RequestRefused("the file has no pages")
    return [
        {
            "elements": [
                {"type": "section_header", "content": header},
                {"type": "text", "content": body},
            ]
        }
        for header, _, body in pages
    ]


def illustrated_layout(content: bytes) -> list[dict]:
    """Add page images to ``first_line_layout``: the original bytes for a PNG, otherwise the PNG signature plus page text."""
    is_scan = content.startswith(PNG_SIGNATURE)
    images = (
        [content]
        if is_scan
        else [PNG_SIGNATURE + text.encode() for text in _extract_pages(content)]
    )
    return [
        {**page, "image": image}
        for page, image in zip(first_line_layout(content), images)
    ]


def rule_based_cleaner(prompt: str) -> str | None:
    """Render the layout in a cleaning prompt as Markdown, or return ``None`` if it contains no text."""
    elements = json.loads(prompt.removeprefix(CLEANING_PROMPT))["document"]["elements"]
    blocks = [
        (element["page_id"], HEADING_PREFIXES.get(element.get("type"), "") + text)
        for element in sorted(elements, key=itemgetter("page_id"))
        if (text := element.get("content", "").strip(WHITESPACE))
    ]
    pages = (
        "\n\n".join(text for _, text in page)
        for _, page in groupby(blocks, itemgetter(0))
    )
    return PAGE_BREAK.join(pages) or None


class DryRunEmbedder:
    """Returns each text's built-in embedding with a unique receipt id, to track what a real run would be billed for."""

    name = "receipted"
    reply_type = "struct<embedding:array<float>,receipt:string>"

    def __init__(self) -> None:
        self._embedder = HashingEmbedder()

    def __call__(self, texts: list[str]) -> list[dict]:
        return [
            {"embedding": vector, "receipt": uuid.uuid4().hex}
            for vector in self._embedder(texts)
        ]


def _extract_pages(content: bytes) -> list[str]:
    try:
        if content.startswith(PNG_SIGNATURE):
            return [""]
        if content.startswith(b"%PDF-"):
            texts = page_texts(content) if content.rstrip().endswith(b"%%EOF") else []
            return [text.strip(WHITESPACE) for text in texts]
        if content and b"\0" not in content:
            return [
                text.strip(WHITESPACE)
                for text in content.decode("utf-8-sig").split("\f")
            ]
    except (UnreadablePdf, UnicodeDecodeError) as error:
        raise RequestRefused(str(error)) from error
    return []
