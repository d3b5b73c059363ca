"""Naive plain-Python reference implementations used to verify the Spark jobs."""

import hashlib
import html
import json
import re
import unicodedata
import zlib
from html.parser import HTMLParser
from itertools import groupby

import numpy as np

from tests.wording import AGENT_REFUSAL, NO_ANSWER, NO_HITS, STEP_LIMIT_REACHED

WHITESPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)
DOCUMENT_SPLIT_SETTINGS = (
    2000,
    200,
    ["\n== page ==\n", "== page ==", "\n\n", "\n", " ", ""],
)
PAGE_SPLIT_SETTINGS = (1500, 300, ["\n\n", "\n", " ", ", ", ""])


def spans(text, size, overlap, separators, offset=0):
    """Split recursively and merge segments greedily; return each chunk's untrimmed start and end offsets."""
    separator_indices = [
        i for i, separator in enumerate(separators) if separator in text
    ]
    if not separator_indices:
        return [(offset, offset + len(text))]
    separator = separators[separator_indices[0]]
    remaining_separators = separators[separator_indices[0] + 1 :]
    boundaries = [
        0,
        *(match.start() for match in re.finditer(re.escape(separator), text)),
        len(text),
    ]
    segments = [
        (offset + start, text[start:end])
        for start, end in zip(boundaries, boundaries[1:])
        if start < end
    ]
    chunks = []
    for is_long, group in groupby(segments, lambda segment: len(segment[1]) >= size):
        buffer, buffer_length = [], 0
        for start, segment in group:
            if is_long:
                chunks += spans(segment, size, overlap, remaining_separators, start)
                continue
            if buffer_length + len(segment) > size:
                chunks.append((start - buffer_length, start))
                while buffer_length > overlap or buffer_length + len(segment) > size:
                    buffer_length -= len(buffer.pop(0))
            buffer.append(segment)
            buffer_length += len(segment)
        chunks.append((start + len(segment) - buffer_length, start + len(segment)))
    return chunks


def split(text, size, overlap, separators):
    chunks = (
        (text or "")[start:end].strip(WHITESPACE)
        for start, end in spans(text or "", size, overlap, separators)
    )
    return [chunk for chunk in chunks if chunk]


def split_with_offsets(text, size, overlap, separators):
    """Yield ``(chunk, start, end, page_numbers)`` for each chunk, computed character by character."""
    text, page_by_offset = text or "", []
    for page_num, page in enumerate(text.split("== page =="), 1):
        page_by_offset += [page_num] * len(page) + [None] * len("== page ==")
    for start, end in spans(text, size, overlap, separators):
        if nonblank_offsets := [
            pos for pos in range(start, end) if text[pos] not in WHITESPACE
        ]:
            char_start = nonblank_offsets[0]
            char_end = nonblank_offsets[-1] + 1
            yield text[char_start:char_end], char_start, char_end, sorted(
                {page_by_offset[pos] for pos in nonblank_offsets} - {None}
            )


def split_document(text):
    return split(text, *DOCUMENT_SPLIT_SETTINGS)


def split_pages(text):
    return [page.strip(WHITESPACE) for page in (text or "").split("== page ==")]


def split_page_chunks(path, pages):
    return [
        (path, page_num, chunk_no, f"chunk_id_{page_num}_{chunk_no}", chunk)
        for page_num, page in enumerate(pages, 1)
        for chunk_no, chunk in enumerate(split(page, *PAGE_SPLIT_SETTINGS))
    ]


def file_pages(content):
    """Extract page texts from a text file, or from a PDF with one operator per string and a flat page tree."""
    if not content.startswith(b"%PDF-"):
        try:
            text = content.decode().removeprefix("\ufeff")
        except UnicodeDecodeError:
            return []
        return (
            [page.strip(WHITESPACE) for page in text.split("\f")]
            if content and "\0" not in text
            else []
        )
    if not content.rstrip().endswith(b"%%EOF"):
        return []
    objects = dict(re.findall(rb"(?s)\n(\d+) 0 obj\n(.*?)(?=\nendobj)", content))
    pages = []
    for page_ref in re.findall(
        rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", content)[1]
    ):
        contents_ref = re.search(rb"/Contents (\d+)", objects[page_ref])
        header, _, data = (
            objects[contents_ref[1]].partition(b"stream\n")
            if contents_ref
            else (b"", b"", b"")
        )
        data = zlib.decompress(data) if b"FlateDecode" in header else data
        escaped = b"".join(
            m[1] if m[1] is not None else b"\n"
            for m in re.finditer(rb"\(((?:\\.|[^\\)])*)\)|T\*", data)
        )
        unescaped = re.sub(
            rb"\\([0-7]{3})|\\(.)", lambda m: m[2] or bytes([int(m[1], 8)]), escaped
        )
        pages.append(unescaped.decode("cp1252").strip(WHITESPACE))
    return pages


class _ElementParser(HTMLParser):
    TYPES = {
        "title": "title",
        "p": "text",
        "li": "text",
        "table": "table",
        "caption": "caption",
    }
    TYPES.update({f"h{level}": "section_header" for level in range(1, 7)})

    def __init__(self):
        super().__init__()
        self.found = []
        self.open = None
        self.hidden = False

    def handle_starttag(self, tag, attrs):
        self.hidden = tag in ("script", "style")
        if tag in self.TYPES:
            self.open = tag
            self.found.append([self.TYPES[tag], ""])
        elif tag in ("br", "td", "th"):
            self.handle_data(" ")

    def handle_endtag(self, tag):
        self.hidden = False
        if tag in ("td", "th"):
            self.handle_data(" ")
        self.open = None if tag == self.open else self.open

    def handle_data(self, data):
        if self.open and not self.hidden:
            self.found[-1][1] += data


def parse_html_elements(page):
    parser = _ElementParser()
    parser.feed((page or "").replace("&", "&amp;"))
    parser.close()
    normalized = [
        (element_type, re.sub(f"[{WHITESPACE}]+", " ", html.unescape(text)).strip())
        for element_type, text in parser.found
    ]
    return [(element_type, text) for element_type, text in normalized if text]


def get_latest_versions(documents, changes):
    versions = [
        {**row, "change_id": None, "deleted": False} for row in documents
    ] + changes
    versions.sort(
        key=lambda row: (
            row["modification_time"],
            row["change_id"] is not None,
            row["change_id"],
        )
    )
    return {
        row["path"]: {
            **row,
            "text": None if row["deleted"] else row["clean_markdown_text"],
        }
        for row in versions
    }


def tokens(text):
    runs = groupby(
        (text or "").lower(), lambda char: unicodedata.category(char)[0] in "LN"
    )
    return ["".join(run) for is_word, run in runs if is_word]


def hash_embed(text):
    vector = np.zeros(1024)
    for token in tokens(text):
        vector[int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % 1024] += 1
    return vector


def unit(vector):
    vector = np.array(vector, float)
    return vector / (np.linalg.norm(vector) or 1)


def usable(vector, width=1024):
    return (
        vector is not None
        and len(vector) == width
        and bool(np.isfinite(np.array(vector, float)).all())
    )


class Corpus:
    """In-memory chunk collection with brute-force cosine similarity search."""

    def __init__(self, chunks, by_text=False, width=1024):
        self.chunks = [
            row for row in chunks if by_text or usable(row["embedding"], width)
        ]
        self.ids = np.array([row["id"] for row in self.chunks])
        self.units = np.array(
            [
                unit(hash_embed(row["chunk"]) if by_text else row["embedding"])
                for row in self.chunks
            ]
        )
        self.places = {row["id"]: i for i, row in enumerate(self.chunks)}

    def score(self, vector, chunk_id):
        return float(self.units[self.places[chunk_id]] @ unit(vector))

    def search(self, vector, k, threshold=-2):
        scores = self.units @ unit(vector)
        top_indices = np.lexsort((self.ids, -scores.round(9)))[: max(k, 0)]
        return [
            {**self.chunks[i], "score": float(scores[i])}
            for i in top_indices
            if scores[i].round(9) >= threshold
        ]

    def search_output(self, query, k=3, threshold=0.65):
        return search_output(self.search(hash_embed(query), k, threshold), threshold)


def format_hit(rank, hit):
    return f"\n[Source {rank}] (Score: {hit['score']:.4f}) - {hit['path'].split('/')[-1]}\n{hit['chunk']}"


def search_output(hits, threshold):
    return "\n".join(
        format_hit(*ranked_hit) for ranked_hit in enumerate(hits, 1)
    ) or NO_HITS.format(threshold=float(threshold))


def session_id(request):
    custom_inputs = dict(request["custom_inputs"] or [])
    return (
        custom_inputs.get(
            "session_id", (request["context"] or {}).get("conversation_id")
        )
        or None
    )


def compute_cohesion(unit_vectors, labels):
    """Return the mean cosine similarity between each vector and its cluster centroid."""
    labels = np.asarray(labels)
    return sum(
        np.linalg.norm(unit_vectors[labels == label].sum(axis=0))
        for label in set(labels)
    ) / len(unit_vectors)


def refine(unit_vectors, centroids, n_iterations):
    """Run Lloyd's algorithm from ``(list_id, centroid)`` pairs sorted by ID.

    Return ``(list_id, n_vectors, mean_score, likeness)`` per cluster, where ``likeness`` is the
    cosine similarity between the initial and final centroids.
    """
    initial_centroids = np.array([unit(centroid) for _, centroid in centroids])
    current_centroids = initial_centroids.copy()
    for _ in range(n_iterations):
        labels = (unit_vectors @ current_centroids.T).round(9).argmax(axis=1)
        for i in range(len(current_centroids)):
            if (vector_sum := unit_vectors[labels == i].sum(axis=0)).any():
                current_centroids[i] = unit(vector_sum)
    labels = (unit_vectors @ current_centroids.T).round(9).argmax(axis=1)
    scores = [
        unit_vectors[labels == i] @ centroid
        for i, centroid in enumerate(current_centroids)
    ]
    return [
        (
            list_id,
            len(cluster_scores),
            float(cluster_scores.mean()) if len(cluster_scores) else None,
            float(initial @ final),
        )
        for (list_id, _), cluster_scores, initial, final in zip(
            centroids, scores, initial_centroids, current_centroids
        )
    ]


def select_best_sentence(question, sources):
    question_tokens = set(tokens(question))
    sentences = [
        sentence
        for source in sources
        for sentence in re.split(f"\n|(?<=[.!?])(?=[{WHITESPACE}])", source["chunk"])
    ]
    best_sentence = max(
        sentences,
        key=lambda sentence: len(question_tokens & set(tokens(sentence))),
        default="",
    )
    n_shared = len(question_tokens & set(tokens(best_sentence)))
    return (
        best_sentence.strip(WHITESPACE)
        if n_shared and 2 * n_shared >= len(question_tokens)
        else NO_ANSWER
    )


def parse_call(call):
    """Parse and validate a function call item, returning ``(status, query, k, threshold)``."""
    if call["name"] != "search_documents":
        return "unknown_tool", None, None, None
    try:
        arguments = json.loads(call["arguments"], parse_constant=int)
    except (TypeError, ValueError):
        arguments = None
    if not isinstance(arguments, dict):
        return "bad_json", None, None, None
    query = arguments.pop("query", None)
    k = arguments.pop("k", 3)
    threshold = arguments.pop("threshold", 0.65)
    has_valid_types = (
        type(query) is str and type(k) is int and type(threshold) in (int, float)
    )
    if arguments or not has_valid_types or not 1 <= k < 2**31:
        return "bad_arguments", None, None, None
    return "ok", query, k, float(threshold)


def run_call(corpus, call):
    status, *arguments = parse_call(call)
    return corpus.search_output(*arguments) if status == "ok" else f"Error: {status}"


def run_agent(corpus, input_items, max_steps=10):
    """Return the ``(type, text)`` of each item the agent generates with its built-in model."""
    input_items = [item or {} for item in input_items or []]
    query_tokens = tokens(
        (
            [None]
            + [item["content"] for item in input_items if item.get("role") == "user"]
        )[-1]
    )
    last_item = input_items[-1] if input_items else {}
    output_items = []
    while len(output_items) < max_steps and last_item.get("role") != "assistant":
        if last_item.get("type") == "function_call":
            last_item = {"output": run_call(corpus, last_item)}
            output_items.append(("function_call_output", last_item["output"]))
        elif (
            has_hits := (last_item.get("output") or "").startswith("\n[Source")
        ) or not query_tokens:
            output_items.append(
                ("message", last_item["output"] if has_hits else AGENT_REFUSAL)
            )
            last_item = {"role": "assistant"}
        else:
            output_items.append(("function_call", " ".join(query_tokens)))
            last_item = {
                "type": "function_call",
                "name": "search_documents",
                "arguments": json.dumps({"query": output_items[-1][1]}),
            }
            query_tokens = query_tokens[1:]
    return output_items + [("message", STEP_LIMIT_REACHED)] * (
        len(output_items) == max_steps
    )
