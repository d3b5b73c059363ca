"""Clients for models behind an HTTP endpoint with ``/embeddings`` and ``/chat/completions`` routes.

They are plain callables that run inside tasks, so any function with the same signature can replace them.
"""

from __future__ import annotations

import base64
import json
import os
import random
import threading
import time
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from urllib.error import HTTPError

from pyspark.sql import SparkSession

from shelfmark.functions.history import FUNCTION_CALL, FUNCTION_CALL_OUTPUT, MESSAGE

# Takes a prompt and returns the response.
ChatModel = Callable[[str], str]

# Takes a file's bytes and returns its pages, each {"elements": [{"type", "content"}], "image": bytes or None}.
LayoutModel = Callable[[bytes], Sequence[dict]]

# Executors read the bearer token from this environment variable.
API_KEY_ENV_VAR = "SHELFMARK_API_KEY"

TIMEOUT_SECONDS = 300

NO_REPLY_ERROR = "the model gave no reply"

# HTTP status codes for transient failures, and for errors specific to a single request.
RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)
REJECTED_STATUS_CODES = (400, 413, 415, 422)

# Magic bytes of the file formats that a vision model accepts.
MEDIA_TYPES = {
    b"%PDF-": "application/pdf",
    b"\x89PNG": "image/png",
    b"\xff\xd8\xff": "image/jpeg",
    b"GIF8": "image/gif",
}

LAYOUT_PROMPT = (
    'Transcribe this document. Reply with JSON only: {"pages": [{"elements": [{"type": ..., "content": ...}]}]}, '
    "in reading order. The types are title, section_header, text, table, figure, caption and page_footer."
)


class RequestRefused(Exception):
    """Raised when the model cannot process a specific input. The error is recorded on the row and the job continues."""


class RateLimited(Exception):
    """Raised when the model is rate limited. The call is retried, after ``retry_after`` seconds if provided."""

    def __init__(self, retry_after: float | None = None):
        super().__init__("the model's rate limit is reached")
        self.retry_after = retry_after


def post_json(url: str, payload: dict) -> dict:
    """POST a JSON payload and return the decoded response."""
    headers = {"Content-Type": "application/json"}
    if api_key := os.environ.get(API_KEY_ENV_VAR):
        headers["Authorization"] = f"Bearer {api_key}"
    request = urllib.request.Request(url, json.dumps(payload).encode(), headers)
    with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        return json.load(response)


@dataclass
class Endpoint:
    """A hosted model endpoint with a job-wide rate limit.

    The job calls it from ``concurrency`` threads in total, each throttled to its share of ``calls_per_second``.
    Calls that hit a rate limit or a transient failure are retried with exponential backoff.
    """

    url: str
    model: str
    calls_per_second: float = 10.0
    concurrency: int = 8
    attempts: int = 8
    first_backoff: float = 1.0
    post: Callable[[str, dict], dict] = post_json
    _not_before: dict[int, float] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def configured(cls, spark: SparkSession, role: str) -> Endpoint | None:
        """Build an endpoint from the ``spark.shelfmark.<role>.*`` config, or return ``None`` if ``url`` is unset."""
        prefix = f"spark.shelfmark.{role}"
        if not (url := spark.conf.get(f"{prefix}.url", None)):
            return None
        rate = float(
            spark.conf.get(f"{prefix}.callsPerSecond", str(cls.calls_per_second))
        )
        concurrency = int(spark.conf.get(f"{prefix}.concurrency", str(cls.concurrency)))
        return cls(url, spark.conf.get(f"{prefix}.model"), rate, concurrency)

    def call(self, route: str, **payload) -> dict:
        """POST to ``route`` with per-thread throttling and retries, and return the response."""
        thread_id = threading.get_ident()
        for attempt in range(1, self.attempts + 1):
            time.sleep(max(0.0, self._not_before.get(thread_id, 0) - time.time()))
            self._not_before[thread_id] = (
                time.time() + self.concurrency / self.calls_per_second
            )
            try:
                return self.post(
                    f"{self.url.rstrip('/')}/{route}", {"model": self.model, **payload}
                )
            except OSError as error:
                status = error.code if isinstance(error, HTTPError) else None
                if status in REJECTED_STATUS_CODES:
                    raise RequestRefused(str(error)) from error
                if attempt == self.attempts or status not in (
                    None,
                    *RETRYABLE_STATUS_CODES,
                ):
                    raise
                time.sleep(
                    self.first_backoff * 2 ** (attempt - 1) * random.uniform(0.5, 1)
                )
        raise ValueError("attempts must be at least 1.")


@dataclass
class HostedModel:
    """Base class that exposes a hosted model's name and concurrency limit to the operators."""

    endpoint: Endpoint

    @classmethod
    def configured(cls, spark: SparkSession, role: str, **options):
        """Return the model configured for ``role``, or ``None``."""
        endpoint = Endpoint.configured(spark, role)
        return cls(endpoint, **options) if endpoint else None

    @property
    def name(self) -> str:
        return self.endpoint.model

    @property
    def identity(self) -> str:
        """Cache key covering every setting that affects a response, so responses are never reused across settings."""
        settings = {**vars(self), "endpoint": [self.endpoint.url, self.endpoint.model]}
        return json.dumps([type(self).__name__, settings], sort_keys=True)

    @property
    def concurrency(self) -> int:
        return self.endpoint.concurrency


@dataclass
class HostedEmbedder(HostedModel):
    """Embeds a batch of texts in a single request."""

    def __call__(self, texts: list[str]) -> list[list[float]]:
        results = self.endpoint.call("embeddings", input=texts)["data"]
        return [
            result["embedding"]
            for result in sorted(results, key=lambda result: result["index"])
        ]


@dataclass
class HostedChat(HostedModel):
    """Returns the chat completion for a single prompt."""

    max_tokens: int | None = 500
    temperature: float = 0.1

    def __call__(self, prompt: str | list[dict]) -> str:
        return _get_message_content(
            self._complete([{"role": "user", "content": prompt}])
        )

    def _complete(self, messages: list[dict], **options) -> dict:
        if self.max_tokens is not None:
            options["max_tokens"] = self.max_tokens
        response = self.endpoint.call(
            "chat/completions",
            messages=messages,
            temperature=self.temperature,
            **options,
        )
        return response["choices"][0]["message"]


@dataclass
class HostedToolCallingModel(HostedChat):
    """Returns the next items of an agent's history: all tool calls from one response, or the assistant's message."""

    tool_specs: Sequence[dict] = ()

    def __call__(self, history: Sequence[dict]) -> list[dict]:
        message = self._complete(
            [_to_chat_message(item) for item in history if item],
            tools=list(self.tool_specs),
        )
        calls = [
            {"type": FUNCTION_CALL, "call_id": call["id"], **call["function"]}
            for call in message.get("tool_calls") or ()
        ]
        return calls or [
            {
                "type": MESSAGE,
                "role": "assistant",
                "content": _get_message_content(message),
            }
        ]


@dataclass
class HostedLayoutParser(HostedModel):
    """Transcribes a file with a vision model. For image files, the input is also used as the page image."""

    reads_text_files = False

    def __call__(self, content: bytes) -> list[dict]:
        media_type = next(
            (name for magic, name in MEDIA_TYPES.items() if content.startswith(magic)),
            None,
        )
        if media_type is None:
            raise RequestRefused("neither a PDF nor an image")
        data_url = f"data:{media_type};base64,{base64.b64encode(content).decode()}"
        is_image = media_type.startswith("image/")
        attachment = (
            {"type": "image_url", "image_url": {"url": data_url}}
            if is_image
            else {
                "type": "file",
                "file": {"filename": "document.pdf", "file_data": data_url},
            }
        )
        response = HostedChat(self.endpoint, None, 0.0)(
            [{"type": "text", "text": LAYOUT_PROMPT}, attachment]
        )
        try:
            pages = json.loads(
                response[response.index("{") : response.rindex("}") + 1]
            )["pages"]
            return [
                {"elements": page["elements"], "image": content if is_image else None}
                for page in pages
            ]
        except (ValueError, KeyError, TypeError) as error:
            raise RequestRefused(f"the reply is not a layout: {error!r}") from error


def _get_message_content(message: dict) -> str:
    if message.get("content") is None:
        raise RequestRefused(message.get("refusal") or NO_REPLY_ERROR)
    return message["content"]


def _to_chat_message(item: dict) -> dict:
    if item["type"] == FUNCTION_CALL:
        function = {"name": item["name"], "arguments": item["arguments"]}
        return {
            "role": "assistant",
            "tool_calls": [
                {"id": item["call_id"], "type": "function", "function": function}
            ],
        }
    if item["type"] == FUNCTION_CALL_OUTPUT:
        return {
            "role": "tool",
            "tool_call_id": item["call_id"],
            "content": item["output"],
        }
    return {"role": item["role"], "content": item["content"]}
