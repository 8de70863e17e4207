"""Asking the video platform's API: one retry limit, waits and pages for all its endpoints.

What carries a request is a function that takes the request and the number of
the attempt and returns the HTTP status, null after a timeout, and the body. So
the same client reads the live API, answers saved as files and stored tables.
"""

from __future__ import annotations

import base64
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

PATHS = {"stats": "stats/medias/{media_id}.json", "details": "medias/{media_id}.json", "events": "stats/events.json"}
PER_PAGE = 100
TIMEOUT_SECONDS = 30
MAX_ATTEMPTS = 3
#: Seconds to wait after an answer that says there were too many requests.
RATE_LIMIT_WAIT = 60


@dataclass(frozen=True)
class Request:
    """A video's ``stats`` or ``details``, or a page of its ``events`` since a cursor."""

    endpoint: str
    media_id: str
    page: int | None = None
    since: str | None = None


Transport = Callable[[Request, int], tuple[int | None, str | None]]


@dataclass(frozen=True)
class Answer:
    """The last answer to a request; ``content`` is its parsed body if it succeeded, else null."""

    status: int | None
    body: str | None
    content: dict | list | None
    attempts: int
    wait_seconds: int


def _content(endpoint: str, status: int | None, body: str | None) -> dict | list | None:
    if status != 200 or body is None:
        return None
    try:
        content = json.loads(body)
    except ValueError:
        return None
    return content if isinstance(content, list if endpoint == "events" else dict) else None


def ask(transport: Transport, request: Request, pause: Callable[[float], None] = time.sleep) -> Answer:
    """Send a request until it succeeds, MAX_ATTEMPTS times at most, with waits between the attempts."""
    waited = 0
    for attempt in range(1, MAX_ATTEMPTS + 1):
        status, body = transport(request, attempt)
        content = _content(request.endpoint, status, body)
        if content is not None or attempt == MAX_ATTEMPTS:
            return Answer(status, body, content, attempt, waited)
        wait = RATE_LIMIT_WAIT if status == 429 else 2 ** (attempt - 1)
        pause(wait)
        waited += wait


def pull_pages(transport: Transport, media_id: str, since: str | None = None, pause: Callable[[float], None] = time.sleep) -> Iterator[tuple[int, Answer]]:
    """Pages of a video's events, each asked for after the one before it succeeded, up to an empty or a failed one."""
    page, answer = 0, None
    while answer is None or answer.content:
        page += 1
        answer = ask(transport, Request("events", media_id, page, since), pause)
        yield page, answer


@dataclass(frozen=True)
class HttpTransport:
    """The live API below ``base_url``."""

    base_url: str
    token: str

    def __call__(self, request: Request, attempt: int) -> tuple[int | None, str | None]:
        url = f"{self.base_url.rstrip('/')}/{PATHS[request.endpoint].format(media_id=urllib.parse.quote(request.media_id, safe=''))}"
        if request.endpoint == "events":
            asked = {"media_id": request.media_id, "page": request.page, "per_page": PER_PAGE} | ({"start_date": request.since} if request.since else {})
            url += f"?{urllib.parse.urlencode(asked)}"
        login = base64.b64encode(f"api:{self.token}".encode()).decode()
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers={"Authorization": f"Basic {login}"}), timeout=TIMEOUT_SECONDS) as answer:
                return answer.status, answer.read().decode()
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except OSError:
            return None, None


@dataclass(frozen=True)
class FileTransport:
    """Answers saved below a folder that all executors see.

    ``<endpoint>/<media_id>.jsonl`` has the answers to a request, one
    ``{"status": ..., "body": ...}`` for each attempt; pages of events are
    ``events/<media_id>/<cursor or "all">/<page>.jsonl``. Attempts beyond the saved ones time out.
    """

    folder: str

    def __call__(self, request: Request, attempt: int) -> tuple[int | None, str | None]:
        name = request.media_id if request.page is None else f"{request.media_id}/{request.since or 'all'}/{request.page}"
        try:
            with open(os.path.join(self.folder, request.endpoint, f"{name}.jsonl")) as saved:
                answers = [json.loads(line) for line in saved]
        except FileNotFoundError:
            answers = []
        answer = answers[attempt - 1] if attempt <= len(answers) else {}
        return answer.get("status"), answer.get("body")


def transport_for(url: str, token: str = "") -> Transport:
    """``file:`` addresses are folders of saved answers, all others the live API."""
    return FileTransport(urllib.parse.urlparse(url).path) if url.startswith("file:") else HttpTransport(url, token)
