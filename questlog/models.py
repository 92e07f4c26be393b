"""Model backends.

A model is any picklable callable ``model(request) -> str`` that returns the
reply text for one request. The request is a dict with ``system`` (the task's
instructions), ``user`` (the three-line message), ``text`` (the new sentence) and
``context`` (a list of ``{"t", "text"}``). A model signals failure by raising;
the caller then applies the task's fallback annotation.

Models run inside Spark tasks, one call per event, so a backend must be cheap to
pickle: open connections lazily, and read secrets from the executor environment,
never from a column.
"""

from __future__ import annotations

import json
import os
import re
import time
from collections.abc import Callable
from dataclasses import dataclass, field

Model = Callable[[dict], str]

_FIRST_NUMBER = re.compile(r"[0-9]+")


class ModelCallError(RuntimeError):
    """Raised by a backend when a call fails; its message is logged as the error."""


@dataclass(frozen=True)
class KeywordModel:
    """A deterministic offline model for dry runs, load tests and checks.

    It makes no claim to understand language. With ``n`` the first run of ASCII
    digits in the sentence: no ``n`` means chatter; ``n == fail_on`` raises, as a
    failed call would; otherwise the sentence is a game event whose roll is ``n``.
    Risk is high from 30, medium from 15, else low; the roll type comes from the
    first Italian keyword found; the hint lists the context's ``t`` values, which
    makes the context each call received visible in the output. Replies for even
    ``n`` come wrapped in a code fence. ``delay_s`` adds a fixed latency per call.
    """

    fail_on: int = 13
    delay_s: float = 0.0
    # Keyword to roll type, checked in this order against the lower-cased text.
    keywords: tuple = (
        ("salvezza", "saving_throw"),
        ("danni", "damage"),
        ("attacca", "attack"),
        ("prova", "skill"),
    )
    hero: str = "Thorin"

    def __call__(self, request: dict) -> str:
        if self.delay_s:
            time.sleep(self.delay_s)
        text = request.get("text") or ""
        found = _FIRST_NUMBER.search(text)
        if found is None:
            return json.dumps({"is_game_event": False})
        n = int(found.group(0))
        if n == self.fail_on:
            raise ModelCallError(f"model call failed for roll {n}")
        lowered = text.lower()
        roll_type = next((kind for word, kind in self.keywords if word in lowered), "other")
        risk = "high" if n >= 30 else "medium" if n >= 15 else "low"
        hint = ",".join((c.get("t") or "") for c in request.get("context") or [])
        body = json.dumps(
            {
                "is_game_event": True,
                "character": self.hero if lowered.startswith(self.hero.lower()) else "",
                "action": text,
                "roll": n,
                "roll_type": roll_type,
                "party_risk": risk,
                "dm_hint": hint,
            },
            ensure_ascii=False,
        )
        if n % 2 == 0:
            return "```json\n" + body + "\n```"
        return body


def _urllib_transport(url: str, body: bytes, headers: dict, timeout: float) -> bytes:
    import urllib.request

    request = urllib.request.Request(url, data=body, method="POST", headers=headers)
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class HttpMessagesModel:
    """A hosted chat model behind a messages-style HTTP endpoint.

    The POST body carries the model name, an output-token cap, the system text and
    one user message; the reply text is the first content block's ``text``. The
    API key is read from ``api_key_env`` on the executor at call time. There is no
    retry: a failed call raises and the event falls back. ``transport`` can be
    replaced, for example by a test double, and must be picklable.
    """

    url: str
    model: str
    api_key_env: str = "MODEL_API_KEY"
    api_version: str = "2023-06-01"
    max_tokens: int = 400
    timeout_s: float = 30.0
    transport: Callable[[str, bytes, dict, float], bytes] = field(default=_urllib_transport)

    def payload(self, request: dict) -> dict:
        return {
            "model": self.model,
            "max_tokens": self.max_tokens,
            "system": request["system"],
            "messages": [{"role": "user", "content": request["user"]}],
        }

    def __call__(self, request: dict) -> str:
        headers = {
            "x-api-key": os.environ.get(self.api_key_env, ""),
            "anthropic-version": self.api_version,
            "content-type": "application/json",
        }
        body = json.dumps(self.payload(request)).encode("utf-8")
        raw = self.transport(self.url, body, headers, self.timeout_s)
        reply = json.loads(raw.decode("utf-8"))
        return reply["content"][0]["text"]
