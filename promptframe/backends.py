"""Model backends.

A chat backend has ``generate(prompt, max_tokens=None, temperature=None) -> str``.
One that takes whole requests has ``complete(request) -> str`` as well, where
``request`` is a dictionary, usually with ``messages`` (role and content) and
``max_tokens``; others get the request as JSON text. An embedding backend has ``embed(text) -> list[float]``. Backends are plain
picklable objects: Spark ships one copy to each task, and a backend that holds a
network client should create it lazily on first use. Errors raised by a backend
are caught per row, retried a bounded number of times and reported in an
``error`` column. A task makes ``calls_at_once`` calls in parallel threads, eight
unless the backend says otherwise.

The deterministic offline backends below need no network. They let whole
pipelines run end to end (data flow, prompts, call counts and state), and their
replies are simple functions of the prompt, so results can be checked exactly.
``h(s)`` is the first eight hex digits of the MD5 of UTF-8 ``s``, as an integer.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache

# Calls that a task makes at once, for backends that do not say.
CALLS_AT_ONCE = 8

_TOKEN_RE = re.compile(r"[^ \t\r\n]+")


def md5_hex(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def h(text: str) -> int:
    return int(md5_hex(text)[:8], 16)


# The same few words make up most of any text.
word_hash = lru_cache(maxsize=1 << 16)(h)


def backend_key(backend) -> str:
    """A stable name for a backend: its ``cache_key`` if it has one, else its class and plain settings."""
    key = getattr(backend, "cache_key", None)
    if key:
        return str(key)
    plain = (str, int, float, bool, tuple, type(None))
    settings = sorted((k, v) for k, v in vars(backend).items() if isinstance(v, plain) and not k.startswith("_"))
    return f"{type(backend).__module__}.{type(backend).__name__}:{settings!r}"


class ModelCallError(RuntimeError):
    """A model call failed for one input."""


class Offline:
    """Replies are computed here, so that calling from several threads gains nothing."""

    calls_at_once = 1


class FingerprintChat(Offline):
    """Replies with the MD5 of the prompt: any wrong byte upstream changes the reply."""

    def generate(self, prompt: str, max_tokens: int | None = None, temperature: float | None = None) -> str:
        return md5_hex(prompt)


class EchoChat(Offline):
    """Replies with the prompt's first ``max_tokens`` tokens, joined by spaces."""

    def __init__(self, default_max_tokens: int = 128):
        self.default_max_tokens = default_max_tokens

    def generate(self, prompt: str, max_tokens: int | None = None, temperature: float | None = None) -> str:
        n = max_tokens or self.default_max_tokens
        return " ".join(_TOKEN_RE.findall(prompt)[:n])


class ChoiceChat(Offline):
    """Replies with one of fixed answers, picked by ``h(prompt) % len(choices)``."""

    def __init__(self, choices: tuple[str, ...] = ("yes", "no")):
        self.choices = tuple(choices)

    def generate(self, prompt: str, max_tokens: int | None = None, temperature: float | None = None) -> str:
        return self.choices[h(prompt) % len(self.choices)]


class RouterChat(Offline):
    """Router decisions as fenced JSON, chosen by ``h(prompt) % 7``.

    Values 0 to 3 pick a route name, 4 is ``DEFAULT``, 5 an unknown name and 6 a
    broken reply, so every branch of route parsing is reached.
    """

    def __init__(self, route_names: tuple[str, ...]):
        self.route_names = tuple(route_names)

    def generate(self, prompt: str, max_tokens: int | None = None, temperature: float | None = None) -> str:
        v = h(prompt) % 7
        if v == 6:
            return "I cannot decide on a destination."
        if v < 4 and self.route_names:
            dest = self.route_names[v % len(self.route_names)]
        elif v == 4:
            dest = "DEFAULT"
        else:
            dest = "no such route"
        body = json.dumps({"destination": dest, "next_inputs": f"rewritten {md5_hex(prompt)[:8]}"})
        return f"```json\n{body}\n```"


class CatalogueChat(Offline):
    """Router decisions for one of the ``name: description`` lines in the prompt, chosen by ``h(prompt)``; one in 20 is ``DEFAULT``."""

    def generate(self, prompt: str, max_tokens: int | None = None, temperature: float | None = None) -> str:
        lines = prompt.split("<< CANDIDATE PROMPTS >>\n")[1].split("\n\n<< INPUT >>")[0].split("\n")
        v = h(prompt)
        return json.dumps({"destination": "DEFAULT" if v % 20 == 0 else lines[v % len(lines)].rsplit(": ", 1)[0]})


class ExtractorChat(Offline):
    """Extraction replies as fenced JSON derived from ``h(prompt)``; malformed when ``h % 10 == 0``."""

    def generate(self, prompt: str, max_tokens: int | None = None, temperature: float | None = None) -> str:
        v = h(prompt)
        if v % 10 == 0:
            return '```json\n{"gift": True, "delivery_days": 3,\n```'
        body = json.dumps({
            "gift": v % 2 == 0,
            "delivery_days": (v // 2) % 12 - 1,
            "price_value": [f"price note {v % 97}"] if v % 3 else [],
        })
        return f"```json\n{body}\n```"


class ThemeChat(Offline):
    """Lists the pairs of words behind "not" and "too", names themes by their last words and files phrases by ``h``.

    The kind of request is told by its headings, as the prompts of ``operators.themes`` have them.
    """

    def generate(self, prompt: str, max_tokens: int | None = None, temperature: float | None = None) -> str:
        head, _, body = prompt.partition("\n\n")
        if "\n\nPhrases:\n" in body:
            themes, phrases = body.split("\n\nPhrases:\n")
            return "\n".join(f"{n}: {h(line.split('. ', 1)[1]) % (themes.count(chr(10)) or 1) + 1}" for n, line in enumerate(phrases.split("\n"), 1))
        if head.startswith("Name at most"):
            words = sorted({line.split(" ")[-1] for line in body.split("\n")})
            return "\n".join(words[:int(re.search(r"\d+", head)[0])])
        return "\n".join(m[0].lower() for m in re.finditer(r"\b(?:not|too) \w+", body, re.IGNORECASE)) or "none"


class FieldsChat(Offline):
    """Replies with a JSON object for a field list ``(name, kind, ...)``, its values derived from ``h(prompt)``."""

    def __init__(self, fields: tuple):
        self.fields = tuple(fields)

    def generate(self, prompt: str, max_tokens: int | None = None, temperature: float | None = None) -> str:
        v = h(prompt)
        values = {"boolean": v % 2 == 0, "int": v % 30, "integer": v % 30, "number": v % 100 / 4, "string": f"text {v % 9}"}
        return json.dumps({name: values.get(kind, [f"item {v % 7}"] * (v % 3)) for name, kind, *_ in self.fields})


class FlakyChat(Offline):
    """Like ``FingerprintChat`` but fails on prompts that contain ``marker``."""

    def __init__(self, marker: str = "FAIL"):
        self.marker = marker

    def generate(self, prompt: str, max_tokens: int | None = None, temperature: float | None = None) -> str:
        if self.marker in prompt:
            raise ModelCallError(f"backend refused a prompt containing {self.marker!r}")
        return md5_hex(prompt)


class HashedEmbedder(Offline):
    """Bag-of-tokens vectors: each token adds 1 at position ``h(token) % dim``.

    Dot products are exact integers, so lexical search results can be checked.
    """

    def __init__(self, dim: int = 64):
        self.dim = dim

    def embed(self, text: str) -> list[float]:
        vec = [0.0] * self.dim
        for tok in _TOKEN_RE.findall(text):
            vec[word_hash(tok) % self.dim] += 1.0
        return vec


class MessageChat(FingerprintChat):
    """Answers a request with its messages' roles and the MD5 of their contents."""

    def complete(self, request: dict) -> str:
        return " ".join(f"{m['role']}:{md5_hex(m['content'])}" for m in request["messages"])
