"""Pure-Python memory steps shared by batch folds and streaming state.

These mirror the column-expression policies in ``memory``: the same prefixes,
token rule and eviction rule, applied one message or exchange at a time.
"""

from __future__ import annotations

from promptframe.functions.templates import template
from promptframe.functions.text import count_tokens_py
from promptframe.operators.inference import attempt

PREFIX = {"system": "System: ", "user": "Human: ", "assistant": "AI: "}

# Conversation prompt: remembered history, then the new input.
CONVERSATION_TEMPLATE = template(
    "Write the next reply of AI. Be concrete, and admit it when you lack the facts.\n\n"
    "Remembered so far:\n{history}\n\nHuman: {input}\nAI:"
)

# Progressive summary prompt: the previous summary and the lines just evicted.
SUMMARY_TEMPLATE = template(
    "These notes stand for the older part of a chat:\n{summary}\n\n"
    "The following messages are about to be forgotten:\n{new_lines}\n\n"
    "Write notes that cover both, in a few sentences:"
)


def line(role: str, text: str | None) -> str:
    return PREFIX.get(role, "") + (text or "")


class SummaryBuffer:
    """Messages kept verbatim under a token limit, with evictions handed to a summariser."""

    def __init__(self, limit: int):
        self.limit = limit
        self.system: list[str] = []
        self.buffer: list[tuple[str, int]] = []
        self.total = 0
        self.summary = ""
        self.calls = 0
        self.evicted = 0
        self.unsummarised: list[str] = []
        self.error: str | None = None

    def add(self, role: str, text: str | None) -> None:
        if role == "system":
            self.system.append(line(role, text))
            return
        n = count_tokens_py(text)
        self.buffer.append((line(role, text), n))
        self.total += n

    def prune(self) -> list[str]:
        out: list[str] = []
        while self.total > self.limit and self.buffer:
            ln, n = self.buffer.pop(0)
            self.total -= n
            out.append(ln)
        self.evicted += len(out)
        return out

    def summarise(self, evicted: list[str], chat) -> None:
        """Folds ``evicted`` lines into the running summary with one model call.

        Lines whose call failed, retries included, wait for the next one; ``error`` is set until it succeeds.
        """
        if not evicted:
            return
        self.calls += 1
        self.unsummarised += evicted
        prompt = SUMMARY_TEMPLATE.format(summary=self.summary, new_lines="\n".join(self.unsummarised))
        summary, self.error = attempt(lambda p: str(chat.generate(p, temperature=0.1)), prompt)
        if self.error is None:
            self.summary, self.unsummarised = summary, []

    def history(self) -> str:
        """What a prompt shows: system lines, the summary, lines still to be summarised and the lines kept."""
        summary = [line("system", self.summary)] if self.summary else []
        return "\n".join(self.system + summary + self.unsummarised + [ln for ln, _ in self.buffer])

    def verbatim(self) -> str:
        """All that a prompt shows word for word: ``history`` without the summary."""
        return "\n".join(self.system + self.unsummarised + [ln for ln, _ in self.buffer])

    def kept_history(self) -> str:
        return "\n".join(self.system + [ln for ln, _ in self.buffer])


class ReplayMemory:
    """What a conversation remembers of its own inputs and new replies, under one of four policies.

    ``buffer`` keeps all of them, ``window`` the last ``size`` exchanges, ``tokens`` the
    newest whole messages of at most ``size`` tokens, and ``summary`` those plus a
    running summary of the rest, written by ``chat``.
    """

    SIZES = {"buffer": 0, "window": 2, "tokens": 50, "summary": 25}

    def __init__(self, policy: str, size: int | None = None, chat=None):
        if policy not in self.SIZES:
            raise ValueError(f"unknown memory policy {policy!r}")
        self.policy, self.chat = policy, chat
        self.size = self.SIZES[policy] if size is None else size
        self.held = SummaryBuffer(self.size)

    def add_system(self, text: str | None) -> None:
        self.held.add("system", text)

    def add(self, question: str, reply: str) -> None:
        self.held.add("user", question)
        self.held.add("assistant", reply)
        if self.policy == "window":
            self.held.buffer = self.held.buffer[-2 * self.size:] if self.size > 0 else []
        elif self.policy == "tokens":
            self.held.prune()
        elif self.policy == "summary":
            self.held.summarise(self.held.prune(), self.chat)

    def history(self) -> str:
        return self.held.history()
