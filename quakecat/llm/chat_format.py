"""A text form of conversations for training, with marked turns that no text can imitate, and back.

A turn is `### role: text</turn>` and a line break. Where a text holds one of these marks itself, the mark gets
a backslash, and backslashes before a mark or at the end of a text are doubled. Everything else stays as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

START, AFTER_ROLE, END = "### ", ": ", "</turn>\n"
_MARKS = re.compile(r"(?<!\\)(\\*+)(#{3,}+|</turn>|\Z)")
_ROLE = re.compile(r"### ((?:[^\\:]|\\.)*+): ", re.DOTALL)


@dataclass
class Turn:
    """One message, and where its text stands in the formatted conversation."""

    role: str
    text: str
    start: int
    end: int


def escaped(text: str) -> str:
    return _MARKS.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescaped(text: str) -> str:
    return _MARKS.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation of (role, text) pairs, and the span of each text in code points."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + re.sub(r"([\\:#<])", r"\\\1", role) + AFTER_ROLE, escaped(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def read_back(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation; a text that render() can't have made is refused."""
    turns, at = [], 0
    while at < len(formatted):
        head = _ROLE.match(formatted, at)
        if not head:
            raise ValueError(f"no turn starts at {at}")
        end = next((m.end(1) for m in _MARKS.finditer(formatted, head.end()) if m[2] == "</turn>" and len(m[1]) % 2 == 0), None)
        if end is None or not formatted.startswith(END, end):
            raise ValueError(f"the turn at {at} doesn't end")
        turns.append(Turn(re.sub(r"\\(.)", r"\1", head[1], flags=re.DOTALL), unescaped(formatted[head.end() : end]), head.end(), end))
        at = end + len(END)
    return turns
