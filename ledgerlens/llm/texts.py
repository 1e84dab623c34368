"""Plain-Python helpers for texts inside a task."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Bytes of a text that are split into words at a time.
PIECE = 1 << 22
TERM, GAP = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9a-z\x80-\xff]")


def word_blocks(text: str | None, overlap: int = 0) -> Iterator[list[bytes]]:
    """The words of a text (runs of anything but ASCII white space, A-Z lower-cased), some MB at a time.

    Each block but the first begins with the last ``overlap`` words before it. A null or blank text has none.
    """
    content = (text or "").encode()
    before: list[bytes] = []
    rest = b""
    for start in range(0, len(content), PIECE):
        piece = rest + content[start:start + PIECE].lower()
        words, rest = piece.split(), b""
        if start + PIECE < len(content) and words and not piece[-1:].isspace():
            rest = words.pop()
        if words:
            words = before + words
            yield words
            before = words[-overlap:] if overlap else []


def terms(text: str | None) -> Iterator[list[bytes]]:
    """Runs of digits, letters (A-Z lower-cased) and all non-ASCII characters, some MB of text at a time."""
    content, start = (text or "").encode().lower(), 0
    while start < len(content):
        gap = GAP.search(content, start + PIECE)
        end = gap.start() if gap else len(content)
        yield TERM.findall(content, start, end)
        start = end
