"""Splitting texts into words, whole texts at a time but long ones in blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLOCK_BYTES = 4 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(data: bytes | None) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, A-Z in lower case, as one list per block of the text.

    Words are runs of anything but the six ASCII white-space characters. Blocks end
    between words and bound what a very long text holds in memory.
    """
    data, begin = data or b"", 0
    while begin < len(data):
        end = len(data)
        if end - begin > BLOCK_BYTES:
            space = _SPACE.search(data, begin + BLOCK_BYTES)
            end = space.start() if space else end
        if words := data[begin:end].lower().split():
            yield words
        begin = end
