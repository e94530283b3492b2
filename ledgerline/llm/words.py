"""Words of UTF-8 texts as bytes, a block at a time, so that very long texts need little memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

BLOCK_BYTES = 1 << 20


def _fold(separates: Callable[[int], bool]) -> bytes:
    """A translation table: A-Z become a-z, separators become spaces, the rest stays."""
    return bytes(32 if separates(b) else b + 32 if 65 <= b <= 90 else b for b in range(256))


#: Every byte beyond ASCII belongs to a word. In ASCII, words are made of:
LETTERS = _fold(lambda b: b < 128 and not chr(b).isalpha())
LETTERS_AND_DIGITS = _fold(lambda b: b < 128 and not chr(b).isalnum())
NON_BLANKS = _fold(lambda b: b == 32 or 9 <= b <= 13)


def word_blocks(text: bytes | None, fold: bytes, carry: int = 0) -> Iterator[tuple[list[bytes], int]]:
    """(words, carried) for each block of a text: its words in order, after the last ``carry``
    words before it. ``carried`` says how many of those there are. Null has no words."""
    folded = (text or b"").translate(fold)
    held: list[bytes] = []
    at = 0
    while at < len(folded):
        end = folded.find(b" ", at + BLOCK_BYTES)
        end = len(folded) if end < 0 else end
        words = held + folded[at:end].split()
        if len(words) > len(held):
            yield words, len(held)
        held = words[-carry:] if carry else []
        at = end
