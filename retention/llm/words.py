"""Words of a text as lower-case bytes, cut at every ASCII character that is not a letter or digit."""

from __future__ import annotations

_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def plain_words(text: str) -> list[bytes]:
    """The words in order, A-Z as a-z; characters beyond ASCII belong to words and keep their case."""
    return text.encode().translate(_TABLE).split()
