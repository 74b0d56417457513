"""Encoding texts piece by piece, with a bounded memory of pieces met before.

Tokenizers that never merge across some boundary can encode each distinct piece
between two boundaries once. Texts are cut into pieces, new pieces are encoded
together, and a text's ids are its pieces' ids joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

# Pieces remembered (about 60 MB), and pieces held at a time while new ones are encoded.
MOST_PIECES = 300_000
GROUP_PIECES = 200_000


class PieceEncoder:
    """``cut`` yields a text's pieces in lists; ``encode`` gives each new piece's ids as little-endian 32-bit integers."""

    def __init__(self, cut: Callable[[str], Iterable[list[str]]], encode: Callable[[list[str]], list[bytes]]):
        self.cut, self.encode = cut, encode
        self.known: dict[str, bytes] = {}

    def _join(self, pieces: list[list[str]]) -> list[bytes]:
        new = set().union(*pieces).difference(self.known)
        if len(self.known) + len(new) > MOST_PIECES:
            self.known.clear()
            new = set().union(*pieces)
        new = list(new)
        self.known.update(zip(new, self.encode(new)))
        return [b"".join(map(self.known.__getitem__, own)) for own in pieces]

    def texts(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of every text. Only the pieces of one group are held at a time, also of a very long text."""
        ids: list[list[bytes]] = []
        owners: list[list[bytes]] = []
        waiting: list[list[str]] = []
        held = 0
        for text in texts:
            ids.append([])
            for own in self.cut(text):
                owners.append(ids[-1])
                waiting.append(own)
                held += len(own)
                if held > GROUP_PIECES:
                    for parts, done in zip(owners, self._join(waiting)):
                        parts.append(done)
                    owners, waiting, held = [], [], 0
        for parts, done in zip(owners, self._join(waiting)):
            parts.append(done)
        return [b"".join(parts) for parts in ids]


def id_lists(encoded: Iterable[bytes]) -> pa.Array:
    """An Arrow array with one list of ids per text."""
    parts = list(encoded)
    ends = np.cumsum([0] + [len(p) // 4 for p in parts])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))
