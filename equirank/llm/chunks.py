"""A table of distinct text chunks and their token ids.

A tokenizer whose tokens never cross the start of a chunk gives each chunk
the same ids wherever it stands. So each distinct chunk is segmented once and
the ids of a text are joined back from its chunks, in their order.
"""

from __future__ import annotations

from collections.abc import Callable

MAX_CHUNKS = 1_000_000
MAX_CHUNK_CHARS = 64


class ChunkTable:
    """Ids of the chunks met so far, as little-endian 32-bit integers, kept while the worker process lives.

    The table is emptied when it exceeds ``limit`` chunks, and chunks of over
    MAX_CHUNK_CHARS characters are not kept, so its memory is bounded. This
    changes how often a chunk is segmented, never its ids.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = MAX_CHUNKS):
        self.encode, self.limit, self.known = encode, limit, {}

    def join_ids(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of each text, given as its chunks, as little-endian 32-bit integers."""
        known = self.known
        new = list(set().union(*texts).difference(known))
        known.update(zip(new, self.encode(new)))
        joined = [b"".join(map(known.__getitem__, chunks)) for chunks in texts]
        if len(known) > self.limit:
            known.clear()
        else:
            for chunk in new:
                if len(chunk) > MAX_CHUNK_CHARS:
                    del known[chunk]
        return joined
