"""SentencePiece ids of whole texts, and the texts decoded from them."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from equirank.llm.chunks import ChunkTable
from equirank.llm.texts import documents, text_slices

MARK = "▁"


class PieceCodec:
    """Encodes texts through a table of distinct marked words.

    The library puts a mark before the text and in place of each space. No
    piece of the model has a mark after another character (checked here), so
    the text falls into chunks: some marks, then everything up to the next mark.
    """

    boundary = re.compile(f"(?<=[^ {MARK}])(?=[ {MARK}])")

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("pieces of this model cross whitespace marks")
        self.mark_id = self.processor.piece_to_id(MARK)
        self.table = ChunkTable(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        # Chunks come without their first mark. The library adds it, but not to an empty text.
        ids = self.processor.encode(chunks, num_threads=1)
        return [np.array(found or [self.mark_id], "<u4").tobytes() for found in ids]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids with the begin and end ids, as little-endian 32-bit integers."""
        chunks = list(map(self._cut, texts))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.processor.bos_id(), self.processor.eos_id()))
        return [begin + ids + end for ids in self.table.join_ids(chunks)]

    def _cut(self, text: str) -> list[str]:
        if not text:
            return []
        if text.startswith(" ") or "  " in text or MARK in text:
            return [chunk[1:] for chunk in self.boundary.split(f" {text}")]
        return text.split(" ")

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """SentencePiece ids of every whole text, and the text decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian 32-bit integers,
    with begin and end ids) and ``decoded``, one row per input row. A null text
    counts as empty and has the begin and end ids alone. Repeated rows and null
    ids come out as they came in; other columns are not used. The model file is
    read once, on the driver.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in text_slices(batches):
            ids = codec.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return documents(docs).mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary, decoded string")
