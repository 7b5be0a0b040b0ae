"""Token ids in files, packed at the fewest bits that the vocabulary needs.

A file is a Parquet file whose rows are blocks. A block holds the ids of whole
documents one after another, ``width`` bits each with the lowest bit first, and
the id and token count of each document. So the place of any token is known
from counts, and ``unpack_ids`` reads any run of ids out of a block without
unpacking the rest. Documents stand in ascending order of their ids, within a
file and from file to file.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equirank.llm.chunks import ChunkTable
from equirank.llm.texts import documents, text_slices

BLOCK_TOKENS = 1 << 20
JOINED_CHUNKS = 1024
SPACE = "\u0120"  # how a byte-level vocabulary writes a space


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Pack unsigned 32-bit ids into ``width`` bits each."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"an id needs more than {width} bits")
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_ids(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of a block, as little-endian 32-bit integers."""
    first, skip = divmod(start * width, 8)
    data = np.frombuffer(packed, np.uint8, (skip + count * width + 7) // 8, first)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(data, bitorder="little")[skip:skip + count * width].reshape(count, width)
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()


class ByteTokenizer:
    """A byte-level BPE tokenizer that segments each distinct chunk once.

    Its split pattern starts a new token at a space that follows another
    character than white space, so a text can be cut there.
    """

    boundary = re.compile(r"(?<=\S)(?= )")
    space_run = re.compile(r"\s ")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        # Spark runs a task on every core already; threads of the library's own would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.after_space = np.zeros(self.vocabulary, bool)
        self.after_space[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True
        self.table = ChunkTable(self._encode_chunks)

    def _encode_chunks(self, chunks: list) -> list[bytes]:
        """Ids of each chunk: a tuple holds the start of a text, all other chunks follow a space.

        Chunks that have no other space and end in no white space are encoded
        many at a time, as one text: each starts at the next token with a space.
        """
        plain = [isinstance(chunk, str) and chunk != "" and " " not in chunk and not chunk[-1].isspace()
                 for chunk in chunks]
        joined = [f" {chunk}" for chunk in compress(chunks, plain)]
        alone = [chunk[0] if isinstance(chunk, tuple) else f" {chunk}"
                 for chunk, together in zip(chunks, plain) if not together]
        groups = ["".join(joined[at:at + JOINED_CHUNKS]) for at in range(0, len(joined), JOINED_CHUNKS)]
        found = [np.array(one.ids, "<u4") for one in self.tokenizer.encode_batch_fast(
            groups + alone, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, "<u4"), *found[:len(groups)]])
        edges = [*(4 * np.flatnonzero(self.after_space[ids])).tolist(), 4 * len(ids)]
        data = ids.tobytes()
        together = map(data.__getitem__, map(slice, edges, edges[1:]))
        others = (one.tobytes() for one in found[len(groups):])
        return [next(together if is_plain else others) for is_plain in plain]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        return self.table.join_ids(list(map(self._cut, texts)))

    def _cut(self, text: str) -> list:
        # A special token's own string may hold a space: such a text stays whole.
        if any(token in text for token in self.special):
            return [(text,)]
        if text.startswith(" ") or self.space_run.search(text):
            first, *others = self.boundary.split(text)
            return [(first,), *(chunk[1:] for chunk in others)]
        first, *others = text.split(" ")
        return [(first,), *others]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> ByteTokenizer:
    return ByteTokenizer(definition)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Tokenize every whole text, append ``end_id`` and write the packed ids below ``path``.

    A null text counts as empty: the end id alone. Rows with a null ``doc_id``
    come first and repeated rows are written as often as they come. Other
    columns are not used. An empty table gives files without blocks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    width = max(ByteTokenizer(definition).vocabulary - 1, end_id).bit_length()

    def block(first: int, ids: list, counts: list[int], tokens: list[bytes]) -> pa.RecordBatch:
        packed = pack_ids(np.frombuffer(b"".join(tokens), "<u4"), width)
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
             pa.array([first], pa.int64()), pa.array([sum(counts)], pa.int64()), pa.array([width], pa.int32()), pa.array([packed], pa.binary())],
            ["doc_ids", "doc_tokens", "first", "tokens", "width", "packed"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(definition), np.array([end_id], "<u4").tobytes()
        first, ids, counts, tokens = 0, [], [], []
        for batch in text_slices(batches):
            found = [x + end for x in tokenizer.encode(batch.column("text").to_pylist())]
            ids += batch.column("doc_id").to_pylist()
            counts += [len(x) // 4 for x in found]
            tokens += found
            if sum(counts) >= BLOCK_TOKENS:
                yield block(first, ids, counts, tokens)
                first, ids, counts, tokens = first + sum(counts), [], [], []
        if ids:
            yield block(first, ids, counts, tokens)

    (documents(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "doc_ids array<long>, doc_tokens array<long>, first long, tokens long, width int, packed binary")
     .select(F.spark_partition_id().alias("part"), "*")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files below ``path``: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` is the number of ids in all documents before it; ``ids`` holds
    little-endian 32-bit integers. A block knows its start within its file; the
    starts of the files come from their token counts, one row for each file.
    """
    blocks = spark.read.parquet(path)
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = (blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
             .select("part", F.coalesce(before, F.lit(0)).alias("file_start")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, counts, width, packed, first = (
                    batch.column(name)[row].as_py() for name in ("doc_ids", "doc_tokens", "width", "packed", "start"))
                offsets = np.concatenate(([0], np.cumsum(counts)))
                ids = [unpack_ids(packed, width, int(at), n).tobytes() for at, n in zip(offsets, counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(offsets[:-1] + first), pa.array(counts, pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(files), "part")
            .select("doc_ids", "doc_tokens", "width", "packed", (F.col("first") + F.col("file_start")).alias("start"))
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))
