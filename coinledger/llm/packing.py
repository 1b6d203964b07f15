"""Packing tokenised documents into training sequences by reciprocal lengths.

Harmonic packing puts lengths into classes by which fraction of a sequence they
fill, and fills each class's sequences with a fixed number of pieces.  Documents
may be cut, so they are cut to fit the classes exactly: whole sequences first,
then at most one piece each of 1/2, 1/4, 1/8, ... of a sequence.  A class of
1/k takes k pieces a sequence and leaves no gap.  Each task fills its own
sequences and needs nothing from the others; what it has left at its end is
closed as sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.llm.tables import read

PIECES = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
          "sequence_id long, offset long")


# How a byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


LONG_GAP = 100_000  # white space in a row that the fast encoder's pattern cannot take


@lru_cache(maxsize=4)
def tokenizer(vocabulary_file: str):
    """Text to the token ids that the tokenizers library gives, built once in each worker process.

    ``vocabulary_file`` is a byte-level vocabulary of that library.  Beside it
    lies the same vocabulary as base64 bytes and ranks, with the ending
    ``.tiktoken``, which encodes several times faster.  The name of a special
    token in a text becomes that token.
    """
    import tiktoken
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary_file)
    special = {token.content: number for number, token in library.get_added_tokens_decoder().items()}
    with open(os.path.splitext(vocabulary_file)[0] + ".tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        if len(text) > LONG_GAP and max(map(len, re.findall(r"\s+", text)), default=0) > LONG_GAP:
            return library.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Whole sequences, then the binary digits of the rest, largest first."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [
        1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id, text``; other columns are ignored.  A document is
    the ids of its text and then ``end_id``, so an empty or null text is one
    token.  Every token lies in exactly one piece.  One row per piece: ``start``
    (ids of the document before it), ``length``, ``token_ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, and its place ``sequence_id, offset``.
    Sequences have no gaps; they are full or as long as a smaller power of two.
    Repeated rows and null ids are packed like any others.  ``capacity`` must be
    a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = tokenizer(vocabulary_file)
        next_sequence = TaskContext.get().partitionId() << 40
        # Pieces of each class that wait for a full sequence: fewer than one sequence holds.
        spare: dict[int, list[tuple]] = {}

        def table(rows: list[tuple]) -> pa.RecordBatch:
            names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            columns = zip(*rows, strict=True) if rows else [()] * 7
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                start = 0
                for length in piece_lengths(len(ids), capacity):
                    piece = (doc_id, start, length, ids[start:start + length].tobytes(), len(ids))
                    start += length
                    # Pieces wait until their class has a full sequence.
                    waiting = spare.setdefault(length, [])
                    waiting.append(piece)
                    if len(waiting) == capacity // length:
                        rows += [(*p, next_sequence, k * length) for k, p in enumerate(waiting)]
                        next_sequence += 1
                        waiting.clear()
                held += len(ids)
                if held > 4_000_000:
                    yield table(rows)
                    rows, held = [], 0
            yield table(rows)
        rows = []
        for length, waiting in spare.items():
            while waiting:
                count = 1 << (len(waiting).bit_length() - 1)
                rows += [(*p, next_sequence, k * length) for k, p in enumerate(waiting[:count])]
                next_sequence += 1
                del waiting[:count]
        yield table(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with a checksum of their ids in place of the ids."""
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read(spark, folder, "documents"), vocabulary_file).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
