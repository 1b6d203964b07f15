"""SentencePiece encoding that keeps where in the text every piece came from.

A text is first normalised: at each place the longest entry of the model's
compiled character map is replaced, white space is marked, and every byte of
the result remembers the byte of the text that it came from.  The normalised
text is then segmented into the model's pieces, whose lengths lead back through
that alignment to spans of the original text.

The segmenter is the sentencepiece library with its own normaliser switched
off.  Texts are cut where no piece of the model can cross, and each distinct word
between two cuts is segmented once for many texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.llm.tables import named, read, schema_of

SPACE = "▁"  # how a normalised text writes a space
CHARACTERS_AT_ONCE = 4_000_000  # of the texts that are segmented together


class CharacterMap:
    """A compiled character map: a trie in a double array, then its replacements.

    The map starts with the trie's size in bytes as a 32-bit number.  Each
    replacement ends with a zero byte.  An empty map replaces nothing.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]
        ascii_pairs = [bytes([a, b]) for a in range(128) for b in range(128)] if self.units else []
        replaced = {pair[0] for pair in ascii_pairs if self.longest_prefix(pair, 0)[1]}
        copied = b"".join(re.escape(bytes([a])) for a in range(128) if a not in replaced)
        # ASCII that only a following character outside ASCII could make part of an entry.
        self.copied_run = re.compile(b"(?:[" + copied + b"](?![\x80-\xff]))+") if copied else re.compile(b"(?!)")

    def longest_prefix(self, text: bytes, start: int) -> tuple[bytes, int]:
        """The replacement of the longest entry at ``start`` and the entry's length, 0 if none."""
        def step(unit: int) -> int:
            return unit >> 10 << ((unit & 512) >> 6)

        found, length = -1, 0
        node = step(self.units[0])
        for place in range(start, len(text)):
            node ^= text[place]
            unit = self.units[node]
            if unit & 0x800000FF != text[place]:
                break
            node ^= step(unit)
            if unit & 256:
                found, length = self.units[node] & 0x7FFFFFFF, place + 1 - start
        if not length:
            return b"", 0
        return self.replacements[found:self.replacements.index(b"\0", found)], length

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The mapped text and, for each of its bytes, the place in ``text`` that it came from."""
        if not self.units:
            return text, np.arange(len(text))
        parts, origins, at = [], [], 0
        while at < len(text):
            run = self.copied_run.match(text, at)
            if run:
                part, end = run.group(), run.end()
                origin = np.arange(at, end)
            else:
                part, length = self.longest_prefix(text, at)
                end = at + length
                origin = np.full(len(part), at)
                if not length:
                    end = at + 1
                    while end < len(text) and text[end] & 0xC0 == 0x80:
                        end += 1
                    part, origin = text[at:end], np.arange(at, end)
            parts.append(part)
            origins.append(origin)
            at = end
        return b"".join(parts), np.concatenate([np.zeros(0, np.int64), *origins])


class PieceModel:
    """A SentencePiece model with byte pieces, its normaliser apart from its segmenter."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(model_file, "rb") as stored:
            model = sentencepiece_model_pb2.ModelProto.FromString(stored.read())
        kinds = {piece.type for piece in model.pieces}
        user_defined, byte = 4, 6
        if byte not in kinds or user_defined in kinds or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model needs byte pieces, no user-defined ones, and spaces before words")
        self.processor = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.rules = sentencepiece_model_pb2.NormalizerSpec()
        self.rules.CopyFrom(model.normalizer_spec)
        self.characters = CharacterMap(self.rules.precompiled_charsmap)
        # Bytes that follow each other within a piece or a character; other types than BPE weigh whole texts.
        bpe, special = 2, {2, 3, byte}
        self.joined = np.full((256, 256), model.trainer_spec.model_type != bpe)
        self.joined[:, 0x80:0xC0] = True
        for piece in model.pieces:
            if piece.type not in special:
                codes = np.frombuffer(piece.piece.encode(), np.uint8)
                self.joined[codes[:-1], codes[1:]] = True
        self.widths = np.array([1 if p.type == byte else len(p.piece.encode()) for p in model.pieces])
        model.normalizer_spec.Clear()
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        model.normalizer_spec.escape_whitespaces = False
        self.segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and the original byte of each of its bytes, then the end of the last."""
        raw = text.encode()
        mapped, origin = self.characters.apply(raw)
        end = len(raw)
        if self.rules.remove_extra_whitespaces:
            codes = np.frombuffer(mapped, np.uint8)
            blank = codes == 32
            kept = ~(blank & np.concatenate([[True], blank[:-1]])) if len(codes) else blank
            if kept.any() and blank[np.flatnonzero(kept)[-1]]:
                kept[np.flatnonzero(kept)[-1]] = False
            trailing = np.flatnonzero(~blank)
            if len(trailing) and trailing[-1] + 1 < len(codes):
                end = int(origin[trailing[-1] + 1])
            mapped, origin = codes[kept].tobytes(), origin[kept]
        if not mapped:
            return "", np.zeros(1, np.int64)
        if self.rules.add_dummy_prefix:
            mapped, origin = b" " + mapped, np.concatenate([origin[:1], origin])
        if self.rules.escape_whitespaces:
            wide = np.where(np.frombuffer(mapped, np.uint8) == 32, len(SPACE.encode()), 1)
            mapped, origin = mapped.replace(b" ", SPACE.encode()), np.repeat(origin, wide)
        return mapped.decode(), np.append(origin, end)

    def segment(self, normals: list[str]) -> list[np.ndarray]:
        """Piece ids of each normalised text."""
        parts = [normal.encode() for normal in normals]
        whole = b"".join(parts)
        codes = np.frombuffer(whole, np.uint8)
        ends = np.cumsum([0, *map(len, parts)])
        cut = np.zeros(len(codes) + 1, bool)
        cut[1:-1] = ~self.joined[codes[:-1], codes[1:]]
        cut[ends] = True
        cuts = np.flatnonzero(cut)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(whole))
        words = words.dictionary_encode()
        found = self.segmenter.encode(words.dictionary.to_pylist(), num_threads=1)
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        sizes = np.fromiter(map(len, found), np.int64)
        firsts, word = np.cumsum(sizes) - sizes, words.indices.to_numpy()
        before = np.append(0, np.cumsum(sizes[word]))  # ids before each word
        ids = ids[np.arange(before[-1]) + np.repeat(firsts[word] - before[:-1], sizes[word])]
        bounds = before[np.searchsorted(cuts, ends)]
        return [ids[start:end] for start, end in zip(bounds, bounds[1:], strict=False)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, and the byte of ``text`` at which each piece starts, then where the last ends."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """What :meth:`encode` gives for each text, in less time than one by one."""
        normals, origins = zip(*map(self.normalise, texts), strict=True)
        return [(ids, origin[np.concatenate([[0], np.cumsum(self.widths[ids])])].astype(np.int32))
                for ids, origin in zip(self.segment(list(normals)), origins, strict=True)]

    def decode(self, lists: pa.ListArray) -> list[str | None]:
        """The text of each list of ids, null for a null list."""
        # Through numpy, as Arrow makes an object of its own of every id, which costs more than decoding.
        return [self.processor.decode(ids.values.to_numpy(zero_copy_only=False).tolist()) if ids.is_valid else None
                for ids in lists]


@lru_cache(maxsize=2)
def piece_model(model_file: str) -> PieceModel:
    """The model, read once in each worker process."""
    return PieceModel(model_file)


def encode_pieces(docs: DataFrame, model_file: str, carry: list[str]) -> DataFrame:
    """``doc``, ``ids`` and ``starts`` of every text.

    ``docs`` needs ``text``; ``doc`` is a struct of its columns ``carry``.
    ``ids`` are the pieces that the library gives for the whole text, without
    begin or end ids.  Piece ``k`` covers the bytes from ``starts[k]`` up to
    ``starts[k + 1]`` of the UTF-8 text; ``starts`` has one entry more than
    ``ids``.  A piece added by the normaliser covers no byte.  A null or empty
    text has no pieces and ``starts`` is ``[0]``.  Texts of any length are
    encoded whole, repeated rows each by themselves; an empty table gives an
    empty result.
    """
    slim = docs.select(F.struct(*[named(c) for c in carry]).alias("doc"), named("text").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)

        def lists(arrays: tuple[np.ndarray, ...]) -> pa.Array:
            ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
            return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *arrays]))

        for batch in batches:
            first, texts, held = 0, [], 0
            for row, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= CHARACTERS_AT_ONCE or row == len(batch):
                    ids, starts = zip(*model.encode_all(texts), strict=True)
                    yield pa.record_batch([batch.column(0)[first:row], lists(ids), lists(starts)],
                                          ["doc", "ids", "starts"])
                    first, texts, held = row, [], 0

    return slim.mapInArrow(encode, schema_of(slim, ["doc"], "ids array<int>, starts array<int>"))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows of ``encoded`` with ``decoded``, the text that the library makes of their ``ids``.

    Null ids decode to null, an empty list to an empty text.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(model.decode(batch.column("ids")), pa.string())],
                                  [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema_of(encoded, encoded.columns, "decoded string"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and the text they decode to, as a count and checksums."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read(spark, folder, "documents"), model_file, ["doc_id"]).select("doc", "ids")
    return decode_pieces(encoded, model_file).select(
        "doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
