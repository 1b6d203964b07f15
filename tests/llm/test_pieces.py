"""Pieces of texts against the sentencepiece library, and their spans against its offsets."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from coinledger.llm import pieces

# Made up to be awkward: marks, joined letters, control characters, names of special pieces.
TEXTS = [None, "", " ", "  a  b ", "▁a ▁ b", " ▁", "ꙮꙮ x\x00\n\n", "<s></s><0x41><unk>", "ééé", "a" * 50_000,
         " " * 50_000 + "x", " \t\n ", "🇫🇷👨‍👩‍👧 ok", "Grüße aus Köln, 12,5 %", "ééé"]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_round_trip_equal_the_library(spark, model_file):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "id long, text string, `doc.ids` string")
    encoded = pieces.encode_pieces(docs, model_file, ["id", "doc.ids"])
    library = SentencePieceProcessor(model_file=model_file)
    rows = pieces.decode_pieces(encoded, model_file).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc.id] or ""
        assert r.ids == library.encode(text)
        assert r.decoded == library.decode(r.ids)
        assert len(r.starts) == len(r.ids) + 1
        assert r.starts[0] == 0 and r.starts[-1] == len(text.encode())
        assert (np.diff(r.starts) >= 0).all()
    assert pieces.encode_pieces(docs.limit(0), model_file, ["id"]).collect() == []


def test_decoding_costs_little_more_than_the_library(model_file):
    model = pieces.PieceModel(model_file)
    ids = model.processor.encode("the price of the coin fell again " * 20_000)
    lists = pa.array([ids, None, [], ids], pa.list_(pa.int32()))

    def seconds(work) -> float:
        times = []
        for _ in range(3):
            started = time.process_time()
            work()
            times.append(time.process_time() - started)
        return min(times)

    text = model.processor.decode(ids)
    assert model.decode(lists) == [text, None, "", text]
    assert seconds(lambda: model.decode(lists)) < 4 * seconds(lambda: [model.processor.decode(ids) for _ in range(2)])


def test_a_repeated_word_is_segmented_once(model_file, monkeypatch):
    model = pieces.PieceModel(model_file)
    texts = ["the price fell\nthe price rose", "", "the price, the price"] * 50
    want = [model.processor.encode(text) for text in texts]
    segmented, library = [], model.segmenter.encode
    monkeypatch.setattr(model.segmenter, "encode",
                        lambda words, **how: segmented.extend(words) or library(words, **how))
    assert [ids.tolist() for ids, _ in model.encode_all(texts)] == want
    assert len(segmented) == len(set(segmented)) < 12


def test_spans_hold_the_text_of_their_piece(model_file):
    model = pieces.PieceModel(model_file)
    text = "Grüße  aus\nKöln ꙮ"
    ids, starts = model.encode(text)
    for piece, start, end in zip(ids.tolist(), starts, starts[1:], strict=False):
        written = model.processor.id_to_piece(piece)
        if not model.processor.is_byte(piece):
            assert text.encode()[start:end].decode().replace(" ", pieces.SPACE) in (written, written[1:])


@pytest.mark.parametrize("settings", [{}, {"add_dummy_prefix": True}, {"remove_extra_whitespaces": False},
                                      {"add_dummy_prefix": True, "escape_whitespaces": True}])
def test_normalising_through_a_character_map(model_file, settings):
    library = SentencePieceNormalizer(rule_name="nmt_nfkc", **settings)
    model = pieces.PieceModel(model_file)
    model.rules = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    model.characters = pieces.CharacterMap(model.rules.precompiled_charsmap)
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choice("aAé̈ 　ﬁＡ½①ガｶﾞ\t\n​中…") for _ in range(rng.randint(0, 12)))
        want, offsets = library.normalize(text, with_offsets=True)
        got, origin = model.normalise(text)
        assert got == want
        at = np.cumsum([0, *(len(c.encode()) for c in got)])
        assert [len(text.encode()[:o].decode(errors="ignore")) for o in origin[at]] == list(offsets)


def test_registered_columns(spark, sf0001):
    rows = pieces.encoded_documents(spark, sf0001)
    assert rows.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"),
                           ("decoded_sha256", "string")]
    assert rows.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
