"""Piece segmentations agree with the SentencePiece library and with trying every segmentation."""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from brewlens.llm import piece_codec, pieces, token_counts

ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces ", "line\nbreak\n\n end\n", "tab\tand \r\n", "日本語のテキスト 😀 é é", "▁ own mark ▁▁",
    "\x00\x01", "x" * 30_000, "word " * 4_000, "the the the", " " * 50,
]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


def model_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL), "rb") as file:
        return sentencepiece_model_pb2.ModelProto.FromString(file.read())


def unigram_library(model, vocabulary):
    """The library's own unigram model with these pieces and weights."""
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for number, piece in enumerate(model.pieces):
        if vocabulary.pieces[number]:
            piece.score = vocabulary.weights[number]
    return SentencePieceProcessor(model_proto=model.SerializeToString())


@pytest.fixture(scope="module")
def library(vocabulary):
    return unigram_library(model_file(), vocabulary)


def segmentations(word, by_piece):
    """Every way to write ``word`` with pieces, as (weight, number of pieces)."""
    if not word:
        return [(0.0, 0)]
    out = []
    for size in range(1, len(word) + 1):
        weight = by_piece.get(word[:size], pieces.BYTE_WEIGHT if size == 1 else None)
        if weight is not None:
            out += [(weight + w, n + 1) for w, n in segmentations(word[size:], by_piece)]
    return out


def test_forward_scores_match_all_segmentations():
    rng = random.Random(7)
    found = sorted({"".join(rng.choices("ab c", k=rng.randint(1, 4))).encode() for _ in range(40)})
    vocabulary = pieces.Vocabulary(
        tuple(found) + (b"",) * 256, tuple(-rng.random() * 9 for _ in found) + (pieces.BYTE_WEIGHT,) * 256,
        tuple(range(len(found), len(found) + 256)),
    )
    by_piece = dict(zip(found, vocabulary.weights))
    words = sorted({"".join(rng.choices("abc d", k=rng.randint(1, 9))).encode() for _ in range(200)})
    ways = [segmentations(w, by_piece) for w in words]
    best = pieces.Lattices(pa.array(words, pa.binary()), vocabulary, best=True)
    assert np.allclose(best.score[best.end], [max(w)[0] for w in ways])
    ids, counts = best.paths()
    assert b"".join(vocabulary.written[i] for i in ids) == b"".join(words)
    assert counts.tolist() == best.pieces[best.end].tolist()
    every = pieces.Lattices(pa.array(words, pa.binary()), vocabulary, best=False)
    assert np.allclose(every.score[every.end], [math.log(sum(math.exp(s) for s, _ in w)) for w in ways])


def test_encoding_matches_library(spark, vocabulary, library, small):
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    texts += [t for t in ODD_TEXTS if t and "▁" not in t]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary=vocabulary).collect()}
    for row in piece_codec.encode(docs, vocabulary=vocabulary).collect():
        expected = library.encode(row.text)
        assert row.piece_ids == expected or abs(len(row.piece_ids) - len(expected)) <= 1 and same_weight(
            row.piece_ids, expected, vocabulary)
        assert counted[row.doc_id] == len(row.piece_ids)


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_rewriting_normaliser_matches_library(spark, small, tmp_path, rule):
    model = model_file()
    model.normalizer_spec.ParseFromString(
        sentencepiece_model_pb2.ModelProto.FromString(
            SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        ).normalizer_spec.SerializeToString()
    )
    path = tmp_path / "rewriting.model"
    path.write_bytes(model.SerializeToString())
    vocabulary = pieces.load_vocabulary(str(path))
    assert len(vocabulary.rules) > 1000 and vocabulary.trims
    library = unigram_library(model, vocabulary)
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").limit(60).collect()]
    texts += [t for t in ODD_TEXTS if t and "▁" not in t]
    texts += ["ﬁne　Å A\u030a ½ ＡＢＣ", "e\u0301\u0323 e\u0323\u0301 q\u0301", "\u1100\u1161\u11a8 ㍿ ﷺ", "\u3000 \u00a0", "İSTANBUL ß"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    back = piece_codec.decode(piece_codec.encode_restorable(docs, vocabulary=vocabulary), vocabulary=vocabulary)
    for row in back.collect():
        expected = library.encode(row.text)
        assert row.piece_ids == expected or same_weight(row.piece_ids, expected, vocabulary)
        assert row.decoded == library.decode(expected)
        assert row.restored == (row.decoded == row.text)


def same_weight(a, b, vocabulary):
    """The library adds in single precision, so paths of almost equal weight can differ."""
    total = [sum(vocabulary.weights[i] for i in ids) for ids in (a, b)]
    return math.isclose(*total, rel_tol=1e-5)


def test_round_trip_of_odd_texts(spark, vocabulary):
    docs = spark.createDataFrame([(t, 1) for t in ODD_TEXTS + ODD_TEXTS], "text string, Piece_Ids int")
    back = piece_codec.decode(piece_codec.encode(docs, vocabulary=vocabulary), vocabulary=vocabulary).collect()
    assert [r.decoded for r in back] == [r.text for r in back] == ODD_TEXTS + ODD_TEXTS
    assert back[0].piece_ids is None and back[1].piece_ids == []
    assert piece_codec.decode(piece_codec.encode(docs.limit(0))).count() == 0
    counts = [(r.n_tokens, r.n_bytes) for r in token_counts.count_tokens(docs).collect()]
    assert counts == [(len(r.piece_ids or []), len((r.text or "").encode())) for r in back]


def test_jobs_over_documents(spark, odd):
    encoded = piece_codec.encoded_documents(spark, odd).collect()
    assert all(r.restored for r in encoded) and len(encoded) == spark.read.parquet(f"{odd}/documents.parquet").count()
    counts = token_counts.document_token_counts(spark, odd).collect()
    assert sum(r.n_tokens for r in counts) == sum(r.n_pieces or 0 for r in encoded)
