"""Test shared-prefix segmentation against the SentencePiece library and check exact round trips."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from atalaya.llm import queries
from atalaya.llm.sentence_pieces import Decoder, Segmenter, SentencePieceCodec
from atalaya.llm.tokens import resolve_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.made_up import assert_columns_preserved, generate_text

# Appending this protobuf field overrides the model type, so its scores are read as unigram scores.
UNIGRAM_TYPE_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return Path(resolve_tokenizer_path(queries.SENTENCE_PIECE_MODEL)).read_bytes()


def _texts() -> list[str]:
    rng = random.Random(9)
    fragments = [
        *"  \n\taaeinst.-=0é語\U0001f9ff\x00▁",
        "the",
        "tion",
        "<s>",
        "<0x41>",
        " " * 17,
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)
    ]
    return [
        *random_texts,
        generate_text(1, 5000),
        "internationalization " * 3,
        "a" * 999,
    ]


def test_bpe_encoding_matches_sentencepiece(model):
    expected = SentencePieceProcessor(model_proto=model).encode(_texts())
    assert Segmenter(model).encode(pa.array(_texts())).to_pylist() == expected


def test_unigram_model_selects_highest_scoring_segmentation(model):
    segmenter = Segmenter(model + UNIGRAM_TYPE_OVERRIDE)
    words = sorted(
        {
            "▁" + word
            for word in generate_text(2, 300, ["the", "in", "ter", "a", "s"]).split()
        }
    )

    def compute_best_score(word: str) -> float:
        prefixes = [
            word[:end]
            for end in range(1, len(word) + 1)
            if word[:end] in segmenter.scores
        ]
        scores = (
            segmenter.scores[prefix] + compute_best_score(word[len(prefix) :])
            for prefix in prefixes
        )
        return max(scores, default=0.0)

    for word, ids in zip(words, segmenter.segment(words).to_pylist()):
        assert "".join(segmenter.processor.id_to_piece(ids)) == word
        assert sum(segmenter.processor.get_score(ids)) == compute_best_score(word)


def test_decoding_matches_sentencepiece(model):
    processor = SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    piece_ids = [0, 1, 2, *range(259, 300), 28705]
    sequences = processor.encode(_texts()) + [
        rng.choices(piece_ids, k=n % 6) for n in range(500)
    ]
    assert Decoder(model).decode(pa.array(sequences)).to_pylist() == list(
        map(processor.decode, sequences)
    )
    edge_case_sequences = pa.array([None, [], [-1, None, 10**6], [3 + 0xFF]])
    assert Decoder(model).decode(edge_case_sequences).to_pylist() == [
        None,
        "",
        " ⁇ " * 3,
        "\ufffd",
    ]


def test_codec_round_trips_edge_case_documents(model, odd_docs, no_docs):
    codec = SentencePieceCodec(model)
    processor = SentencePieceProcessor(model_proto=model)
    decoded_df = codec.decode(codec.encode(odd_docs), output="decoded")
    for text, ids, decoded_text in decoded_df.select(
        "text", "token_ids", "decoded"
    ).collect():
        assert ids == processor.encode(text or "") and decoded_text == (text or "")
    assert_columns_preserved(decoded_df, set())
    assert codec.decode(codec.encode(no_docs)).collect() == []


def test_round_trip_query_matches_sentencepiece(spark, small_dir, model):
    processor = SentencePieceProcessor(model_proto=model)
    texts = collect_sorted_rows(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    report_df = queries.sentence_piece_round_trip(spark, small_dir)
    expected = [(doc_id, processor.encode(text), True) for doc_id, text in texts]
    assert (
        collect_sorted_rows(report_df, "doc_id", "token_ids", "round_trip") == expected
    )
