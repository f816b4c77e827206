import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from vitrine.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    parse_model,
    read_model_file,
)
from vitrine.llm.queries import document_tokens
from vitrine.llm.tokenization import decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def original() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_model_file())


def random_texts(fragments: list[str], count: int) -> list[str]:
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
    )


def field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(value)


def build_unigram_model(
    byte_fallback: bool, normalizer_spec: bytes, extra_piece_type: int = NORMAL
) -> bytes:
    """Return a small serialized unigram model with synthetic pieces and scores."""
    rng = random.Random(0)
    vocab = ["▁", *"abcfis<>0x41", "ab", "bc", "abc", "▁a", "▁ab", "ca", "fi", "▁fi"]
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        ("cab", -3.1, extra_piece_type),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256) if byte_fallback]
    pieces += [(text, -rng.uniform(1, 9), NORMAL) for text in vocab]
    piece_fields = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    return b"".join(
        [
            *piece_fields,
            field(2, field(3, 1) + field(35, int(byte_fallback))),
            field(3, normalizer_spec),
        ]
    )


def test_parsed_model_matches_sentencepiece(original):
    model = parse_model(read_model_file())
    expected = [
        (original.id_to_piece(i), original.get_score(i))
        for i in range(original.vocab_size())
    ]
    assert [(piece.text, piece.score) for piece in model.pieces] == expected
    with pytest.raises(ValueError, match="cut off"):
        parse_model(read_model_file()[:1000])


def test_sample_token_ids_match_sentencepiece(spark, sample_dir, original):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    rows = document_tokens(spark, sample_dir).collect()
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: original.encode(text) for doc_id, text in texts.items()
    }
    assert all(
        row.has_parity and row.round_trips and row.n_tokens == len(row.token_ids)
        for row in rows
    )


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, original):
    fragments = [" ", " ", "  ", " " * 15, "\n", "\t", "\r", "the", "ing", "aaa"]
    fragments += ["<s>", "<0x41>", "😀", "ᚁ", "\x00", "▁", "12"]
    runs_of_spaces = [
        " " * length + suffix for length in range(50) for suffix in ("", "the", "\n")
    ]
    rows = [
        *edge_case_rows(),
        *enumerate([*random_texts(fragments, 2000), *runs_of_spaces]),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    encoded_df = encode_pieces(docs_df)
    assert encoded_df.columns == docs_df.columns

    results = decode_pieces(encoded_df).collect()
    assert len(results) == len(rows)
    for row in results:
        text = row.text or ""
        assert row.pieces == (original.encode(text), True, "▁" not in text), repr(text)
        assert row.decoded == text.replace("▁", " ")


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("rules", ["squeeze", "keep spaces", "no prefix", "nmt_nfkc"])
def test_unigram_models_match_sentencepiece_for_each_normalizer(
    spark, tmp_path, byte_fallback, rules
):
    basic_specs = {
        "squeeze": field(4, 1),
        "keep spaces": field(4, 0),
        "no prefix": field(3, 0),
    }
    normalizer_spec = (
        basic_specs.get(rules)
        or SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
    )
    model_proto = build_unigram_model(
        byte_fallback,
        normalizer_spec
        + (b"" if rules in basic_specs else b"\x18\x01\x20\x01\x28\x01"),
    )
    (tmp_path / "unigram.model").write_bytes(model_proto)
    reference_tokenizer = SentencePieceProcessor(model_proto=model_proto)

    texts = random_texts(
        ["a", "b", "c", "ab", " ", "  ", "é", "<s>", "<0x41>", "ﬁ", "ａ", "　", "\n"],
        400,
    )
    model_path = str(tmp_path / "unigram.model")
    for row in decode_pieces(
        encode_pieces(documents(spark, enumerate(texts)), model_path),
        model_path=model_path,
    ).collect():
        assert (row.pieces.ids, row.pieces.has_parity) == (
            reference_tokenizer.encode(row.text),
            True,
        ), repr(row.text)
        assert row.decoded == reference_tokenizer.decode(row.pieces.ids), repr(row.text)


def test_rejects_model_with_user_defined_pieces(spark, tmp_path):
    (tmp_path / "custom.model").write_bytes(
        build_unigram_model(True, b"", USER_DEFINED)
    )
    with pytest.raises(ValueError, match="custom pieces"):
        encode_pieces(documents(spark, []), str(tmp_path / "custom.model"))


def test_decode_handles_special_empty_and_invalid_ids(spark, original):
    malformed_ids = [
        original.piece_to_id(piece)
        for piece in ("<s>", "▁a", "<0xE2>", "<0x96>", "<unk>", "</s>")
    ]
    ids_df = create_df(
        spark,
        "ids array<int>",
        [(ids,) for ids in (malformed_ids, [], None, [5, None], [-1], [32_000])],
    )
    assert [row.decoded for row in decode_pieces(ids_df, "ids").collect()] == [
        original.decode(malformed_ids),
        "",
        *[None] * 4,
    ]


def test_verification_is_optional_and_empty_input_returns_no_rows(spark, original):
    docs_df = documents(spark, [(1, "plain text")])
    assert encode_pieces(docs_df, verify=False).first().pieces == (
        original.encode("plain text"),
        None,
        None,
    )
    assert decode_pieces(encode_pieces(docs_df.limit(0))).collect() == []
