import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from loadsift.llm.batches import to_list_array
from loadsift.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    SentencePieceModel,
)
from loadsift.llm.pieces import SentencePieceCodec, decode_pieces, encode_pieces
from loadsift.llm.queries import piece_model_path
from tests.llm.corpus import (
    create_documents_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [" ", " " * 7, *"aab=-.\n\té🦜\0▁", "<s>", "<0x41>", "<unk>", "the"]
    )
).map("".join)


def build_unigram_model(
    byte_fallback: bool,
    remove_extra_whitespaces: bool,
    extra_pieces: tuple = (),
    rules: bytes = b"",
) -> bytes:
    """Manually encode a small SentencePiece unigram model with synthetic scores as protobuf bytes."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2]) + encode_varint(len(payload)) + payload

    rng = random.Random(1)
    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        ("</s>", 0, CONTROL),
        *extra_pieces,
    ]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [
        (text, -rng.uniform(2, 9), NORMAL)
        for text in "▁ a b t h e s < > ▁a ab ▁the th he ▁t".split()
    ]
    entries = [
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    ]
    trainer_spec = bytes([0x18, 1, 0x98, 2, byte_fallback])
    normalizer_spec = rules + bytes([0x18, 1, 0x20, remove_extra_whitespaces, 0x28, 1])
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec.load(piece_model_path())


@pytest.fixture(
    scope="module",
    params=["bpe", "unigram with bytes", "unigram that squeezes spaces", "phrases"],
)
def pair(request):
    model_proto = {
        "bpe": piece_model_path().read_bytes(),
        "unigram with bytes": build_unigram_model(True, False),
        "unigram that squeezes spaces": build_unigram_model(False, True),
        "phrases": build_unigram_model(True, False, (("a▁b", -1.5, NORMAL),)),
    }[request.param]
    return SentencePieceCodec(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(max_examples=500, deadline=None, derandomize=True)
@given(text=EDGE_CASE_TEXT_STRATEGY | st.text())
def test_encode_and_decode_match_sentencepiece(pair, text):
    codec, reference = pair
    [ids] = codec.encode([text])
    assert ids.tolist() == reference.encode(text)
    assert codec.decode(to_list_array([ids])) == [reference.decode(ids.tolist())]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY))
def test_batched_texts_are_encoded_independently(pair, texts):
    codec, reference = pair
    assert [ids.tolist() for ids in codec.encode(texts)] == list(
        map(reference.encode, texts)
    )


def test_repeated_character_encoding_matches_sentencepiece(codec):
    texts = [
        f"x{character * length}y" for character in " =-.a*" for length in range(1, 70)
    ]
    assert all(map(codec.has_parity, texts, codec.encode(texts)))


@pytest.mark.parametrize("rule_name", ["nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
def test_normalization_matches_sentencepiece(rule_name):
    rules = SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    model_proto = build_unigram_model(True, True, rules=rules)
    codec = SentencePieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "ﬁne ＴＨＥ ① ㎏",
        "the\u00a0\u3000bat\t\nhat\u200b",
        "e\u0301 A\u030a ｶ ½ …",
        "Ｔhe ﬂat  hat " * 300,
    ]
    rng = random.Random(1)
    alphabet = (
        "aAeE<=  \t\r\n\0\x01\u0301\u0302\u0323\u0338ｶﾞ\u1100\u1161\u11a8¨İßΣ🦜\u200d"
    )
    texts += ["".join(rng.choices(alphabet, k=12)) for _ in range(3000)] + list(
        map(chr, range(0xD800))
    )
    assert [ids.tolist() for ids in codec.encode(texts)] == reference.encode(texts)
    assert codec.decode(to_list_array(codec.encode(["ｔｈｅ ﬂat"]))) == ["the flat"]


def test_parity_check_covers_every_text_and_flags_mismatches(spark):
    codec = SentencePieceCodec(build_unigram_model(True, False))
    df = create_documents_df(spark, [f"the hat {n}" for n in range(40)])
    assert {row.parity for row in encode_pieces(df, codec).collect()} == {True}
    assert {row.parity for row in encode_pieces(df, codec, verify=False).collect()} == {
        None
    }
    codec._original = SentencePieceProcessor(
        model_proto=build_unigram_model(False, False)
    )
    assert {row.parity for row in encode_pieces(df, codec).collect()} == {False}


def test_parsed_vocabulary_matches_sentencepiece():
    reference = SentencePieceProcessor(model_file=str(piece_model_path()))
    model = SentencePieceModel.parse(piece_model_path().read_bytes())
    assert [piece[:2] for piece in model.pieces] == [
        (reference.id_to_piece(piece_id), reference.get_score(piece_id))
        for piece_id in range(len(reference))
    ]


@pytest.mark.parametrize(
    "content",
    [b"\xff", b"\x0f", build_unigram_model(True, True, (("<tool>", 0, USER_DEFINED),))],
)
def test_rejects_malformed_or_unsupported_models(content):
    with pytest.raises(ValueError):
        SentencePieceCodec(content)


def test_edge_case_and_long_texts_round_trip(spark, codec):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "a\0b\r\n🦜",
        generate_text("bb", 150_000, 1),
        "x" * 50_000,
    ]
    encoded = encode_pieces(
        with_conflicting_columns(
            create_documents_df(spark, texts), "token_ids", "N_TOKENS"
        ),
        codec,
    )
    assert encoded.columns == [
        "doc_id",
        "text",
        "odd.name",
        "token_ids",
        "n_tokens",
        "round_trip",
        "parity",
    ]
    decoded = collect_sorted(decode_pieces(encoded, codec))
    assert [row.text for row in decoded] == [text or "" for text in texts]
    assert all(
        row.round_trip and row.parity and row.n_tokens == len(row.token_ids)
        for row in decoded
    )
    assert (
        decoded[0].token_ids == decoded[1].token_ids == []
        and decoded[3].token_ids == decoded[4].token_ids
    )


def test_literal_metaspace_fails_round_trip_check(spark, codec):
    row = encode_pieces(create_documents_df(spark, ["a▁b"]), codec).first()
    assert row.parity and not row.round_trip


def test_decode_handles_null_control_and_invalid_ids(spark, codec):
    truncated_utf8_ids = [3 + byte for byte in "€".encode()[:2]]
    hello_ids = codec.encode(["hello"])[0].tolist()
    rows = list(
        enumerate([None, [], [1, *hello_ids, 2], [None, -1, 10**6], truncated_utf8_ids])
    )
    decoded = collect_sorted(
        decode_pieces(
            spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), codec
        )
    )
    assert [row.text for row in decoded] == [
        "",
        "",
        "hello",
        " ⁇ " * 3,
        "\N{REPLACEMENT CHARACTER}" * 2,
    ]


def test_handles_empty_input(spark, codec):
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), codec), codec
        ).collect()
        == []
    )
