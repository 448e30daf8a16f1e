"""Test byte-level BPE against reference implementations and for lossless round trips. Invalid bytes are synthetic."""

import base64
import random
import struct
import sys
from functools import cache
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_dataframe,
    generate_long_text,
)
from threadmill.llm import byte_bpe
from threadmill.llm.byte_bpe import (
    SPLIT_PATTERN,
    Encoder,
    Vocabulary,
    build_byte_alphabet,
    decode_ids,
    encode_texts,
)
from threadmill.llm.queries import (
    BYTE_RANKS,
    byte_token_digests,
    table,
    get_tokenizer_path,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x85",
        "　",
        "\x1c",
        "'",
        "s",
        "ll",
        "é",
        "1",
        ".",
        "€",
    ]
)


def make_tiktoken_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@cache
def reference_encoder():
    lines = map(
        bytes.split, Path(get_tokenizer_path(BYTE_RANKS)).read_bytes().splitlines()
    )
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(get_tokenizer_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def test_byte_alphabet_matches_tokenizers_library():
    text = "".join(map(chr, range(0x900)))
    ((expected, _),) = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    ).pre_tokenize_str(text)
    assert text.encode().decode("latin-1").translate(build_byte_alphabet()) == expected
    assert sorted(build_byte_alphabet()) == sorted(pre_tokenizers.ByteLevel.alphabet())


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_ids_and_offsets_match_unchunked_reference(vocabulary, encoder, texts):
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference_encoder(), texts))
    spans = [
        [tuple(span.values()) for span in row]
        for row in encoder.offsets(pa.array(texts), ids).to_pylist()
    ]
    assert spans == [
        reference_tokenizer(vocabulary).encode(text).offsets for text in texts
    ]


@cache
def reference_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    return Tokenizer.from_str(vocabulary.definition)


def test_pre_tokenization_matches_tiktoken_across_code_points():
    # With these merges, the ids show whether a character is grouped with a preceding letter, digit or punctuation mark.
    ranks = SINGLE_BYTES | {
        bytes(pair): n for n, pair in enumerate(product(b"a1.", range(256)), 256)
    }
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [
        f"a{chr(code_point)}1{chr(code_point)}.{chr(code_point)}"
        for code_point in code_points
    ]
    encoded = Encoder(Vocabulary.from_ranks(ranks)).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"[ab ]{1,7}"])
@pytest.mark.parametrize("seed", range(10))
def test_merges_match_tiktoken_for_arbitrary_ranks(seed, pattern):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab ", repeat=size)
    ]
    ranks = SINGLE_BYTES | {
        token: n for n, token in enumerate(rng.sample(tokens, 200), 300)
    }
    texts = ["".join(rng.choices("aabb ", k=rng.randrange(30))) for _ in range(300)]
    encoded = Encoder(Vocabulary.from_ranks(ranks, pattern)).encode(pa.array(texts))
    assert encoded.to_pylist() == list(
        map(make_tiktoken_encoder(ranks, pattern), texts)
    )


@pytest.mark.parametrize("chunk_bytes", [0, 5, 4096])
def test_chunking_long_text_without_spaces_preserves_ids(
    encoder, monkeypatch, chunk_bytes
):
    rng = random.Random(1)
    fragments = [
        *"ab7_'{}.\n\t\x00\x1c、。，漢字語ですé²\u3040\u3000",
        "'s",
        "'ll",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in (60_000, 0, 3, 9000)]
    texts.append("。".join(map(chr, range(0x3000, 0xA000))))
    calls, encode = [], encoder._encode_chunks
    monkeypatch.setattr(byte_bpe, "_LONG_CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(
        encoder,
        "_encode_chunks",
        lambda chunks: calls.append(chunks.to_pylist()) or encode(chunks),
    )
    assert [encoder.encode(pa.array([text]))[0].as_py() for text in texts] == list(
        map(reference_encoder(), texts)
    )
    assert max(map(len, calls[0])) < chunk_bytes + 500


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.from_ranks({b"a": 0})


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_preserves_edge_case_long_and_duplicate_texts(
    spark, vocabulary, packed
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_long_text()]
    docs = documents(spark, texts).selectExpr(
        "*", "'x' as ids", "'y' as head", "'own' as other"
    )
    for doc_id, row in collect_by_doc_id(
        decode_ids(encode_texts(docs, vocabulary, packed=packed), vocabulary)
    ).items():
        text = texts[doc_id] or ""
        assert (
            [n for (n,) in struct.iter_unpack("<I", row.ids)] if packed else row.ids
        ) == reference_encoder()(text)
        assert (row.decoded, row.decoded_text, row.head, row.tail, row.other) == (
            text.encode(),
            text,
            b"",
            b"",
            "own",
        )


def test_partial_character_token_offsets_span_whole_character(spark):
    docs = documents(spark, ["aé", None]).union(spark.sql("select 2L, string(X'61FF')"))
    rows = collect_by_doc_id(
        encode_texts(docs, Vocabulary.from_ranks(SINGLE_BYTES), with_offsets=True)
    )
    assert [rows[n].offsets for n in range(2)] == [[(0, 1), (1, 2), (1, 2)], []]
    assert bytes(rows[2].ids).decode() == "a\N{REPLACEMENT CHARACTER}"


def test_decode_preserves_partial_characters_in_head_and_tail(spark):
    ids = list("a😀é漢".encode())
    slices = [
        (start, stop, ids[start:stop])
        for stop in range(len(ids) + 1)
        for start in range(stop + 1)
    ]
    slices_df = make_dataframe(spark, slices, "start int, stop int, ids array<long>")
    decoded_df = decode_ids(slices_df, Vocabulary.from_ranks(SINGLE_BYTES))
    for row in decoded_df.collect():
        assert (
            row.head + row.decoded_text.encode() + row.tail
            == row.decoded
            == bytes(row.ids)
        )
        assert row.decoded_text == bytes(row.ids).decode(errors="ignore")


def test_null_ids_unknown_ids_and_invalid_bytes_decode_to_replacement_character(spark):
    rows = [(0, None), (1, [97, None, -1, 256, 2**40, 300]), (2, [97, 0xC3, 97])]
    vocabulary = Vocabulary.from_ranks(SINGLE_BYTES | {b"ok": 300})
    decoded = collect_by_doc_id(
        decode_ids(
            make_dataframe(spark, rows, "doc_id long, ids array<long>"), vocabulary
        )
    )
    texts = [
        decoded[n].decoded_text.replace("\N{REPLACEMENT CHARACTER}", "?")
        for n in range(3)
    ]
    assert texts == ["", "a????ok", "a?a"]


def test_digests_match_reference_encoding(spark, data_root):
    sf_dir, expected = str(data_root / "sf0.01"), []
    for doc_id, text in sorted(
        table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = reference_encoder()(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(packed).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert sorted(byte_token_digests(spark, sf_dir).collect()) == expected
