"""Byte-level BPE (Radford et al., 2019): encode text to token ids and offsets, and decode ids to bytes and text.

The ``tokenizers`` library merges characters, so each byte is mapped to one printable character. A rank file is
converted to that library's vocabulary and merges, and decoding uses the inverse mapping. Encoding and decoding
are both projections over Arrow batches and require no shuffle.
"""

import base64
import codecs
import json
import os
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from threadmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    distinct,
)
from threadmill.llm.tasks import (
    Columns,
    load_once_per_worker,
    chunk_texts,
    with_text_columns,
)

# Matches contractions, whitespace runs, and runs of letters, digits or symbols with an optional leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PORTION_BYTES = 2 * 1024 * 1024
_BYTES_PER_CALL = 128 * 1024
_CHUNKS_PER_LINE = 64
# Lookup table of the bytes that can start a UTF-8 encoded whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))

_LONG_CHUNK_BYTES = 4096
# An ASCII alphanumeric, hiragana or Han character followed by non-alphanumeric ASCII or a CJK comma or full stop.
_WORD_END = re.compile(
    r"(?:[0-9A-Za-z]|\xe3\x81[\x81-\xbf]|[\xe5-\xe8]..)(?=[^0-9A-Za-z\x80-\xff]|、|。|，)".encode()
)


def build_byte_alphabet() -> str:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    )


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes] | None:
    """Return the final pair that lowest-rank-first merging joins into ``token``, or None if it is unreachable.

    A token is built by the same sequence of merges wherever it occurs, so one pair per token is enough
    to make a merge list equivalent to the ranks.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not candidates:
            return None
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts if len(parts) == 2 else None


@dataclass(frozen=True)
class Vocabulary:
    """A serialized byte-level ``tokenizers`` tokenizer and its pre-tokenization pattern."""

    definition: str
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a tokenizer that uses ``ranks`` as token ids and merges the lowest-ranked pair first."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        alphabet = build_byte_alphabet()

        def to_chars(token: bytes) -> str:
            return token.decode("latin-1").translate(alphabet)

        pairs = filter(
            None,
            (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)),
        )
        merges = [(to_chars(left), to_chars(right)) for left, right in pairs]
        tokenizer = Tokenizer(
            models.BPE(
                {to_chars(token): rank for token, rank in ranks.items()},
                merges,
                ignore_merges=True,
            )
        )
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        split = pre_tokenizers.Split(Regex(pattern), "isolated")
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, byte_level])
        return cls(tokenizer.to_str(), pattern)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def spellings(self) -> pa.Array:
        """Return the token bytes indexed by id, with null for unassigned ids."""
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(build_byte_alphabet())
        }
        vocab = json.loads(self.definition)["model"]["vocab"]
        bytes_by_id = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        return pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.large_binary()
        )


def _find_word_ends(content: np.ndarray, splits: np.ndarray) -> Iterator[int]:
    """Yield enough additional :data:`SPLIT_PATTERN` match boundaries to split up long chunks."""
    for chunk_idx in np.flatnonzero(np.diff(splits) > _LONG_CHUNK_BYTES):
        pos = splits[chunk_idx]
        while match := _WORD_END.search(
            content, pos + _LONG_CHUNK_BYTES, splits[chunk_idx + 1]
        ):
            pos = match.end()
            yield pos


class Encoder:
    """Encodes batches of valid UTF-8 texts.

    :data:`SPLIT_PATTERN` always starts a match at a space not followed by whitespace. Texts are split into
    *chunks* at those positions, and each distinct chunk is tokenized once per batch. Long runs without spaces,
    such as Chinese or minified code, are also split at word boundaries. With other patterns, texts are not split.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._token_bytes = (
            pc.binary_length(vocabulary.spellings()).fill_null(0).to_numpy()
        )
        self._cuts_at_spaces = vocabulary.pattern == SPLIT_PATTERN

    def _sure_starts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte positions where a match is guaranteed to start, regardless of the preceding text."""
        is_space = (content == ord(" ")) & self._cuts_at_spaces
        is_space[offsets[offsets > 0] - 1] = False
        positions = np.flatnonzero(is_space)
        return positions[~_MAY_BEGIN_SPACE[content[positions + 1]]]

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Tokenize chunks concatenated into lines, then use token byte lengths to recover each chunk's ids."""
        content, offsets = get_bytes_and_offsets(chunks)
        continues_line = np.isin(
            offsets, self._sure_starts(content, offsets), kind="table"
        )
        continues_line[::_CHUNKS_PER_LINE] = False
        lines = to_binary_array(content, offsets[~continues_line]).view(
            pa.large_string()
        )
        batches = (
            lines[rows].to_pylist() for rows in chunk_texts(lines, _BYTES_PER_CALL)
        )
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(batch, False, False) for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty."""
        content, offsets = get_bytes_and_offsets(texts)
        splits = distinct(
            np.concatenate([offsets, self._sure_starts(content, offsets)])
        )
        if self._cuts_at_spaces and (
            extra_splits := list(_find_word_ends(content, splits))
        ):
            splits = np.insert(
                splits, np.searchsorted(splits, extra_splits), extra_splits
            )
        chunks = to_binary_array(content, splits).dictionary_encode()
        ids_by_chunk = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        return to_list_array(
            ids_by_chunk.values,
            ids_by_chunk.offsets.to_numpy()[np.searchsorted(splits, offsets)],
        )

    def offsets(self, texts: pa.Array, ids: pa.ListArray) -> pa.ListArray:
        """Return each token's ``start`` and ``end`` in code points, including partially covered characters."""
        (content, text_offsets), id_offsets = (
            get_bytes_and_offsets(texts),
            ids.offsets.to_numpy(),
        )
        chars_before = lengths_to_offsets(content & 0xC0 != 0x80)
        token_offsets = lengths_to_offsets(self._token_bytes[ids.values.to_numpy()])
        text_starts = np.repeat(chars_before[text_offsets[:-1]], np.diff(id_offsets))
        spans = [
            chars_before[token_offsets[:-1] + 1] - 1 - text_starts,
            chars_before[token_offsets[1:]] - text_starts,
        ]
        return to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]), id_offsets
        )


def _count_partial_utf8_bytes(content: bytes) -> tuple[int, int]:
    """Count the leading UTF-8 continuation bytes and the trailing bytes of an incomplete character."""
    head = len(content[:3]) - len(content[:3].lstrip(bytes(range(0x80, 0xC0))))
    suffix = content[max(head, len(content) - 3) :]
    return head, len(suffix) - codecs.utf_8_decode(suffix, "replace", False)[1]


def _flatten_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten id lists or packed rows into values and row offsets. Null ids become -1 and null rows are empty."""
    if not pa.types.is_list(ids.type):
        content, offsets = get_bytes_and_offsets(ids)
        if (offsets % 4).any():
            raise ValueError("packed ids take four bytes each")
        return content.view("<u4"), offsets // 4
    return ids.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(
        pc.list_value_length(ids).fill_null(0).to_numpy()
    )


class Decoder:
    """Decodes batches of id lists."""

    def __init__(self, vocabulary: Vocabulary):
        token_bytes = pa.concat_arrays(
            [vocabulary.spellings(), pa.nulls(1, pa.large_binary())]
        )
        self._spellings = token_bytes.fill_null("\N{REPLACEMENT CHARACTER}".encode())

    def decode(self, id_lists: pa.Array) -> Columns:
        """Return each list's decoded bytes and the byte lengths of its leading and trailing partial characters."""
        (ids, id_offsets), unk_id = _flatten_ids(id_lists), len(self._spellings) - 1
        content, token_offsets = get_bytes_and_offsets(
            self._spellings.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        )
        decoded = to_binary_array(content, token_offsets[id_offsets])
        head, tail = (
            np.array(list(map(_count_partial_utf8_bytes, decoded.to_pylist())))
            .reshape(-1, 2)
            .T
        )
        return {"decoded": decoded, "head": head, "tail": tail}


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    with_offsets: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Tokenize the full ``text`` and add ``ids`` and, optionally, their ``offsets`` in code points.

    The ids are an array or, if ``packed``, little-endian uint32 bytes, the format that trainers read.
    If a character is split across tokens, each token's span includes it. Special tokens are encoded as plain text.
    Invalid UTF-8 is treated as U+FFFD, and null or empty text produces no ids. Memory use is about 20 times the
    size of a very long text, or about 150 times for a segment that cannot be split. Duplicate rows are preserved,
    and empty input returns no rows. Existing columns with the output names are overwritten; others are unchanged.
    """
    get_encoder = load_once_per_worker(docs.sparkSession, lambda: Encoder(vocabulary))

    def encode_batch(texts: pa.Array) -> Columns:
        ids = get_encoder().encode(texts)
        values = ids.values.to_numpy().astype("<i4", copy=False)
        id_offsets = ids.offsets.to_numpy().astype(np.int64)
        return {
            "ids": to_binary_array(values, 4 * id_offsets) if packed else ids,
            "offsets": get_encoder().offsets(texts, ids) if with_offsets else None,
        }

    offsets_field = (
        ", offsets array<struct<start: int, end: int>>" if with_offsets else ""
    )
    schema = f"ids {'binary' if packed else 'array<int>'}{offsets_field}"
    return with_text_columns(
        docs,
        encode_batch,
        schema,
        _PORTION_BYTES,
        F.make_valid_utf8(F.col("text").cast("string")),
    )


def decode_ids(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` to the exact bytes in ``decoded``, also split into ``head``, ``decoded_text`` and ``tail``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. An id sequence
    may also start or end mid-character. Those partial bytes go in ``head`` and ``tail``; concatenating a tail
    with the next sequence's head restores the character. Other invalid bytes and null or unknown ids become
    U+FFFD. A null list is treated as empty. Packed ids, long or duplicate rows and other columns are handled as in
    :func:`encode_texts`.
    """
    decoder = Decoder(vocabulary)
    get_decoder = load_once_per_worker(rows.sparkSession, lambda: decoder)
    schema = "decoded binary, head int, tail int"
    decoded_df = with_text_columns(
        rows,
        lambda ids: get_decoder().decode(ids),
        schema,
        _PORTION_BYTES // 4,
        F.col("ids"),
    )
    complete_chars_expr = "substring(decoded, head + 1, length(decoded) - head - tail)"
    column_exprs = {
        "head": "substring(decoded, 1, head)",
        "decoded_text": f"make_valid_utf8(string({complete_chars_expr}))",
        "tail": "substring(decoded, length(decoded) - tail + 1, tail)",
    }
    return decoded_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
