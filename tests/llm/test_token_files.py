"""Round-trip tests for token files."""

import random
import struct
import unicodedata
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_prose,
    generate_long_text,
)
from threadmill.llm import stream_vbyte
from threadmill.llm.queries import TOKENIZER, table, token_digests, get_tokenizer_path
from threadmill.llm.token_files import AS_STORED, read_token_files, write_token_files


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_encoding_matches_stream_vbyte_spec():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert control.tolist() == [0b11100100, 0]
    assert data.tolist() == [*range(1, 12), 0, 0, 0]


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65535, 65536, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trip(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


def test_decode_rejects_truncated_data():
    control, data = stream_vbyte.encode(np.arange(300))
    with pytest.raises(ValueError, match="control bytes"):
        stream_vbyte.decode(control, data[:-1], 300)


def test_preserves_stored_order_across_files_and_splits(spark, tmp_path):
    rng = random.Random(2)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300000")
    rows = [
        {"doc_id": rng.randrange(9), "text": generate_prose(rng, 9)} for _ in range(40)
    ]
    rows[25]["text"] = generate_long_text()
    for name, file_rows in {"a": rows[:5], "b": rows[5:35], "c": rows[35:]}.items():
        pq.write_table(
            pa.Table.from_pylist(file_rows),
            tmp_path / f"{name}.parquet",
            row_group_size=4,
        )
    docs = session.read.parquet(str(tmp_path))
    folder = str(tmp_path / "out")
    write_token_files(docs, folder, get_tokenizer_path(TOKENIZER), 2, order=AS_STORED)
    actual = read_token_files(session, folder).orderBy("start").collect()
    assert [row.ids[:-1] for row in actual] == reference_token_ids(
        [row["text"] for row in rows]
    )


def test_digests_match_reference_tokenization(spark, data_root):
    folder = str(data_root / "sf0.001")
    doc_ids, texts = zip(
        *sorted(table(spark, folder, "documents").select("doc_id", "text").collect())
    )
    encoded = [[*ids, 2] for ids in reference_token_ids(texts)]
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in encoded]
    expected = zip(
        doc_ids, accumulate(map(len, encoded), initial=0), map(len, encoded), checksums
    )
    assert sorted(token_digests(spark, folder).collect()) == list(expected)


def test_edge_case_duplicate_and_null_id_rows_round_trip_in_order(spark, tmp_path):
    rows = [(None, "no id", 0), (-5, "twice", 0), (-5, "twice", 0)]
    rows += [(2**40 + i, text, 0) for i, text in enumerate(EDGE_CASE_TEXTS)]
    folder = str(tmp_path / "with space")
    docs = make_dataframe(spark, rows, "doc_id long, text string, ids int")
    write_token_files(docs, folder, get_tokenizer_path(TOKENIZER), 70_000)
    # Simulate an orphaned shard left by a task attempt on a lost executor.
    Path(folder, "shards", "000000-lost.bin").write_bytes(b"TMTOKEN1")

    actual = read_token_files(spark, folder).orderBy("start").collect()
    expected = [
        [*ids, 70_000] for ids in reference_token_ids([text for _, text, _ in rows])
    ]
    assert [(row.doc_id, row.ids) for row in actual] == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]
    assert [row.start for row in actual] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )

    counts = sorted(
        Counter(sum(expected, [])).items(), key=lambda entry: (-entry[1], entry[0])
    )
    assert [
        row[1:] for row in sorted(spark.read.parquet(f"{folder}/ranks").collect())
    ] == counts
    # With so few distinct token IDs, each rank takes one data byte plus two control bits.
    total_bytes = sum(file.stat().st_size for file in Path(folder, "shards").iterdir())
    assert total_bytes < 1.25 * sum(map(len, expected)) + 500


def test_does_not_overwrite_existing_output(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(TOKENIZER), 2
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, ["new"]), str(tmp_path), get_tokenizer_path(TOKENIZER), 2
        )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
