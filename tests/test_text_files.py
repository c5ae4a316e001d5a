"""Test that text files on disk yield the same lines regardless of compression or split size."""

import bz2
import gzip
import random
import re

import pyarrow.parquet as pq
import pytest
from subledger.sources.text_files import read_text_files
from tests.tables import row_multiset, collect_by_key

COMPRESSORS = {"": bytes, ".gz": gzip.compress, ".bz2": bz2.compress}


def write_files(folder, texts):
    """Write one file per ``(kind, name)`` key, cycling through uncompressed, gzip and bzip2 formats."""
    for index, ((kind, name), text) in enumerate(texts.items()):
        extension = list(COMPRESSORS)[index % len(COMPRESSORS)]
        path = folder / kind / f"{name}{extension}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(COMPRESSORS[extension](text.encode()))
    return str(folder)


def create_session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    return session


@pytest.mark.parametrize("split_bytes", [97, 1000, 2**27])
def test_preserves_line_order_at_any_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(1)
    file_keys = [
        ("bot", "b.log"),
        ("bot", "a 1+1%20.log"),
        ("bot", "old/a.log"),
        ("Zone", "x"),
        ("", "loose"),
    ]
    tokens = ["\n", "\r", "\r\n", " ", "я😀", "same", "x" * 130]
    texts = {
        key: "".join(rng.choices(tokens, [9, 9, 9, 5, 5, 5, 1], k=400)) + "no end"
        for key in file_keys
    }
    expected = [
        (*key, file_line_no, line)
        for key in sorted(texts)
        for file_line_no, line in enumerate(re.split("\r\n|\r|\n", texts[key]), 1)
    ]
    lines = read_text_files(
        create_session_with_split_size(spark, split_bytes),
        write_files(tmp_path / "my files", texts),
    )
    assert sorted(row_multiset(lines).elements()) == [
        (line_no, *line) for line_no, line in enumerate(expected, 1)
    ]


def test_handles_bom_invalid_utf8_hidden_files_and_empty_folders(spark, tmp_path):
    assert read_text_files(spark, str(tmp_path)).isEmpty()
    (tmp_path / "bot").mkdir()
    for name, content in {
        "a": b"\xef\xbb\xbfone\n\xff\n",
        "empty": b"",
        ".swap": b"no",
        "_SUCCESS": b"no",
    }.items():
        (tmp_path / "bot" / name).write_bytes(content)
    assert collect_by_key(
        read_text_files(spark, str(tmp_path)), "line_no", "line_text"
    ) == {1: "one", 2: "�"}
