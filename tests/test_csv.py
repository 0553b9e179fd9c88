"""Tests that split CSV reads match the written data and Spark's multiLine reader."""

import gzip
import itertools
import random
import re

import pytest

from tests.support import to_multiset, final_plan, table
from tillhouse.sources.csv_records import (
    MAY_END_IN_QUOTES,
    NEEDS_RECORD_ASSEMBLY,
    RECORD_BYTES,
)
from tillhouse.sources.feeds import read_csv, write_csv


def read_csv_from_bytes(spark, directory, content, piece_bytes=None):
    (directory / "feed.csv").write_bytes(content)
    return read_csv(spark, str(directory), ["a", "b"], piece_bytes)


@pytest.mark.parametrize(
    "line_feed", ["", "\n"], ids=["plain lines", "line feeds in cells"]
)
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, line_feed):
    # Deliberate edge cases: every field value of up to three special characters.
    special_chars = '", \r\\#é\0\t' + line_feed
    values = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in itertools.product(special_chars, repeat=length)
        ),
    ]
    rows = [(a, b) for a, b in zip(values, reversed(values))] + [(None, None)]
    write_csv(table(spark, "a string; b string", rows), str(tmp_path / "out"))
    df = read_csv(spark, str(tmp_path / "out"), ["a", "b"], piece_bytes=2000)
    assert (
        to_multiset(df) == to_multiset(rows)
        and len(list((tmp_path / "out").glob("*.csv"))) == 1
    )
    assert (
        max(to_multiset(df.selectExpr("spark_partition_id()")).values()) < len(rows) / 3
    )
    assert df.sparkSession is spark and ("Arrow" in final_plan(df)) == bool(line_feed)


def test_ragged_rows_are_padded_or_truncated(spark, tmp_path):
    df = read_csv_from_bytes(spark, tmp_path, b'a,b\r\n1\r\n"",\r\n1,2,3\r\n')
    assert to_multiset(df) == to_multiset([("1", None), ("", None), ("1", "2")])


def test_splits_can_start_inside_field_character_or_header(spark, tmp_path):
    content = '"a\nz",b\n"😀\n\n""\n,\n",é\n\n,\n"""","\n"\nlast,"no\nend"'.encode()
    expected = [('😀\n\n"\n,\n', "é"), (None, None), ('"', "\n"), ("last", "no\nend")]
    assert to_multiset(
        read_csv_from_bytes(spark, tmp_path, content, piece_bytes=5)
    ) == to_multiset(expected)


def test_unescaped_quote_handling_matches_spark_multiline_reader(spark, tmp_path):
    # Deliberately messy input: inch marks in unquoted fields, and quoted fields whose lines look like records.
    rng = random.Random(2)
    fields = [
        '5" tape',
        'a"b"c"',
        '"x,y\n1,2\n3,4"',
        '"\n"""',
        '""',
        "",
        "plain",
        '"a\r\nb"',
        ' "spaced',
    ]
    content = "a,b\n" + "".join(
        f"{rng.choice(fields)},{rng.choice(fields)}\n" for _ in range(400)
    )
    df = read_csv_from_bytes(spark, tmp_path, content.encode(), piece_bytes=500)
    options = {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "nullValue": "unused",
        "lineSep": "\n",
    }
    expected = to_multiset(
        spark.read.schema("a string, b string").options(**options).csv(str(tmp_path))
    )
    assert to_multiset(df) == expected and expected.total() == 400


def test_skips_header_per_file_including_compressed_and_empty_files(spark, tmp_path):
    contents = {
        "1.csv": b'a,b\n"1\n",x\n',
        "2.csv.gz": gzip.compress(b'a,b\n2,"\ny"\n'),
        "3.csv": b"a,b",
        "4.csv": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    df = read_csv(spark, str(tmp_path), ["a", "b"], with_file=True)
    actual = to_multiset(df.selectExpr("a", "b", "substring_index(file, '/', -1)"))
    assert actual == to_multiset([("1\n", "x", "1.csv"), ("2", "\ny", "2.csv.gz")])


def test_unclosed_quote_raises_error(spark, tmp_path):
    content = b'a,b\n1,"open\n' + b"2,3\n" * (RECORD_BYTES // 2)
    with pytest.raises(Exception, match="unclosed quote, in .*feed.csv"):
        read_csv_from_bytes(spark, tmp_path, content).collect()


def test_decodes_only_lines_that_may_end_inside_quoted_field(spark):
    # Deliberate edge cases: every line of up to seven quotes, commas and letters.
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('",é', repeat=length)
    ]
    lines_df = table(spark, "line string", [(line,) for line in lines])
    open_quote_pattern = re.compile(
        r'(?:"(?:[^"]|"")*"(?:[^",][^,]*)?,|[^",][^,]*,|,)*"(?:[^"]|"")*'
    )
    assert to_multiset(lines_df.filter(NEEDS_RECORD_ASSEMBLY)) == to_multiset(
        [(line,) for line in filter(open_quote_pattern.fullmatch, lines)]
    )
    complete_df = lines_df.filter(
        lines_df.line.isin('é,"é,"', 'é,"é,é"', ',"é",é', "é,é")
    )
    assert complete_df.count() == 4 and to_multiset(
        complete_df.filter(MAY_END_IN_QUOTES)
    ) == to_multiset([('é,"é,"',)])
