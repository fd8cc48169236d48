"""Delimited text: a table written and read again is the same table."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from tessera.sources.delimited import find_delimiter, read_delimited, read_uploads, write_delimited


@pytest.mark.parametrize("delimiter", [",", ";", "\t", "|"])
def test_round_trip(spark, tmp_path, delimiter):
    schema = "id int, note string, share double"
    df = spark.createDataFrame([(1, 'say "so"', 0.5), (2, "a,b;c|d\te", None), (3, None, -2.0)], schema)
    write_delimited(df, f"{tmp_path}/out", delimiter)
    assert sorted(read_delimited(spark, f"{tmp_path}/out", schema).collect()) == sorted(df.collect())
    assert read_delimited(spark, f"{tmp_path}/out").dtypes == df.dtypes


def test_quoted_delimiters_do_not_count():
    assert find_delimiter('"a,b,c,d";e;f') == ";"
    assert find_delimiter("single") == ","


def test_empty_file_is_an_error(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(ValueError, match="no header line"):
        read_delimited(spark, str(tmp_path / "empty.csv"))


SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                       T.StructField("share", T.DoubleType()), T.StructField("at", T.TimestampType())])


def test_uploads_of_several_kinds(spark, tmp_path):
    # made-up uploads: names with the other delimiters, quotes, line breaks, blanks and words that look missing
    names = ['Ann, "the" best', " b;c|d\te ", "two\nlines\r\nhere", "NA", "null", "back\\slash\\", "Zoë", None, 'ends with "', "#no comment"]
    when = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    rows = [(i, name, [0.1 + 0.2, None, -1e-300, float("nan")][i % 4], when if i % 3 else None) for i, name in enumerate(names)]
    paths = []
    for k, delimiter in enumerate([",", ";", "\t", "|"]):
        part = spark.createDataFrame(rows[k::4], SCHEMA).coalesce(1)
        write_delimited(part, f"{tmp_path}/up load {k}", delimiter)
        paths.append(f"{tmp_path}/up load {k}")
    (tmp_path / "latin [1].txt").write_bytes("id;name;share;at\n20;Zoë;1,5;\n".replace("1,5", "1.5").encode("latin-1"))
    (tmp_path / "marked.txt").write_bytes("id|name|share|at\n21|Zoë||2024-01-01 00:00:00\n".encode("utf-8-sig"))
    got = sorted(read_uploads(spark, [*paths, f"{tmp_path}/latin*", f"{tmp_path}/marked.txt"], SCHEMA).collect())
    want = [(i, name, None if share != share else share, at) for i, name, share, at in rows]
    assert [tuple(r) for r in got] == [*want, (20, "Zoë", 1.5, None), (21, "Zoë", None, dt.datetime(2024, 1, 1))]


def test_bad_uploads(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,share,at\n1,x,much,\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_uploads(spark, str(tmp_path), SCHEMA).collect()
    (tmp_path / "b.csv").write_text("")
    with pytest.raises(ValueError, match="empty upload.*b.csv"):
        read_uploads(spark, str(tmp_path), SCHEMA)
