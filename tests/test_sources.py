import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chatlytics.sources import csv as C
from chatlytics.sources import forward_files as FF


def test_csv_round_trip(spark):
    # Awkward strings made up for the test: quotes, commas, newlines, spaces, emoji.
    odd = [' lead and trail ', 'a "quoted", comma', "two\nlines\r\n", "", None, "😀 ❤️", '""', "\\N"]
    rows = [(1, i, "message", dt.datetime(2022, 1, 1, 0, 0, i), s, "u", None, None, s,
             [("bold", s)] if i % 2 else None) for i, s in enumerate(odd)]
    df = spark.createDataFrame(rows, "chat_id bigint, id bigint, type string, date timestamp_ntz, "
                                     "sender string, sender_id string, forwarded_from string, "
                                     "reply_to_message_id bigint, text string, "
                                     "text_parts array<struct<type:string,text:string>>")
    out = tempfile.mkdtemp() + "/csv"
    C.write_message_csv(df, out)
    back = C.read_message_csv(spark, out).orderBy("id").collect()
    assert len(back) == len(rows)
    for r, src in zip(back, rows):
        assert (r.chat_id, r.id, r.date, r.sender, r.text) == (src[0], src[1], src[3], src[4], src[8])
        parts = None if r.text_parts_json is None else json.loads(r.text_parts_json)
        assert parts == (None if src[9] is None else [{"type": "bold", **({"text": src[4]} if src[4] is not None else {})}])


def test_read_forward_files(spark):
    d = tempfile.mkdtemp()
    with open(f"{d}/fwd_42.csv", "w") as f:
        f.write("id,fwd_date,from_channel_id,channel_post\n1,,123.0,5\n2,,124,6\n")
    with open(f"{d}/other.csv", "w") as f:
        f.write("id,fwd_date,from_channel_id,channel_post\n9,,9,9\n")
    got = sorted((r.channel_id, r.id, r.from_channel_id) for r in FF.read_forward_files(spark, d).collect())
    assert got == [(42, 1, 123), (42, 2, 124)]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_append_forwards_round_trip(spark, fmt):
    path = tempfile.mkdtemp(prefix="forwards-") + "/fwd"
    a = spark.createDataFrame([(1, 10, None, "123", 5), (2, 11, None, "7", None)],
                              "channel_id bigint, id bigint, fwd_date timestamp, "
                              "from_channel_id string, channel_post bigint")
    b = spark.createDataFrame([(1, 12, 9, 1, "x")],
                              "channel_id int, id int, from_channel_id int, channel_post int, "
                              "extra string").withColumn("fwd_date", F.lit(None).cast("timestamp"))
    FF.append_forwards(a, path, fmt)
    FF.append_forwards(b, path, fmt)
    FF.append_forwards(a.limit(0), path, fmt)
    reader = spark.read.option("header", "true") if fmt == "csv" else spark.read
    if fmt == "csv":
        reader = reader.schema("id bigint, fwd_date timestamp, from_channel_id bigint, "
                               "channel_post bigint, channel_id bigint")
    back = reader.format(fmt).load(path)
    got = sorted((r.channel_id, r.id, r.from_channel_id, r.channel_post) for r in back.collect())
    assert got == [(1, 10, 123, 5), (1, 12, 9, 1), (2, 11, 7, None)]


def test_lists_from_text_files(spark, tmp_path):
    from chatlytics.sources import lists
    (tmp_path / "deny.txt").write_text("12\n 13.0 \n\n12\n")
    (tmp_path / "stop.txt").write_text("The\n\n il \nThe\n")
    assert sorted(r[0] for r in lists.read_deny_list_file(spark, str(tmp_path / "deny.txt")).collect()) == [12, 13]
    assert sorted(r[0] for r in lists.read_stopword_file(spark, str(tmp_path / "stop.txt")).collect()) == ["", " il ", "The"]
