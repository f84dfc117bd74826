"""Replies between members, and the words of a month."""

import math
import tempfile

from chatlytics.plans import members


def test_written_and_received_replies_have_equal_sums(spark, sf01):
    out = tempfile.mkdtemp() + "/members"
    report = members.member_report_job(spark, sf01, out=out)
    sums = report.groupBy("chat_id").sum("written", "received").collect()
    assert sums and all(r[1] == r[2] for r in sums) and any(r[1] for r in sums)
    pairs = spark.read.parquet(f"{out}/replies")
    assert pairs.where("sender_id = replied_to").count() == 0
    assert pairs.groupBy().sum("replies").first()[0] == sum(r[1] for r in sums)
