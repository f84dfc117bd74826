"""Stages of the corpus pipeline on small made-up documents whose columns have clashing names."""

import random

import pytest

from chatlytics.llm.decontamination import drop_contaminated
from chatlytics.llm.near_dedup import keep_one_per_class
from chatlytics.llm.sentencepiece_codec import encode_corpus
from chatlytics.llm.substring_dedup import cut_repeated_passages
from chatlytics.llm.toxicity import drop_toxic

CLASHING = ["p_toxic", "kept_text", "n_removed", "decoded", "id", "class_id", "marks", "text_key", "item_id"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    some = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    passage, item, twin = some(30), some(25), some(80)
    texts = [some(60) + (" filth slime" if i % 3 == 0 else "") for i in range(60)]
    texts += [f"{some(20)} {passage}", f"{some(20)} {passage}", f"{some(30)} {item} {some(5)}", twin, twin, None, ""]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, len(t or ""), *("x" for _ in CLASHING)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(48)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("stage,gone", [(drop_toxic, set(range(0, 60, 3))), (keep_one_per_class, {64}), (cut_repeated_passages, set()),
                                        (drop_contaminated, {62})], ids=lambda v: getattr(v, "__name__", ""))
def test_stage_keeps_columns_and_clean_documents(spark, folder, stage, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    after = stage(spark, docs, folder)
    assert after.columns == docs.columns
    rows = {r["doc_id"]: r for r in after.collect()}
    if stage is cut_repeated_passages:
        assert len(rows[60]["text"].split()) == 50 and len(rows[61]["text"].split()) == 20
        assert rows[61]["n_chars"] == len(rows[61]["text"]) and 64 not in rows
        return
    assert set(rows) == set(range(67)) - gone
    assert all(r[c] == "x" for r in rows.values() for c in CLASHING)


def test_encoding_keeps_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    after = encode_corpus(spark, docs, folder)
    assert after.columns == [*docs.columns, "piece_ids", "round_trip"]
    rows = after.collect()
    assert len(rows) == 67 and all(r["round_trip"] and r["decoded"] == "x" for r in rows)
