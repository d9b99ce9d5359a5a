"""Each stage of the corpus pipeline and the whole of it; all texts and keys are made up for the tests."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from mercalake.llm import online_packing
from tests.llm.conftest import SCHEMA, rows

KEY = "api_key = 9f8A7b6C5d4E3f2A1b0C"


@pytest.fixture(scope="module")
def texts(words):
    """Good texts with ids below 300, noise from there on, and then the rows that some stage must treat."""
    pick = random.Random(8)
    good = [" ".join(pick.choices(words, k=pick.randint(60, 200))) for _ in range(300)]
    noise = ["".join(pick.choice("#@$%!~^&*<>|0123456789 ") for _ in range(pick.randint(300, 900))) for _ in range(300)]
    passage = " ".join(pick.choices(words, k=12))
    special = {"copy": good[0], "near": good[1] + " " + words[0], "leak": f"{good[2][::-1]} {passage} {good[3][::-1]}",
               "secret": f"{' '.join(pick.choices(words, k=150))} {KEY} {words[1]}"}
    return good, noise, special, passage


@pytest.fixture(scope="module")
def tables_dir(spark, texts, tmp_path_factory):
    good, noise, special, passage = texts
    folder = str(tmp_path_factory.mktemp("tables"))
    documents = rows(*good, *noise, *special.values(), None, "", good[0])
    spark.createDataFrame(documents, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(at, int(at < 300), 0) for at in range(600)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", passage.upper()), ("b2", None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def ids(df):
    return sorted(row["doc_id"] for row in df.select("doc_id").collect())


def test_quality_stage_drops_noise_alone(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kept = pipeline.keep_good_text(spark, docs, tables_dir)
    assert kept.columns == docs.columns
    found = ids(kept)
    assert len([at for at in found if at < 300]) >= 297 and len([at for at in found if 300 <= at < 600]) <= 3
    assert {600, 601, 603, 606} <= set(found)


def test_one_document_of_each_group_stays(spark, tables_dir, texts):
    docs = spark.createDataFrame(rows(texts[0][0], texts[0][1], texts[0][0], None, "", " \n", texts[0][2]), SCHEMA)
    kept = pipeline.drop_near_duplicates(spark, docs, tables_dir)
    assert kept.columns == docs.columns and ids(kept) == [0, 1, 3, 6]


def test_leaks_go_and_secrets_are_replaced(spark, tables_dir, texts):
    special = texts[2]
    docs = spark.createDataFrame(rows(special["leak"], special["secret"], None, "", texts[0][5]), SCHEMA)
    kept = pipeline.drop_benchmark_leaks(spark, docs, tables_dir)
    assert kept.columns == docs.columns and ids(kept) == [1, 2, 3, 4]
    clean = pipeline.remove_secrets(spark, kept, tables_dir)
    assert clean.columns == docs.columns
    found = {row["doc_id"]: row for row in clean.collect()}
    assert KEY.split()[-1] not in found[1]["text"] and found[1]["text"].startswith(special["secret"][:100])
    assert found[1]["n_chars"] == len(found[1]["text"])
    assert (found[2]["text"], found[3]["text"], found[4]["text"]) == (None, "", texts[0][5])


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_stages_take_odd_and_no_documents(spark, tables_dir, odd_docs, no_docs, stage):
    assert stage(spark, no_docs, tables_dir).count() == 0
    found = stage(spark, odd_docs, tables_dir)
    assert set(ids_or_null(found)) <= set(ids_or_null(odd_docs))


def ids_or_null(df):
    return [row["doc_id"] for row in df.select("doc_id").collect()]


def test_the_whole_pipeline(spark, tables_dir, texts):
    good, _, special, _ = texts
    pieces = pipeline.run(spark, tables_dir).collect()
    packed = {row["doc_id"] for row in pieces}
    assert len(packed & set(range(300))) >= 297 and len(packed & set(range(300, 600))) <= 3
    assert not packed & {600, 602, 606}  # copies of the first text, and the leak
    tokenizer = Tokenizer.from_str(online_packing.read_vocabulary())
    found = {number: np.frombuffer(b"".join(part for _, part in sorted(
        (row["start"], row["ids"]) for row in pieces if row["doc_id"] == number)), "<u4").tolist() for number in (7, 603)}
    assert found[7] == tokenizer.encode(good[7], add_special_tokens=False).ids + [1]
    start = tokenizer.encode(special["secret"][:special["secret"].index(KEY)].strip(), add_special_tokens=False).ids
    assert found[603][:len(start)] == start
    secret = tokenizer.encode(KEY.split()[-1], add_special_tokens=False).ids
    assert not any(found[603][at:at + len(secret)] == secret for at in range(len(found[603])))
