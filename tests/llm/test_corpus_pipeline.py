"""The stages of the corpus pipeline and the whole run, on small tables made up for these tests."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline

#: Columns beside those of documents carry names that a stage might use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept_text string, _cut string, _copy long, _found int, found int, row int, kept boolean"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw, path = random.Random(11), str(tmp_path_factory.mktemp("corpus"))
    good = ["the garden", "grows well", "in spring", "and the", "careful gardener", "waters it", "each morning", "before breakfast"]

    def prose(n: int) -> str:
        return " ".join(f"{draw.choice(good)} {draw.choice('abcdefgh')}{draw.randint(0, 999)}" for _ in range(n))

    texts = {i: prose(40) for i in range(60)} | {i: " ".join(draw.choices(["BUY", "now!!!", "$$$", "click", ">>>"], k=80)) for i in range(60, 110)}
    passage, item = prose(20), prose(12)
    texts |= {200: texts[3], 201: texts[4] + " indeed", 202: prose(30) + " " + passage, 203: passage + " " + prose(30), 204: prose(5) + " " + item, 205: None, 206: "", 207: " \n"}
    rows = [*texts.items(), (None, prose(40)), (None, prose(40)), (5, texts[5])]
    table = [(i, t, "en", "s", None if t is None else len(t), "a", "b", 3, 4, 5, 6, True) for i, t in rows]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(110)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(-3, item), (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _stage(spark, folder, name, docs):
    out = dict(pipeline.STAGES)[name](spark, docs, folder)
    if name != "tokens":
        assert out.dtypes == docs.dtypes
        others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
        assert {tuple(r) for r in out.select(*others).collect()} <= {("en", "s", "a", "b", 3, 4, 5, 6, True)}
    return out


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}

    good = [r.doc_id for r in _stage(spark, folder, "quality", docs).collect()]
    assert not set(range(60, 110)) & set(good) and {*range(60), 205, 206, 207} <= set(good)

    single = [r.doc_id for r in _stage(spark, folder, "near duplicates", docs).collect()]
    assert not {200, 201} & set(single) and {3, 4, 205, 206, 207} <= set(single) and single.count(5) == 2 and single.count(None) == 2

    cut = {r.doc_id: r for r in _stage(spark, folder, "repeated passages", docs.filter("doc_id in (202, 203, 205, 206, 207)")).collect()}
    assert len(cut) == 5 and cut[202].text == texts[202] and (cut[205].text, cut[206].text, cut[207].text) == (None, "", " \n")
    assert len(cut[203].text.split()) == 30 * 3 and texts[203].endswith(cut[203].text) and cut[203].n_chars == len(cut[203].text)

    clean = [r.doc_id for r in _stage(spark, folder, "benchmark passages", docs).collect()]
    assert len(clean) == rows - 1 and 204 not in clean


def test_tokens_decode_to_the_texts(spark, folder, tokenizer_file):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    whole, texts = Tokenizer.from_file(tokenizer_file), {r.doc_id: r.text or "" for r in docs.collect()}
    got = _stage(spark, folder, "tokens", docs.filter("doc_id is not null")).collect()
    assert len(got) == len(texts)  # document 5 twice, and none without an id
    assert all(r.decoded == texts[r.doc_id] and r.n_tokens == len(r.ids) and r.ids == whole.encode(r.decoded, add_special_tokens=False).ids for r in got)


def test_whole_run(spark, folder):
    got = [r.doc_id for r in pipeline.run(spark, folder).collect()]
    assert not {*range(60, 110), 200, 201, 204} & set(got) and {*range(60), 202, 203, 205, 206, 207} <= set(got)


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, _ in pipeline.STAGES:
        assert _stage(spark, folder, name, none).collect() == []
