"""The corpus pipeline on documents made up for the test."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = [a + b for a in "ba de fi go lu mi no pa re su".split() for b in "ck nd rt lm st gh".split()]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents by what should become of them, in a folder of tables."""
    rng = random.Random(11)
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = prose(rng, 40)
    clean, copied = [prose(rng, 80) for _ in range(20)], prose(rng, 400)
    # The password is invented.
    secret = f"{prose(rng, 60)} password = hunter2hunter2 {prose(rng, 20)}"
    texts = [*clean, copied, copied, copied + " indeed", f"{prose(rng, 50)} {item[30:150]} {prose(rng, 50)}", secret, "too short", "", None]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("t1", item), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_only_clean_documents_are_packed(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    # All clean texts, one of the copies, and those that had a test passage or a secret.
    assert sorted({r.doc_id for r in rows}) == [*range(21), 23, 24]
    assert all(r.length <= 1024 for r in rows)


def test_secrets_are_masked_and_texts_measured_again(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    before, after = ({r.doc_id: r for r in df.collect()} for df in (docs, corpus_pipeline.secret_scans(spark, docs, corpus)))
    assert "hunter2" not in after[24].text and "[secret]" in after[24].text and after[24].n_chars == len(after[24].text)
    assert all(after[i].text == before[i].text for i in before if i != 24)


def test_test_passages_are_cut_and_copied_items_go(spark, tmp_path):
    rng = random.Random(14)
    item, short, before, after = prose(rng, 40), prose(rng, 2), prose(rng, 60), prose(rng, 60)
    spark.createDataFrame([("long", item), ("short", short)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [f"{before} {item} {after}", f"see {item} there", f"{before} {short} {after}", item]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], DOCS)
    left = {r.doc_id: r for r in corpus_pipeline.benchmark_decontamination(spark, docs, str(tmp_path)).collect()}
    assert sorted(left) == [0, 2] and left[2].text == texts[2]
    assert left[0].text.split() == f"{before} {after}".split() and left[0].n_chars == len(left[0].text)


def test_different_texts_under_one_id_all_stay(spark, corpus):
    rng = random.Random(15)
    a, b, c = (prose(rng, 90) for _ in range(3))
    rows = [(1, a), (1, a), (1, b), (2, b), (2, c), (3, a)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], DOCS)
    left = corpus_pipeline.near_duplicates(spark, docs, corpus).collect()
    assert sorted((r.doc_id, r.text) for r in left) == sorted([(1, a), (1, b), (2, c)])


def test_stages_take_odd_rows_and_clashing_columns(spark, corpus):
    names = ["body", "document", "n_words", "n_hit", "items", "_hit", "fail_bits", "secrets", "fp", "component_id", "ids", "_group"]
    text, other = prose(random.Random(12), 90), prose(random.Random(13), 90)
    rows = [(1, text, None, None, None), (1, text, None, None, None), (None, other, "en", None, 3), (None, None, None, None, None), (2, "", "", "", 0)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", *(f"'kept' as {n}" for n in names))
    left = {"quality_rules": 3, "near_duplicates": None, "benchmark_decontamination": 5, "secret_scans": 5}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, corpus)
        assert found.columns == docs.columns
        got = found.collect()
        assert {r[n] for r in got for n in names} == {"kept"}
        if left[name]:
            assert len(got) == left[name]
        else:
            assert sorted(str(r.doc_id) for r in got) == ["1", "2", "None", "None"]
        assert stage(spark, docs.limit(0), corpus).count() == 0
    name, last = corpus_pipeline.STAGES[-1]
    assert last(spark, docs, corpus).count() == 5 and last(spark, docs.limit(0), corpus).count() == 0
