"""The toxicity classifier on made-up texts, in which invented words stand for insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from herdlens.llm import toxicity

INSULTS = {"xx": ["grumbolt", "sneerwick"], "yy": ["éklatz", "voznik"]}
SCHEMA = "doc_id long, text string, lang string, score string, toxic int"


def text(r, lang, toxic, words=60):
    letters = "abcdefgh" if lang == "xx" else "éklmnoüp"
    said = ["".join(r.choice(letters) for _ in range(r.randint(2, 6))) for _ in range(words)]
    if toxic:
        said[r.randrange(words)] = r.choice(INSULTS[lang]) + r.choice(["", "s", "er"])
    return " ".join(said)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(1)
    found = []
    for i in range(900):
        lang, toxic = r.choice(["xx", "yy"]), int(r.random() < 0.25)
        found.append((i, text(r, lang, toxic), lang, "clash", toxic))
    return found


@pytest.fixture(scope="module")
def model(spark, rows):
    docs = spark.createDataFrame(rows[:700], SCHEMA)
    return toxicity.train(toxicity.labelled_texts(docs, docs))


def test_held_out_texts_are_told_apart_in_every_language(spark, rows, model):
    held = {row[0]: row for row in rows[700:]}
    got = toxicity.score_texts(spark.createDataFrame(rows[700:], SCHEMA), model).collect()
    for lang in INSULTS:
        right = [r.toxic == held[r.id][4] for r in got if held[r.id][2] == lang]
        assert np.mean(right) > 0.95
    assert all((r.score >= 0.5) == r.toxic and 0 <= r.score <= 1 for r in got) and set(model.thresholds) == {"xx", "yy", "und"}


def test_a_word_deep_inside_a_long_text_counts_and_odd_rows_have_a_score(spark, model):
    r = random.Random(5)
    clean = text(r, "xx", 0, 30)
    texts = [f"{(clean + ' ') * 400}grumbolts {clean}", clean, None, "", "...", "x" * 30_000, clean]
    docs = spark.createDataFrame([(i if i else None, t, None, "clash", None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.id: r for r in toxicity.score_texts(docs, model).collect()}
    assert len(got) == len(texts) and got[None].toxic == 1 and got[1].toxic == 0
    assert got[1].score == got[6].score and got[2].score == got[3].score == got[4].score
    assert toxicity.score_texts(docs.limit(0), model).count() == 0


def test_examples_of_one_kind_or_none_give_a_constant(spark, rows):
    docs = spark.createDataFrame(rows[:20], SCHEMA)
    for labels, expected in [(docs.withColumn("toxic", F.lit(1)), 1.0), (docs.limit(0), 0.0)]:
        model = toxicity.train(toxicity.labelled_texts(docs, labels))
        assert {r.score for r in toxicity.score_texts(docs, model).collect()} == {expected}


def test_threshold_lies_in_the_widest_gap():
    answers, toxic = np.array([0.0, 1.0, 5.0, 6.0]), np.array([False, False, True, True])
    assert toxicity.threshold(answers, toxic, np.ones(4)) == 3.0
    assert toxicity.threshold(answers, np.zeros(4, bool), np.ones(4)) == 0.0


def test_words_that_few_texts_hold_are_learned_from_all_of_them(spark, rows):
    r = random.Random(7)
    rare = [(1000 + i, f"{text(r, 'xx', 0)} {'plumfizzle' if i % 2 else 'meadow'}", "xx", "clash", i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows + rare, SCHEMA).coalesce(2)
    model = toxicity.train(toxicity.labelled_texts(docs, docs), start_texts=300)
    held = [(i, text(r, "xx", 0) + (" plumfizzle" if i % 2 else " meadow"), "xx", "clash", i % 2) for i in range(100)]
    got = toxicity.score_texts(spark.createDataFrame(held, SCHEMA), model).collect()
    assert np.mean([x.toxic == x.id % 2 for x in got]) > 0.95
    many = spark.range(6_000).selectExpr("id doc_id", "string(id) text", "'xx' lang", "int(id % 2) toxic")
    assert toxicity.labelled_texts(many, many).count() == 6_000
