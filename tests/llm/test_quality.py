"""Quality rules learn from labelled texts and hold on texts they never saw; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from abonent.llm import quality


def _texts(count: int, seed: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(2, 9)))
    good = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(rng.randint(2, 30)))
    bad = [
        lambda: " | ".join([word()] * 40), lambda: " ".join(word() + rng.choice(["$$$", "%%%", "###"]) for _ in range(60)),
        lambda: " ".join(word().upper() + "!!" for _ in range(60)),
    ]
    return [(i, good() if i % 3 else rng.choice(bad)(), int(i % 3 > 0)) for i in range(count)]


@pytest.fixture(scope="module")
def measured(spark):
    columns = quality.statistics("text")
    return lambda rows: spark.createDataFrame(rows, "id long, text string, label int").select(
        "id", "label", *[c.alias(n) for n, c in columns.items()]
    )


def test_held_out_texts_are_told_apart(measured):
    names = list(quality.statistics("text"))
    model = quality.fit_rules(measured(_texts(600, 1)), names, "label")
    assert model.weights and all(str(rule) for rule in model.weights)
    scored = measured(_texts(300, 2)).select("label", model.score().alias("score")).collect()
    right = sum((r["score"] >= 0.5) == (r["label"] == 1) for r in scored)
    assert right >= 0.97 * len(scored) and all(0 <= r["score"] <= 1 for r in scored)


def test_a_score_is_the_weighted_sum_of_its_rules(measured):
    long = quality.Rule((("letters", False, 0.5), ("length", False, 2.0)))
    model = quality.RuleModel(-1.0, {long: 3.0, quality.Rule((("length", True, 0.5),)): -2.0})
    got = {r["id"]: round(r["score"], 6) for r in measured([(1, "many letters", 1), (2, "", 1), (3, "12345678 90", 1)]).select(
        "id", model.score().alias("score")).collect()}
    assert got == {1: 0.880797, 2: 0.047426, 3: 0.268941}


def test_odd_texts_get_a_score(measured):
    names = list(quality.statistics("text"))
    odd = [(1, None, None), (2, "", 1), (3, " \n\t ", 1), (4, "a" * 300_000, 1), (5, "퟿\U0001f600", None)]
    model = quality.fit_rules(measured(_texts(120, 3) + odd), names, "label")
    assert all(0 <= r["score"] <= 1 for r in measured(odd).select(model.score().alias("score")).collect())


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([1, 1, 1], 0.8), ([None], 0.5)])
def test_without_both_labels_the_score_is_their_share(measured, labels, expected):
    rows = measured([(i, "text", label) for i, label in enumerate(labels)])
    model = quality.fit_rules(rows, list(quality.statistics("text")), "label")
    score = measured([(1, "any", None)]).select(F.round(model.score(), 6)).first()[0]
    assert not model.weights and score == expected
