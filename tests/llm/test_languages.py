"""Languages of made-up texts: held-out accuracy, mixtures, and the fit against a search over all shares."""

from __future__ import annotations

import random

import numpy as np
import pytest

from equiscope.llm import languages

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "abklmnéß", "ру": "абвгдежз"}


def sentence(draw: random.Random, lang: str, words: int) -> str:
    """Words of an invented language, whose letters favour certain neighbours."""
    letters, made = ALPHABETS[lang], []
    for _ in range(words):
        at = draw.randrange(8)
        word = letters[at]
        for _ in range(draw.randint(0, 6)):
            at = (3 * at + draw.choice([1, 1, 2, 5])) % 8
            word += letters[at]
        made.append(word)
    return " ".join(made).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(3)
    rows = [(sentence(draw, lang, draw.randint(1, 120)), lang) for lang in ALPHABETS for _ in range(60)]
    odd = [(None, "aa"), ("", "bb"), ("no language", None), (rows[0][0], rows[0][1])]
    return languages.language_model(spark.createDataFrame([*rows, *odd], "text string, lang string"))


def test_held_out_texts(spark, model):
    draw = random.Random(9)
    texts = [(sentence(draw, lang, 30), lang) for lang in ALPHABETS for _ in range(50)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    found = docs.select("lang", languages.languages_of(model).alias("f")).collect()
    assert np.mean([r["f"]["lang"] == r["lang"] for r in found]) >= 0.99
    assert all(0 < r["f"]["score"] <= 1 for r in found)
    assert np.mean([len(r["f"]["shares"]) == 1 for r in found]) >= 0.97


def test_shares_of_mixed_texts(spark, model):
    draw = random.Random(5)
    rows = []
    for i in range(40):
        one, two = draw.sample(list(ALPHABETS), 2)
        rows.append((f"{sentence(draw, one, 120)}\n{sentence(draw, two, 60)}", one, two))
    docs = spark.createDataFrame(rows, "text string, lang string, score string")
    for row in docs.select("*", languages.languages_of(model).alias("f")).collect():
        shares = {s["lang"]: s["share"] for s in row["f"]["shares"]}
        assert row["f"]["lang"] == row["lang"] and set(shares) == {row["lang"], row["score"]}
        assert abs(shares[row["lang"]] - 2 / 3) < 0.1 and np.isclose(sum(shares.values()), 1)


def test_odd_texts(spark, model, monkeypatch):
    long = sentence(random.Random(1), "bb", 20_000)
    texts = [None, "", " \n", "12 ½ ² _ 3!", "É", long, long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = [r[0] for r in docs.orderBy("doc_id").select(languages.languages_of(model)).collect()]
    assert [(r["lang"], r["score"], r["shares"]) for r in found[:4]] == [("und", 0.0, [])] * 4
    assert found[4]["lang"] == "cc" and found[5]["lang"] == "bb" and found[5] == found[6]
    monkeypatch.setattr(languages, "PART", 1000)
    owner, scores = model.segment_scores([long, "", "é"])
    assert owner[-1] == 2 and (np.diff(owner) >= 0).all() and scores[:-1].sum(axis=0).argmax() == 1
    nothing = languages.language_model(docs.selectExpr("text", "string(null) AS lang"))
    assert {r[0]["lang"] for r in docs.select(languages.languages_of(nothing)).collect()} == {"und"}
    assert docs.limit(0).select(languages.languages_of(model)).count() == 0


def test_likelihood_of_a_word(model):
    """The sum over a word's letters and its end, each after the two characters before it."""
    _, scores = model.segment_scores(["Abé"])
    three, pair, word, piece = languages.letter_steps(["Abé"])
    assert len(three) == 4 and set(word.tolist()) == {0} and piece.tolist() == [0]
    assert np.allclose(scores[0], (model.triples[:, three] - model.starts[:, pair]).sum(axis=1))
    # After any start, the chances of all letters and the end sum to about one.
    again = [languages.letter_steps([f"ab{c}"])[0][2] for c in "abcdefgh"] + [languages.letter_steps(["ab"])[0][2]]
    start = languages.letter_steps(["ab"])[1][2]
    assert 0.9 < np.exp(model.triples[0, again] - model.starts[0, start]).sum() < 1.1


def test_fit_reaches_the_best_shares():
    draw = np.random.default_rng(2)
    chances = draw.random((40, 2))
    shares, total = languages.fitted_shares(chances, np.array([0, 15]), np.ones((2, 2), bool))
    grid = np.linspace(0.001, 0.999, 999)
    for own, reached, part in zip(shares, total, (chances[:15], chances[15:])):
        tried = [np.log(part @ [g, 1 - g]).sum() for g in grid]
        assert reached >= max(tried) - 0.01 and abs(own[0] - grid[int(np.argmax(tried))]) < 0.05
