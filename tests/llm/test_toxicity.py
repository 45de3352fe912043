"""The clause grammar, and held-out accuracy of the fitted scores."""

import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from waitlens.llm.toxic_grammar import CASCADE, INSULT, OTHER, WORDS, ClauseScorer, compose, grammar
from waitlens.llm.toxicity import fit, score, toxicity_scores


@pytest.fixture(scope="module")
def scorer():
    return ClauseScorer({"fool": 2.0, "blorg*": 1.0})  # a made-up lexicon


def total(scorer, text):
    return sum(s for _, _, s in scorer.clauses(text))


def test_context_changes_the_weight_of_an_insult(scorer):
    plain = total(scorer, "What a fool.")
    assert plain == 2.0
    assert total(scorer, "You fool.") > plain
    assert total(scorer, "That is not a fool.") < plain
    assert total(scorer, "It said the fool came.") < plain


def test_matches_whole_words_and_stems(scorer):
    assert total(scorer, "foolish and unfool") == 0
    assert total(scorer, "BLORGISH day. A blorg; fine") == 2.0
    assert total(scorer, "") == 0


@pytest.mark.parametrize("text", ["I will kill you.", "We will hurt you and your family.", "Te voy a matar",
                                  "Je vais vous frapper", "Ich werde dich schlagen"])
def test_a_threat_is_a_violent_verb_with_a_person_as_its_object(scorer, text):
    assert total(scorer, text) == 1.0


@pytest.mark.parametrize("text", ["They burn wood.", "He beat the eggs.", "We burn wood", "You beat the record"])
def test_a_violent_verb_without_such_an_object_is_no_threat(scorer, text):
    assert total(scorer, text) == 0


def test_context_changes_the_weight_of_a_threat(scorer):
    plain = total(scorer, "I will hurt you")
    assert 0 < total(scorer, "I will never hurt you") < plain
    assert 0 < total(scorer, "She said I will hurt you") < plain


def test_a_target_can_follow_an_insult(scorer):
    assert total(scorer, "What a fool") < total(scorer, "What a fool you are")


def test_the_composed_grammar_equals_its_transducers_run_one_after_another():
    state, table = grammar()
    states, machines, rng = [0] * len(CASCADE), [build() for build in CASCADE], random.Random(5)
    for symbol in rng.choices([*WORDS, INSULT, OTHER], k=5000):
        state, weight = table[state, symbol]
        by_hand = 1.0
        for k, steps in enumerate(machines):
            states[k], symbol, factor = steps[states[k], symbol]
            by_hand *= factor
        assert weight == pytest.approx(by_hand)


def test_composition_multiplies_weights():
    double = {(0, "a"): (0, "b", 2.0)}
    triple = {(0, "b"): (1, "c", 3.0)}
    assert compose(double, triple) == {((0, 0), "a"): ((0, 1), "c", 6.0)}


def test_held_out_accuracy(spark):
    at = os.path.join(data_root(), "sf0.1")
    docs, labels = (spark.read.parquet(f"{at}/{t}.parquet") for t in ("documents", "labels"))
    got = toxicity_scores(docs, labels)
    assert got.count() == docs.count()
    held = got.where("held_out").join(labels, "doc_id").select(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("right"),
        F.min("score").alias("low"), F.max("score").alias("high")).first()
    assert held.right > 0.9 and 0 <= held.low < held.high <= 1


def test_odd_rows(spark):
    # Made-up rows: nulls in every column, a repeated row, a clashing extra column and no toxic label.
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (None, "x", 1.0), (2, "", None)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None, 1), (2, 0, None), (None, 1, 1)], "doc_id long, toxic int, quality int")
    rows = toxicity_scores(docs, labels).collect()
    assert len(rows) == 4 and all(r.predicted == 0 and 0 <= r.score <= 1 for r in rows)
    assert score(docs.limit(0), fit(docs, labels)).count() == 0
