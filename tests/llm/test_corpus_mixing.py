"""Mixing rates: expected domain tokens match the targets, with and without repeats."""

from __future__ import annotations

import numpy as np
import pytest

from catalog_analytics.llm import mixing
from catalog_analytics.llm.features import SLOT_BITS, ngram_slots
from catalog_analytics.llm.linear import LinearModel

from corpus_rows import ODD_ROWS, document_table


def word_model(word: str) -> LinearModel:
    weights = np.zeros(1 << SLOT_BITS, np.float32)
    weights[ngram_slots(word)] = 6.0
    return LinearModel(weights, -3.0)


MODELS = {"cats": word_model("cat"), "dogs": word_model("dog"), "birds": word_model("owl")}


@pytest.mark.parametrize("repeats", [True, False])
def test_expected_shares_match_the_weights(spark, repeats):
    animals = ["cat"] * 700 + ["dog"] * 250 + ["owl"] * 50
    docs = document_table(spark, [(i, f"one {a} sat here {'and slept ' * (i % 9)}") for i, a in enumerate(animals)])
    weights = {"cats": 2, "dogs": 1, "birds": 1}
    rows = mixing.mix_domains(docs, MODELS, weights, repeats).collect()
    tokens = np.array([r.tokens for r in rows])
    rates = np.array([r.rate for r in rows])
    shares = (rates * tokens) @ np.array([r.posteriors for r in rows])
    assert len(rows) == len(animals) and rates.min() >= 0 and (repeats or rates.max() <= 1)
    assert np.abs(shares / shares.sum() - [0.5, 0.25, 0.25]).max() < 0.01
    assert not repeats or abs(shares.sum() / tokens.sum() - 1) < 0.01
    copies = np.array([r.copies for r in rows])
    assert abs(copies.sum() - rates.sum()) < 5 * np.sqrt(len(rows)) and (np.abs(copies - rates) < 1).all()


def test_odd_rows_get_rates_and_an_empty_table_none(spark):
    docs = document_table(spark, ODD_ROWS)
    rows = mixing.mix_domains(docs, MODELS, {"cats": 1}).collect()
    assert len(rows) == len(ODD_ROWS) and all(r.rate >= 0 for r in rows)
    assert {r.tokens for r in rows if r.doc_id in (1, 2, 3)} == {0}
    assert len({(r.rate, r.copies) for r in rows if r.doc_id == 4}) == 1
    assert mixing.mix_domains(document_table(spark, []), MODELS, {"cats": 1}).count() == 0
