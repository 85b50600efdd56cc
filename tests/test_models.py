"""Held-out quality of the fitted models, determinism and exact reload."""

import os
from collections import Counter

import pytest
from modsift.operators import senses as S
from modsift.plans import senses as PS
from modsift.plans import training as PT
from modsift.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_reload_scores_exactly(spark, base):
    rows = PT.model_save_load(spark, base).collect()
    assert rows and all(r.same for r in rows)


def test_sense_model_beats_the_bars(spark, base):
    preds = PS.train_sense_model(spark, base).collect()
    accuracy = sum(r.predicted == r.origin for r in preds) / len(preds)
    fit_rows, _ = S.sense_splits(read_table(spark, base, "sense_examples"))
    by_abb = {}
    for r in fit_rows.collect():
        by_abb.setdefault(r.abb, Counter())[r.origin] += 1
    majority = {a: sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] for a, c in by_abb.items()}
    baseline = sum(majority.get(r.abb) == r.origin for r in preds) / len(preds)
    assert accuracy >= 0.75
    assert accuracy > baseline
