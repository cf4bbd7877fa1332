"""Confidence intervals against all equally likely draws of a few documents."""

import itertools

from glossator.functions.metrics import prf_tuple
from glossator.plans import confidence
from glossator.plans.confidence import confidence_intervals


def test_bounds_hold_the_middle_of_all_draws(spark, monkeypatch):
    monkeypatch.setattr(confidence, "BLOCK_DOCUMENTS", 2)
    docs = {"a": [(1.0, 2, 1), (0.0, 3, 2), (2.5, 3, 4), (1.0, 1, 1), (0.5, 4, 2)], "one": [(1.0, 2, 3)], "none": [(0.0, 0, 0), (0.0, 2, 0)]}
    rows = [(s, i, float(tp), g, r) for s, found in docs.items() for i, (tp, g, r) in enumerate(found)]
    got = {r["system"]: r for r in confidence_intervals(spark.createDataFrame(rows, "system string, doc_id long, tp double, n_gold long, n_response long")).collect()}
    for system, found in docs.items():
        scores = []
        for draw in itertools.product(found, repeat=len(found)):
            tp, gold, answers = (sum(x) for x in zip(*draw))
            scores.append(prf_tuple(tp, tp, gold, answers)[2])
        low, high, n = got[system]["low"], got[system]["high"], len(scores)
        assert got[system]["n_docs"] == len(found)
        assert sum(s < low - 1e-9 for s in scores) <= 0.04 * n and sum(s <= low + 1e-9 for s in scores) >= 0.01 * n
        assert sum(s > high + 1e-9 for s in scores) <= 0.04 * n and sum(s >= high - 1e-9 for s in scores) >= 0.01 * n
    assert got["one"]["low"] == got["one"]["high"] == got["one"]["f1"]
