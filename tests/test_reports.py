"""The audit report and the leaderboard, on a one-sentence corpus (made-up names)."""

import pytest
from test_entity_fact_cases import write_corpus
from glossator.plans.mention_track import document_scores, score_mentions_folded, score_mentions_nested


@pytest.mark.parametrize("job", [score_mentions_folded, score_mentions_nested, document_scores])
def test_one_of_two_mentions_found(spark, job):
    root = write_corpus(spark, 1, ["PER 0 7"])
    scores = {r["tag"]: r for r in job(spark, root).collect()}
    assert (scores["per"]["f1"], scores["org"]["recall"]) == (1.0, 0.0)
    assert (scores["overall"]["precision"], scores["overall"]["recall"]) == (1.0, 0.5)
