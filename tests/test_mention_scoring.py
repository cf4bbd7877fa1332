"""Track-1 scoring of a one-sentence corpus against hand-worked answers."""

import datetime as dt
import os
import tempfile

import pytest

from glossator.plans.mention_track import MentionTrack, score_mentions, score_mentions_folded

T0 = dt.datetime(2019, 3, 1, tzinfo=dt.timezone.utc)
# made-up sentence: "Ann Lee heads «Acme»."
TOKENS = [(1, 0, 3, "Ann"), (2, 4, 3, "Lee"), (3, 8, 5, "heads"), (4, 14, 1, "«"), (5, 15, 4, "Acme"),
          (6, 19, 1, "»"), (7, 20, 1, ".")]


def write_corpus(spark, answers):
    root = tempfile.mkdtemp(prefix="glossator-case-")
    spark.createDataFrame([(1, "book_1", "test", "Ann Lee heads «Acme».", T0)],
                          "doc_id bigint, doc_name string, split string, text string, added_at timestamp"
                          ).write.parquet(f"{root}/corpus_docs.parquet")
    spark.createDataFrame([(i, 1, s, n, t, 0) for i, s, n, t in TOKENS],
                          "token_id bigint, doc_id bigint, start int, length int, token string, sentence int"
                          ).write.parquet(f"{root}/doc_tokens.parquet")
    spans = [(11, 1, "name", 0, 3, [1], ["Ann"]), (12, 1, "surname", 4, 3, [2], ["Lee"]),
             (13, 1, "job", 8, 5, [3], ["heads"]), (14, 1, "org_name", 15, 4, [5], ["Acme"])]
    spark.createDataFrame(spans, "span_id bigint, doc_id bigint, tag string, start int, length int, "
                                 "token_ids array<bigint>, token_texts array<string>").write.parquet(f"{root}/doc_spans.parquet")
    spark.createDataFrame([(21, 1, "Person", [11, 12], "Ann Lee"), (22, 1, "Org", [14], None)],
                          "mention_id bigint, doc_id bigint, type string, span_ids array<bigint>, comment string"
                          ).write.parquet(f"{root}/doc_mentions.parquet")
    spark.createDataFrame([(31, 1, [21], [("firstname", "Ann"), ("lastname", "Lee")])],
                          "entity_id bigint, doc_id bigint, member_ids array<bigint>, "
                          "attrs array<struct<name:string,value:string>>").write.parquet(f"{root}/doc_entities.parquet")
    rows = [(100 + i, "s1", 1, "book_1", i + 1, line, T0, T0) for i, line in enumerate(answers)]
    spark.createDataFrame(rows, "line_id bigint, system string, track int, doc_name string, line_no int, "
                                "line string, submitted_at timestamp, received_at timestamp"
                          ).write.parquet(f"{root}/answer_lines.parquet")
    return root


@pytest.mark.parametrize("answers, f1", [
    (["PER 0 7", "ORG 14 6"], 1.0),   # quotes glued to the name drop out of the answer
    (["PER 0 3", "ORG 15 4"], 0.75),  # half of the person's name
    (["PER 0 7"], 2 / 3),             # the organisation is missed
    (["PER 0 7", "ORG 14 6", "LOC 8 5"], 0.8),  # one spurious answer
])
def test_overall_f1(spark, answers, f1):
    root = write_corpus(spark, answers)
    got = {r["tag"]: r for r in score_mentions(spark, root).collect()}
    assert abs(got["overall"]["f1"] - f1) < 1e-9


def test_error_profile_kinds(spark):
    from glossator.plans.mention_track import mention_error_profile

    # exact person, organisation tagged as a place, half of the person again, an answer on "heads"
    root = write_corpus(spark, ["PER 0 7", "LOC 14 6", "PER 0 3", "ORG 8 5"])
    got = {r["category"]: r["n"] for r in mention_error_profile(spark, root).collect()}
    assert got == {"exact": 1, "type": 1, "boundary": 1, "type_and_boundary": 0, "spurious": 1, "missed": 0}


def test_an_interval_of_several_systems_is_looked_up_once(spark):
    from glossator.operators.mentions import interval_tokens

    tokens = spark.createDataFrame([(i, 1, s, n, i == 7) for i, s, n, _ in TOKENS],
                                   "token_id bigint, doc_id bigint, start int, length int, ignorable boolean")
    answers = spark.createDataFrame([(s, 1, *at) for s in ("s1", "s2", "s3") for at in ((0, 7), (1, 6), (15, 400), (4, 0))],
                                    "system string, doc_id bigint, start int, length int")
    found = sorted((r.start, r.length, r.token_id) for r in interval_tokens(answers, tokens).collect())
    assert found == [(0, 7, 1), (0, 7, 2), (1, 6, 2), (15, 400, 5), (15, 400, 6)]


def test_folded_scoring_reuses_what_folding_leaves_alone(spark):
    root = write_corpus(spark, ["PER 0 7", "LOCORG 14 6"])
    plain = MentionTrack(spark, root)
    folded = plain.folded()
    assert folded.inside is plain.inside and folded.typed_responses is plain.typed_responses
    assert {r["tag"] for r in plain.responses.collect()} == {"per", "locorg"}
    assert {r["tag"] for r in folded.responses.collect()} == {"per", "loc"}
    same = folded.corpus_metrics(folded.document_counters()).collect()
    assert sorted(same) == sorted(score_mentions_folded(spark, root).collect())
