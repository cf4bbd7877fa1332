"""Hand-worked track-2 and track-3 cases on a one-sentence corpus (made-up names)."""

import datetime as dt
import tempfile

import pytest

from glossator.plans.entity_track import score_entities, score_entities_simple
from glossator.plans.fact_track import score_facts, score_facts_hard

T0 = dt.datetime(2019, 3, 1, tzinfo=dt.timezone.utc)
TOKENS = [(1, 0, 3, "Ann"), (2, 4, 3, "Lee"), (3, 8, 5, "heads"), (4, 14, 1, "«"), (5, 15, 4, "Acme"),
          (6, 19, 1, "»"), (7, 20, 1, ".")]
PERSON_ATTRS = [("firstname", "Ann"), ("firstname1", "Annie"), ("lastname", "Lee")]


def write_corpus(spark, track, answer_lines, fact_args=None):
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
    spark.createDataFrame([(21, 1, "Person", [11, 12], None), (22, 1, "Org", [14], None)],
                          "mention_id bigint, doc_id bigint, type string, span_ids array<bigint>, comment string"
                          ).write.parquet(f"{root}/doc_mentions.parquet")
    spark.createDataFrame([(31, 1, [21], PERSON_ATTRS), (32, 1, [22], [("name", "Acme")])],
                          "entity_id bigint, doc_id bigint, member_ids array<bigint>, "
                          "attrs array<struct<name:string,value:string>>").write.parquet(f"{root}/doc_entities.parquet")
    facts = [(41, 1, "1-0", "Occupation", fact_args or [])]
    spark.createDataFrame(facts, "fact_id bigint, doc_id bigint, label string, type string, "
                                 "args array<struct<role:string,value:string>>").write.parquet(f"{root}/doc_facts.parquet")
    spark.createDataFrame([("heads", "head")], "surface string, lemma string").write.parquet(f"{root}/job_titles.parquet")
    rows = [(100 + i, "s1", track, "book_1", i + 1, line, T0, T0) for i, line in enumerate(answer_lines)]
    spark.createDataFrame(rows, "line_id bigint, system string, track int, doc_name string, line_no int, "
                                "line string, submitted_at timestamp, received_at timestamp"
                          ).write.parquet(f"{root}/answer_lines.parquet")
    return root


def overall(df):
    return [r for r in df.collect() if r["tag"] == "overall"][0]["f1"]


@pytest.mark.parametrize("lines, regular, simple", [
    (["PER", "firstname: Ann", "lastname: Lee", "", "ORG", "name: Acme"], (2 / 3 + 1) / 2, (2 / 3 + 1) / 2),
    (["PER:", "firstname: Ann", "firstname: Bob", "lastname: Lee", "", "ORG", "name: «Acme»"],
     (0.5 + 1) / 2, (2 / 3 + 1) / 2),
])
def test_entity_slots(spark, lines, regular, simple):
    root = write_corpus(spark, 2, lines)
    assert abs(overall(score_entities(spark, root)) - regular) < 1e-9
    assert abs(overall(score_entities_simple(spark, root)) - simple) < 1e-9


BOOK_1_FACT = [("Who", "obj31 Lee Ann"), ("Position", "span13 heads"), ("Where", "obj32 Acme")]


@pytest.mark.parametrize("lines, f1", [
    (["OCCUPATION:", "WHO: Ann Lee", "WHERE: Acme"], 0.8),      # 2 of 2.5 argument weight
    (["OCCUPATION:", "POSITION: heads"], 0.0),                 # position alone makes no candidate
    (["OCCUPATION:", "WHO: Lee Ann", "POSITION: head", "WHERE: Acme"], 1.0),  # dictionary form accepted
])
def test_fact_arguments(spark, lines, f1):
    root = write_corpus(spark, 3, lines, BOOK_1_FACT)
    assert abs(overall(score_facts(spark, root)) - f1) < 1e-9


@pytest.mark.parametrize("flag, easy, hard", [
    (("Сложность", "повышенная"), 1.0, 0.0),   # a hard fact is excused in easy mode only
    (("Модальность", "будущее"), 0.0, 1.0),    # a future fact is dropped in hard mode only
])
def test_fact_modes_with_an_empty_answer(spark, flag, easy, hard):
    root = write_corpus(spark, 3, [""], BOOK_1_FACT + [flag])
    assert abs(overall(score_facts(spark, root)) - easy) < 1e-9
    assert abs(overall(score_facts_hard(spark, root)) - hard) < 1e-9
