"""Submitted lines: versions, redelivery, BOM, CRLF, blank and malformed lines."""

import datetime as dt

from glossator.sources import submissions as S

T0 = dt.datetime(2019, 3, 1, tzinfo=dt.timezone.utc)
LATE = dt.datetime(2019, 3, 12, tzinfo=dt.timezone.utc)
SCHEMA = ("line_id bigint, system string, track int, doc_name string, line_no int, line string, "
          "submitted_at timestamp, received_at timestamp")


def lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_file_wins_and_bad_lines_are_counted(spark):
    rows = [
        # first version of book_1, later replaced
        (1, "s1", 1, "book_1", 1, "PER 0 3", T0, T0),
        # current version: BOM, CRLF, a blank line, a bad tag, a redelivered copy
        (2, "s1", 1, "book_1", 1, "﻿per 0 3\r", LATE, LATE),
        (3, "s1", 1, "book_1", 2, "", LATE, LATE),
        (4, "s1", 1, "book_1", 3, "XYZ 1 2", LATE, LATE),
        (5, "s1", 1, "book_1", 4, "ORG 4 3", LATE, LATE),
        (5, "s1", 1, "book_1", 4, "ORG 4 3", LATE, LATE),
        # track 3 with a two-colon line
        (6, "s1", 3, "book_1", 1, "OCCUPATION:", T0, T0),
        (7, "s1", 3, "book_1", 2, "WHO: a: b", T0, T0),
    ]
    df = lines(spark, rows)
    got = {(r["track"], r["doc_name"]): r for r in S.ingest_submissions(df).collect()}
    t1 = got[(1, "book_1")]
    assert (t1["n_lines"], t1["n_blank"], t1["n_bad"], t1["late"], t1["n_versions"]) == (4, 1, 1, True, 2)
    assert got[(3, "book_1")]["n_bad"] == 1
    recs, errors = S.mention_responses(df)
    assert [(r["ord"], r["tag"], r["start"], r["length"]) for r in recs.orderBy("ord").collect()] == [(0, "per", 0, 3)]
    assert [r["line_no"] for r in errors.collect()] == [3]


def test_entity_and_fact_blocks(spark):
    rows = [
        (10, "s", 2, "book_2", 1, "LocOrg:", T0, T0),
        (11, "s", 2, "book_2", 2, "name: «Acme»: Ltd", T0, T0),
        (12, "s", 2, "book_2", 3, "", T0, T0),
        (13, "s", 2, "book_2", 4, "PER", T0, T0),
        (14, "s", 2, "book_2", 5, "firstname1: Ann", T0, T0),
        (20, "s", 3, "book_2", 1, "MEETING:", T0, T0),
        (21, "s", 3, "book_2", 2, "PARTICIPANT: Ann", T0, T0),
    ]
    ents, bad = S.entity_responses(lines(spark, rows))
    got = sorted((r["ent_ord"], r["tag"], r["attr_ord"], r["name"], r["value"]) for r in ents.collect())
    assert got == [(0, "loc", 1, "name", '"acme": ltd'), (1, "per", 1, "firstname1", "ann")]
    assert bad.count() == 0
    facts, _ = S.fact_responses(lines(spark, rows))
    assert [(r["tag"], r["role"], r["value"]) for r in facts.collect()] == [("meeting", "participant", "ann")]


def test_blocks_before_a_bad_line_stay(spark):
    rows = [(n, "s", track, "book_3", n % 100, text, T0, T0) for track, base, texts in (
        (2, 100, ["PER", "firstname: Ann", "", "ORG:", "name: Acme", "no colon", "", "LOC", "name: X"]),
        (3, 200, ["Deal:", "Job: boss", "", "Meeting", "who: a: b", "", "Deal", "type: x"])) for n, text in enumerate(texts, base + 1)]
    ents, bad = S.entity_responses(lines(spark, rows))
    assert [(r["ent_ord"], r["value"]) for r in ents.collect()] == [(0, "ann")] and [r["line_no"] for r in bad.collect()] == [6]
    facts, bad = S.fact_responses(lines(spark, rows))
    assert [(r["role"], r["value"]) for r in facts.collect()] == [("position", "boss")] and [r["line_no"] for r in bad.collect()] == [5]
    assert [r["tag"] for r in S.response_blocks(lines(spark, rows), 3).collect()] == ["deal"]


def test_lines_are_shuffled_once(spark, small_dir):
    """Copies, versions and blocks are all found inside a file, so its lines are gathered one time."""
    from glossator.sources.submissions import current_lines, with_blocks

    plan = with_blocks(current_lines(spark.read.parquet(f"{small_dir}/answer_lines.parquet")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_lines_of_answer_files_are_sorted_once(spark):
    from glossator.sources.submissions import mention_responses

    lines = spark.createDataFrame([], "line_id bigint, system string, track int, doc_name string, line_no int, line string, "
                                      "submitted_at timestamp, received_at timestamp").union(spark.sql(
        "select id, 's', 1, 'd', int(id), 'per 1 2', timestamp'2019-03-01', timestamp'2019-03-01' from range(9)"))
    records = mention_responses(lines)[0]
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == plan.count("Exchange hashpartitioning") == 1
    assert records.count() == 9
