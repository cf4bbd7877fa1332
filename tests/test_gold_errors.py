"""Faulty facts and ambiguous mentions on hand-made rows, and the writer of per-document files."""

import os

import pytest

from glossator.plans.gold_errors import ambiguous_twins, faulty_arguments


def test_faulty_arguments(spark):
    facts = spark.createDataFrame([
        (1, 10, "1-1", "Deal", [("Participant", "obj5 A"), ("Type", "sale")]), (2, 10, "1-2", "Deal", [("Participant", "obj6 A|obj5 B")]),
        (3, 10, "1-3", "Deal", [("фаза", "начало"), ("Фаза", "конец")]), (4, 11, "2-1", "Deal", [("Type", "span7 x"), ("Фаза", "a|b")])],
        "fact_id long, doc_id long, label string, type string, args array<struct<role:string,value:string>>")
    entities = spark.createDataFrame([(5, 10), (6, 11)], "entity_id long, doc_id long")
    spans = spark.createDataFrame([(7, 10)], "span_id long, doc_id long")
    got = {(r["problem"], r["item_id"]) for r in faulty_arguments(facts, entities, spans).collect()}
    assert got == {("broken_argument", 2), ("repeated_argument", 3), ("broken_argument", 4)}


def test_ambiguous_twins(spark):
    tags = {1: "per", 2: "org", 3: "loc", 4: "locorg", 5: "per", 6: "org", 7: "org"}
    mtoks = spark.createDataFrame([(m, 1, t) for m, t in tags.items()], "mention_id long, doc_id long, tag string")
    nesting = spark.createDataFrame([(1, 2, "twin"), (3, 4, "twin"), (5, 6, "twin"), (5, 7, "twin"), (2, 1, "parent")],
                                    "child_id long, other_id long, relation string")
    assert {r["item_id"] for r in ambiguous_twins(mtoks, nesting).collect()} == {3, 5}
