"""Accepted forms of entity names, tokens and parsed entity and fact files, on hand-worked cases."""

import pytest

from glossator.operators import entities as E
from glossator.operators.facts import fact_arguments

SLOTS = "entity_id long, doc_id long, raw_name string, slot_name string, is_descriptor boolean, values array<string>"


def test_person_names(spark):
    slots = spark.createDataFrame([
        (1, 9, "firstname", "firstname", False, ["анна", "аня"]), (1, 9, "lastname", "lastname", False, ["орлова"]),
        (2, 9, "nickname", "nickname", False, ["рыжий"]), (3, 9, "lastname", "lastname", False, ["завод"])], SLOTS)
    tags = spark.createDataFrame([(1, "per"), (2, "per"), (3, "org")], "entity_id long, tag string")
    got = {(r["entity_id"], r["variant"]) for r in E.person_name_variants(slots, tags).collect()}
    assert got == {(1, "анна орлова"), (1, "аня орлова"), (1, "орлова анна"), (1, "орлова аня"), (1, "анна"), (1, "аня"), (1, "орлова"), (2, "рыжий")}


def test_descriptors_stand_before_and_after(spark):
    slots = spark.createDataFrame([
        (1, 9, "name", "name", False, ["заря", "завод заря"]), (1, 9, "descriptor", "descriptor", True, ["завод"]),
        (2, 9, "name", "name", False, ["рим"])], SLOTS)
    got = {(r["entity_id"], r["variant"]) for r in E.descriptor_variants(slots).collect()}
    assert got == {(1, "заря"), (1, "заря завод"), (1, "завод заря"), (2, "рим")}


def test_names_between_quotes(spark):
    slots = spark.createDataFrame([(1, 9, "name", "name", False, ["заря", "восход"]), (2, 9, "name", "name", False, ["заря"])], SLOTS)
    tags = spark.createDataFrame([(1, "org"), (2, "per")], "entity_id long, tag string")
    entities = spark.createDataFrame([(1, 9, [11, 12]), (2, 9, [11])], "entity_id long, doc_id long, member_ids array<long>")
    mentions = spark.createDataFrame([(11, 9, [21]), (12, 9, [22])], "mention_id long, doc_id long, span_ids array<long>")
    spans = spark.createDataFrame([(21, 9, [32], ["Заря"]), (22, 9, [34], ["Восход"])],
                                  "span_id long, doc_id long, token_ids array<long>, token_texts array<string>")
    words = ["«", "заря", "»", "восход", "."]  # only the first name stands between quotes
    tokens = spark.createDataFrame([(31 + i, 30 + i if i else None, 32 + i if i < 4 else None, w) for i, w in enumerate(words)],
                                   "token_id long, prev_id long, next_id long, token string")
    got = E.quoted_name_variants(slots, tags, entities, mentions, spans, tokens).select("entity_id", "value", "quoted").collect()
    assert [tuple(r) for r in got] == [(1, "заря", '"заря"')]
