"""Entities of different documents linked by shared names, in a chain and across types (made-up names)."""

import tempfile

from glossator.plans.entity_track import link_entities_across_documents

LETTERS = "abcdefghijklmnop"


def test_a_long_chain_of_shared_names_is_one_cluster(spark):
    root, n = tempfile.mkdtemp(prefix="glossator-chain-"), 120
    names = [f"firm {LETTERS[i // 16]}{LETTERS[i % 16]}x" for i in range(n + 1)]
    # each organisation shares one name with the next; the last entity is a person with the first name
    spark.createDataFrame([(i, i, "Person" if i == n else "Org", [i], None) for i in range(n + 1)],
                          "mention_id bigint, doc_id bigint, type string, span_ids array<bigint>, comment string"
                          ).write.parquet(f"{root}/doc_mentions.parquet")
    spark.createDataFrame([(i, i, "name", 0, 3, [i], ["Firm"]) for i in range(n + 1)],
                          "span_id bigint, doc_id bigint, tag string, start int, length int, "
                          "token_ids array<bigint>, token_texts array<string>").write.parquet(f"{root}/doc_spans.parquet")
    spark.createDataFrame([(i, i, [i], [("name", names[i % n]), ("name", names[i + 1] if i < n else names[0])]) for i in range(n + 1)],
                          "entity_id bigint, doc_id bigint, member_ids array<bigint>, "
                          "attrs array<struct<name:string,value:string>>").write.parquet(f"{root}/doc_entities.parquet")
    got = {r["entity_id"]: (r["cluster_id"], r["size"]) for r in link_entities_across_documents(spark, root).collect()}
    assert got == {i: (0, n) for i in range(n)} | {n: (n, 1)}
