"""The dictionary tagger against a plain scan of each test document."""

import os
from collections import Counter, defaultdict

from glossator.operators import mentions as M
from glossator.plans.name_dictionary import dictionary_tagger, known_phrases
from glossator.tables import Corpus, failed_document_ids, flagged_tokens


def fold(text):
    return text.lower().strip(" \t\r\n").translate(str.maketrans({**dict.fromkeys("«»“”„", '"'), **dict.fromkeys("’`", "'"), "ё": "е", **dict.fromkeys("‐−‒–—―", "-")}))


def test_answers_equal_a_plain_scan(spark, mid_dir, tmp_path):
    c, tokens = Corpus(spark, mid_dir), flagged_tokens(spark, mid_dir)
    docs = {r["doc_id"]: r for r in c.docs.select("doc_id", "doc_name", "split").collect()}
    failed = {r["doc_id"] for r in failed_document_ids(spark, mid_dir).collect()}
    words, mentions = defaultdict(list), defaultdict(list)
    for r in tokens.select("doc_id", "pos", "start", "length", "token").collect():
        words[r["doc_id"]].append((r["pos"], r["start"], r["length"], fold(r["token"])))
    for r in M.mention_tokens(c.mentions, c.spans, tokens).select("doc_id", "mention_id", "tag", "pos", "weight", "token").collect():
        mentions[r["doc_id"], r["mention_id"], r["tag"]].append((r["pos"], r["weight"], fold(r["token"])))
    votes = defaultdict(Counter)
    for (doc, _, tag), parts in mentions.items():
        parts.sort()
        if docs[doc]["split"] == "dev" and doc not in failed and max(p[1] for p in parts) == 1 and parts[-1][0] - parts[0][0] + 1 == len(parts):
            votes[tuple(p[2] for p in parts)][tag] += 1
    known = {p: min(v, key=lambda t: (-v[t], ("per", "org", "loc", "locorg").index(t))) for p, v in votes.items()}
    longest, expected = max(map(len, known)), set()
    for doc, row in docs.items():
        text, at = sorted(words[doc]), 0
        while row["split"] == "test" and at < len(text):
            size = next((n for n in range(longest, 0, -1) if tuple(w[3] for w in text[at:at + n]) in known and at + n <= len(text)), 0)
            if size:
                last = text[at + size - 1]
                expected.add((row["doc_name"], text[at][1], last[1] + last[2] - text[at][1], known[tuple(w[3] for w in text[at:at + size])]))
            at += size or 1
    assert {tuple(r) for r in dictionary_tagger(spark, mid_dir, str(tmp_path)).collect()} == expected and expected
    files = {name for name in os.listdir(tmp_path) if not name.startswith(".")}
    assert files == {f"{r['doc_name']}.task1" for r in docs.values() if r["split"] == "test"}
    name, start, length, tag = min(expected)
    assert (tmp_path / f"{name}.task1").read_text().splitlines()[0] == f"{tag.upper()} {start} {length}"


def test_phrases_have_no_gaps_and_the_commonest_tag(spark):
    rows = [(1, "loc", 0, "Ёлка", 1), (2, "org", 5, "елка", 1), (3, "per", 0, "a", 1), (3, "per", 2, "b", 1), (4, "org", 7, "head", 0),
            (5, "loc", 3, "x", 1), (5, "loc", 4, "y", 0), (6, "loc", 1, "X", 1), (6, "loc", 2, "Y", 1), (7, "per", 1, "x", 0), (7, "per", 2, "y", 1)]
    mtoks = spark.createDataFrame(rows, "mention_id long, tag string, pos int, token string, weight int")
    assert {(r["phrase"], r["n_tokens"], r["tag"]) for r in known_phrases(mtoks).collect()} == {("елка", 1, "org"), ("x\x1fy", 2, "loc")}
