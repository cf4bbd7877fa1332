"""Spot signatures and the comparison of neighbours against a plain loop over sorted rows."""

import hashlib

import numpy as np
import pytest

from glossator.llm.fingerprints import compare_with_edits, document_fingerprints, edited_text, likeness, signatures


def expected(rows):
    """What each row of (doc_id, text) gives, by one pass over all rows in order."""
    out = {}
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        edited = edited_text(text, following)
        sets = [set(signatures(t).tolist()) for t in (text, edited, following)]
        near = [len(sets[0] & s) / len(sets[0] | s) for s in sets[1:]]
        out[i] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), *near)
    return out


def test_signatures():
    a = signatures("The quick fox is at the lazy dog. End")
    assert len(a) == 4  # the quick fox, is lazy dog, at lazy dog, the lazy dog
    assert (a == signatures("the QUICK fox, is at: the lazy dog, end")).all()
    assert len(signatures(None)) == len(signatures("")) == len(signatures("!!")) == len(signatures("of the")) == 1
    assert likeness(signatures("!!"), signatures("??")) == 0 and likeness(signatures(None), signatures("")) == 1


@pytest.mark.parametrize("text", [
    " ".join(f"cell{i}" for i in range(60)), "red green blue black white grey", "word " * 40, "the fox " + " ".join(f"cell{i}" for i in range(60)),
    "Każdy człowiek ma prawo do życia, wolności i bezpieczeństwa swojej osoby"])
def test_texts_without_anchors_are_like_their_edited_texts(text):
    prose = "The quick fox is at the lazy dog and the old cat sleeps in a warm house. " * 9
    assert likeness(signatures(text), signatures(edited_text(text, prose))) > 0
    assert likeness(signatures(text), signatures(prose)) == 0


@pytest.mark.parametrize("sizes", [(1, 1), (1, 60), (10, 400), (300, 310), (100, 4000)])
def test_pruning_never_loses_a_likeness(sizes):
    a, b = (np.arange(n, dtype=np.uint64) for n in sizes)
    exact = min(sizes) / max(sizes)
    assert likeness(a, b) == (exact if exact >= 0.02 else 0)


def test_all_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    want = expected(sorted((r.doc_id, r.text) for r in docs.collect()))
    got = document_fingerprints(spark, small_dir).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.n_chars, r.edited_sha256) == want[r.doc_id][:2] and (r.near_edited, r.near_next) == pytest.approx(want[r.doc_id][2:])


def test_odd_rows(spark):
    rows = [(None, "null id"), (-5, None), (2, ""), (9, "é😀é"), (7, "same of the same text here"), (7, "same of the same text here"), (2**60, "x")]
    docs = spark.createDataFrame([(i, t, 1, True) for i, t in rows], "doc_id long, text string, _part int, n_chars boolean")
    got = {}
    for r in compare_with_edits(docs).collect():
        got.setdefault(r.doc_id, []).append((r.n_chars, r.edited_sha256, r.near_edited, r.near_next))
    want = expected([(None, "null id"), (-5, None), (2, ""), (7, rows[4][1]), (9, "é😀é"), (2**60, "x")])
    assert {k: v for k, v in got.items() if k != 7} == {k: [v] for k, v in want.items() if k != 7}
    assert len(got[7]) == 2 and {v[3] for v in got[7]} == {0.0, 1.0}
    for n in (0, 1):
        assert compare_with_edits(docs.limit(n)).count() == n


def test_small_likenesses_are_exact(spark):
    short, long = "the quick fox", "the quick fox " + " ".join(f"the left{i} right{i}" for i in range(99))
    rows = compare_with_edits(spark.createDataFrame([(1, short), (2, long)], "doc_id long, text string")).collect()
    assert [r.near_next for r in rows] == [1 / 100] * 2
