from glossator.operators import mentions as M

TOKENS = "mention_id long, doc_id long, pos int, start int, length int, token string"


def test_texts_of_mentions_come_from_the_slices_they_cover(spark):
    # made-up texts: one of three slices with a character outside the Basic Multilingual Plane, an empty one, none
    text = "😀" + "".join(chr(97 + i % 26) for i in range(2 * M.SLICE + 100))
    docs = spark.createDataFrame([(1, text), (2, ""), (3, None)], "doc_id long, text string")
    extents = [(0, 4), (M.SLICE - 3, 3), (M.SLICE - 3, 7), (M.SLICE, 5), (10, 2 * M.SLICE), (len(text) - 2, 9), (len(text) + M.SLICE, 4), (5, 1)]
    rows = [(i, 1, i, start, length, "x") for i, (start, length) in enumerate(extents)] + [(90, 2, 0, 0, 3, "x"), (91, 3, 0, 0, 3, "x")]
    mentions = spark.createDataFrame(rows, TOKENS)
    for compat in (True, False):
        found = {r.mention_id: r.surface for r in M.mention_extents(mentions, mentions, docs, compat=compat).collect()}
        expected = {i: text[start:start + length - compat] for i, (start, length) in enumerate(extents)}
        assert found == expected | {90: "", 91: None}


def test_no_slice_of_a_long_text_is_longer_than_the_others(spark):
    docs = spark.createDataFrame([(1, "﻿ab\r\n" * M.SLICE)], "doc_id long, text string")  # made-up text
    slices = {r.slice: r.part for r in M.text_slices(docs).collect()}
    text = ("﻿ab\r\n" * M.SLICE)[1:].replace("\r\n", "\n")
    assert [len(slices[i]) for i in range(len(slices) - 1)] == [M.SLICE] * (len(slices) - 1)
    assert "".join(slices[i] for i in range(len(slices))) == text


def test_extents_grow_over_whole_runs_of_quotes(spark):
    words = ["«", '"', "Acme", "»", ".", "Lee"]
    starts = [0, 1, 2, 6, 8, 10]
    tokens = spark.createDataFrame([(1, p, s, len(w), w) for p, (s, w) in enumerate(zip(starts, words))],
                                   "doc_id long, pos int, start int, length int, token string")
    mentions = spark.createDataFrame([(7, 1, 2, 2, 4, "Acme"), (8, 1, 5, 10, 3, "Lee")], TOKENS)
    found = {r.mention_id: (r.start, r.length) for r in M.mention_extents(mentions, tokens).collect()}
    assert found == {7: (0, 7), 8: (10, 3)}
