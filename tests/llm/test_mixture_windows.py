"""Windows of mixed sources: encoding, exact cover, proportions and odd rows."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from glossator.llm.byte_tokens import ByteLevelEncoder
from glossator.llm.mixture_windows import TOKENIZER_FILE, mixture_windows, sequence_starts, served


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def test_ids_equal_those_of_the_tokenizers_library(tokenizer_file, tokenizer):
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = ByteLevelEncoder(f.read())
    draw = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "a", "Wörter", "é", "12", "²", ".", ",", "'s", "'", "(", "\x1c", "\x85", "\r\n", "中", "\x00", "　",
             "ё", "-", "👍", "́", "<|endoftext|>", "<|", "'LL", "'ll"]  # made up
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_robin_serves_everything_in_proportion():
    left = [70_000, 25_000, 4_000, 1_000]
    rooms = [1000, *[2048] * 48, 696]
    turns = served([0.0, -500.0, 0.0, 0.0], left, rooms, shortest=64)
    assert [sum(n for q, n in turns if q == i) for i in range(4)] == left
    bounds, done, at, window = np.cumsum(rooms), [0] * 4, 0, 0
    for q, n in turns:
        done[q], at = done[q] + n, at + n
        if at == bounds[window]:
            window += 1
            for i in (0, 2, 3):
                assert abs(done[i] - left[i] * at / sum(left)) < 600
    assert window == len(rooms)


def test_leftover_tokens_form_sequences_of_powers_of_two():
    starts, numbers = sequence_starts(0, 2 * 2048 + 1365, 2 * 2048 + 1365, 2048)
    sizes = np.diff([*starts, 2 * 2048 + 1365]).tolist()
    assert sizes == [2048, 2048, 1024, 256, 64, 16, 4, 1]
    assert numbers.tolist() == list(range(8))
    assert [x.tolist() for x in sequence_starts(2100, 4096, 2 * 2048 + 1365, 2048)] == [[2048], [1]]
    assert [x.tolist() for x in sequence_starts(4096 + 10, 4096 + 1365, 2 * 2048 + 1365, 2048)][1] == [2, 3, 4, 5, 6, 7]


def _check_cover(rows, texts, tokenizer, window):
    """Every id in one piece, sequences without gaps, lengths full or a power of two."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["key"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(by_doc) == set(texts)
    for key, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(by_doc[key], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids"] == ids[at:at + r["length"]].tolist()
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= window and at & (at - 1) == 0


@pytest.mark.parametrize("slice_tokens", [4_000_000, 3000])
def test_all_ids_are_packed_once(spark, monkeypatch, tokenizer_file, tokenizer, slice_tokens):
    monkeypatch.setattr("glossator.llm.mixture_windows.SLICE_TOKENS", slice_tokens)
    monkeypatch.setattr("glossator.llm.mixture_windows._BUCKET_ROWS", 40)
    monkeypatch.setattr("glossator.llm.mixture_windows.QUEUES", 4)
    draw = random.Random(7)
    texts = {i: " ".join(draw.choices(["sum", "of", "parts,", "Zebra", "naïve\n", "7", "\n\n"], k=int(draw.paretovariate(0.8)) % 3000)) for i in range(300)}
    texts |= {300: None, 301: "", 302: "long " * 20_000, 303: "same", 304: "same"}
    source = {i: None if i % 11 == 0 else "big" if i % 3 else f"s{i % 7}" for i in texts}
    docs = spark.createDataFrame([(i, t, source[i], "x", -1, 5.0) for i, t in texts.items()],
                                 "key long, text string, source string, row string, length int, `a.b` double")
    rows = mixture_windows(docs.repartition(5), tokenizer_file, window=256, shortest=32, keep_ids=True).collect()
    _check_cover(rows, texts, tokenizer, 256)
    assert {r["row"] for r in rows} == {"x"} and {r["a.b"] for r in rows} == {5.0}


def test_windows_hold_the_sources_in_proportion(spark, tokenizer_file):
    docs = spark.createDataFrame([(i, f"word{i} " * (20 + i % 90), "abbbccccccc"[i % 11]) for i in range(3000)], "doc_id long, text string, source string")
    rows = mixture_windows(docs, tokenizer_file).collect()
    windows, totals = defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for r in rows:
        windows[r["sequence_id"]][r["source"]] += r["length"]
        totals[r["source"]] += r["length"]
    full = [w for w in windows.values() if sum(w.values()) == 2048]
    share = {s: n / sum(totals.values()) for s, n in totals.items()}
    assert len(full) > 100
    assert all(abs(w[s] - 2048 * share[s]) <= 2 * 128 for w in full for s in share)


def test_empty_table_gives_no_rows(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixture_windows(docs, tokenizer_file).count() == 0
