"""Encoding against the tokenizer itself, and packing against its bounds."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from glossator.llm.packing import TextEncoder, encoded_pieces, pack, pack_lengths, packed_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " ", "\n", "It's THE end, isn't it?&&&. Å Å J̌ ǰ", "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>", "É.é,É",
       "don't.'s ,'s", "tab\tand\r\nreturn\x0b\x1c\x85\xa0 z", "ΣΑΣ İstanbul ß", "漢字かな😀!!", "a" * 3000, "1234 5.6,7", "the... (end) #|"]


def test_encoder_equals_the_tokenizer(spark, small_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    with open(PATH, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    expected = Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)
    for _ in range(2):
        for text, ids, e in zip(texts, encoder.encode(texts), expected):
            assert np.frombuffer(ids, "<u4").tolist() == e.ids, text[:80]


@pytest.mark.parametrize("seed", range(4))
def test_packing_is_gapless_and_tight(seed):
    rng = np.random.default_rng(seed)
    lengths = np.clip(rng.lognormal(5.5 + seed / 2, 1, 5000).astype(int), 1, 4096)
    sequence, offset = pack_lengths(lengths)
    order = np.lexsort((offset, sequence))
    first = np.r_[True, np.diff(sequence[order]) > 0]
    ends = offset[order] + lengths[order]
    assert (offset[order][first] == 0).all() and (offset[order][1:][~first[1:]] == ends[:-1][~first[1:]]).all() and ends.max() <= 4096
    halves = int((lengths > 2048).sum())
    assert sequence.max() + 1 <= max(np.ceil(lengths.sum() / 4096) * 1.01 + 1, halves * 1.1)


def test_small_cases():
    assert pack_lengths(np.array([], int))[0].size == 0
    assert len(set(pack_lengths(np.array([4, 6, 5, 5, 10, 1, 9]), 10)[0])) == 4


def test_pieces_of_odd_rows(spark):
    rows = [(1, None, 7), (1, "", 7), (None, "word " * 9000, 8), (None, "word " * 9000, 8), (2, "one two", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    pieces = encoded_pieces(docs, PATH, keep_ids=True)
    got = pack(pieces).toPandas()
    assert sorted(got["length"]) == [1, 1, 3, 809, 809, 4096, 4096, 4096, 4096]
    assert all(zlib.crc32(np.asarray(ids, "<u4").tobytes()) == c and len(ids) == n
               for ids, c, n in zip(got["ids"], got["ids_crc32"], got["length"]))
    assert got["sequence_id"].nunique() == 5
    assert pack(encoded_pieces(docs.limit(0), PATH)).count() == 0


def test_every_document_is_packed(spark, small_dir):
    got = packed_documents(spark, small_dir)
    docs = got.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max(F.col("start") + F.col("length")).alias("end"))
    assert docs.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count() and docs.where("n <> end").count() == 0
    sequences = got.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    row = sequences.agg(F.count("*").alias("k"), F.sum("n").alias("n"), F.max("n").alias("top"), F.sum((F.col("n") != F.col("end")).cast("int")).alias("bad")).first()
    assert row.top <= 4096 and row.bad == 0 and row.k <= row.n / 4096 * 1.02 + 1
