"""Packing documents into training sequences of a fixed number of tokens.

Documents are encoded, cut only where they exceed a whole sequence, and packed by length.
At most two pieces of over a third of a sequence fit together, so those are matched first:
the longest with the longest that still fits beside it.  Shorter pieces then go, longest
first, where they leave the smallest gap.  Packing runs in blocks of pieces dealt by hash;
each block wastes at most the end of its last sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.llm.text_rows import read_table
from glossator.session import materialize, ship_package

CAPACITY = 4096
END_ID = 1
BLOCK_PIECES = 50_000
TOKENIZER_FILE = "word_bpe_49k.json"
_CACHED_WORDS = 600_000
_MARKS = b".,!?;:\"$%&*#|()"
# ends in an ASCII letter, or in one of U+00C0 to U+024F
_LETTER_END = re.compile(rb"(?s).*(?:[A-Za-z]|[\xc3-\xc9][\x80-\xbf](?<!\xc3\x97)(?<!\xc3\xb7))").fullmatch
_PIECE = "piece int, start long, length long, ids_crc32 long"


class TextEncoder:
    """Token ids of texts, encoding each distinct word once.

    For tokenizers that never join text across white space, such as the one whose
    definition is given.  The ids are those of ``encode(text, add_special_tokens=False)``.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        # the case of ASCII letters is the same to the tokenizer, except in the names of special tokens and before
        # combining marks, whose bytes start with CC or CD
        words = [(r if b"<|" in r or b"\xcc" in r or b"\xcd" in r else r.lower()).replace(b"\n", b" ").split(b" ")
                 for r in map(str.encode, texts)]
        new = set(chain.from_iterable(words)).difference(self.known)
        if new and len(self.known) + len(new) > _CACHED_WORDS:
            self.known.clear()
            new = set(chain.from_iterable(words))
        # marks after a letter are tokens of their own, so both parts can be looked up
        parts = {w: (core, w[len(core):]) for w in new if len(core := w.rstrip(_MARKS)) < len(w) and _LETTER_END(core)}
        missing = [w for w in new.difference(parts).union(*parts.values()) if w not in self.known]
        self.known.update(zip(missing, self._ids([w.decode() for w in missing])))
        self.known.update((w, self.known[a] + self.known[b]) for w, (a, b) in parts.items())
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


_ENCODERS: dict[int, TextEncoder] = {}


def _encoder(definition: str) -> TextEncoder:
    """The worker's encoder, kept between tasks with the words it knows."""
    key = zlib.crc32(definition.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(definition)
    return _ENCODERS[key]


def encoded_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Encode ``text``, end every document with id 1, and cut it into pieces of at most ``capacity`` ids.

    One row per piece with the document's other columns, ``piece`` (from 0), ``start`` (ids
    of the document before it), ``length``, ``ids_crc32``, and with ``keep_ids`` the ids
    themselves.  A null or empty text gives one piece with the end id alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    end = np.array([END_ID], "<u4").tobytes()
    schema = f"array<struct<{_PIECE.replace(' ', ':').replace(',:', ',')}{',ids:array<int>' if keep_ids else ''}>>"

    def cut(ids: bytes) -> list[dict]:
        out = []
        for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[at:at + 4 * capacity]
            out.append({"piece": piece, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)})
            if keep_ids:
                out[-1]["ids"] = np.frombuffer(part, "<i4")
        return out

    @F.pandas_udf(schema)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        encoder = _encoder(definition.value)
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 1000):
                rows += [cut(ids + end) for ids in encoder.encode([t if isinstance(t, str) else "" for t in texts[at:at + 1000]])]
            yield pd.Series(rows, dtype=object)

    taken = {"piece", "start", "length", "ids_crc32", "text", *(["ids"] if keep_ids else [])}
    others = [c for c in docs.columns if c not in taken]
    return docs.select(*(F.col(f"`{c}`") for c in others), F.explode(pieces("text")).alias("_piece")).select(
        *(F.col(f"`{c}`") for c in others), "_piece.*")


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and place in it for pieces of the given lengths.

    Two steps: pieces of over a third of the capacity are matched in pairs, the longest
    first and each with the longest other that fits; the rest go where they fit best.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]  # large pieces by length
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by what is left in them
    lengths_left = gaps_left = used = 0  # bit n is set if there is a piece of length n, a gap of n
    order = np.argsort(-lengths, kind="stable")
    large = order[3 * lengths[order] > capacity]
    for i in large[::-1].tolist():
        waiting[lengths[i]].append(i)
        lengths_left |= 1 << int(lengths[i])

    def take(size: int) -> int:
        nonlocal lengths_left
        i = waiting[size].pop()
        if not waiting[size]:
            lengths_left ^= 1 << size
        return i

    while lengths_left:
        first = lengths_left.bit_length() - 1
        sequence[take(first)] = used
        gap = capacity - first
        if fitting := lengths_left & ((2 << gap) - 1):
            second = fitting.bit_length() - 1
            i = take(second)
            sequence[i], offset[i] = used, first
            gap -= second
        gaps[gap].append(used)
        gaps_left |= 1 << gap
        used += 1
    for i in order[len(large):].tolist():
        size = int(lengths[i])
        if fitting := gaps_left >> size << size:
            gap = (fitting & -fitting).bit_length() - 1
            home = gaps[gap].pop()
            if not gaps[gap]:
                gaps_left ^= 1 << gap
        else:
            gap, home, used = capacity, used, used + 1
        sequence[i], offset[i] = home, capacity - gap
        gaps[gap - size].append(home)
        gaps_left |= 1 << (gap - size)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    The pieces should be a written table, as they are counted first.  They are dealt to
    blocks by a hash of all their plain columns, so that a rerun packs them alike.
    """
    ship_package(pieces.sparkSession)
    blocks = max(1, round(pieces.count() / BLOCK_PIECES))
    plain = [c for c, kind in pieces.dtypes if c not in ("_block", "sequence_id", "offset") and not kind.startswith(("map", "variant"))]
    schema = ", ".join(f"`{c}` {kind}" for c, kind in pieces.dtypes if c not in ("_block", "sequence_id", "offset"))

    def packed(block: pd.DataFrame) -> pd.DataFrame:
        number = int(block["_block"].iloc[0])
        block = block.drop(columns="_block").sort_values(["length", "ids_crc32", "start"], ignore_index=True)
        sequence, offset = pack_lengths(block["length"].to_numpy(np.int64), capacity)
        return block.assign(sequence_id=sequence * blocks + number, offset=offset)

    return pieces.drop("sequence_id", "offset").withColumn("_block", F.pmod(F.xxhash64(*(f"`{c}`" for c in plain)), F.lit(blocks))).groupBy(
        "_block").applyInPandas(packed, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack(materialize(encoded_pieces(docs, path), "pieces"))
