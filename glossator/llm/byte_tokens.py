"""Token ids of texts under byte-level tokenizers."""

from __future__ import annotations

import json
import zlib

import numpy as np

# where byte-level tokenizers of this kind split a text before merging bytes
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Token bytes to ids; such a vocabulary writes bytes without a visible character as U+0100 and on."""
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in seen} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)).difference(seen)))}
    return {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()}


class ByteLevelEncoder:
    """Encodes texts like ``encode(text, add_special_tokens=False)`` of the ``tokenizers`` library.

    Takes that library's JSON definition of a byte-level BPE whose ids are in merge order, but
    encodes with ``tiktoken``, which needs a fifth of the time.
    """

    def __init__(self, definition: str):
        from tiktoken import Encoding

        parts = json.loads(definition)
        if parts["pre_tokenizer"].get("type") != "ByteLevel" or parts["pre_tokenizer"].get("add_prefix_space") or parts["normalizer"]:
            raise ValueError("not a plain byte-level tokenizer")
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        plain = {t: i for t, i in parts["model"]["vocab"].items() if t not in special}
        self.encoding = Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=byte_ranks(plain), special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")


_ENCODERS: dict[int, ByteLevelEncoder] = {}


def worker_encoder(definition: str) -> ByteLevelEncoder:
    """The Python worker's encoder, kept between tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = ByteLevelEncoder(definition)
    return _ENCODERS[key]
