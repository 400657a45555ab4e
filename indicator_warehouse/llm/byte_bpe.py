"""Byte-level BPE vocabularies as fast encoders."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from indicator_warehouse.llm.batches import per_worker

#: How byte-level BPE vocabularies of this family cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(path: str | None, name: str) -> str:
    """The given tokenizer file, or the named one in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    itself where the byte prints in Latin-1, else the next character from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def byte_encoder(content: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE ``tokenizer.json``, whose
    tokens are ranked by id; its special tokens are recognised in texts."""
    parts = json.loads(content)
    symbols = byte_symbols()
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(symbols[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of whole texts, as the tokenizer file gives them, special tokens included."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            self.fast = byte_encoder(f.read())
        self.path = path

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # About a million blanks in a row exceed what the fast encoder's pattern can match.
            slow = per_worker(("tokenizer", self.path), lambda: Tokenizer.from_file(self.path))
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)


def worker_encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, built once per worker."""
    return per_worker(("byte-level", path), lambda: Encoder(path))
