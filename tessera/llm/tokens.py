"""Token ids of texts under a byte-level tokenizer file, and what workers remember between tasks."""

from __future__ import annotations

import json
import os
import sys
import types
from collections.abc import Callable
from typing import Any

import numpy as np

#: How byte-level tokenizers split a text before they merge.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def remembered(key: tuple, make: Callable[[], Any]) -> Any:
    """``make()``, kept by this Python worker for its later tasks.

    Functions of this package travel with their code, so a variable in one of
    its modules starts anew with every task; a module of its own does not.
    """
    memory = sys.modules.setdefault("tessera_worker_memory", types.ModuleType("tessera_worker_memory"))
    if key not in vars(memory):
        vars(memory)[key] = make()
    return vars(memory)[key]


def _byte_of() -> dict[str, int]:
    """The byte behind each character that byte-level vocabularies are written in."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteEncoder:
    """Ids of a byte-level tokenizer file, merged by tiktoken, which takes a fifth of the time.

    Both give the same ids if merges are numbered in the order in which they
    apply; other files are refused.
    """

    def __init__(self, path: str):
        import tiktoken
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        ids, merges = held["model"]["vocab"], held["model"]["merges"]
        order = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        splitter = held["pre_tokenizer"] or {}
        if (held["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]
                or not splitter["use_regex"] or order != sorted(order)):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        byte = _byte_of()
        #: The bytes of each token by id.
        self.bytes = {i: bytes(byte[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT,
                                          mergeable_ranks={b: i for i, b in self.bytes.items()},
                                          special_tokens=self.special)

    @classmethod
    def of(cls, path: str) -> ByteEncoder:
        """The worker's encoder for ``path``."""
        return remembered(("byte encoder", path), lambda: cls(path))

    def encode(self, text: str) -> np.ndarray:
        """32-bit ids of ``text``; the names of special tokens become those tokens."""
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4")

    def encode_plain(self, text: str) -> list[int]:
        """Ids of ``text`` with the names of special tokens taken as ordinary text."""
        return self.encoding.encode_ordinary(text)
