"""Byte-level BPE token ids, as the ``tokenizers`` library gives them for a tokenizer file.

The merges of a byte-level BPE vocabulary are usually numbered in the order
they were learned. Then ``tiktoken``, which takes the same vocabulary as ranks,
gives the same ids several times faster, and it is used. Any other file, and
any text that holds the string of a special token, goes through ``tokenizers``.
"""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np

#: The split pattern of byte-level BPE.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The options of a byte-level pre-tokenizer under which SPLIT holds.
PLAIN_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies spell printable bytes as themselves and the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizer:
    """Token ids without begin, end or other added tokens."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [token["content"] for token in spec.get("added_tokens", [])]
        split = spec.get("pre_tokenizer") or {}
        self.byte_level = spec.get("normalizer") is None and all(split.get(k) == v for k, v in PLAIN_BYTE_LEVEL.items())
        self.fast = self._as_ranks(spec["model"]) if self.byte_level else None

    @cached_property
    def library(self):
        """The tokenizer as ``tokenizers`` loads it; most tasks never need it."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer as Library

        loaded = Library.from_file(self.path)
        loaded.no_truncation()
        loaded.no_padding()
        return loaded

    def _as_ranks(self, model: dict):
        """The vocabulary for ``tiktoken``, or None if its ids are not in the order of its merges."""
        plain = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        if model.get("type") != "BPE" or any(model.get(k) for k in plain):
            return None
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merged = [a + b for a, b in pairs]
        vocab, letters = model["vocab"], _byte_of_letter()
        if [vocab.get(m) for m in merged] != list(range(256, 256 + len(merged))):
            return None
        import tiktoken

        ranks = {bytes(letters[c] for c in word): i for word, i in vocab.items() if word not in self.special}
        return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def has_special(self, text: str) -> bool:
        return any(token in text for token in self.special)

    def ids(self, text: str) -> np.ndarray:
        """The ids of one text."""
        if self.fast is not None and not self.has_special(text):
            try:
                return np.asarray(self.fast.encode_to_numpy(text, disallowed_special=()), dtype="<u4")
            except ValueError:  # its pattern engine gives up on very long runs of white space
                pass
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def counts(self, texts: list[str]) -> np.ndarray:
        """How many ids each text has."""
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return np.array([len(x.ids) for x in found], dtype=np.int64)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """One tokenizer for each file and Python worker."""
    return Tokenizer(path)
