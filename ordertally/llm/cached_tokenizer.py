"""Token ids of many texts, for tokenizers that work on each word by itself.

A tokenizer that lower-cases, splits at a pattern and then applies BPE gives a
word the same ids wherever it stands. So each different word goes through the
``tokenizers`` library once and is looked up afterwards by its 64-bit hash. The
words of many texts are found and hashed together, with a few array operations.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex

from ordertally.llm.words import BASE, mix, powers

#: The pattern of a word: an English ending, letters, one digit, or other signs.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The normalizers under which lower-casing a text of PLAIN characters is all there is to do.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
#: Latin letters, signs and punctuation that are lower-cased one by one and never merged with a neighbour.
PLAIN = regex.compile(r"[\x00-įı-ſ‐-‧‰-⁞€]*+")
#: So many words are remembered before a worker starts anew; a text with a longer one than this is never split.
REMEMBERED, WORD_LENGTH = 1_000_000, 64
#: The token of a word's end has this at its end.
WORD_END = "</w>"

SPACE, LETTER, DIGIT, SIGN = range(4)
_KIND = np.array(
    [SPACE if regex.match(r"\s", c) else LETTER if regex.match(r"\p{L}", c) else DIGIT if regex.match(r"\p{N}", c) else SIGN
     for c in map(chr, range(0x20AD))],
    dtype=np.uint8,
)
_RANDOM = np.random.default_rng(21).integers(1, 1 << 63, len(_KIND), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _spans(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words in ``chars`` (code points, lower case, two spaces at the end) start and end."""
    kind = _KIND[chars]
    starts = kind != SPACE
    starts[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
    quotes = np.flatnonzero(starts & (chars == ord("'")))
    after, third = chars[quotes + 1], chars[quotes + 2]
    short = np.isin(after, [*map(ord, "stmd")])
    long = np.isin(after.astype(np.int64) << 32 | third, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    starts[quotes[short | long] + 1] = False
    rest = np.concatenate([quotes[short] + 2, quotes[long] + 3])
    starts[rest] |= kind[rest] == LETTER
    starts = np.flatnonzero(starts)
    # A word ends where the next one starts, or at the first space before that.
    spaces = np.flatnonzero(kind == SPACE)
    ends = spaces[np.searchsorted(spaces, starts)]
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return starts, ends


class CachedTokenizer:
    """Token ids as the library gives them by default, without begin or end tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [token["content"] for token in spec.get("added_tokens", [])]
        self.by_word = self._is_by_word(spec)
        self.vocabulary = self.library.get_vocab_size()
        self.ends = np.zeros(self.vocabulary, dtype=bool)
        self.ends[[i for token, i in self.library.get_vocab().items() if token.endswith(WORD_END)]] = True
        self._forget()

    @staticmethod
    def _is_by_word(spec: dict) -> bool:
        """Whether ids can be looked up by word."""
        normalizer, steps = spec.get("normalizer") or {}, (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        first, *rest = steps
        words = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
        bytes_only = [(step.get("type"), step.get("add_prefix_space"), step.get("use_regex")) for step in rest]
        return (
            normalizer.get("normalizers") == NORMALIZERS
            and bool(words)
            and first["pattern"].get("Regex") == WORD
            and bytes_only == [("ByteLevel", False, False)]
            and spec["model"].get("end_of_word_suffix") == WORD_END
        )

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.flat, self.edges = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        """Remember the ids of ``words``. They go through the library as one text, and each ends with an end token."""
        ids = np.array(self.library.encode(" ".join(words), add_special_tokens=False).ids, dtype=np.uint32)
        edges = np.flatnonzero(self.ends[ids]) + 1
        if len(edges) != len(words):
            raise ValueError("the tokenizer does not end each word with an end token")
        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.edges = np.concatenate([self.edges, edges + len(self.flat)])
        self.flat = np.concatenate([self.flat, ids])

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        whole = [not self.by_word or any(t in text for t in self.special) or not PLAIN.fullmatch(text) for text in texts]
        plain = ["" if out else text for text, out in zip(texts, whole, strict=True)]
        joined = "\n".join([*plain, "", ""]).lower()
        chars = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
        starts, ends = _spans(chars)
        first = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in plain)]))
        for row in np.searchsorted(first, np.flatnonzero(ends - starts > WORD_LENGTH), side="right") - 1:
            whole[row] = True
        kept = ~np.repeat(whole, np.diff(first))
        first = np.concatenate([[0], np.cumsum(kept)])[first]
        starts, ends = starts[kept], ends[kept]
        sizes, flat = self._looked_up(joined, chars, starts, ends)
        edges = np.concatenate([[0], np.cumsum(sizes)])[first]
        return [
            np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32) if out else flat[a:b]
            for text, out, a, b in zip(texts, whole, edges[:-1], edges[1:], strict=True)
        ]

    def _looked_up(self, joined: str, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids of all."""
        sums = np.zeros(len(chars) + 1, dtype=np.uint64)
        np.cumsum(_RANDOM[chars] * powers(BASE, len(chars)), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), len(chars))[starts])
        different, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        keys = different.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self._forget()
            new = list(range(len(keys)))
        if new:
            spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)
            self._learn([keys[i] for i in new], [joined[a:b] for a, b in spans])
        place = np.fromiter(map(self.known.__getitem__, keys), dtype=np.int64, count=len(keys))[which]
        begins = self.edges[place]
        sizes = self.edges[place + 1] - begins
        before = np.cumsum(sizes) - sizes
        return sizes, self.flat[np.arange(sizes.sum()) + np.repeat(begins - before, sizes)]


@lru_cache(maxsize=1)
def load_cached_tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer for each Python worker."""
    return CachedTokenizer(path)
