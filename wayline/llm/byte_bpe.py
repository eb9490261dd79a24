"""Byte-level BPE in tasks: texts to token ids and back, from a tokenizer's JSON file.

A text falls into words, and each word starts out as single bytes. The boundaries
between the parts of a short word lie in one array, each as the rank at which its
two parts would join. The lowest rank is looked for by scanning, that boundary is
deleted, and only the ranks beside it are looked up again. The scan beats any
cleverer structure on words of usual length; the rare longer ones take a heap
over linked parts, which joins in the same order in near-linear time.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Words as byte-level tokenizers cut them, white space before a word being part of it.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
BREAK = regex.compile(r"(?<=\S)(?=\s)")  # no word reaches across such a place
SECTION = 200_000  # characters split into words at once
SCANNED = 200  # bytes of a word up to which ranks are scanned
REMEMBERED = 100_000  # words of up to 24 characters whose ids a task remembers
NEVER = 1 << 60  # the rank of parts that don't join
GONE = -1  # a part that its left neighbour has taken in


def byte_letters() -> dict[str, int]:
    """The printable stand-in of every byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder of one vocabulary, from the text of its definition."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        letters = byte_letters()
        ids = parts["model"]["vocab"]
        self.joins: dict[tuple[int, int], int] = {}
        self.joined = []
        for rank, merge in enumerate(parts["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.joins[ids[left], ids[right]] = rank
            self.joined.append(ids[left + right])
        self.byte_ids = {b: ids[letter] for letter, b in letters.items()}
        self.special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        self.tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items()} | {i: text.encode() for text, i in self.special.items()}
        self.remembered: dict[str, bytes] = {}

    @cached_property
    def special_text(self) -> re.Pattern | None:
        longest_first = sorted(self.special, key=len, reverse=True)
        return re.compile("|".join(map(re.escape, longest_first))) if longest_first else None

    def short_word(self, parts: list[int]) -> list[int]:
        """Joins the parts of a word, given as ids of its bytes, by scanning the ranks at their boundaries."""
        ranks = [self.joins.get(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != NEVER:
            at = ranks.index(lowest)
            parts[at] = self.joined[lowest]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = self.joins.get((parts[at - 1], parts[at]), NEVER)
            if at < len(ranks):
                ranks[at] = self.joins.get((parts[at], parts[at + 1]), NEVER)
        return parts

    def long_word(self, parts: list[int]) -> list[int]:
        """The same ids for a word of any length, by a heap of ranks over linked parts."""
        size = len(parts)
        after, before = array("q", range(1, size + 1)), array("q", range(-1, size - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and (b := after[a]) < size and (rank := self.joins.get((parts[a], parts[b]))) is not None:
                heapq.heappush(heap, (rank, a, parts[a], parts[b]))

        for a in range(size):
            offer(a)
        while heap:
            rank, a, left, right = heapq.heappop(heap)
            b = after[a]
            if parts[a] != left or b >= size or parts[b] != right:
                continue  # one of the two parts has changed since
            parts[a], parts[b], after[a] = self.joined[rank], GONE, after[b]
            if after[b] < size:
                before[after[b]] = a
            offer(a)
            offer(before[a])
        return [p for p in parts if p != GONE]

    def encode_word(self, word: str) -> bytes:
        parts = [self.byte_ids[b] for b in word.encode()]
        return array("I", self.short_word(parts) if len(parts) <= SCANNED else self.long_word(parts)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit numbers.

        A special token written out in the text gets its own id.
        """
        out, at = [], 0
        for found in self.special_text.finditer(text) if self.special_text else ():
            out += self._sections(text[at : found.start()])
            out.append(self.special[found[0]].to_bytes(4, "little"))
            at = found.end()
        out += self._sections(text[at:] if at else text)
        return b"".join(out)

    def _sections(self, text: str) -> Iterator[bytes]:
        at = 0
        while len(text) - at > SECTION and (cut := BREAK.search(text, at + SECTION)):
            yield self._ordinary(text[at : cut.start()])
            at = cut.start()
        yield self._ordinary(text[at:] if at else text)

    def _ordinary(self, text: str) -> bytes:
        known, ids = self.remembered, []
        for word in WORDS.findall(text):
            found = known.get(word)
            if found is None:
                found = self.encode_word(word)
                if len(word) <= 24:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = found
            ids.append(found)
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; unknown ids give nothing, broken UTF-8 gives replacement characters."""
        numbers = memoryview(ids).cast("I")
        raw = [b"".join([self.tokens.get(i, b"") for i in numbers[at : at + SECTION]]) for at in range(0, len(numbers), SECTION)]
        return b"".join(raw).decode("utf-8", "replace")


_loaded: dict[str, ByteBpe] = {}


def _vocabulary(file_name: str) -> ByteBpe:
    """The vocabulary of a file sent with the job, read once per Python worker."""
    if file_name not in _loaded:
        with open(SparkFiles.get(file_name), encoding="utf-8") as f:
            _loaded[file_name] = ByteBpe(f.read())
    return _loaded[file_name]


def _send(tokenizer_file: str) -> str:
    SparkSession.active().sparkContext.addFile(tokenizer_file)
    return tokenizer_file.rsplit("/", 1)[-1]


def token_ids(text: Column, tokenizer_file: str) -> Column:
    """Token ids of whole texts, as binary: little-endian unsigned 32-bit numbers.

    ``tokenizer_file`` is the JSON definition of a byte-level BPE tokenizer. No
    token is added to what the text gives, nothing is cut or padded; NULL and
    empty texts give no ids. Equal texts give equal ids.
    """
    name = _send(tokenizer_file)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(name)
        for texts in batches:
            yield pd.Series([vocabulary.encode(t or "") for t in texts], dtype="object")

    return encoded.asNondeterministic()(text)  # so that later columns read the ids instead of encoding again


def text_of_tokens(ids: Column, tokenizer_file: str) -> Column:
    """The text that binary token ids stand for, special tokens included; empty for NULL."""
    name = _send(tokenizer_file)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(name)
        for packed in batches:
            yield pd.Series([vocabulary.decode(p or b"") for p in packed], dtype="object")

    return decoded(ids)
