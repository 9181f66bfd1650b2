"""Token ids of text columns from a byte-level BPE vocabulary file.

The tokenizer encodes each distinct word once per worker; documents are put
together from the stored ids. Texts are cut only around the vocabulary's added tokens
and where its own split pattern always cuts, so the ids equal those of encoding the
whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskspark.llm.words import span_hashes, text_blocks

Tool = TypeVar("Tool")

BLOCK_BYTES = 1 << 19
WORDS_AT_ONCE = 2000  # a library's answers are much larger than the ids in them
MAX_WORDS_KEPT = 500_000  # beyond it, only as many as one block needs

_NO_SPACE = np.zeros(256, bool)  # bytes that cannot begin a white-space character
_NO_SPACE[0x21:] = True
_NO_SPACE[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = _VISIBLE & ~_LETTER
_MARK[48:58] = False
_MARK[ord("'")] = False  # begins contractions such as 's


def _cuts(data: np.ndarray, bounds: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Starts of the pieces: texts, added tokens (rows of start and end) and what follows
    them, words with the space before them, marks that follow a letter, and single line
    ends between visible characters."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        cut[:-2] = (data[:-1] == 32) & _NO_SPACE[data[1:]]
        cut[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    if len(data) > 2:
        line_end = (data[1:-1] == 10) & _VISIBLE[data[:-2]] & _VISIBLE[data[2:]]
        cut[1:-2] |= line_end
        cut[2:-1] |= line_end
    for start, end in tokens.tolist():
        cut[start:end] = False
    edges = np.append(bounds, tokens)
    before = edges[edges > 0] - 1
    cut[before[data[before] == 32]] = False  # white space at an end stays together
    cut[edges] = True
    return np.flatnonzero(cut[:-1])


class WordIds:
    """Looks up the ids of words, keeping those seen so far in an open hash table. A
    full table is emptied, which bounds its memory. ``encode`` gives the ids of
    new words."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self._encode = encode
        self._forget()

    def _forget(self, room: int = MAX_WORDS_KEPT) -> None:
        slots = 1 << (2 * max(room, MAX_WORDS_KEPT) - 1).bit_length()
        self._last_slot = slots - 1
        self._keys = np.zeros(slots, np.uint64)  # 0: free
        self._places = np.zeros(slots, np.int32)
        self._starts = np.zeros(MAX_WORDS_KEPT + 1, np.int32)
        self._known = 0
        self._ids = np.zeros(4 * MAX_WORDS_KEPT, np.uint32)

    def _find(self, words: np.ndarray) -> np.ndarray:
        """The place of each word, -1 for an unknown one."""
        slots = (words & np.uint64(self._last_slot)).astype(np.int64)
        keys = self._keys[slots]
        places = np.where(keys == words, self._places[slots], -1)
        open_ = np.flatnonzero((keys != words) & (keys != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self._last_slot
            keys = self._keys[slots[open_]]
            hit = keys == words[open_]
            places[open_[hit]] = self._places[slots[open_[hit]]]
            open_ = open_[~hit & (keys != 0)]
        return places

    def _learn(self, words: np.ndarray, texts: list[str]) -> None:
        encoded = [ids for first in range(0, len(texts), WORDS_AT_ONCE)
                   for ids in self._encode(texts[first:first + WORDS_AT_ONCE])]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
        begin, known = int(self._starts[self._known]), self._known + len(words)
        if begin + len(ids) > len(self._ids):
            self._ids = np.append(self._ids[:begin], np.zeros(begin + 2 * len(ids), np.uint32))
        if known >= len(self._starts):
            self._starts = np.append(self._starts, np.zeros(known, np.int32))
        self._ids[begin:begin + len(ids)] = ids
        self._starts[self._known + 1:known + 1] = begin + np.cumsum(sizes)
        places = np.arange(self._known, known, dtype=np.int32)
        self._known = known
        slots = (words & np.uint64(self._last_slot)).astype(np.int64)
        while len(words):
            free = self._keys[slots] == 0
            self._keys[slots[free]] = words[free]
            mine = free & (self._keys[slots] == words)
            self._places[slots[mine]] = places[mine]
            words, places, slots = words[~mine], places[~mine], slots[~mine]
            slots = (slots + 1) & self._last_slot

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given spans, one after the other, and how many each has.
        ``words`` are the spans' hashes."""
        place = self._find(words)
        missing = np.flatnonzero(place < 0)
        if len(missing):
            if not self._known:
                self._forget(len(words))
            new, example = np.unique(words[missing], return_index=True)
            if self._known and self._known + len(new) > MAX_WORDS_KEPT:
                self._forget(len(words))
                return self.look_up(data, starts, ends, words)
            text, at = data.tobytes(), missing[example]
            self._learn(new, [text[a:b].decode("utf-8", "replace")
                              for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            place[missing] = self._find(words[missing])
        first = self._starts[place].astype(np.int64)
        sizes = self._starts[place + 1] - first
        after = np.cumsum(sizes)
        return self._ids[np.repeat(first - after + sizes, sizes) + np.arange(sizes.sum())], sizes


class WordEncoder:
    """Encodes blocks of text with a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each core has a task of its own
        tokenizer = Tokenizer.from_file(vocabulary)
        added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self._added = re.compile(b"|".join(re.escape(t.encode()) for t in added) or b"(?!)")
        self.size = tokenizer.get_vocab_size()
        self._words = WordIds(lambda texts: [
            e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _tokens(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Start and end of every added token that stands in a text."""
        text = data.tobytes()
        found = [] if not self._added.search(text) else [
            m.span() for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())
            for m in self._added.finditer(text, begin, end)]
        return np.array(found, np.int64).reshape(-1, 2)

    def encode_block(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a block, and each text's bounds in them."""
        starts = _cuts(data, bounds, self._tokens(data, bounds))
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        if len(starts) > MAX_WORDS_KEPT // 2:  # one very long text: in halves
            middle = int(starts[len(starts) // 2])
            left, at_left = self.encode_block(data[:middle], np.minimum(bounds, middle))
            right, at_right = self.encode_block(data[middle:], np.maximum(bounds, middle) - middle)
            return np.append(left, right), at_left + at_right
        ends = np.append(starts[1:], len(data))
        ids, sizes = self._words.look_up(data, starts, ends, span_hashes(data, starts, ends))
        return ids, np.append(0, np.cumsum(sizes))[np.searchsorted(starts, bounds)]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids; null texts have none."""
        for _, _, data, bounds in text_blocks(column, BLOCK_BYTES):
            ids, at = self.encode_block(data, bounds)
            for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
                yield ids[begin:end]


_tools: dict[tuple[Callable, str], Any] = {}


def worker_tool(make: Callable[[str], Tool], vocabulary: str) -> Tool:
    """What ``make`` builds from a vocabulary file, kept in this worker until it needs
    another: workers outlive a stage, and word tables are large."""
    key = make, vocabulary
    if key not in _tools:
        _tools.clear()
        _tools[key] = make(vocabulary)
    return _tools[key]


def encoder(vocabulary: str) -> WordEncoder:
    """This worker's encoder."""
    return worker_tool(WordEncoder, vocabulary)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
