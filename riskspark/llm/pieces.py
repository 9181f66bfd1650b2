"""SentencePiece encoding and decoding of BPE piece models in batches.

Words of equal length advance together, one character at a time. Hashes of the
substrings that end there are looked up among the sorted keys of all pieces. A Viterbi
step keeps the piece that may follow the best path before it: merging by rank leaves two
neighbouring pieces apart only if no earlier merge would have crossed their border,
and exactly one path has such borders throughout. Its pieces are the model's own.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from riskspark.llm.tables import documents

SPACE = "▁"
MAX_WORDS_KEPT = 1_000_000
CHARACTERS_AT_ONCE = 1 << 20
LEADING_BITS = 20
END = 1 << 30  # above every rank

_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def _prefix_hashes(characters: np.ndarray) -> np.ndarray:
    """Running hashes along the rows of a table of code points, from 0."""
    values = (characters + np.uint64(1)) * _powers(_MULTIPLIER, characters.shape[1])
    return np.concatenate([np.zeros((len(values), 1), np.uint64), np.cumsum(values, 1)], 1)


class PieceModel:
    """Pieces of a BPE model by rank, and how each is merged."""

    def __init__(self, model: str) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_file=model)
        size = processor.get_piece_size()
        self.pieces = [processor.id_to_piece(i) for i in range(size)]
        special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
                   for i in range(size)]
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in range(size) if not special[i] and self.pieces[i]]
        plain.sort(key=lambda i: (len(self.pieces[i]) == 1, -processor.get_score(i)))
        self.ids = np.array(plain)  # by rank: merges first, then single characters
        names = [self.pieces[i] for i in plain]
        self._rank = {name: rank for rank, name in enumerate(names)}
        parts = [self._last_merge(name) for name in names]
        usable = np.array([p is not None for p in parts])
        self._left, self._right = (np.array([p[k] if p else r for r, p in enumerate(parts)]) for k in (0, 1))
        self.longest = max(map(len, names))
        keys = np.array([self._key(name) for name in names], np.uint64)
        spread = keys * np.uint64(_MULTIPLIER)
        self._all_order, self._all_keys = np.argsort(spread), np.sort(spread)
        # where the keys with the same leading bits begin
        self._first = np.searchsorted(self._all_keys >> np.uint64(64 - LEADING_BITS),
                                      np.arange((1 << LEADING_BITS) + 1, dtype=np.uint64))
        self._usable = usable
        self._sizes = np.array([len(n) for n in names])
        # hashes of joined pieces follow from those of their parts
        self._hash = keys - self._sizes.astype(np.uint64) * np.uint64(_INVERSE)
        self._shift = _powers(_MULTIPLIER, self.longest + 1)

    def _last_merge(self, name: str) -> tuple[int, int] | None:
        """The two pieces that merging by rank joins last to make this one; the piece itself
        twice for a single character, None if merging never makes it."""
        own, parts = self._rank[name], list(name)
        if len(parts) == 1:
            return own, own
        while len(parts) > 2:
            ranks = [self._rank.get(a + b, END) for a, b in zip(parts, parts[1:])]
            at = int(np.argmin(ranks)) if len(ranks) > 30 else ranks.index(min(ranks))
            if ranks[at] >= own:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        found = [self._rank.get(p) for p in parts]
        return None if None in found else (found[0], found[1])

    @staticmethod
    def _key(text: str) -> int:
        codes = np.array([[ord(c) for c in text]], np.uint64)
        return (int(_prefix_hashes(codes)[0, -1]) + len(text) * _INVERSE) % (1 << 64)

    def _find(self, hashes: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Ranks of the pieces with these hashes and lengths, END for none."""
        keys = (hashes + np.asarray(sizes).astype(np.uint64) * np.uint64(_INVERSE)) * np.uint64(_MULTIPLIER)
        leading = (keys >> np.uint64(64 - LEADING_BITS)).astype(np.int64)
        at, result = self._first[leading], np.full(len(keys), END)
        open_ = np.flatnonzero(at < self._first[leading + 1])
        while len(open_):
            hit = self._all_keys[at[open_]] == keys[open_]
            result[open_[hit]] = self._all_order[at[open_[hit]]]
            at[open_] += 1
            open_ = open_[~hit & (at[open_] < self._first[leading[open_] + 1])]
        return result

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging by rank leaves each pair of pieces next to each other."""
        result = np.ones(len(left), bool)
        open_, limit = np.arange(len(left)), np.full(len(left), END)
        while len(open_):
            size = self._sizes[left] + self._sizes[right]
            short = size <= self.longest
            joined = np.full(len(left), END)
            joined[short] = self._find(
                self._hash[left[short]] + self._hash[right[short]] * self._shift[self._sizes[left[short]]],
                size[short])
            crossed = joined < limit
            result[open_[crossed]] = False
            # undo the later of the merges that made the two, to see what stood there before
            single_left, single_right = self._left[left] == left, self._left[right] == right
            undo_left = ~single_left & (single_right | (left > right))
            limit = np.where(undo_left, left, right + 1)
            going = ~crossed & ~(single_left & single_right)
            left, right = np.where(undo_left, self._right[left], left), np.where(undo_left, right, self._left[right])
            left, right, limit, open_ = left[going], right[going], limit[going], open_[going]
        return result

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words of one length, as little-endian 32-bit integers."""
        length = len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        hashes = _prefix_hashes(codes.reshape(-1, length).astype(np.uint64))
        back = _powers(_INVERSE, length + 1)
        last = np.full((length + 1, len(words)), -1)  # the path's last piece: -1 none, -2 unknown character
        steps = np.zeros((length + 1, len(words)), np.int64)
        for end in range(1, length + 1):
            for size in range(min(end, self.longest), 0, -1):
                piece = self._find((hashes[:, end] - hashes[:, end - size]) * back[end - size], size)
                rows = np.flatnonzero((piece < END) & (steps[end] == 0))
                rows = rows[self._usable[piece[rows]] & ((end == size) | (steps[end - size][rows] > 0))]
                before = last[end - size][rows]
                fits = before < 0
                fits[~fits] = self._apart(before[~fits], piece[rows][~fits])
                rows = rows[fits]
                last[end][rows], steps[end][rows] = piece[rows], size
            unknown = np.flatnonzero(piece == END)  # the last size was a single character
            last[end][unknown], steps[end][unknown] = -2, 1
        results, own = [], np.where(last >= 0, self.ids[last], -1)
        for word, sizes, tokens in zip(words, steps.T.tolist(), own.T.tolist()):
            at, ids = length, []
            while at:
                size, token = sizes[at], tokens[at]
                ids += ([token] if token >= 0
                        else self.byte_ids[list(word[at - 1].encode("utf-8", "replace"))].tolist()[::-1])
                at -= size
            results.append(np.array(ids[::-1], "<u4").tobytes())
        return results


class PieceEncoder:
    """Encodes and decodes texts, keeping the ids of words seen before."""

    def __init__(self, model: str) -> None:
        self.model = PieceModel(model)
        self._known: dict[str, bytes] = {}
        self._bytes = {int(i): b for b, i in enumerate(self.model.byte_ids)}
        self._texts = [p.replace(SPACE, " ").encode() for p in self.model.pieces]
        for token, byte in self._bytes.items():
            self._texts[token] = bytes([byte])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids; an empty text has none."""
        units = [_UNIT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self._known) > MAX_WORDS_KEPT:
            self._known.clear()
        new: dict[int, list[str]] = defaultdict(list)
        for word in set().union(*units):
            if word not in self._known:
                new[len(word)].append(word)
        for length, words in new.items():
            many = max(CHARACTERS_AT_ONCE // length, 1)
            for first in range(0, len(words), many):
                part = words[first:first + many]
                self._known.update(zip(part, self.model.encode_words(part)))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, u)), "<u4") for u in units]

    def decode(self, ids: np.ndarray) -> str:
        """The text of an id sequence."""
        return b"".join(map(self._texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(1)
def piece_encoder(model: str) -> PieceEncoder:
    """This worker's encoder."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: str | None = None, with_ids: bool = False) -> DataFrame:
    """Encode every whole text (null: empty) and decode it again. Per document: doc_id,
    n_pieces, the ids' checksum, whether decoding gives the text back, and the ids if
    asked for. A text with the model's own space mark comes back with spaces instead."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    schema = "doc_id long, n_pieces long, ids_crc32 long, restored boolean"
    schema += ", ids array<long>" if with_ids else ""
    names = [c.split()[0] for c in schema.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = piece_encoder(model)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = tool.encode(texts)
                columns = [part.column("doc_id"), pa.array(map(len, ids), pa.int64()),
                           pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64()),
                           pa.array([tool.decode(i) == t for i, t in zip(ids, texts)], pa.bool_())]
                yield pa.record_batch([*columns, *([pa.array(ids, pa.list_(pa.int64()))] if with_ids else [])],
                                      names)

    return docs.select("doc_id", "text").mapInArrow(rows, schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of every document, and whether they restore its text."""
    return encode_pieces(documents(spark, tables_dir))
