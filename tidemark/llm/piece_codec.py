"""Encodes texts to SentencePiece ids and back, for byte-pair models with byte fallback.

The different words of a batch are cut into stretches that no piece can cross:
wherever two neighbouring characters stand side by side in no piece. Stretches that
earlier batches did not have are joined into one text and indexed with a suffix
array; a binary search per piece gives every place where it occurs.
Sorted by position, these occurrences are the edges of a lattice. It is relaxed
from left to right: each position keeps the piece that ends the encoding of the
text before it, which is the one that byte-pair merging would not join or split
differently next to its predecessor.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from tidemark.llm.text import list_items

SPACE = "▁"  # stands for a space inside pieces
_INDEXED = 500_000  # characters under one suffix array
_REMEMBERED = 1 << 21  # places for pairs of pieces whose test is kept
_KEPT = 6_000_000  # characters of encoded stretches that later batches may use again
_TOGETHER = 1000  # rows of a batch whose words are in memory at a time
_OTHER = -1  # a character without a piece; it is written as bytes


def _words(texts: pa.Array) -> pa.ListArray:
    """The words of each text without the space before them. Any further spaces there are marked and belong to the word."""
    marked = pc.replace_substring_regex(pc.replace_substring(texts, SPACE, " "), "^ ", SPACE)
    marked = pc.replace_substring(pc.replace_substring(marked, "  ", " " + SPACE), SPACE + " ", 2 * SPACE)
    return pc.split_pattern(marked, " ")


def _joined(ids: np.ndarray, length: np.ndarray, at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The first ``n`` ids of each chosen stretch in a row; ``ids`` has those of all stretches."""
    first = (np.cumsum(length) - length)[at]
    return ids[np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)]


class PieceCodec:
    """The pieces of one model file with methods to encode and decode."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        self._pieces = [vocabulary.id_to_piece(i) for i in ids]
        self._plain = [
            i for i in ids if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))
        ]
        self._id = {self._pieces[i]: i for i in self._plain}
        self._score = {self._pieces[i]: vocabulary.get_score(i) for i in self._plain}
        self._byte_id = {int(self._pieces[i][3:5], 16): i for i in ids if vocabulary.is_byte(i)}
        written = {i: bytes([b]) for b, i in self._byte_id.items()}
        self._written = pa.array([written.get(i, piece.replace(SPACE, " ").encode()) for i, piece in enumerate(self._pieces)], pa.large_binary())
        self._tested, self._compatible = np.full(_REMEMBERED, np.iinfo(np.int64).min), np.zeros(_REMEMBERED, bool)
        self._forget()
        if len(self._byte_id) != 256 or any(SPACE in p.lstrip(SPACE) for p in self._id):
            raise ValueError("the model must have byte fallback and no piece with a space after a letter")

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self._id))

    @cached_property
    def _codes(self) -> np.ndarray:
        """Two-byte codes of characters that occur in pieces, from 1 on; 0 for all others."""
        codes = np.zeros(0x110000, ">u2")
        letters = sorted({ord(c) for p in self._id for c in p})
        codes[letters] = np.arange(1, len(letters) + 1)
        return codes

    @cached_property
    def _neighbours(self) -> np.ndarray:
        """Whether two characters, by their codes, stand side by side in any piece."""
        found = np.zeros((self._codes.max() + 1,) * 2, bool)
        for piece in self._id:
            codes = self._code(piece)
            found[codes[:-1], codes[1:]] = True
        return found

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """For each piece, the least and the greatest suffix that begins with it."""
        width = 2 * self._longest
        coded = [self._code(self._pieces[i]).tobytes() for i in self._plain]
        return np.array(coded, f"S{width}"), np.array([c.ljust(width, b"\xff") for c in coded], f"S{width}")

    def _code(self, text: str) -> np.ndarray:
        return self._codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]

    def _suffix_order(self, codes: np.ndarray) -> np.ndarray:
        """The suffixes in order of as many characters as the longest piece has. Each pass doubles the characters that count."""
        padded = np.append(codes, np.zeros(3, codes.dtype)).astype(np.uint64)
        key, size = np.zeros(len(codes), np.uint64), 4
        for i in range(size):
            key = key << np.uint64(16) | padded[i : i + len(codes)]
        while True:
            order = np.argsort(key)
            if size >= self._longest:
                return order
            ordered, rank = key[order], np.zeros(len(codes) + size, np.uint64)
            rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
            key, size = rank[: len(codes)] << np.uint64(32) | rank[size:], 2 * size

    def _edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every occurrence of every piece."""
        width = 2 * self._longest
        codes = self._code(text)
        padded = np.frombuffer(codes.tobytes() + bytes(width), np.uint8)
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[: 2 * len(text) : 2]
        suffixes = np.ascontiguousarray(suffixes).view(f"S{width}").ravel()
        order = self._suffix_order(codes)
        ordered, (least, greatest) = suffixes[order], self._bounds
        first, last = np.searchsorted(ordered, least, "left"), np.searchsorted(ordered, greatest, "right")
        count = last - first
        offsets = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        length = np.repeat([len(self._pieces[i]) for i in self._plain], count)
        return order[np.repeat(first, count) + offsets], length, np.repeat(self._plain, count)

    @cached_property
    def _merges(self) -> list[list[tuple[float, str, str]] | None]:
        """How byte-pair merging builds each piece: score of every merge, and the first and last part after it.

        The best pair merges first, the leftmost among equals. Pieces that merging never
        reaches have None.
        """
        return [self._built(piece) if piece in self._id else None for piece in self._pieces]

    def _built(self, piece: str) -> list[tuple[float, str, str]] | None:
        parts, merges = list(piece), []
        while len(parts) > 1:
            joined = [(-self._score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._score]
            if not joined:
                return None
            score, at = min(joined)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            merges.append((-score, parts[0], parts[-1]))
        return [*merges, (-math.inf, piece, piece)]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbours as they are: no merge across them may come before their own."""
        of_left, of_right = self._merges[left], self._merges[right]
        if of_left is None or of_right is None:
            return False
        i, j, end, begin = 0, 0, self._pieces[left][-1], self._pieces[right][0]
        while True:
            next_left, next_right = of_left[i][0], of_right[j][0]
            across = self._score.get(end + begin)
            if across is not None and across > next_left and across >= next_right:
                return False
            if next_left == next_right == -math.inf:
                return True
            if next_left >= next_right:
                end, i = of_left[i][2], i + 1
            else:
                begin, j = of_right[j][1], j + 1

    def _fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether pieces may follow others; anything that merging can build may follow ``_OTHER``."""
        pairs = left << 20 | right
        place = (pairs * 0x9E3779B1 >> 12) % _REMEMBERED
        fits, new = self._compatible[place], np.flatnonzero(self._tested[place] != pairs)
        if len(new):
            tested, at = np.unique(pairs[new], return_inverse=True)
            test = lambda a, b: self._merges[b] is not None if a == _OTHER else self._stay_apart(a, b)
            found = np.array([test(pair >> 20, pair & 0xFFFFF) for pair in tested.tolist()], bool)
            fits[new] = found[at]
            # Of several pairs with one place the last is kept, with its own result.
            place = (tested * 0x9E3779B1 >> 12) % _REMEMBERED
            kept = len(place) - 1 - np.unique(place[::-1], return_index=True)[1]
            self._tested[place[kept]], self._compatible[place[kept]] = tested[kept], found[kept]
        return fits

    def _encode_stretches(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all stretches in a row, and how many each has. All are relaxed side by side, one character further at a time."""
        text = "\n".join(stretches)  # no piece holds a line break
        size = np.fromiter(map(len, stretches), np.int64, len(stretches))
        begin = np.cumsum(size + 1) - size - 1
        start, length, piece = self._edges(text)
        depth = start + length - np.repeat(begin, size + 1)[start]
        order = np.argsort(depth << 40 | start)
        start, end, piece = start[order], (start + length)[order], piece[order]
        steps = np.flatnonzero(np.diff(depth[order], prepend=-1, append=-1))

        last, back = np.full(len(text) + 1, _OTHER), np.arange(-1, len(text))
        for i, j in zip(steps[:-1], steps[1:]):
            fits = i + np.flatnonzero(self._fits(last[start[i:j]], piece[i:j]))[::-1]
            last[end[fits]], back[end[fits]] = piece[fits], start[fits]  # the longest is written last

        is_begin, is_end = np.zeros((2, len(text) + 1), bool)
        is_begin[begin] = True
        position = begin + size
        while len(position):
            is_end[position] = True
            position = back[position]
            position = position[~is_begin[position]]
        position = np.flatnonzero(is_end)
        ids, count = last[position], np.ones(len(position), np.int64)
        others = np.flatnonzero(ids == _OTHER)
        written = [text[p - 1].encode("utf-8", "replace") for p in position[others].tolist()]
        count[others] = [len(w) for w in written]
        ids = np.repeat(ids, count)
        ids[ids == _OTHER] = [self._byte_id[b] for b in b"".join(written)]
        return ids.astype(np.int32), np.add.reduceat(count, np.searchsorted(position, begin, "right"))

    def _forget(self) -> None:
        """Starts without encoded stretches: their numbers, the ids of all in a row, and how many each has."""
        self._number: defaultdict[str, int] = defaultdict()
        self._number.default_factory = self._number.__len__
        self._ids, self._lengths, self._size = np.zeros(0, np.int32), np.zeros(0, np.int64), 0

    def _encode_new(self) -> None:
        """Encodes the stretches that have a number but no ids yet, some under each suffix array."""
        found, block, size = [(self._ids, self._lengths)], [], 0
        for stretch in islice(self._number, len(self._lengths), None):
            block.append(stretch)
            size += len(stretch) + 1
            if size >= _INDEXED:
                found.append(self._encode_stretches(block))
                self._size += size
                block, size = [], 0
        if block:
            found.append(self._encode_stretches(block))
            self._size += size
        self._ids, self._lengths = map(np.concatenate, zip(*found))

    def _cut(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the stretches of all words in a row, and where each word begins among them."""
        text = SPACE + pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), SPACE)[0].as_py()
        size = pc.utf8_length(words).to_numpy().astype(np.int64) + 1
        codes, is_first = self._code(text), np.ones(len(text), bool)
        is_first[1:] = ~self._neighbours[codes[:-1], codes[1:]]
        begin = np.cumsum(size) - size
        is_first[begin] = True
        first = np.flatnonzero(is_first)
        bounds = [*first.tolist(), len(text)]
        number = self._number
        stretches = [number[text[i:j]] for i, j in zip(bounds, bounds[1:])]
        return np.array(stretches), np.searchsorted(first, begin)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text, equal to those of the model's own encoder. Null stays null, an empty text has none."""
        if self._size > _KEPT:
            self._forget()
        lists = _words(texts)
        bounds, words = lists.offsets.to_numpy(), lists.values.dictionary_encode()
        at = words.indices.to_numpy()
        if not len(at):
            return pa.array([None] * len(texts), pa.list_(pa.int32()))
        stretches, begin = self._cut(words.dictionary)
        self._encode_new()
        length = self._lengths[stretches]
        ids = _joined(self._ids, self._lengths, stretches, length)
        length = np.add.reduceat(length, begin)
        n = length[at]
        n[bounds[:-1][pc.equal(texts, "").fill_null(False).to_numpy(zero_copy_only=False)]] = 0
        ends = np.append(0, np.cumsum(n))[bounds].astype(np.int32)
        return pa.ListArray.from_arrays(ends, _joined(ids, length, at, n), mask=texts.is_null())

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Ids of each text of a list."""
        return list(list_items(self.encode_texts(pa.array(texts, pa.string()))))

    def decode_lists(self, lists: pa.ListArray) -> list[str | None]:
        """The text of each list of ids. A piece's mark for a space is a space, also where a text held that mark itself."""
        if not len(lists):
            return []
        bounds = lists.offsets.to_numpy()
        written = self._written.take(lists.values[bounds[0] : bounds[-1]])
        _, ends, data = written.buffers()
        at = np.frombuffer(ends, np.int64)[bounds - bounds[0]].tolist() if len(written) else [0] * len(bounds)
        data = memoryview(data or b"")
        texts = (str(data[begin:end], "utf-8", "replace").replace(SPACE, " ")[1:] for begin, end in zip(at, at[1:]))
        return [text if known else None for text, known in zip(texts, lists.is_valid().to_pylist())]

    def decode(self, ids: list[int] | np.ndarray | None) -> str | None:
        """The text of one list of ids."""
        return self.decode_lists(pa.array([ids], pa.list_(pa.int32())))[0]


def _codec(model: bytes, held: dict[int, PieceCodec] = {}) -> PieceCodec:
    """One codec per model and Python process."""
    if hash(model) not in held:
        held.clear()
        held[hash(model)] = PieceCodec(model)
    return held[hash(model)]


def in_slices(rows: pa.Array, work: Callable[[pa.Array], pa.Array | list], kind: pa.DataType) -> pa.Array:
    """What ``work`` makes of a batch, some rows at a time, so that memory does not follow the size of batches."""
    made = (work(rows.slice(i, _TOGETHER)) for i in range(0, max(len(rows), 1), _TOGETHER))
    return pa.concat_arrays([some if isinstance(some, pa.Array) else pa.array(some, kind) for some in made])


def encode(text: Column, model: bytes) -> Column:
    """Piece ids of a text column as an array of integers. ``model`` is the content of a model file."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        found = in_slices(texts, _codec(model).encode_texts, pa.list_(pa.int32()))
        pa.default_memory_pool().release_unused()  # the worker lives on and may serve other queries next
        return found

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of a column of piece ids."""

    @F.arrow_udf(StringType())
    def text(lists: pa.Array) -> pa.Array:
        return in_slices(lists, _codec(model).decode_lists, pa.string())

    return text(ids)
