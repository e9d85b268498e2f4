"""SentencePiece encoding by a parallel search for the best split, and exact decoding.

The best split of a text into pieces of a vocabulary has the largest sum of scores. It is
found block by block: for every way a piece can reach into a block and out of it, a
transfer matrix holds the best score between. Matrices of neighbouring blocks combine by
adding and taking the maximum, which is associative, so prefixes of a long text come out
of a scan in pairs; then every block is traced back by itself between its known ends.
Long texts go through the scan in groups of blocks. Only the scores at the groups' begins are
kept, from which each group's matrices are built again when it is traced back.

No piece has a space after another character. So a text falls into units that begin with
a space and have one way in and out; equal units are split once, and only stretches
longer than :data:`BLOCK` bytes without such a border need matrices.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.words import BYTE_CODES, DOWN, UP, Words, hash_words, mix, text_bytes
from gamepulse.llm.words import pieces as text_slices

BLOCK = 32
#: So many blocks have their matrices in memory at a time, which take 180 times the blocks' size.
GROUP = 1024
_SPACE = "▁"


class Vocabulary:
    """Pieces of a SentencePiece model file, their scores and numbers.

    Files made by pair merging give ranks in place of scores; a rank r then counts as the
    log-probability of the r-th most frequent piece, -log(r + 2).
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        numbers = range(model.get_piece_size())
        plain = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        text = [model.id_to_piece(i).replace(_SPACE, " ").encode() for i in plain]
        score = np.array([model.get_score(i) for i in plain])
        if np.all(score == np.round(score)):
            rank = np.empty(len(score))
            rank[np.argsort(-score, kind="stable")] = np.arange(len(score))
            score = -np.log(rank + 2)
        offsets = np.cumsum([0, *map(len, text)])
        whole = Words(np.frombuffer(b"".join(text), np.uint8), offsets, offsets[:-1], offsets[1:], np.arange(len(text) + 1))
        hashes = hash_words(whole)
        order = np.argsort(hashes)
        self.hashes, self.score, self.number = hashes[order], score[order].astype(np.float32), np.array(plain)[order]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[(self.hashes >> np.uint64(44)).astype(int)] = True
        self.longest = max(map(len, text))
        self.unknown = np.float32(score.min() - 10)
        self.bytes = np.full(256, model.unk_id())
        self.surface = [b""] * len(numbers)
        for i, piece in zip(plain, text, strict=True):
            self.surface[i] = piece
        for i in filter(model.is_byte, numbers):
            value = int(model.id_to_piece(i)[3:5], 16)
            self.bytes[value], self.surface[i] = i, bytes([value])

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score (minus infinity if none) and number of the piece with each hash."""
        score, number = np.full(hashes.shape, -np.inf, np.float32), np.zeros(hashes.shape, np.int64)
        maybe = np.nonzero(self.likely[(hashes >> np.uint64(44)).astype(np.int64)])
        wanted = hashes[maybe]
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        found = self.hashes[at] == wanted
        maybe = tuple(axis[found] for axis in maybe)
        score[maybe], number[maybe] = self.score[at[found]], self.number[at[found]]
        return score, number


def default_vocabulary() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _steps(vocabulary: Vocabulary, block: np.ndarray, length: np.ndarray, own: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each begin in rows of bytes, scores and numbers of the pieces of one byte, two, and so on.

    Rows end after ``length`` bytes; what follows is skipped byte by byte for nothing.
    """
    width = block.shape[1]
    sums = np.zeros((len(block), width + 1), np.uint64)
    np.cumsum(BYTE_CODES[block] * UP[:width], axis=1, out=sums[:, 1:])
    for i in range(own):
        most = min(vocabulary.longest, width - i)
        score, number = vocabulary.look_up(mix((sums[:, i + 1 : i + most + 1] - sums[:, i : i + 1]) * DOWN[i]))
        score[i + 1 + np.arange(most) > length[:, None]] = -np.inf
        single = score[:, 0] == -np.inf
        number[single, 0] = vocabulary.bytes[block[single, i]]
        score[single, 0] = vocabulary.unknown
        score[i >= length, 0], number[i >= length, 0] = 0, -1
        yield i, score, number


def transfer_matrices(vocabulary: Vocabulary, block: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Best scores from each number of bytes already covered at a block's begin to each at its end."""
    states = vocabulary.longest
    best = np.full((len(block), states, BLOCK + states + 1), -np.inf, np.float32)
    best[:, range(states), range(states)] = 0
    for i, score, _ in _steps(vocabulary, block, length, BLOCK):
        to = best[:, :, i + 1 : i + 1 + score.shape[1]]
        np.maximum(to, best[:, :, i, None] + score[:, None], out=to)
    return best[:, :, BLOCK : BLOCK + states]


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus products of two rows of matrices."""
    out = a[:, :, 0, None] + b[:, None, 0]
    for k in range(1, a.shape[2]):
        np.maximum(out, a[:, :, k, None] + b[:, None, k], out=out)
    return out


def scan(first: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """Best scores of each state before every block, from pairwise combined blocks."""
    n = len(matrices)
    if n == 1:
        return first[None]
    out = np.empty((n, len(first)), first.dtype)
    out[::2] = scan(first, np.concatenate([_join(matrices[: n - 1 : 2], matrices[1::2]), matrices[n - 1 :] if n % 2 else matrices[:0]]))[: (n + 1) // 2]
    out[1::2] = (out[: n - 1 : 2, :, None] + matrices[: n - 1 : 2]).max(1)
    return out


def _trace(vocabulary, block, length, own, begin, end) -> np.ndarray:
    """The best split of each row from ``begin`` to ``end``: numbers plus one where pieces begin."""
    rows = np.arange(len(block))
    best = np.full((len(block), block.shape[1] + 1), -np.inf, np.float32)
    best[rows, begin] = 0
    came, which = np.zeros(best.shape, np.int64), np.zeros(best.shape, np.int64)
    for i, score, number in _steps(vocabulary, block, length, own):
        to = slice(i + 1, i + 1 + score.shape[1])
        new = best[:, i, None] + score
        better = new > best[:, to]
        best[:, to] = np.where(better, new, best[:, to])
        came[:, to][better] = i
        which[:, to] = np.where(better, number, which[:, to])
    out = np.zeros(block.shape, np.int64)
    at = np.array(end)
    while len(rows := np.flatnonzero(at > begin)):
        start = came[rows, at[rows]]
        out[rows, start] = which[rows, at[rows]] + 1
        at[rows] = start
    return out


def _split_stretch(vocabulary: Vocabulary, text: np.ndarray) -> np.ndarray:
    """The best split of a text of any length: numbers plus one where pieces begin."""

    def group(begin, first):
        """Blocks from ``begin`` on, how much text each has ahead, their matrices and the scores before them."""
        begins = np.arange(begin, min(begin + GROUP * BLOCK, len(text)), BLOCK)
        own = text[begin : begins[-1] + BLOCK + vocabulary.longest]
        padded = np.append(own, np.zeros(begins[-1] + BLOCK + vocabulary.longest - begin - len(own), np.uint8))
        block, length = padded[(begins - begin)[:, None] + np.arange(BLOCK + vocabulary.longest)], len(text) - begins
        matrices = transfer_matrices(vocabulary, block, length)
        return block, length, matrices, scan(first, matrices)

    first = np.full(vocabulary.longest, -np.inf, np.float32)
    first[0] = 0
    entries = []
    for begin in range(0, len(text), GROUP * BLOCK):
        entries.append((begin, first))
        last = group(begin, first)
        first = (last[3][-1][:, None] + last[2][-1]).max(0)
        first -= first.max()  # Only differences count, and small numbers are exact.
    out, end = np.zeros(len(text), np.int64), 0
    for begin, first in reversed(entries):
        block, length, matrices, before = last or group(begin, first)
        last = None
        state = np.append(np.zeros(len(block), np.int64), end)
        for b in range(len(block) - 1, -1, -1):
            state[b] = (before[b] + matrices[b][:, state[b + 1]]).argmax()
        found = _trace(vocabulary, block, length, BLOCK, state[:-1], BLOCK + state[1:])[:, :BLOCK].ravel()
        out[begin : begin + len(found)] = found[: len(text) - begin]
        end = state[0]
    return out


def _split_units(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece numbers of all units in order, and how many each unit has."""
    size = ends - starts
    base = np.cumsum(np.append(0, size))
    marks = np.zeros(base[-1], np.int64)
    for n in np.unique(size[size <= BLOCK]):
        own = np.flatnonzero(size == n)
        block, full = data[starts[own, None] + np.arange(n)], np.full(len(own), n)
        marks[base[own, None] + np.arange(n)] = _trace(vocabulary, block, full, n, np.zeros(len(own), int), full)
    for u in np.flatnonzero(size > BLOCK):
        marks[base[u] : base[u + 1]] = _split_stretch(vocabulary, data[starts[u] : ends[u]])
    used = np.append(0, np.cumsum(marks > 0))
    return marks[marks > 0] - 1, np.diff(used[base])


def encode(texts: pa.Array | pa.ChunkedArray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece numbers of all texts, and where each text's begin."""
    raw, offsets = text_bytes(texts)
    size = np.diff(offsets)
    ahead = np.cumsum(size > 0)  # a space goes before every text that isn't empty
    data = np.full(len(raw) + (ahead[-1] if len(ahead) else 0), 0x20, np.uint8)
    data[np.arange(len(raw)) + np.repeat(ahead, size)] = raw
    offsets = offsets + np.append(0, ahead)
    space = data == 0x20
    head = space.copy()
    head[1:] &= ~space[:-1]
    head[offsets[:-1][size > 0]] = True
    starts = np.flatnonzero(head)
    units = Words(data, offsets, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets))
    _, first, unit = np.unique(hash_words(units), return_index=True, return_inverse=True)
    numbers, count = _split_units(vocabulary, data, starts[first], units.ends[first])
    begin, n = (np.cumsum(count) - count)[unit], count[unit]
    total = np.append(0, np.cumsum(n))
    return numbers[np.arange(total[-1]) + np.repeat(begin - total[:-1], n)], total[units.bounds]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``pieces``, the numbers of each text's pieces, whole and in order.

    Characters that no piece covers are encoded as bytes. An empty text has no pieces,
    and a null text null.
    """

    def run(batches):
        for batch in batches:
            for piece in text_slices(batch):
                numbers, offsets = encode(piece["text"], vocabulary)
                null = piece["text"].combine_chunks().is_null()
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(numbers, pa.int32()), mask=null)
                yield pa.RecordBatch.from_arrays([piece["id"].combine_chunks(), lists], ["id", "pieces"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(run, "id long, pieces array<int>").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``pieces`` and the ``text`` they stand for; bytes that are no UTF-8 are replaced."""

    def run(batches):
        surface = vocabulary.surface
        for batch in batches:
            texts = []
            for numbers in batch["pieces"]:
                own = numbers.values.to_numpy().tolist() if numbers.is_valid else None
                texts.append(None if own is None else b"".join([surface[i] for i in own])[1:].decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["pieces"], pa.array(texts, pa.string())], ["id", "pieces", "text"])

    rows = encoded.select(F.col(f"`{id_col}`").alias("id"), "pieces")
    return rows.mapInArrow(run, "id long, pieces array<int>, text string").withColumnRenamed("id", id_col)
