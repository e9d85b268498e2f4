"""Log-probabilities of texts under an interpolated word-bigram model of the corpus.

The probability of a word mixes three estimates: its share after the word before it,
its share in the corpus, and one over the vocabulary. How far the first can be trusted
depends on how often the word before was seen, so every bucket of context counts has
mixture weights of its own. They are learned by deleted interpolation: each block of training
documents is held out in turn, its own counts are taken off the corpus counts, and
expectation-maximisation fits the weights to the words of the block.

Counts are kept by code, in slices (see :mod:`gamepulse.llm.chunks`). Words are counted
by 64-bit hash; pairs by 48-bit code within their slice, of which one in a hundred million
coincides with another.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.chunks import arrays, deal, plan_layout, slice_cuts
from gamepulse.llm.words import SPACED, hash_words, mix, split_words

#: Stands after the last word of every text, and so before the first word of the next.
_END = np.uint64(0x5851F42D4C957F2D)
#: Context counts are bucketed by powers of two, 0 and 1 apart.
BUCKETS = 20
#: Shares are binned by quarters of a power of two for the learning of weights.
_BINS = 160
_ROUNDS = 50
#: Blocks of a chunk that are held out in turn.
BLOCKS = 4
#: Counts up to this go as bytes, others beside them.
_BYTE = 255
#: Bytes sent of each pair's code.
_CODE_BYTES = 6


class _Tokens(NamedTuple):
    words: np.ndarray  # distinct word hashes, sorted
    word: np.ndarray  # each token's place in ``words``
    before: np.ndarray  # the same for the token before it
    pairs: np.ndarray  # distinct pair codes, sorted
    pair: np.ndarray
    starts: np.ndarray  # first token of each text
    learn: np.ndarray  # whether a token is of a training text


def _tokens(table: pa.Table) -> _Tokens:
    split = split_words(table["text"], SPACED, lower=True)
    n, texts = np.diff(split.bounds), np.arange(len(table))
    codes = np.full(len(split.starts) + len(table), _END)
    codes[np.arange(len(split.starts)) + np.repeat(texts, n)] = hash_words(split)
    previous = np.concatenate([[_END], codes[:-1]])
    words, word = np.unique(codes, return_inverse=True)
    pairs, pair = np.unique(mix(previous * np.uint64(0xD6E8FEB86659FD93) + codes), return_inverse=True)
    before = np.concatenate([[np.searchsorted(words, _END)], word[:-1]])
    learn = np.repeat(table["learn"].to_numpy(zero_copy_only=False).astype(bool), n + 1)
    return _Tokens(words, word, before, pairs, pair, split.bounds[:-1] + texts, learn)


def _own_counts(t: _Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the distinct words and pairs in the chunk's training texts."""
    return (
        np.bincount(t.word[t.learn], minlength=len(t.words)),
        np.bincount(t.pair[t.learn], minlength=len(t.pairs)),
    )


def _pack(counts: np.ndarray) -> bytes:
    """Counts as one byte each; larger ones follow as 64-bit numbers, in order."""
    large = counts >= _BYTE
    return np.where(large, _BYTE, counts).astype(np.uint8).tobytes() + counts[large].astype(np.int64).tobytes()


def _unpack(data: np.ndarray, n: int) -> np.ndarray:
    counts = data[:n].astype(np.int64)
    counts[counts == _BYTE] = np.frombuffer(data[n:].tobytes(), np.int64)
    return counts


def pack_codes(codes: np.ndarray) -> bytes:
    """The lower 48 bits of each code."""
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_CODE_BYTES].tobytes()


def unpack_codes(data: np.ndarray) -> np.ndarray:
    codes = np.zeros((len(data) // _CODE_BYTES, 8), np.uint8)
    codes[:, :_CODE_BYTES] = data.reshape(-1, _CODE_BYTES)
    return codes.view("<u8").ravel()


def _add_up(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[bytes], int, int]:
    """For each chunk the totals of its codes; the sum of all, and how many are above zero."""
    distinct, place = np.unique(np.concatenate(codes), return_inverse=True)
    total = np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)
    ends = np.cumsum([len(c) for c in codes])
    return [_pack(total[place[e - len(c) : e]]) for c, e in zip(codes, ends, strict=True)], int(total.sum()), int((total > 0).sum())


def _shares(pair: np.ndarray, context: np.ndarray, word: np.ndarray, tokens, vocabulary):
    """The three estimates of each token, and the bucket of its context."""
    after = np.where(context > 0, pair / np.maximum(context, 1), 0.0)
    # Pair codes can coincide; a share never exceeds one.
    bucket = np.minimum(np.ceil(np.log2(context + 1)).astype(int), BUCKETS - 1)
    return bucket, np.minimum(after, 1), word / max(tokens, 1), 1 / (vocabulary + 1)


def _bins(share: np.ndarray) -> np.ndarray:
    """0 for a share of zero, else a number for its quarter of a power of two."""
    with np.errstate(divide="ignore"):
        return np.where(share > 0, np.clip(1 - 4 * np.log2(share), 1, _BINS - 1), 0).astype(int)


def learn_weights(bucket, after, overall, uniform, times) -> np.ndarray:
    """Weights of the three estimates for each bucket, most likely for tokens seen ``times``."""
    shares = np.stack([after, overall, np.broadcast_to(uniform, after.shape)])
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(_ROUNDS):
        parts = shares * weights[bucket].T
        parts *= times / parts.sum(0)
        new = np.stack([np.bincount(bucket, p, BUCKETS) for p in parts], 1)
        # A little of every estimate stays, so no text has probability zero.
        new += 1e-3
        weights = new / new.sum(1, keepdims=True)
    return weights


def score_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Scores of all texts under a model of those that are not ``held_out``.

    A-Z are lower-cased; tokens are the words between ASCII white space and one end
    per text. Returns one row per input row: ``id_col``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under add-one word frequencies) and ``score`` (under the model).

    A null or empty text has only the end. Where ``held_out`` is null, a text counts
    as training text. Without any training text the estimates are uniform.
    """
    layout = plan_layout(docs, text_col)
    dealt = deal(docs, layout, id_col, text_col, learn=~F.coalesce(held_out, F.lit(False)))

    def send(key, table):
        t, chunk = _tokens(table), key[0].as_py()
        words, pairs = _own_counts(t)
        w, p = slice_cuts(t.words, layout.slices), slice_cuts(t.pairs, layout.slices)
        rows = [
            (k, chunk, t.words[a:b].tobytes(), _pack(words[a:b]), pack_codes(t.pairs[c:d]), _pack(pairs[c:d]))
            for k, (a, b, c, d) in enumerate(zip(w, w[1:], p, p[1:], strict=False))
        ]
        return pa.table(dict(zip(("slice", "chunk", "words", "word_n", "pairs", "pair_n"), map(list, zip(*rows, strict=True)), strict=True)))

    def total(key, table):
        out = {"chunk": table["chunk"], "slice": table["slice"]}
        words, pairs = arrays(table["words"], np.uint64), [unpack_codes(x) for x in arrays(table["pairs"], np.uint8)]
        for kind, codes in (("word", words), ("pair", pairs)):
            counts = [_unpack(x, len(c)) for x, c in zip(arrays(table[f"{kind}_n"], np.uint8), codes, strict=True)]
            out[f"{kind}_n"], tokens, known = _add_up(codes, counts)
            if kind == "word":  # stated once a slice, so that they can be summed
                out["tokens"], out["known"] = ([n] + [0] * (len(table) - 1) for n in (tokens, known))
        return pa.table(out).select(["chunk", "slice", "word_n", "pair_n", "tokens", "known"])

    def answers(t, totals):
        """The corpus counts of a chunk's words and pairs."""
        out = []
        rows = totals.sort_by("slice")
        for kind, codes in (("word_n", t.words), ("pair_n", t.pairs)):
            cuts = slice_cuts(codes, layout.slices)
            out.append(np.concatenate([_unpack(x, b - a) for x, a, b in zip(arrays(rows[kind], np.uint8), cuts, cuts[1:], strict=False)]))
        return out

    def observe(key, table, totals):
        """How often training tokens of a chunk had which shares, by counts without their block."""
        t = _tokens(table)
        words, pairs = answers(t, totals)
        tokens, known = table["tokens"][0].as_py(), table["known"][0].as_py()
        block = np.repeat(np.arange(len(table)) % BLOCKS, np.diff(np.append(t.starts, len(t.word))))
        cells = []
        for k in range(BLOCKS):
            held = t.learn & (block == k)
            word, before, pair = t.word[held], t.before[held], t.pair[held]
            left = words - np.bincount(word, minlength=len(words))
            left_pairs = np.maximum(pairs - np.bincount(pair, minlength=len(pairs)), 0)
            bucket, after, overall, _ = _shares(left_pairs[pair], left[before], left[word], tokens - len(word), known)
            cells.append((bucket * _BINS + _bins(after)) * _BINS + _bins(overall))
        cell, times = np.unique(np.concatenate(cells), return_counts=True)
        return pa.table({"cell": cell, "times": times})

    def fit(table):
        """Weights from the summed observations, of which there are at most BUCKETS * _BINS^2."""
        cell, times = table["cell"].to_numpy(), table["times"].to_numpy()
        after, overall = (np.where(b > 0, 2.0 ** ((1 - b) / 4), 0) for b in (cell // _BINS % _BINS, cell % _BINS))
        uniform = 1 / (table["known"][0].as_py() + 1) if len(table) else 1.0
        return pa.table({"weights": [learn_weights(cell // _BINS**2, after, overall, uniform, times).ravel()]})

    def score(key, table, totals):
        t = _tokens(table)
        words, pairs = answers(t, totals)
        tokens, known = table["tokens"][0].as_py(), table["known"][0].as_py()
        bucket, *shares = _shares(pairs[t.pair], words[t.before], words[t.word], tokens, known)
        weights = np.array(table["weights"][0].as_py() or [0, 0, 1] * BUCKETS).reshape(BUCKETS, 3)
        model = np.log10(sum(w * s for w, s in zip(weights[bucket].T, shares, strict=True)))
        base = np.log10((words + 1) / (tokens + known + 1))[t.word]
        return pa.table(
            {
                "id": table["id"],
                "held_out": pa.array(~table["learn"].to_numpy(zero_copy_only=False).astype(bool)),
                "n_tokens": np.diff(np.append(t.starts, len(t.word))),
                "n_known": np.add.reduceat((words > 0)[t.word].astype(np.int64), t.starts),
                "train_tokens": np.full(len(table), tokens),
                "base_score": np.add.reduceat(base, t.starts),
                "score": np.add.reduceat(model, t.starts),
            }
        )

    counted = (
        dealt.groupBy("chunk")
        .applyInArrow(send, "slice long, chunk long, words binary, word_n binary, pairs binary, pair_n binary")
        .groupBy("slice")
        .applyInArrow(total, "chunk long, slice long, word_n binary, pair_n binary, tokens long, known long")
        .repartition(layout.partitions, "chunk")
    )
    sums = counted.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("known"), F.lit(0)).alias("known"))
    # One row each, so these joins only add columns.
    sized = dealt.crossJoin(F.broadcast(sums))
    observed = sized.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(observe, "cell long, times long")
    weights = (
        observed.groupBy("cell").agg(F.sum("times").alias("times")).crossJoin(F.broadcast(sums)).groupBy().applyInArrow(fit, "weights array<double>")
    )
    return (
        sized.join(F.broadcast(weights), F.lit(True), "left")
        .groupBy("chunk")
        .cogroup(counted.groupBy("chunk"))
        .applyInArrow(
            score,
            "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
        .withColumnRenamed("id", id_col)
    )
