"""A count-min sketch over all chunks that tells which codes may occur more than once.

Nearly all windows or signatures of a corpus occur once, so shuffling them whole to find
the others is wasteful. Every chunk sends 32 bits of each code, which stand for its share
of the sketch; the shares are merged slice by slice, and each chunk hears back, one bit a
code, whether the estimate is two or more. An estimate is never below the true count, so
no repeated code is lost; what passes is then grouped exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gamepulse.llm.chunks import Layout, arrays, slice_cuts

#: One for each possible row of the sketch; a row has ``depth`` cells or more for each code.
ROW_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D)


def merge_sketches(codes: list[np.ndarray], once: list[int], depth: int = 2) -> list[np.ndarray]:
    """For each chunk, which of its codes have an estimated count of two or more.

    The first ``once[i]`` codes of chunk i count one; the rest count two.
    """
    sent = np.concatenate([*codes, *(c[n:] for c, n in zip(codes, once, strict=True))])
    shift = np.uint32(32 - min(31, max(8, (depth * len(sent)).bit_length())))
    rows = [(f, np.bincount((sent * f) >> shift, minlength=1 << int(32 - shift)) > 1) for f in map(np.uint32, ROW_FACTORS[:depth])]
    return [np.logical_and.reduce([row[(c * f) >> shift] for f, row in rows]) for c in codes]


def estimate_repeated(
    dealt: DataFrame,
    layout: Layout,
    codes_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    depth: int = 2,
) -> DataFrame:
    """Answers for :func:`maybe_repeated`, dealt out by chunk.

    ``codes_of`` gives a chunk's distinct 64-bit codes, sorted, and which of them
    the chunk itself has more than once. With ``depth`` rows in the sketch, a code that occurs once passes
    with a chance of up to ``depth ** -depth``.
    """

    def send(key, table):
        codes, many = codes_of(table)
        cuts = slice_cuts(codes, layout.slices)
        out = {"slice": [], "chunk": [], "codes": [], "once": []}
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            low, twice = codes[a:b].astype(np.uint32), many[a:b]
            out["slice"].append(k)
            out["chunk"].append(key[0].as_py())
            out["codes"].append(np.concatenate([low[~twice], low[twice]]).tobytes())
            out["once"].append(int((~twice).sum()))
        return pa.table(out)

    def merge(key, table):
        repeated = merge_sketches(arrays(table["codes"], np.uint32), table["once"].to_pylist(), depth)
        return pa.table(
            {"chunk": table["chunk"], "slice": table["slice"], "repeated": [np.packbits(m).tobytes() for m in repeated]}
        )

    return (
        dealt.groupBy("chunk")
        .applyInArrow(send, "slice long, chunk long, codes binary, once long")
        .groupBy("slice")
        .applyInArrow(merge, "chunk long, slice long, repeated binary")
        .repartition(layout.partitions, "chunk")
    )


def maybe_repeated(codes: np.ndarray, many: np.ndarray, answers: pa.Table, slices: int) -> np.ndarray:
    """Which of a chunk's codes may be repeated, by the answers it got."""
    cuts, passed = slice_cuts(codes, slices), many.copy()
    for k, mask in zip(answers["slice"].to_pylist(), arrays(answers["repeated"], np.uint8), strict=True):
        alone = cuts[k] + np.flatnonzero(~many[cuts[k] : cuts[k + 1]])
        passed[alone] = np.unpackbits(mask)[: len(alone)]
    return passed
