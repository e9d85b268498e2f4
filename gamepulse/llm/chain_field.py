"""A linear-chain conditional random field over numbered features, in numpy."""

from __future__ import annotations

import numpy as np


class ChainField:
    """Weights of each feature for each tag, and of a tag after another. Tag 0 is outside.

    A word has one feature of each of several kinds, given as a number below the kind's size.
    """

    def __init__(self, sizes: list[int], n_tags: int):
        self.starts = np.cumsum([0, *sizes])
        self.emit, self.follow = np.zeros((self.starts[-1], n_tags), np.float32), np.zeros((n_tags, n_tags))

    def score(self, features: list[np.ndarray]) -> np.ndarray:
        """Each word's score for each tag, from its own features."""
        return sum(self.emit[f + start] for f, start in zip(features, self.starts, strict=False))

    def fit(self, features: list[np.ndarray], tags: np.ndarray, steps: int = 100, shrink: float = 0.05) -> None:
        """Maximise the likelihood of the tags of texts of one length, given as rows (text, place)."""
        (n, length), size = tags.shape, len(self.follow)
        flat = [(f + start).ravel() for f, start in zip(features, self.starts, strict=False)]
        emit = self.emit.astype(float)

        def add_up(tag):
            out = np.zeros_like(emit)
            for f in flat:
                for y in range(size):
                    out[:, y] += np.bincount(f, tag[:, y], len(out))
            return out

        seen = add_up(np.eye(size)[tags.ravel()])
        pairs = np.bincount((tags[:, :-1] * size + tags[:, 1:]).ravel(), minlength=size * size).reshape(size, size)
        memory, memory_follow = np.full_like(emit, 1e-6), np.full_like(self.follow, 1e-6)
        for _ in range(steps):
            score = sum(emit[f] for f in flat).reshape(n, length, size)
            local, step = np.exp(score - score.max(2, keepdims=True)), np.exp(self.follow)
            ahead, back = np.empty_like(local), np.ones_like(local)
            ahead[:, 0] = local[:, 0] * step[0]
            ahead[:, 0] /= ahead[:, 0].sum(1, keepdims=True)
            for t in range(1, length):
                ahead[:, t] = (ahead[:, t - 1] @ step) * local[:, t]
                ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
            back[:, -1] = step[:, 0]
            for t in range(length - 2, -1, -1):
                back[:, t] = (back[:, t + 1] * local[:, t + 1]) @ step.T
                back[:, t] /= back[:, t].sum(1, keepdims=True)
            tag = ahead * back
            tag /= tag.sum(2, keepdims=True)
            both = np.zeros_like(self.follow)
            for t in range(1, length):
                pair = ahead[:, t - 1, :, None] * step * (local[:, t] * back[:, t])[:, None, :]
                both += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
            for weights, gradient, squares in (
                (emit, seen - add_up(tag.reshape(-1, size)) - shrink * emit, memory),
                (self.follow, pairs - both - shrink * self.follow, memory_follow),
            ):
                squares += gradient**2
                weights += 0.5 * gradient / np.sqrt(squares)
        self.emit = emit.astype(np.float32)

    def doubtful(self, lead: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Places that may not be outside on the best path.

        ``lead`` is by how much a word's best other tag beats outside. A run of other tags
        is only worth its transitions if the leads in it, and the most that transitions can
        add to each, sum to more than nothing. All other places are outside for sure.
        """
        step = self.follow - self.follow[0, 0]
        gain = lead + max(step[1:, 1:].max(), step[0, 1:].max() + step[1:, 0].max())
        total = np.cumsum(gain, dtype=float)
        text = np.repeat(np.arange(len(bounds) - 1.0), np.diff(bounds)) * (1 + 2 * np.abs(gain).sum(dtype=float))
        highest = np.maximum.accumulate((total - text)[::-1])[::-1]
        lowest = np.minimum.accumulate(total - gain - text)
        return highest - lowest > -0.01

    def best_tags(self, score: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The likeliest tags (Viterbi) of runs of rows of ``score``; before and after a run is outside."""
        tags = np.zeros(len(score), np.int8)
        order = np.argsort(begins - ends, kind="stable")
        begins, length = begins[order], (ends - begins)[order]
        best, came = self.follow[0] + score[begins], []
        for t in range(1, length.max(initial=0)):
            n = int(np.searchsorted(-length, -t, "left"))  # runs longer than t
            paths = best[:n, :, None] + self.follow
            came.append(paths.argmax(1).astype(np.int8))
            best[:n] = paths.max(1) + score[begins[:n] + t]
        now = (best + self.follow[:, 0]).argmax(1)
        for t in range(length.max(initial=0) - 1, -1, -1):
            n = int(np.searchsorted(-length, -t, "left"))
            tags[begins[:n] + t] = now[:n]
            if t:
                now[:n] = came[t - 1][np.arange(n), now[:n]]
        return tags
