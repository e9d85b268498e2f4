"""Small made-up corpora for the tests."""

import random

WORDS = "sun moon tide reef sand gull wave boat rope sail mast keel Wind fog é ñu 漢字 a-b x_1 ! 12".split(" ")
SPACES = [" ", " ", " ", "\n", "\t", "  ", " \r\n"]


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice(SPACES) for _ in range(n))


def corpus(seed: int, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Texts with shared passages, copies, near copies, empty, blank and null ones, and odd ids."""
    rng = random.Random(seed)
    shared = [prose(rng, 20) for _ in range(4)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(n):
        parts = [prose(rng, rng.choice([0, 1, 5, 30, 80])) for _ in range(3)]
        if rng.random() < 0.5:
            parts.insert(1, rng.choice(shared))
        rows.append((i * 3, "".join(parts)))
    for i in range(12):
        text = rows[i][1]
        rows.append((1000 + i, text))
        rows.append((1100 + i, text.replace("gull", "tern", 1) + " end"))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (None, rows[3][1]), rows[5], (7, "word"), (2003, "\xa0 \x85 \x1f")]
    rng.shuffle(rows)
    return rows
