"""Personal data: patterns against their plain statement, the field on lines it has not seen.

All names, numbers and addresses in here are made up for the test.
"""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gamepulse.llm.chain_field import ChainField
from gamepulse.llm.labelled_lines import labelled_rows, labelled_table
from gamepulse.llm.personal_data import find_personal_data, pattern_spans, train


@pytest.fixture(scope="module")
def finder(spark):
    return train(labelled_table(spark))


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    out = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(x.lstrip("0").rjust(3, "0") <= "255" and len(x.lstrip("0")) < 4 for x in m[0].split("."))]
    for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                out.append((*m.span(), kind))
    return out


def test_patterns_match_their_plain_statement():
    rng = random.Random(4)
    parts = ["@", "a", ".", "-", " ", "+1", "4111 1111 1111 1111", "378282246310005", "255", "256", "0", "1.2.3.4", "a.b@c.d", "_x@y.z", "+49 (30) 1234-567", "(", "\n", "000001.2.3.4", "0" * 5000 + "1.2.3.4"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert pattern_spans(text.encode()) == plain_spans(text), text


def test_best_tags_beat_all_others():
    rng = np.random.default_rng(6)
    for _ in range(60):
        field = ChainField([1], 3)
        field.follow = rng.normal(0, 2, (3, 3))
        lengths = rng.integers(0, 6, 5)
        bounds = np.append(0, np.cumsum(lengths))
        score = rng.normal(0, 2, (bounds[-1], 3)) + [3, 0, 0]
        at = np.flatnonzero(field.doubtful(score[:, 1:].max(1) - score[:, 0], bounds)) if bounds[-1] else np.zeros(0, int)
        text = np.searchsorted(bounds, at, "right") - 1
        cuts = np.flatnonzero((np.diff(at) > 1) | (np.diff(text) > 0)) + 1
        tags = np.zeros(bounds[-1], int)
        if len(at):
            tags[at] = field.best_tags(score[at], np.append(0, cuts), np.append(cuts, len(at)))
        for a, b in itertools.pairwise(bounds):
            def total(path, a=a):
                way = [0, *path, 0]
                return sum(field.follow[x, y] for x, y in itertools.pairwise(way)) + sum(score[a + i, y] for i, y in enumerate(path))

            best = max(itertools.product(range(3), repeat=int(b - a)), key=total)
            assert total(tuple(tags[a:b])) == pytest.approx(total(best))


def test_finds_what_it_has_not_seen(spark, finder):
    rows = labelled_rows(copies=5, seed=77)
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: {tuple(s) for s in r.spans if s.kind in finder.kinds} for r in find_personal_data(docs, finder).collect()}
    right = sum(len(found[i] & set(spans)) for i, (_, spans) in enumerate(rows))
    assert right > 0.9 * sum(len(spans) for _, spans in rows)
    assert right > 0.9 * sum(map(len, found.values()))


def test_odd_rows(spark, finder):
    plain = "the tide is high and The moon is out, 12 boats of 30. " * 20_000
    rows = [("a", None), ("b", ""), ("c", plain + "é Name: Zuma Relto\nme@x.org"), ("c", "ünï me@x.org"), ("c", "ünï me@x.org"), (None, "+49 30 1234567")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id string, text string, id int, spans string")
    found = [(r.doc_id, [tuple(s) for s in r.spans]) for r in find_personal_data(docs, finder).collect()]
    end = len(plain)
    assert sorted(found, key=repr) == sorted(
        [("a", []), ("b", []), ("c", [(end + 19, end + 27, "email"), (end + 8, end + 18, "name")]), *[("c", [(4, 12, "email")])] * 2, (None, [(0, 14, "phone")])], key=repr
    )
    assert find_personal_data(docs.limit(0), finder).count() == 0


def test_labelled_table_has_a_limit(spark):
    with pytest.raises(ValueError):
        train(labelled_table(spark, copies=1), max_rows=10)
    untrained = train(labelled_table(spark, copies=1).limit(0))
    assert untrained.spans(pa.array(["Name: Zuma Relto"])) == [[]]
