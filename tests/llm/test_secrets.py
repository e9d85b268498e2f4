"""Patterns against a plain search, decoding against all tag sequences, and what the field adds."""

import itertools
import random
import re

import numpy as np

from gamepulse.llm import secrets
from tests.llm.texts import prose

PATTERNS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 0, 18),
    "hex": (r"[0-9a-f]+", 0, 0, 16),
}


def made_up_secrets(rng):
    code = "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([8, 15, 16, 40])))
    name = rng.choice(["token", "Password", "api_key", "APIKEY", "secret"])
    return rng.choice([f'{name} = "{code}"', f"{name}:{code}/x", f"AKIA{code.upper()}", code, f"{name}={name}={code}", "toKen = é"])


def documents(spark):
    """Made-up texts with made-up credentials."""
    rng = random.Random(2)
    rows = [(i, "é " * (i % 3) + prose(rng, rng.choice([0, 4, 60])) + made_up_secrets(rng) + " " + prose(rng, 20)) for i in range(300)]
    rows += [(i, prose(rng, 60)) for i in range(300, 500)] + [(900, None), (901, ""), (None, "token=abcdefabcdefabcdef")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string")


def test_patterns_and_redaction(spark):
    rows, docs = documents(spark)
    field = secrets.train(docs)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs, field).collect()}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs, field).collect()}
    tagged = 0
    for i, text in rows:
        want = [
            (*m.span(), kind)
            for kind, (pattern, flags, group, least) in PATTERNS.items()
            for m in re.finditer(pattern, text or "", flags)
            if len(m[group]) >= least
        ]
        assert [s for s in got[i] if s[2] != "tagged"] == sorted(want, key=lambda s: (s[0], secrets.KINDS.index(s[2])))
        tagged += any(s[2] == "tagged" for s in got[i]) and i >= 300
        assert clean[i] == text if not got[i] else all(text[s:e] not in clean[i] for s, e, _ in got[i])
    assert tagged == 0


def test_field_finds_what_no_pattern_covers(spark):
    _, docs = documents(spark)
    # A made-up credential with upper-case letters, after a name that no pattern knows.
    odd = spark.createDataFrame([(1, 'reef sand token = "#9F3E61083DB5DBDF4BD2369D2F80176E" gull wave')], "doc_id long, text string")
    assert [s.kind for s in secrets.find_secrets(odd, secrets.train(docs)).first().spans] == ["tagged"]


def test_short_values_and_values_with_signs_are_whole(spark):
    _, docs = documents(spark)
    code = "0a1b2c3d4e5f60718293"
    # Made-up credentials: shorter than the patterns ask for, or with signs at which they stop.
    texts = {
        "reef password = Summer24! gull": "reef password = [secret] gull",
        '{"password":"Summer24!","user":"gull"}': '{"password":"[secret]","user":"gull"}',
        "open(password=Summer24!, mode=1)": "open(password=[secret], mode=1)",
        "/sail?token=Summer24&user=gull": "/sail?token=[secret]&user=gull",
        f"token = {code}$Xy!9 gull": "[secret] gull",
        f'token = "{code}" gull': '[secret]" gull',
        "password = short7 gull": "password = [secret] gull",
    }
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = secrets.redact_secrets(given, secrets.train(docs)).orderBy("doc_id").collect()
    assert [r.text for r in clean] == list(texts.values())


def test_decoding_is_exact():
    rng = np.random.default_rng(0)
    field = secrets.Field()
    field.emit[:50], field.follow = rng.normal(0, 2, (50, 3)), rng.normal(0, 1, (3, 3))
    field.emit[:50, 0] += 1.5
    bounds = np.array([0, 0, 6, 7, 14, 20, 20])
    for _ in range(40):
        rows = rng.integers(0, 50, (2, 20))
        score, tags = field.emit[rows].sum(0), field.decode(rows, bounds)

        def total(path, a, score=score):
            # A text is preceded and followed by the outside.
            steps = [0, *path, 0]
            return sum(score[a + t, y] for t, y in enumerate(path)) + sum(field.follow[x, y] for x, y in itertools.pairwise(steps))

        for a, b in itertools.pairwise(bounds):
            if a < b:
                best = max(itertools.product(range(3), repeat=b - a), key=lambda p: total(p, a))
                assert tuple(tags[a:b]) == best


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.find_secrets(docs, secrets.train(docs)).count() == 0


def test_plain_values_after_a_name_stay(spark):
    # Made-up texts: nothing in the first ones is secret, all of the last ones are.
    plain = ["Token: 2024-01-15", "secret: https://example.com/page1", "password: required(min8)", "token: {your_token_1}", "the password = reef"]
    short = ["password = x7!q", "passwd: 9041"]
    docs = spark.createDataFrame([(i, f"{t} and the tide is high") for i, t in enumerate(plain + short)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in secrets.redact_secrets(docs, secrets.Field()).collect()}
    assert [texts[i] for i in range(len(plain))] == [f"{t} and the tide is high" for t in plain]
    assert all("[secret]" in texts[i] and short[i - len(plain)].split()[-1] not in texts[i] for i in range(len(plain), len(texts)))
