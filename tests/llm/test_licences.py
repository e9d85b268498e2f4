"""Licence phrases against a search with regular expressions."""

import random
import re

from gamepulse.llm.licences import PHRASES, find_licences
from tests.llm.texts import prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_places_of_phrases(spark):
    # Made-up texts with licence lines in between.
    rng = random.Random(5)
    lines = ["All rights reserved.", "CC BY", "all rights", "GNU General Public License, version 3", "cc cc by by", "Reserved all rights reserved all rights reserved"]
    rows = [(i, "".join(prose(rng, rng.choice([0, 2, 50])) + rng.choice(lines) + "\n" for _ in range(i % 4))) for i in range(80)]
    rows += [(100, None), (101, ""), (None, "cc-by"), (3, "cc"), (102, "écc by")]
    got = {r.doc_id: r for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.doc_id != 3}
    for i, text in rows:
        if i == 3:
            continue
        words = re.findall(WORD, (text or "").lower())
        want = sorted((k, label) for label, p in PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
        assert got[i].n_words == len(words)
        assert got[i].starts == sorted({k for k, _ in want})
        assert got[i].phrases == sorted({x for _, x in want})
        assert set(got[i].phrases) <= set(got[i].labels) and got[i].score == (1 if got[i].labels else 0)


def test_notices_allow_changed_words_but_not_in_the_key_phrase(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under our Apache License, Version 2.0",
        "Licensed under the Apache Software, Version 2.0",
        "Released under the MIT License.",
    ]
    rows = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == [["apache-2.0"], ["apache-2.0"], [], ["mit"]]
    assert [round(r.score, 3) for r in rows] == [1, 0.875, 0, 1]


def test_notices_allow_missing_and_added_words_but_no_other_version(spark):
    texts = [
        "Licensed under the Apache License 2.0",
        "Licensed under the terms of the Apache License, Version 2.0",
        "Licensed under the terms of the Apache License, Version 1.0",
        "under the terms of the GNU General Public License version 3",
    ]
    rows = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == [["apache-2.0"], ["apache-2.0"], [], ["gpl", "gpl-3.0"]]
    assert [round(r.score, 3) for r in rows] == [0.875, 1, 0, 1]


def test_creative_commons_conditions(spark):
    texts = {
        "Licensed under CC BY 4.0.": ["cc-by"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "CC BY-ND": ["cc-by", "cc-by-nd"],
        "CC-BY-SA": ["cc-by", "cc-by-sa"],
        "cc by-nc-sa 3.0": ["cc-by", "cc-by-nc", "cc-by-nc-sa"],
        "Creative Commons Attribution 4.0": ["cc-by"],
        "Creative Commons Attribution-ShareAlike": ["cc-by", "cc-by-sa"],
        "Creative Commons Attribution-NonCommercial. No warranty.": ["cc-by", "cc-by-nc"],
        "Creative Commons Attribution-Non-Commercial-NoDerivs": ["cc-by", "cc-by-nc", "cc-by-nc-nd"],
    }
    rows = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(texts.values())


def labels_of(spark, texts):
    rows = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    return [r.labels for r in rows]


def test_names_versions_and_identifiers(spark):
    texts = {
        "Apache License, Version 2.0": ["apache-2.0"],
        "Apache License, Version 1.1": [],
        "Apache License": [],
        "MIT License": ["mit"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2.0", "mit"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
        "She studied at MIT.": [],
        "licensed under GPLv3": ["gpl-3.0"],
        "Mozilla Public License, version 2.0": ["mpl-2.0"],
    }
    assert labels_of(spark, texts) == list(texts.values())


def test_licences_with_similar_names_are_told_apart(spark):
    published = "as published by the Free Software Foundation, either version"
    texts = {
        f"the GNU General Public License {published} 3 of the License": ["gpl", "gpl-3.0"],
        f"the GNU General Public License {published} 2 of the License": ["gpl", "gpl-2.0"],
        f"the GNU Affero General Public License {published} 3 of the License": ["agpl", "agpl-3.0", "gpl"],
        f"the GNU Lesser General Public License {published} 2.1 of the License": ["gpl", "lgpl", "lgpl-2.1"],
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007": ["gpl", "gpl-3.0"],
        "GNU Lesser General Public License": ["gpl", "lgpl"],
    }
    assert labels_of(spark, texts) == list(texts.values())


def test_long_texts_text_ids_and_empty_tables(spark):
    long = "word " * 600_000 + "MIT License" + " word" * 1000
    rows = [("a", long, "x"), ("a", long, "x"), (None, "MIT", None)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, labels string")
    got = sorted((str(r.doc_id), r.n_words, r.labels) for r in find_licences(docs).collect())
    assert got == [("None", 1, []), ("a", 601_002, ["mit"]), ("a", 601_002, ["mit"])]
    assert find_licences(docs.limit(0)).count() == 0
