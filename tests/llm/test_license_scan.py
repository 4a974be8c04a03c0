import random
import re

from tractwise.llm.license_scan import LICENSES, PHRASES, license_notices, signature_rules

SCHEMA = "doc_id long, text string, labels string"


def phrases(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    starts = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in starts]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in starts}))


def test_phrases_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["cc", "CC", "by", "By", "general", "PUBLIC", "license", "all", "rights", "reserved", "é", "x1"]
    gaps = [" ", " ", "-", ",\n", "\t*\t", "_"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "cc by", "cc byé", "écc by", "All Rights Reserved.", "x " * 50_000 + "cc-by", "cc by " * 3000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    for r in license_notices(spark.createDataFrame(rows, SCHEMA)).collect():
        got = (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"])
        assert got == phrases(texts[r["doc_id"]]), texts[r["doc_id"]][:200]
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_signatures_and_suppression(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0 (the ...)": "apache-2.0",
        "// SPDX-License-Identifier: MIT\nint main()": "mit",
        "Released under the terms of the GNU Lesser General Public\n * License version 2.1": "gpl,lgpl-2.1",
        "This is free software under the GNU General Public License version 3.": "gpl,gpl-3.0",
        "Text is available under CC BY-SA 4.0": "cc-by,cc-by-sa",
        "See https://creativecommons.org/licenses/by-nc/4.0/": "cc-by-nc",
        "MIT license or BSD 3-Clause license": "bsd-3-clause,mit",
        "He summited the mountain; a permit is available under the desk": "",
        "Get your driving licence": "",
        "Copyright 2020. All rights reserved": "reserved",
    }
    frame = spark.createDataFrame([(i, t, None) for i, t in enumerate(cases)], SCHEMA)
    got = {r["doc_id"]: r["labels"] for r in license_notices(frame).collect()}
    assert got == dict(enumerate(cases.values()))
    assert sum(map(len, signature_rules().values())) > 200
    assert license_notices(frame.limit(0)).count() == 0


def test_each_notice_is_found_alone(spark):
    # Made-up notices: an identifier, an address or a name, and nothing else.
    plain = lambda p: re.sub(r"\\S\{0,60\}", "x/", p).replace(r"\d", "4").replace("\\", "")
    first = lambda p: re.sub(r"\(\?:([^()|]*)[^()]*\)\??", r"\1", re.sub(r"\(\?:[^()]*(?:\([^()]*\)\??[^()]*)*\)\?", "", p))
    name = lambda p: plain(first(p).replace("[sc]", "s").replace(" ?", " ").replace("v?", "v"))
    cases = []
    for family in LICENSES.values():
        for label, words, short, web in family:
            short = re.sub(r"\(\?:(.*?)\|.*\)", r"\1", short)
            cases += [(label, f"SPDX-License-Identifier: {plain(short)}"), (label, f"https://{plain(web)}"), (label, f"Released under the {name(words)}")]
    frame = spark.createDataFrame([(i, t, None) for i, (_, t) in enumerate(cases)], SCHEMA)
    got = {r["doc_id"]: r["labels"].split(",") for r in license_notices(frame).collect()}
    missing = [(label, text, got[i]) for i, (label, text) in enumerate(cases) if label not in got[i]]
    assert not missing


#: Openings of well-known licence texts and ways in which files name licences.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining\n a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted.": "bsd-2-clause",
    "Redistribution and use in source and binary forms are permitted.\n3. Neither the name of the holder may be used": "bsd-3-clause",
    "Permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Licensed under the GPL": "gpl",
    "// SPDX-License-Identifier: (MIT AND BSD-3-Clause)": "bsd-3-clause,mit",
    "# SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
    "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
    "MIT or Apache-2.0 are words; SPDX-License-Identifier: ": "",
    "A permission for redistribution of copies was given.": "",
}


def test_texts_and_compound_identifiers_are_recognised(spark):
    rows = list(enumerate(NOTICES))
    found = license_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {dict(rows)[r["doc_id"]]: r["labels"] for r in found} == NOTICES
