"""Licence notices in texts: three fixed phrases, and ordered signature rules for known licences.

Signature rules pair the ways in which notices name a licence with the names of the licences. A
rule is tried only on texts that hold its keyword, which is part of whatever the rule matches. Rules apply in order of priority and
each takes the intervals it matches out of the text, so a shorter or vaguer signature inside an
interval that is already explained finds nothing there. Everything runs as SQL expressions.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.sources.tables import read_table

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PHRASE_SCORE = 0.5

#: A word in all names of a family, then (label, name as text would put it, short identifier, place on the web) from the
#: most specific to the least. A space in a name stands for any short gap without letters or digits.
LICENSES = {
    "public": [
        ("agpl-3.0", r"(?:GNU )?Affero General Public Licen[sc]e(?: v(?:ersion)?)? ?3?", r"AGPL-3\.0", r"gnu\.org/licenses/agpl"),
        ("lgpl-2.1", r"(?:GNU )?Lesser General Public Licen[sc]e v(?:ersion)? ?2\.1", r"LGPL-2\.1", r"gnu\.org/licenses/old-licenses/lgpl-2\.1"),
        ("lgpl-3.0", r"(?:GNU )?Lesser General Public Licen[sc]e(?: v(?:ersion)? ?3)?", r"LGPL-3\.0", r"gnu\.org/licenses/lgpl"),
        ("lgpl-2.0", r"(?:GNU )?Library General Public Licen[sc]e", r"LGPL-2\.0", r"gnu\.org/licenses/old-licenses/lgpl-2\.0"),
        ("gpl-2.0", r"(?:GNU )?General Public Licen[sc]e v(?:ersion)? ?2", r"GPL-2\.0", r"gnu\.org/licenses/old-licenses/gpl-2"),
        ("gpl-3.0", r"(?:GNU )?General Public Licen[sc]e v(?:ersion)? ?3", r"GPL-3\.0", r"gnu\.org/licenses/gpl-3"),
        ("mpl-2.0", r"Mozilla Public Licen[sc]e(?: v(?:ersion)?)? ?2\.0", r"MPL-2\.0", r"mozilla\.org/MPL/2\.0"),
        ("mpl-1.1", r"Mozilla Public Licen[sc]e(?: v(?:ersion)?)? ?1\.1", r"MPL-1\.1", r"mozilla\.org/MPL/1\.1"),
        ("epl-2.0", r"Eclipse Public Licen[sc]e(?: v(?:ersion)?)? ?2\.0", r"EPL-2\.0", r"eclipse\.org/legal/epl-2\.0"),
        ("epl-1.0", r"Eclipse Public Licen[sc]e(?: v(?:ersion)?)? ?1\.0", r"EPL-1\.0", r"eclipse\.org/legal/epl-v10"),
        ("eupl-1.2", r"European Union Public Licen[sc]e", r"EUPL-1\.2", r"joinup\.ec\.europa\.eu/\S{0,60}eupl"),
        ("ms-pl", r"Microsoft Public Licen[sc]e", r"MS-PL", r"opensource\.org/licenses/ms-pl"),
        ("public-domain", r"public domain", r"LicenseRef-Public-Domain", r"creativecommons\.org/publicdomain/mark"),
    ],
    "gpl": [
        ("agpl-3.0", r"(?:GNU )?AGPL(?: ?v?3)?", r"AGPL-3\.0-(?:only|or-later)", r"opensource\.org/licenses/AGPL"),
        ("lgpl-2.1", r"(?:GNU )?LGPL ?v?2\.1", r"LGPL-2\.1-(?:only|or-later)", r"opensource\.org/licenses/LGPL-2\.1"),
        ("lgpl-3.0", r"(?:GNU )?LGPL(?: ?v?3)?", r"LGPL-3\.0-(?:only|or-later)", r"opensource\.org/licenses/LGPL-3"),
        ("gpl-2.0", r"(?:GNU )?GPL ?v?2", r"GPL-2\.0-(?:only|or-later)", r"opensource\.org/licenses/GPL-2"),
        ("gpl-3.0", r"(?:GNU )?GPL ?v?3", r"GPL-3\.0-(?:only|or-later)", r"opensource\.org/licenses/GPL-3"),
        ("gpl", r"(?:GNU )?GPL", r"GPL", r"opensource\.org/licenses/gpl-license"),
    ],
    "apache": [
        ("apache-2.0", r"Apache(?: Software)?(?: Licen[sc]e)?,?(?: v(?:ersion)?)? ?2(?:\.0)?", r"Apache-2\.0", r"apache\.org/licenses/LICENSE-2\.0"),
        ("apache-1.1", r"Apache(?: Software)?(?: Licen[sc]e)?,?(?: v(?:ersion)?)? ?1\.1", r"Apache-1\.1", r"apache\.org/licenses/LICENSE-1\.1"),
    ],
    "bsd": [
        ("bsd-2-clause", r"(?:BSD 2 Clause|2 clause BSD|Simplified BSD|FreeBSD)", r"BSD-2-Clause", r"opensource\.org/licenses/BSD-2"),
        ("bsd-3-clause", r"(?:BSD 3 Clause|3 clause BSD|New BSD|Modified BSD)", r"BSD-3-Clause", r"opensource\.org/licenses/BSD-3"),
        ("0bsd", r"(?:0BSD|Zero Clause BSD)", r"0BSD", r"opensource\.org/licenses/0BSD"),
    ],
    "mit": [
        ("mit-0", r"MIT No Attribution", r"MIT-0", r"opensource\.org/licenses/MIT-0"),
        ("mit", r"MIT", r"MIT", r"opensource\.org/licenses/MIT"),
    ],
    "expat": [("mit", r"Expat", r"MIT", r"opensource\.org/licenses/MIT")],
    "creative": [
        ("cc0-1.0", r"Creative Commons (?:Zero|CC0)", r"CC0-1\.0", r"creativecommons\.org/publicdomain/zero"),
        ("cc-by-nc-sa", r"Creative Commons Attribution Non ?Commercial Share ?Alike", r"CC-BY-NC-SA-\d\.\d", r"creativecommons\.org/licenses/by-nc-sa"),
        ("cc-by-nc-nd", r"Creative Commons Attribution Non ?Commercial No ?Deriv(?:ative)?s?", r"CC-BY-NC-ND-\d\.\d", r"creativecommons\.org/licenses/by-nc-nd"),
        ("cc-by-nc", r"Creative Commons Attribution Non ?Commercial", r"CC-BY-NC-\d\.\d", r"creativecommons\.org/licenses/by-nc/"),
        ("cc-by-sa", r"Creative Commons Attribution Share ?Alike", r"CC-BY-SA-\d\.\d", r"creativecommons\.org/licenses/by-sa"),
        ("cc-by-nd", r"Creative Commons Attribution No ?Deriv(?:ative)?s?", r"CC-BY-ND-\d\.\d", r"creativecommons\.org/licenses/by-nd"),
        ("cc-by", r"Creative Commons Attribution", r"CC-BY-\d\.\d", r"creativecommons\.org/licenses/by/"),
    ],
    "cc": [
        ("cc0-1.0", r"CC0(?: 1\.0)?", r"CC0", r"wiki\.creativecommons\.org/CC0"),
        ("cc-by-nc-sa", r"CC BY NC SA", r"CC-BY-NC-SA", r"cc-by-nc-sa"),
        ("cc-by-nc-nd", r"CC BY NC ND", r"CC-BY-NC-ND", r"cc-by-nc-nd"),
        ("cc-by-nc", r"CC BY NC", r"CC-BY-NC", r"cc-by-nc"),
        ("cc-by-sa", r"CC BY SA", r"CC-BY-SA", r"cc-by-sa"),
        ("cc-by-nd", r"CC BY ND", r"CC-BY-ND", r"cc-by-nd"),
    ],
    "isc": [("isc", r"ISC", r"ISC", r"opensource\.org/licenses/ISC")],
    "zlib": [("zlib", r"zlib(?: libpng)?", r"Zlib", r"opensource\.org/licenses/Zlib")],
    "boost": [("bsl-1.0", r"Boost Software", r"BSL-1\.0", r"boost\.org/LICENSE_1_0")],
    "unlicense": [("unlicense", r"Unlicense", r"Unlicense", r"unlicense\.org")],
    "artistic": [("artistic-2.0", r"Artistic(?: Licen[sc]e)? 2\.0", r"Artistic-2\.0", r"opensource\.org/licenses/Artistic-2")],
    "wtfpl": [("wtfpl", r"WTFPL", r"WTFPL", r"wtfpl\.net")],
    "database": [("odbl-1.0", r"Open Database", r"ODbL-1\.0", r"opendatacommons\.org/licenses/odbl")],
    "sil": [("ofl-1.1", r"SIL Open Font", r"OFL-1\.1", r"scripts\.sil\.org/OFL")],
}

#: Sentences of licence texts that never name their licence, with a word that each match holds: (keyword, label, sentence).
SENTENCES = [
    ("redistribution", "bsd-3-clause", r"\bRedistribution and use in source and binary forms\b[\s\S]{0,2000}?\bNeither the name\b"),
    ("redistribution", "bsd-2-clause", r"\bRedistribution and use in source and binary forms\b"),
    ("permission", "mit", r"\bPermission is hereby granted free of charge to any person obtaining a copy\b"),
    ("permission", "isc", r"\bPermission to use copy modify and(?: or)? distribute this software for any purpose\b"),
]
SENTENCE_SCORE = 0.95

#: The ways to name a licence, surest first, with the score each gives. Several identifiers may follow one
#: mark on its line.
FORMS = [
    (1.0, r"\b%(short)s\b(?<=SPDX-License-Identifier:[^\n]{1,100})"),
    (0.95, r"https?://(?:www\.)?%(web)s"),
    (0.9, r"\b(?:licen[sc]ed|released|distributed|published|(?:made )?available) under (?:(?:the|an?) )?(?:terms of )?(?:the )?%(name)s\b"),
    (0.8, r"\b%(name)s (?:public )?licen[sc]ed?\b"),
    (0.8, r"\blicen[sc]e(?:d| type)?(?: is)? (?:the )?%(name)s\b"),
    (0.7, r"\b(?:under|subject to) (?:(?:the|an?) )?(?:terms of )?(?:the )?%(name)s\b"),
]
_GAP = r"[^0-9A-Za-z]{1,16}"

_WORD_CHARS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _keyword(form: str, word: str, web: str) -> str:
    """Lower-case text that every match of a form holds."""
    if "%(short)s" in form:
        return "spdx-license-identifier"
    return re.match(r"(?:[\w/-]|\\\.)+", web)[0].replace("\\", "").lower() if "%(web)s" in form else word


def signature_rules() -> dict[str, list[tuple[str, float, str, str]]]:
    """For each family its rules (label, score, regular expression, keyword), first to apply first."""
    gapped = lambda pattern: pattern.replace(" ?", f"(?:{_GAP})?").replace(" ", _GAP)
    sentences = {"texts": [(label, SENTENCE_SCORE, "(?i)" + gapped(text), keyword) for keyword, label, text in SENTENCES]}
    return sentences | {
        word: [
            (label, score, "(?i)" + gapped(form % {"name": name, "short": short, "web": web}), _keyword(form, word, web))
            for label, name, short, web in family
            for score, form in FORMS
        ]
        for word, family in LICENSES.items()
    }


def _phrase_pattern(phrase: str) -> str:
    """The words of a phrase one after another, whatever stands between them; case-blind for A-Z."""
    first, *rest = phrase.split()
    return rf"(?i){first}(?<!{_WORD_CHARS}{first})" + "".join(_BETWEEN + word for word in rest) + f"(?!{_WORD_CHARS})"


def _words(text: Column) -> Column:
    """Number of words. It splits at what lies between them; regexp_count copies the text for each match."""
    return F.size(F.array_remove(F.split(text, _BETWEEN, -1), "")).cast("long")


def _signatures(text: Column) -> Column:
    """{labels, score} of the signature rules that still match once those before them have taken their intervals."""
    in_order = (rule for family in signature_rules().values() for rule in family)
    groups = F.array(
        *(
            F.struct(
                F.lit(keyword).alias("keyword"),
                F.array(*(F.struct(*map(F.lit, rule[:3])) for rule in rules)).alias("rules"),
            )
            for keyword, rules in groupby(in_order, lambda rule: rule[3])
        )
    )
    lowered = F.lower(text)
    rules = F.flatten(F.transform(F.filter(groups, lambda g: F.contains(lowered, g["keyword"])), lambda g: g["rules"]))
    start = F.struct(text.alias("text"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def apply(state: Column, rule: Column) -> Column:
        taken = F.struct(
            F.regexp_replace(state["text"], rule["col3"], F.lit(" | ")).alias("text"),
            F.array_append(state["labels"], rule["col1"]).alias("labels"),
            F.greatest(state["score"], rule["col2"]).alias("score"),
        )
        return F.when(F.rlike(state["text"], rule["col3"]), taken).otherwise(state)

    return F.aggregate(rules, start, apply, lambda s: F.struct(s["labels"].alias("labels"), s["score"].alias("score")))


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence phrases and labels of every whole text.

    Returns doc_id, n_words, n_base (places of all phrases), first_word and last_word (smallest and
    largest word place at which one starts, from 0; null without any), base_labels, labels (with those
    of the signature rules; both distinct, sorted, joined by commas) and score, 0 without labels up to
    1 for an explicit identifier. No phrase may start anew within itself. Null and empty texts
    have no words and no labels; repeated rows each give a row; other columns are ignored.
    """
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    none = F.lit(None).cast("long")
    parts = [_words(F.col("text")).alias("n_words")]
    for n, phrase in enumerate(phrases):
        pattern = _phrase_pattern(phrase)
        around = F.split("text", pattern, -1)
        found = (F.size(around).cast("long") - 1, _words(around[0]), _words(F.element_at(around, -1)))
        hit, missing = (
            F.struct(*(v.alias(k) for k, v in zip(("n", "before", "after"), values)))
            for values in (found, (F.lit(0).cast("long"), none, none))
        )
        parts.append(F.when(F.rlike("text", F.lit(pattern)), hit).otherwise(missing).alias(f"phrase{n}"))
    notice = F.rlike("text", F.lit(r"(?i)licen[sc]e|released|distributed|published|available|under|subject|permission|redistribution|https?:"))
    nothing = F.struct(F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    parts.append(F.when(notice, _signatures(F.col("text"))).otherwise(nothing).alias("signed"))
    # explode() of the one struct keeps the optimiser from repeating the scans wherever a field is used
    scanned = read.select("doc_id", F.explode(F.array(F.struct(*parts))).alias("s")).select("doc_id", "s.*")

    each = [(F.col(f"phrase{n}"), phrase, label) for n, (phrase, label) in enumerate(phrases.items())]
    base = F.filter(F.array(*(F.when(c["n"] > 0, F.lit(label)) for c, _, label in each)), lambda v: v.isNotNull())
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return scanned.select(
        "doc_id",
        "n_words",
        reduce(Column.__add__, (c["n"] for c, _, _ in each)).alias("n_base"),
        F.array_min(F.array(*(c["before"] for c, _, _ in each))).alias("first_word"),
        F.array_max(F.array(*(F.col("n_words") - c["after"] - len(phrase.split()) for c, phrase, _ in each))).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, "signed.labels")).alias("labels"),
        F.greatest("signed.score", F.when(F.size(base) > 0, PHRASE_SCORE).otherwise(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return license_notices(read_table(spark, base_dir, "documents"))
