"""Licences named or quoted in texts, by sentence rules.

A text's sentences are brought to a common form and looked up among the
sentences that licences and licence notices consist of. The identifiers of the
known sentences, in the order of the text, are then matched against each
licence's rule: the identifiers that it takes, in order, with other text allowed
between them.

All of this is built-in column expressions; nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import column, other_columns

# Sentences of licence texts, in the common form that ``normalise`` gives.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is-software": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl2-later": "either version 2 of the license or at your option any later version",
    "gpl3-later": "either version 3 of the license or at your option any later version",
    "mpl-subject": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense-free": "this is free and unencumbered software released into the public domain",
}
# Names of licences in notices, in the common form that ``name_form`` gives: "The GNU GPL, version 3.0" is "gpl 3".
NAMES = {
    "mit": "MIT",
    "expat": "MIT",
    "isc": "ISC",
    "unlicense": "Unlicense",
    "zlib": "Zlib",
    "bsd 2 clause": "BSD-2-Clause",
    "2 clause bsd": "BSD-2-Clause",
    "simplified bsd": "BSD-2-Clause",
    "bsd 3 clause": "BSD-3-Clause",
    "3 clause bsd": "BSD-3-Clause",
    "new bsd": "BSD-3-Clause",
    "apache 2": "Apache-2.0",
    "boost 1": "BSL-1.0",
    "artistic 2": "Artistic-2.0",
    "eclipse public 2": "EPL-2.0",
    "epl 2": "EPL-2.0",
    "mozilla public 2": "MPL-2.0",
    "mpl 2": "MPL-2.0",
    "cc0 1": "CC0-1.0",
    "cc0": "CC0-1.0",
}
NAMES |= {f"{name} {n}": f"{short}-{n}.0" for short, name, versions in (
    ("GPL", "general public", (2, 3)), ("LGPL", "lesser general public", (3,)), ("AGPL", "affero general public", (3,)),
    ("GPL", "gpl", (2, 3)), ("LGPL", "lgpl", (3,)), ("AGPL", "agpl", (3,)),
) for n in versions}
NAMES |= {f"cc {kind.lower().replace('-', ' ')} {n}": f"CC-{kind}-{n}.0" for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for n in (1, 2, 3, 4)}
# The sentences of each licence text, in their order. A notice is a rule of one sentence.
RULES = {
    "MIT": ("mit-grant", "mit-notice", "as-is-software"),
    "ISC": ("isc-grant",),
    "BSD-2-Clause": ("bsd-grant", "bsd-source", "bsd-binary"),
    "BSD-3-Clause": ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"),
    "Apache-2.0": ("apache-comply", "apache-as-is"),
    "GPL-2.0": ("gpl-terms", "gpl2-later"),
    "GPL-3.0": ("gpl-terms", "gpl3-later"),
    "MPL-2.0": ("mpl-subject",),
    "Unlicense": ("unlicense-free",),
}
# A licence whose rule takes all sentences of another: those sentences don't count for the other again.
INCLUDES = {"BSD-3-Clause": "BSD-2-Clause"}

# Every sentence above holds one of these, so other texts need no closer look.
HINT = r"(?i)licen[cs]ed?|(?:released|distributed|published|available|provided)\s+under|permission|permitted|redistribut|warrant|copyright|unencumbered|\bcc[ -]?(?:by|0)"
# A sentence goes on over a single line break. It ends at punctuation (but "v. 2.0" is one version), a web address or
# a line without letters and digits. "Either version" follows a comma in some notices and a semicolon in others.
SENTENCE_ENDS = (
    r"(?:(?<!\bv)[.;:][^\p{L}\p{N}\s]*\s+|https?://\S+|\n[^\p{L}\p{N}\n]*\n|,[^\p{L}\p{N}]+(?=either\s+version\s))"
)
OPENING = (
    r"^(?:(?:this|the) (?:work|software|project|program|code|file|text|document|library|package|content) )?(?:is |are )?"
    r"(?:also |dual )?(?:licensed|released|distributed|published|available|made available|provided) under (?:the )?(?:terms of )?(?:the )?"
)


# The machine-readable line of a source file, read as a notice of its own.
TAG_LINE = r"(?i)SPDX-Licen[cs]e-Identifier:([^\n]*)"
# What a notice may say between and after the names of its licences.
BETWEEN_NAMES = r" (?:and|or|with|see|for|as|which|that|you|copyright|except|at your option)(?= )"
# Steps from a licence's name to its common form.
NAME_STEPS = (
    (r"\b(?:creative commons|cc) attribution\b", "cc by"),
    (r"\b(?:share ?alike)\b", "sa"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r"\b(?:a|the|either|license|licenses|software|gnu|version|only|terms|of|under|international|unported)\b", " "),
    (r"(?:\bv|(?<=[a-z])v) ?(?=[0-9])", " "),
    (r"(?<=[0-9]) +0\b", ""),
    (r" +", " "),
)


def normalise(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces; the opening of a licence notice becomes ``under``."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(F.regexp_replace(plain, r"\blicence\b", "license"), OPENING, "under ")


def name_form(name: Column) -> Column:
    """The common form of a licence's name, whether written out or abbreviated."""
    for pattern, plain in NAME_STEPS:
        name = F.regexp_replace(name, pattern, plain)
    return F.trim(name)


def _lookup(table: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in table.items() for x in pair])


def _named(plain: Column) -> Column:
    """The licences that a notice names, in its order; a heading counts when it is a licence's name and nothing else."""
    later = F.regexp_replace(plain, r" or (?:at your option )?(?:any )?(?:later|newer)(?: version)?\b", "")
    listed = F.transform(F.split(later, BETWEEN_NAMES), lambda part: _lookup(NAMES)[name_form(part)])
    heading = F.array(_lookup(NAMES)[name_form(plain)])
    named = F.when(plain.startswith("under "), listed).when(plain.rlike(r"\blicense\b"), heading)
    return F.transform(named, lambda licence: F.concat(F.lit("notice-"), licence))


def _known(sentence: Column) -> Column:
    """The identifiers of one sentence: its own, or those of the licences that it names. NULL where there are none."""
    own = _lookup({text: name for name, text in SENTENCES.items()})

    def identified(plain: Column) -> Column:
        return F.when(own[plain].isNotNull(), F.array(own[plain])).otherwise(F.array_compact(_named(plain)))

    # A one-element array holds the common form, so that it is worked out once.
    found = F.get(F.transform(F.array(normalise(sentence)), identified), 0)
    return F.when(F.size(found) > 0, found)


def _identified(sentence: Column) -> Column:
    """The known sentences in a piece of text: the whole, all after a heading in the first line, or single lines."""
    none = F.array().cast("array<string>")

    def pieces(parts: Column) -> Column:
        return F.flatten(F.transform(parts, lambda s: F.coalesce(_known(s), none)))

    heading, rest = F.substring_index(sentence, "\n", 1), F.regexp_replace(sentence, r"^[^\n]*\n", "")
    one_line = ~F.contains(sentence, F.lit("\n"))

    def whole_or_parts(whole: Column) -> Column:
        return (
            F.when(one_line | whole.isNotNull(), F.coalesce(whole, none))
            .when(_known(rest).isNotNull(), pieces(F.array(heading, rest)))
            .otherwise(pieces(F.split(sentence, "\n")))
        )

    return F.get(F.transform(F.array(_known(sentence)), whole_or_parts), 0)


def _pattern(sentences: tuple[str, ...], gap: str = "[^ ]+ ") -> str:
    return rf"(?:{gap})*?".join(f" {re.escape(s)} " if i == 0 else f"{re.escape(s)} " for i, s in enumerate(sentences))


def _without(sequence: Column, sentences: tuple[str, ...]) -> Column:
    """The sequence without the texts of one licence, each from its last first sentence on."""
    return F.regexp_replace(sequence, _pattern(sentences, rf"(?!{re.escape(sentences[0])} )[^ ]+ "), " ")


def add_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licence_sentences``, the known sentences in the order of the text, and ``licences``, in alphabetical order.

    Both are empty arrays for NULL and empty texts and those without licences. All rows
    are kept; input columns with these names give way.
    """
    whole = F.regexp_replace(F.coalesce(column(text), F.lit("")), TAG_LINE, "\n\nLicensed under $1\n\n")
    found = F.flatten(F.transform(F.split(whole, SENTENCE_ENDS), _identified))
    none = F.array().cast("array<string>")
    rows = docs.select(
        *other_columns(docs, ["licence_sentences", "licences"]),
        F.when(whole.rlike(HINT), found).otherwise(none).alias("licence_sentences"),
    )
    sequence = F.concat(F.lit(" "), F.array_join("licence_sentences", " "), F.lit(" "))
    rules = {name: sequence.rlike(_pattern(sentences)) for name, sentences in RULES.items()}
    for larger, smaller in INCLUDES.items():
        rules[smaller] = _without(sequence, RULES[larger]).rlike(_pattern(RULES[smaller]))
    for licence in dict.fromkeys(NAMES.values()):
        noticed = F.array_contains("licence_sentences", f"notice-{licence}")
        rules[licence] = rules[licence] | noticed if licence in rules else noticed
    named = F.array_compact(F.array(*[F.when(matched, F.lit(name)) for name, matched in sorted(rules.items())]))
    return rows.withColumn("licences", F.when(F.size("licence_sentences") > 0, named).otherwise(none))
