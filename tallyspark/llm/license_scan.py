"""Recognise licences in texts by their sentences.

A text is cut into sentences, also where a sentence runs over line breaks or the
lines of a source-code comment, and each is normalised to lower-case letters and
digits, without the names of programs and owners.  Known licence sentences have an
identifier; each licence in an SPDX tag is one too.  A licence rule is an ordered
list of identifiers; it applies where the text has them in that order, whatever
stands between.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Identifiers of known licence sentences, as the licences word them.
SENTENCES = {
    "apache-2-short": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0."],
    "apache-2-grant": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "apache-2-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "You may obtain a copy of the License at"],
    "mit-short": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "mit-grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "as-is": ['THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.'],
    "gpl-3-short": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3."],
    "gpl-2-short": ["This work is licensed under the GNU General Public License, version 2.", "Licensed under the GNU General Public License, version 2."],
    "gpl-3-or-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "gpl-2-or-later": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    ],
    "gpl-no-warranty": [
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ],
    "mpl-2-subject": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    ],
    "lgpl-2.1-or-later": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    ],
    "lgpl-3-or-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "agpl-3-or-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "isc-grant": [
        f"Permission to use, copy, modify, {join} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
        for join in ("and/or", "and")
    ],
    "zlib-as-is": ["This software is provided 'as-is', without any express or implied warranty."],
    "zlib-grant": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"
    ],
    "boost-short": ["Distributed under the Boost Software License, Version 1.0."],
    "boost-grant": [
        'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") '
        "to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:"
    ],
    "epl-1": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"
    ],
    "epl-2": [
        f"This program and the accompanying materials are made available under the terms of the Eclipse Public License{version} 2.0 which {where} available at https://www.eclipse.org/legal/epl-2.0/"
        for version in ("", " v.") for where in ("is", "accompanies this distribution, and is")
    ],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "cc-by-4": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa-4": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc-4": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc0": ["Licensed under CC0 1.0.", "This work is dedicated to the public domain."],
    "reserved": ["All rights reserved."],
}

# Licences and the sentences, in order, that make them.
RULES = [
    ("Apache-2.0", ["apache-2-short"]),
    ("Apache-2.0", ["apache-2-grant", "apache-2-copy"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("GPL-3.0-only", ["gpl-3-short"]),
    ("GPL-2.0-only", ["gpl-2-short"]),
    ("GPL-3.0-or-later", ["gpl-3-or-later"]),
    ("GPL-2.0-or-later", ["gpl-2-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-or-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-or-later"]),
    ("ISC", ["isc-grant"]),
    ("Zlib", ["zlib-as-is", "zlib-grant"]),
    ("BSL-1.0", ["boost-short"]),
    ("BSL-1.0", ["boost-grant"]),
    ("EPL-1.0", ["epl-1"]),
    ("EPL-2.0", ["epl-2"]),
    ("MPL-2.0", ["mpl-2-subject"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC0-1.0", ["cc0"]),
    ("All-Rights-Reserved", ["reserved"]),
]

# Where names stand in normalised sentences: a phrase that tells such a sentence, the part with the name, and that part without it.
NAMES = [
    (" nor the names of its contributors may be used ", r"^neither the name of .* nor ", "neither the name of nor "),
    (" is free software you can redistribute it ", r"^.* is free software ", "is free software "),
    (" distributed in the hope that ", r"^.* distributed in the hope ", "distributed in the hope "),
]

# An SPDX tag: licences joined by AND or OR, perhaps with an exception or in brackets.
TAG = "SPDX-License-Identifier:"
TAG_EXPRESSION = r"(?i:^SPDX-License-Identifier:)[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
OLD_TAGS = {f"{gpl}-{version}{old}": f"{gpl}-{version}-{new}" for gpl, version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")) for old, new in (("", "only"), ("+", "or-later"))}

# A stop or colon inside a known wording or a name ends no sentence, and an SPDX tag always starts one.
SENTENCE_END = (
    r"(?i)(?<=[.!?:])(?<!\bSPDX-License-Identifier:)(?<!\bis free software:)(?!(?<=\bv\.)\s+\d)(?!\s+nor\s)\s+"
    r"|\n\s*\n|(?=\bSPDX-License-Identifier:)"
)
# Marks at the start of a line, as comments in source code have them.
LINE_MARKS = r"(?im)^[^\p{L}\p{N}\n]*+(?:(?:dnl|rem)\b[^\p{L}\p{N}\n]*+)?"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentences`` for each row that holds a known licence sentence.

    Needs columns ``doc_id`` and ``text``; others are ignored.  ``sentences`` has
    the identifiers found, in text order (``spdx:<licence>`` for one in a tag);
    ``licenses`` the distinct licences whose rules they fulfil or that a tag names,
    which may be none.  Of BSD-2-Clause and BSD-3-Clause only the
    longer one is named.  Null and empty texts have no row; repeated rows
    each have one.
    """
    known = F.create_map(*(F.lit(x) for pair in _identifiers().items() for x in pair))
    parts = F.flatten(F.transform(F.split(F.regexp_replace("text", LINE_MARKS, ""), SENTENCE_END), _with_lines))
    found = F.flatten(F.transform(parts, lambda part: F.when(part.startswith(TAG), _tagged(part)).otherwise(F.array(known[_nameless(normalised(part))]))))
    found = F.filter(found, lambda name: name.isNotNull())
    rows = docs.select("doc_id", found.alias("sentences")).where(F.size("sentences") > 0)
    sequence = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    stated = F.array_compact(F.array(*(F.when(sequence.rlike(_pattern(rule)), F.lit(name)) for name, rule in RULES)))
    tags = F.transform(F.filter("sentences", lambda name: name.startswith("spdx:")), lambda name: F.substr(name, F.lit(6)))
    names = F.array_distinct(F.concat(stated, tags))
    longer = F.when(F.array_contains(names, "BSD-3-Clause"), F.array_remove(names, "BSD-2-Clause")).otherwise(names)
    return rows.select("doc_id", longer.alias("licenses"), "sentences")


def normalised(text: Column) -> Column:
    """Lower-case letters and digits, with one space for anything else."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _nameless(sentence: Column) -> Column:
    for phrase, pattern, rest in NAMES:
        sentence = F.when(sentence.contains(phrase), F.regexp_replace(sentence, pattern, rest)).otherwise(sentence)
    return sentence


def _tagged(line: Column) -> Column:
    """The licences that an SPDX tag names; none for a tag that runs over lines, as its first line follows by itself."""
    expression = F.regexp_replace(F.regexp_extract(line, TAG_EXPRESSION, 1), r"\bWITH\s+\S+|[()]", " ")
    words = F.filter(F.split(F.trim(expression), r"\s+"), lambda word: ~word.isin("", "AND", "OR"))
    renamed = F.create_map(*(F.lit(x) for pair in OLD_TAGS.items() for x in pair))
    names = F.transform(words, lambda word: F.concat(F.lit("spdx:"), F.coalesce(renamed[word], word)))
    return F.when(line.contains("\n"), F.array().cast("array<string>")).otherwise(names)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with licence sentences, and the licences they state."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _with_lines(sentence: Column) -> Column:
    """A sentence, and its single lines if it has several: notices often follow a line without a full stop."""
    return F.when(sentence.contains("\n"), F.concat(F.array(sentence), F.split(sentence, "\n"))).otherwise(F.array(sentence))


def _identifiers() -> dict[str, str]:
    """Whole normalised wordings to identifiers."""
    out = {}
    for name, wordings in SENTENCES.items():
        for wording in wordings:
            plain = " ".join(re.findall(r"[^\W_]+", wording.lower()))
            for phrase, pattern, rest in NAMES:
                plain = re.sub(pattern, rest, plain) if phrase in plain else plain
            out[plain] = name
    return out


def _pattern(rule: list[str]) -> str:
    return " .*".join(f" {name}" for name in rule) + " "
