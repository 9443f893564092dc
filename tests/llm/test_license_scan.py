from tallyspark.llm.license_scan import SENTENCES, scan_licenses

SCHEMA = "doc_id long, text string, sentences string, licenses int"


def licenses(spark, *texts):
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)]
    return {r["doc_id"]: (r["licenses"], r["sentences"]) for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_rules_need_their_sentences_in_order(spark):
    grant, copy = SENTENCES["apache-2-grant"][0], SENTENCES["apache-2-copy"][0]
    got = licenses(
        spark,
        "Some words without a stop\nReleased under the MIT License.\nMore words.",
        f"{grant}\n{copy}",
        f"{copy}\n{grant}",
        "This Source Code Form is subject to\n  the terms of the Mozilla Public License, v. 2.0. Rest",
        "Released under the MIT License once upon a time.",
        None,
        "",
        "ALL RIGHTS  RESERVED",
        SENTENCES["mit-grant"][0] + " " + SENTENCES["mit-notice"][0] + "\n\n" + SENTENCES["as-is"][0],
        " ".join(SENTENCES[name][0] for name in ("bsd-grant", "bsd-source", "bsd-names")),
        " ".join(SENTENCES[name][0] for name in ("bsd-grant", "bsd-source")),
    )
    assert {k: v[0] for k, v in got.items()} == {
        0: ["MIT"],
        1: ["Apache-2.0"],
        2: [],
        3: ["MPL-2.0"],
        7: ["All-Rights-Reserved"],
        8: ["MIT"],
        9: ["BSD-3-Clause"],
        10: ["BSD-2-Clause"],
    }
    assert got[2][1] == ["apache-2-copy", "apache-2-grant"]


def test_only_whole_wordings_count(spark):
    parts = ["Mit.", "Version: 2.0", "Er kam.\nMit.\nSie ging. 2.0. Apache-2.0", "You can v. 2.0.", "Verein e. V. All rights reserved."]
    tags = ["/* Copyright Ada SPDX-License-Identifier: MIT */", "import os\n# SPDX-License-Identifier: MPL-2.0\nimport re"]
    got = licenses(spark, *parts, *tags)
    assert {k: v[0] for k, v in got.items()} == {4: ["All-Rights-Reserved"], 5: ["MIT"], 6: ["MPL-2.0"]}


def test_every_known_wording_is_found(spark):
    known = [(name, wording) for name, wordings in SENTENCES.items() for wording in wordings]
    got = licenses(spark, *(f"Before.  {wording}\n\nAfter" for _, wording in known))
    assert [got[i][1] for i in range(len(known))] == [[name] for name, _ in known]


def test_notices_in_source_code_comments(spark):
    header = [
        "Copyright 2020 Ada",
        "",
        'Licensed under the Apache License, Version 2.0 (the "License");',
        "you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at",
        "",
        "    http://www.apache.org/licenses/LICENSE-2.0",
    ]
    texts = [start + "\n".join(mark + line for line in header) + end for start, mark, end in (("/*\n", " * ", "\n */\nint x;"), ("", "#", "\nx = 1"), ("", "// ", ""), ("", "dnl ", ""))]
    assert [licenses(spark, *texts).get(i) for i in range(len(texts))] == [(["Apache-2.0"], ["apache-2-grant", "apache-2-copy"])] * len(texts)


def test_repeated_rows_and_empty_table(spark):
    row = (None, "All rights reserved.", None, 1)
    assert len(scan_licenses(spark.createDataFrame([row, row], SCHEMA)).collect()) == 2
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []


BSD = """Copyright (c) 2021, Example Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of Example Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
LGPL = """FooLib is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.

FooLib is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
Lesser General Public License for more details.
"""
ISC = """Copyright (c) 2020 Ada

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
"""
ZLIB = """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:
"""
BOOST = """Boost Software License - Version 1.0 - August 17th, 2003

Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the
Software, and to permit third-parties to whom the Software is furnished to
do so, all subject to the following:
"""
EPL = """/*
 * This program and the accompanying materials are made available under the
 * terms of the Eclipse Public License v. 2.0 which is available at
 * https://www.eclipse.org/legal/epl-2.0/
 */"""


def test_full_licence_texts(spark):
    agpl = LGPL.replace("Lesser", "Affero").replace("version 2.1", "version 3").replace("Foundation;", "Foundation,").replace("software;", "software:")
    texts = [BSD, BSD.replace("Neither", "Maybe neither"), LGPL, agpl, ISC, ZLIB, BOOST, EPL]
    got = licenses(spark, *texts)
    reserved = "All-Rights-Reserved"
    assert [got[i][0] for i in range(len(texts))] == [
        ["BSD-3-Clause", reserved], ["BSD-2-Clause", reserved], ["LGPL-2.1-or-later"], ["AGPL-3.0-or-later"], ["ISC"], ["Zlib"], ["BSL-1.0"], ["EPL-2.0"]
    ]


def test_licences_in_tags(spark):
    tags = ["MIT OR Apache-2.0", "ISC", "GPL-2.0-or-later WITH Classpath-exception-2.0 */", "(LGPL-2.1+ AND (MIT OR BSD-3-Clause))\nint or = 1;", "GPL-3.0 and more words", ""]
    got = licenses(spark, *(f"// Copyright Ada. SPDX-License-Identifier: {tag}" for tag in tags))
    assert {k: v[0] for k, v in got.items()} == {
        0: ["MIT", "Apache-2.0"], 1: ["ISC"], 2: ["GPL-2.0-or-later"], 3: ["LGPL-2.1-or-later", "MIT", "BSD-3-Clause"], 4: ["GPL-3.0-only"]
    }
