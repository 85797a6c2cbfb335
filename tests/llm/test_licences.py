import re

from tripwire.llm.licences import CUES, RULES, SENTENCES, scan_licences

MIT = '''Copyright (c) 2021 Some Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
'''
BSD = '''# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice,
#    this list of conditions and the following disclaimer.
# 2. Redistributions in binary form must reproduce the above copyright notice,
#    this list of conditions and the following disclaimer in the documentation
#    and/or other materials provided with the distribution.
{endorse}#
# THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED
# WARRANTIES, INCLUDING MERCHANTABILITY, ARE DISCLAIMED.
'''
ENDORSE = '''# 3. Neither the name of the author nor the names of its contributors may be
#    used to endorse or promote products derived from this software without
#    specific prior written permission.
'''


def found(spark, *texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted((r["doc_id"], r["licence"]) for r in scan_licences(df).collect())


def test_full_texts(spark):
    assert found(spark, MIT, BSD.format(endorse=""), BSD.format(endorse=ENDORSE), MIT[:600]) == [
        (0, "MIT"), (1, "BSD-2-Clause"), (2, "BSD-3-Clause")]


def test_notices_among_prose(spark):
    assert found(
        spark, "Some prose without a stop\nReleased under the MIT License.\nMore prose", None, "",
        "Licensed under CC BY-NC 4.0. Then more. All rights reserved.", "The license was lost.",
        "This work is licensed under the GNU General Public License, version 3.", "Copyright law is a subject.",
        "Licensed under the Apache License, Version 2.0.\n" * 3) == [
        (0, "MIT"), (3, "CC-BY-NC-4.0"), (3, "all rights reserved"), (5, "GPL-3.0-only"), (7, "Apache-2.0")]


def test_tables_fit_together():
    assert {i for _, ids in RULES for i in ids} == set(SENTENCES)
    assert all(re.search(CUES, s) or s.startswith("%") and "license" in s for s in SENTENCES.values())


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "All rights reserved.", 1)] * 2, "doc_id long, text string, licence int")
    got = scan_licences(df)
    assert got.columns == ["doc_id", "licence", "sentences"]
    assert [tuple(r) for r in got.collect()] == [(None, "all rights reserved", ["rights-reserved"])] * 2
    assert scan_licences(df.limit(0)).count() == 0
    long = spark.createDataFrame([(1, "word " * 400_000 + "\nAll rights reserved.")], "doc_id long, text string")
    assert scan_licences(long).count() == 1
    marks = spark.createDataFrame([(1, "# " * 100_000 + "\nAll rights reserved.")], "doc_id long, text string")
    assert scan_licences(marks).count() == 1


def test_commented_headers(spark):
    apache = """/*
 * Copyright 2020 Some Person
 *{blank}
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 */"""
    lesser = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.
"""
    commented = "/*\n" + "".join(f" * {line}".rstrip() + "\n" for line in MIT.splitlines()) + " */"
    assert found(spark, apache.format(blank=""), apache.replace(" *{blank}\n", ""), commented, lesser,
                 "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0.\n") == [
        (0, "Apache-2.0"), (1, "Apache-2.0"), (2, "MIT"), (3, "LGPL-2.1-or-later"), (4, "MPL-2.0")]


def test_identifiers_and_spelled_out_names(spark):
    assert found(
        spark, "// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint a;", "/* SPDX-License-Identifier: GPL-2.0+ */",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "# Copyright 2020 Some Person. All rights\n# reserved.") == [
        (0, "Apache-2.0"), (0, "MIT"), (1, "GPL-2.0-or-later"), (2, "CC-BY-SA-4.0"), (3, "all rights reserved")]
