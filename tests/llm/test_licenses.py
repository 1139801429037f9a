"""Licence notices in files, and licences inherited from directories."""

from textenrich.llm import licenses
from textenrich.llm.licenses import file_licenses

FILES = [
    ("a/LICENSE", "Released under the MIT License."),
    ("a/one.py", "print(1)"),
    ("a/b/c/two.py", "# Licensed under the Apache License, Version 2.0\ncode"),
    ("a/b/c/three.py", ""),
    ("a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
    ("a/b/four.py", None),
    ("other/five.py", "A licence to print money"),
    (None, "Released under the MIT License."),
    ("six.py", "nothing"),
]


def test_own_notice_then_nearest_directory(spark):
    frame = spark.createDataFrame([(i, p, t, "own") for i, (p, t) in enumerate(FILES)], "id long, path string, text string, score string")
    got = {r["id"]: (r["license"], r["origin"], r["license_path"]) for r in file_licenses(frame).collect()}
    gpl = ("GPL-3.0", "directory", "a/b/COPYING.txt")
    assert got == {
        0: ("MIT", "notice", None),
        1: ("MIT", "directory", "a/LICENSE"),
        2: ("Apache-2.0", "notice", None),
        3: gpl,
        4: ("GPL-3.0", "notice", None),
        5: gpl,
        6: (None, None, None),
        7: (None, None, None),
        8: (None, None, None),
    }
    assert file_licenses(frame.where("id < 0")).count() == 0


def test_columns_of_the_files_stay(spark):
    frame = spark.createDataFrame([("a/one.py", "x", 1, 2, 3), ("a/LICENSE", FILES[0][1], 1, 2, 3)], "path string, text string, directory int, grant int, above int")
    got = {r["path"]: (r["license"], r["directory"], r["grant"], r["above"]) for r in file_licenses(frame).collect()}
    assert got == {"a/one.py": ("MIT", 1, 2, 3), "a/LICENSE": ("MIT", 1, 2, 3)}


def test_plan_has_no_python(spark):
    frame = spark.createDataFrame([(p, t) for p, t in FILES], "path string, text string")
    plan = file_licenses(frame)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


MIT_TEXT = """Copyright (c) 2020 Some One

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
import sys
"""
APACHE_HEAD = """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
"""
BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission.
"""


def test_whole_licence_texts_and_headers_are_known(spark):
    files = {
        "mit/LICENSE": (MIT_TEXT, "MIT"),
        "mit/src/a.py": ("code", "MIT"),
        "gpl/two.py": (GPL_HEADER.format(2), "GPL-2.0"),
        "gpl/three.py": (GPL_HEADER.format(3), "GPL-3.0"),
        "apache/LICENSE.txt": (APACHE_HEAD, "Apache-2.0"),
        "apache/b.py": (None, "Apache-2.0"),
        "bsd2/LICENSE": (BSD_TEXT, "BSD-2-Clause"),
        "bsd3/LICENSE": (BSD_TEXT + BSD_ENDORSEMENT, "BSD-3-Clause"),
        "none/LICENSE": ("You may use the software\nif the conditions of the owner are met.", None),
    }
    frame = spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")
    assert {r["path"]: r["license"] for r in file_licenses(frame).collect()} == {p: name for p, (_, name) in files.items()}


def test_of_two_licences_with_equal_scores_the_first_name_counts(spark):
    text = "Released under the MIT License.\nLicensed under CC BY 4.0"
    rows = [("a.txt", text), ("a.txt", text), ("b.txt", text)]
    got = [r["license"] for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()]
    assert got == ["CC-BY-4.0"] * 3


def test_each_text_is_cut_into_terms_once(spark):
    frame = spark.createDataFrame([("a.txt", "One two. Three\nfour\n\nfive"), ("b.txt", "")], "path string, text string")
    passages = licenses._passages(frame)
    got = sorted(r["terms"] for r in passages.where("path = 'a.txt' and size(terms) > 0").collect())
    assert got == [["five"], ["four"], ["one", "two"], ["one", "two", "three", "four"], ["three"]]
    plan = passages._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1 and plan.count(licenses._SENTENCE_END[2:]) == 1
