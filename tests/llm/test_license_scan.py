"""Licences found on pages and inherited from directories."""

from __future__ import annotations

import html
from importlib.resources import files

from linkrank.llm import license_scan


def test_notices_and_inheritance(spark):
    # Made-up pages of three sites.
    page = lambda title, body: f"<html><head><title>{title}</title><script>var a='<p>MIT License</p>'</script></head><body><p>{body}</p></body></html>"
    rows = [
        (1, "https://a.example/x/LICENSE.txt", page("Terms", "Licensed under the Apache License,  Version 2.0")),
        (2, "http://a.example/x/y/one.html?p=1", page("One", "some words of a page")),
        (3, "https://a.example/x/y/z/two#top", page("Two", "Licensed under CC BY-NC 4.0.")),
        (4, "https://a.example/other", page("Other", "the license of a dog is not under the version of this work")),
        (5, "https://b.example/", page("Released under the MIT License.", "hello")),
        (6, "https://b.example/q/r", page("R", "no notice here")),
        (7, None, None),
        (8, "https://a.example/x/y/COPYING", page("C", "This work is licensed under the GNU General Public License, version 3.")),
        (9, "https://a.example/x/s", ""),
    ]
    pages = spark.createDataFrame([(*r, "") for r in rows], "page_id long, url string, html string, licence string")
    got = {r.page_id: (r.licence, r.inherited_from) for r in license_scan.scan_licences(license_scan.notices(pages)).collect()}
    assert got == {
        1: ("Apache-2.0", None),
        2: ("GPL-3.0", "a.example/x/y/"),
        3: ("CC-BY-NC-4.0", None),
        4: (None, None),
        5: ("MIT", None),
        6: ("MIT", "b.example/"),
        7: (None, None),
        8: ("GPL-3.0", None),
        9: ("Apache-2.0", "a.example/x/"),
    }
    assert license_scan.scan_licences(license_scan.notices(pages.limit(0))).collect() == []


def test_notice_among_ordinary_words(spark):
    # Made-up pages: common words in many pieces, and a footer that says more than the notice.
    common = "copyright 2021 all rights reserved please contact us for more".split()
    rows = [(i, f"http://c{i}.example/", "".join(f"<p>{w} w{i}x{k}</p>" for k, w in enumerate(common * 3))) for i in range(40)]
    rows.append((99, "http://d.example/", "<p>Copyright 2021, all rights reserved. Released under the MIT License. Please contact us for more.</p>"))
    found = license_scan.notices(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.licence for r in found.collect() if r.licence} == {99: "MIT"}


HEADERS = {
    "Apache-2.0": """Copyright 2020 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.""",
    "GPL-3.0": """Copyright (C) 2020 The Authors

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}


def test_full_texts_and_file_headers(spark):
    # Made-up pages around real licence texts: in one piece, and with a tag around each paragraph.
    whole = {f.name.removesuffix(".txt"): f.read_text() for f in files("linkrank.llm").joinpath("licences").iterdir()}
    rows, want = [], {}
    for name, text in [*HEADERS.items(), *whole.items()]:
        for body in (f"<pre>{html.escape(text)}</pre>", "".join(f"<p>{html.escape(x)}</p>" for x in text.split("\n\n"))):
            want[len(rows)] = name
            rows.append((len(rows), f"http://s{len(rows)}.example/LICENSE", f"<html><title>Terms</title><body><a>Home</a>{body}</body></html>"))
    rows += [(1000 + i, f"http://t{i}.example/", f"<p>you can obtain a copy of the work {i} in the shop and see the terms of use</p>") for i in range(60)]
    rows.append((2000, "http://s0.example/file", "<p>hello</p>"))
    found = license_scan.scan_licences(license_scan.notices(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert {r.page_id: r.licence for r in found.collect() if r.licence} == want | {2000: "Apache-2.0"}


def test_pages_with_equal_ids_or_none_inherit_by_path(spark):
    rows = [(1, "a.org/x/LICENSE", "MIT"), (1, "a.org/x/page", None), (1, "b.org/x/page", None), (None, "a.org/x/y/page", None), (2, None, None)]
    found = spark.createDataFrame([(*r, 1.0 if r[2] else None, False) for r in rows], "page_id long, path string, licence string, similarity double, titled boolean")
    got = {r.path: r.licence for r in license_scan.scan_licences(found).collect()}
    assert got == {"a.org/x/LICENSE": "MIT", "a.org/x/page": "MIT", "b.org/x/page": None, "a.org/x/y/page": "MIT", None: None}
