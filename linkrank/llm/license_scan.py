"""Licences of web pages: notices matched to templates, then inherited along paths.

Every piece of text between two tags is compared with short notices, file headers and
full licence texts by the cosine of sparse TF-IDF vectors, with document frequencies
counted over all pieces.  A page whose title is a notice, or whose name says that it is
a licence file, speaks for its directory; a page without a notice takes the licence
of the nearest directory above it that has one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import Scratch


def _gnu(name: str, version: str, program: str = "program") -> tuple[str, ...]:
    """The short notice and the file header of a GNU licence, the header's first paragraph also by itself."""
    first = (
        f"This {program} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )
    rest = (
        f"This {program} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the "
        f"{name} along with this {program}. If not, see https://www.gnu.org/licenses/."
    )
    return f"This work is licensed under the {name}, version {version}.", first, f"{first} {rest}"


def _creative_commons(code: str, name: str) -> tuple[str, ...]:
    """The short notices of a Creative Commons licence and the sentence that opens its text."""
    return (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
        f'Creative Commons {name} 4.0 International Public License ("Public License").',
    )


_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
    'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
    "See the License for the specific language governing permissions and limitations under the License.",
)
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

#: Short notices and file headers by SPDX identifier; ``licences`` holds the full texts.
TEMPLATES = {
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", _APACHE[0], " ".join(_APACHE)),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.",),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted", "Released under the BSD 3-Clause License."),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "GPL-2.0": _gnu("GNU General Public License", "2"),
    "GPL-3.0": _gnu("GNU General Public License", "3"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3"),
    "MIT": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "MPL-2.0": (_MPL, f"{_MPL} If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
}
SIMILAR = 0.7
LICENCE_FILE = r"(?i)/(licen[sc]e|copying|notice)[^/]*$"
_NEAR = pa.list_(
    pa.struct(
        [("licence", pa.string()), ("product", pa.float64()), ("square", pa.float64()), ("titled", pa.bool_()), ("others", pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())])))]
    )
)


def templates() -> dict[str, tuple[str, ...]]:
    """Notices, file headers and full texts by SPDX identifier."""
    full = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in files("linkrank.llm").joinpath("licences").iterdir() if f.name.endswith(".txt")}
    # But for its name, one section and the preamble, this is the text of the GPL.
    full["AGPL-3.0"] = re.sub(r"(?i)(?<!affero )(general\s+public\s+license)", r"Affero \1", full["GPL-3.0"])
    return {name: TEMPLATES.get(name, ()) + ((full[name],) if name in full else ()) for name in TEMPLATES.keys() | full.keys()}


def _tokens(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _pieces(html: Column) -> Column:
    """The text between tags, without scripts, styles and comments; the title comes with the rest."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", "<>")
    return F.filter(F.transform(F.split(bare, "<[^>]*>"), lambda x: F.trim(x)), lambda x: x != "")


def page_path(url: Column) -> Column:
    """Host and path of an address, without scheme, query and fragment."""
    return F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"[?#].*$", "")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many pieces each word stands; the empty word counts all pieces."""
    for batch in batches:
        counts: Counter[str] = Counter()
        for texts in batch.column("pieces").to_pylist():
            counts[""] += len(texts or ())
            for text in texts or ():
                counts.update(set(_tokens(text)))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def notices(pages: DataFrame) -> DataFrame:
    """``(page_id, path, licence, similarity, titled)`` of every page; no notice gives a null licence.

    ``titled`` tells whether the page's title is the notice.  Besides its pieces, a page's
    whole text is compared, as a licence may be cut into many pieces.
    """
    scratch = Scratch()
    models = sorted((name, Counter(_tokens(text))) for name, texts in templates().items() for text in texts)
    names = [name for name, _ in models]
    index = {t: i for i, t in enumerate(sorted({t for _, words in models for t in words}))}
    counted = pages.select(_pieces(F.col("html")).alias("pieces")).mapInArrow(_count_words, "word string, n long")
    counts = scratch.cut(counted.groupBy("word").agg(F.sum("n").alias("n")))
    known = {r.word: r.n for r in counts.where(F.col("word").isin("", *index)).collect()}
    total = known.get("", 0)
    weights = np.array([math.log((total + 2) / (known.get(t, 0) + 1)) for t in index])
    # No word outside the templates weighs less than this.
    least = math.log((total + 2) / ((counts.where(~F.col("word").isin("", *index)).agg(F.max("n")).first()[0] or 0) + 1))
    vectors = np.zeros((len(index), len(models)))
    for k, (_, words) in enumerate(models):
        at = [index[t] for t in words]
        vectors[at, k] = np.array(list(words.values())) * weights[at]
    vectors /= np.maximum(np.sqrt((vectors**2).sum(axis=0)), 1e-300)

    def match(tokens: list[str], titled: bool) -> dict | None:
        """The nearest template, unless the words outside the templates rule it out at their least weight."""
        own = Counter(tokens)
        shared = list(own.keys() & index.keys())
        if not shared:
            return None
        at = [index[t] for t in shared]
        numbers = np.array([own[t] for t in shared])
        values = numbers * weights[at]
        products = values @ vectors[at]
        best = int(products.argmax())
        square = float(values @ values)
        others = sum(n * n for n in own.values()) - int(numbers @ numbers)
        if products[best] < (SIMILAR - 1e-9) * math.sqrt(square + others * least * least):
            return None
        rest = sorted((t, n) for t, n in own.items() if t not in index)
        return {"licence": names[best], "product": float(products[best]), "square": square, "titled": titled, "others": [{"word": t, "n": n} for t, n in rest]}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for texts, title in zip(batch.column("pieces").to_pylist(), batch.column("title").to_pylist()):
                pieces = [_tokens(x) for x in texts or ()]
                found = [match(x, False) for x in pieces] + [match([t for x in pieces for t in x], False), match(_tokens(title or ""), True)]
                near.append([x for x in found if x])
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("path"), pa.array(near, _NEAR)], ["page_id", "path", "near"])

    title = F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1)
    rows = pages.select("page_id", page_path(F.col("url")).alias("path"), _pieces(F.col("html")).alias("pieces"), title.alias("title"))
    scanned = rows.mapInArrow(
        scan, "page_id long, path string, near array<struct<licence string, product double, square double, titled boolean, others array<struct<word string, n long>>>>"
    )
    scanned = scratch.cut(scanned.withColumn("row", F.monotonically_increasing_id()))

    # Texts recur on many pages, so the weights of their other words are summed once for each text.
    near = scanned.select("row", F.explode("near").alias("x")).select("row", "x.*")
    texts = near.where(F.size("others") > 0).select("others").distinct()
    weight = F.col("o.n") * F.log((total + 2) / (F.col("c.n") + 1))
    words = texts.select("others", F.explode("others").alias("o")).join(counts.alias("c"), F.col("o.word") == F.col("c.word"))
    squares = words.groupBy("others").agg(F.sum(weight * weight).alias("rest"))
    complete = near.where(F.size("others") == 0).withColumn("rest", F.lit(0.0))
    weighed = complete.unionByName(near.join(squares, "others"))
    alike = weighed.withColumn("similarity", F.col("product") / F.sqrt(F.col("square") + F.col("rest"))).where(F.col("similarity") >= SIMILAR)
    best = alike.groupBy("row").agg(F.max(F.struct("similarity", "licence")).alias("best"), F.max("titled").alias("titled"))
    found = scanned.drop("near").join(best, "row", "left")
    result = scratch.cut(found.select("page_id", "path", "best.licence", "best.similarity", F.coalesce("titled", F.lit(False)).alias("titled")))
    scratch.close(result)
    return result


def scan_licences(found: DataFrame) -> DataFrame:
    """``(page_id, path, licence, similarity, inherited_from)`` from the rows of ``notices``.

    ``inherited_from`` is the directory whose licence a page without a notice takes,
    null for a page's own.  Of several licences stated for a directory the most
    frequent holds, then the first by name.  Every row is kept; only its path decides what
    it inherits, so pages with equal ids or none keep apart.
    """
    directory = F.regexp_extract("path", r"^(.*/)[^/]*$", 1)
    speaks = found.where(F.col("licence").isNotNull() & (F.col("titled") | F.col("path").rlike(LICENCE_FILE))).select(directory.alias("directory"), "licence")
    stated = speaks.where("directory != ''").groupBy("directory", "licence").count()
    stated = stated.groupBy("directory").agg(F.min_by("licence", F.struct(-F.col("count"), "licence")).alias("above"))
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    open_pages = found.where(F.col("licence").isNull() & F.col("path").contains("/")).select("path").distinct().select("path", F.explode(above).alias("directory"))
    nearest = open_pages.join(stated, "directory").groupBy("path").agg(F.max_by(F.struct("directory", "above"), F.length("directory")).alias("near"))
    return found.join(nearest, "path", "left").select(
        "page_id",
        "path",
        F.coalesce("licence", "near.above").alias("licence"),
        F.when(F.col("licence").isNotNull(), F.col("similarity")).alias("similarity"),
        F.when(F.col("licence").isNull(), F.col("near.directory")).alias("inherited_from"),
    )
