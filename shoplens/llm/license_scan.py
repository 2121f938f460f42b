"""Licences of documents, from notices in their text or from the folders above them.

A licence file is compared as a whole with full licence texts and with the usual notices, any other
document by its block from the first to the last line that mentions a licence. Texts become TF-IDF
vectors, and the largest cosine names the licence. Where no block is close, single lines are
compared. A document without a notice of its own inherits the licence of the nearest folder above its
path that has a licence file. A claim of copyright counts only where there is no licence.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GPL_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0}
General Public License as published by the Free Software Foundation; either version {1} of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} General Public License for more details."""
# (licence, how a notice of it reads)
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
and limitations under the License."""),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-2-Clause", "Distributed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Distributed under the BSD 3-Clause License"),
    ("ISC", "Released under the ISC License"),
    ("Unlicense", "Released into the public domain under the Unlicense"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("GPL-2.0", GPL_HEADER.format("", 2)),
    ("GPL-3.0", GPL_HEADER.format("", 3)),
    ("LGPL-3.0", GPL_HEADER.format("Lesser", 3)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]
CLAIMED, CLAIM = "Proprietary", "Copyright. All rights reserved"
NOTICE = r"(?i)licen[sc]e|copyright|all rights reserved|spdx|permission is hereby|redistribution|warrant|public domain"
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[sc]e|copying)[^/]*$"
MIN_COSINE = 0.5
MIN_BLOCK_COSINE = 0.8  # long texts share many plain words
MIN_TEXT_COSINE = 0.9  # a licence text with a name and a year filled in, but without anything else

TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"


def _terms(text: str) -> Counter:
    return Counter(re.findall(TERM, text.lower()))


def _references() -> list[tuple[str, bool, Counter]]:
    """Each licence's full text, notices and identifier, as term counts, and whether it is the full text."""
    full = [(file.stem, _terms(file.read_text("utf-8"))) for file in sorted((Path(__file__).parent / "licences").glob("*.txt"))]
    # the Creative Commons texts differ in the terms that they are named for
    plain = Counter({t: n for t, n in dict(full)["CC-BY-SA-4.0"].items() if t not in ("sharealike", "sa")})
    full += [("CC-BY-4.0", plain), ("CC-BY-NC-4.0", plain + Counter(noncommercial=15, nc=2))]
    names = sorted({name for name, _ in full})
    return [(name, True, terms) for name, terms in full] + [(name, False, _terms(notice)) for name, notice in NOTICES] + [
        (name, False, _terms(f"SPDX-License-Identifier: {name}")) for name in names]


def _vectors(spark: SparkSession) -> tuple[DataFrame, DataFrame, float]:
    """Weights of terms, unit vectors of the licences (``reference``, ``licence``, ``full``, ``term``, ``value``) and the weight of other terms."""
    references = [*_references(), (CLAIMED, False, _terms(CLAIM))]
    # rare words count more; how rare follows from the licences, which every corpus shares
    seen = Counter(term for _, _, terms in references for term in terms)
    weights = {term: log((1 + len(references)) / n) for term, n in seen.items()}
    rows = []
    for i, (name, full, terms) in enumerate(references):
        norm = sqrt(sum((n * weights[term]) ** 2 for term, n in terms.items()))
        rows += [(i, name, full, term, n * weights[term] / norm) for term, n in terms.items()]
    return (
        spark.createDataFrame(list(weights.items()), "term string, weight double"),
        spark.createDataFrame(rows, "reference int, licence string, full boolean, term string, value double"),
        log(1 + len(references)),
    )


def _closest(blocks: DataFrame) -> DataFrame:
    """For each ``block`` with a ``_text``, the ``best`` licence, if one is close. Repeated blocks count as one."""
    weights, vectors, unknown = _vectors(blocks.sparkSession)
    terms = (
        blocks.select("block", F.explode(F.regexp_extract_all(F.lower("_text"), F.lit(TERM), F.lit(0))).alias("term"))
        .groupBy("block", "term").agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(weights), "term", "left")
        .select("block", "term", (F.col("n") * F.coalesce("weight", F.lit(unknown))).alias("x"))
    )
    norms = terms.groupBy("block").agg(F.sqrt(F.sum(F.col("x") ** 2)).alias("norm"))
    dots = terms.join(F.broadcast(vectors), "term").groupBy("block", "reference", "licence", "full").agg(F.sum(F.col("x") * F.col("value")).alias("dot"))
    near = dots.join(norms, "block").withColumn("cosine", F.round(F.col("dot") / F.col("norm"), 12)).where(F.col("cosine") >= MIN_COSINE)
    return near.groupBy("block").agg(
        F.min(F.struct((F.col("licence") == CLAIMED).alias("claimed"), (-F.col("cosine")).alias("far"), "licence", "full")).alias("best"))


def notices(docs: DataFrame) -> DataFrame:
    """The best licence (``own``, ``own_cosine``) of each ``key`` with a notice, from rows of ``key``, ``path`` and ``_text``.

    ``is_text`` says whether the whole document is a licence text and nothing else.
    """
    file = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    lines = docs.where(F.col("_text").rlike(NOTICE)).select("key", "_text", file.alias("file"), F.split("_text", "\n").alias("lines")).withColumn(
        "places", F.array_compact(F.transform("lines", lambda line, i: F.when(line.rlike(NOTICE), i))))
    first, last = F.array_min("places"), F.array_max("places")
    block = F.when(F.col("file"), F.col("_text")).otherwise(F.array_join(F.slice("lines", first + 1, last - first + 1), "\n"))
    single = F.array_distinct(F.transform("places", lambda i: F.get("lines", i)))
    blocks = lines.select("key", F.explode(F.concat(
        F.array(F.struct(F.lit(False).alias("single"), F.lit(False).alias("whole"), block.alias("_text")),
                F.struct(F.lit(False).alias("single"), F.lit(True).alias("whole"), F.col("_text").alias("_text"))),
        F.transform(single, lambda line: F.struct(F.lit(True).alias("single"), F.lit(False).alias("whole"), line.alias("_text"))),
    )).alias("part")).select("key", "part.*").withColumn("block", F.xxhash64("_text"))
    found = blocks.select("key", "single", "whole", "block").distinct().join(_closest(blocks), "block").where(
        F.when(F.col("whole"), F.col("best.full") & (F.col("best.far") <= -MIN_TEXT_COSINE)).otherwise(
            F.col("single") | (~F.col("best.claimed") & (F.col("best.far") <= -MIN_BLOCK_COSINE))))
    return found.groupBy("key").agg(
        F.min(F.struct("best.claimed", "single", "whole", "best.far", "best.licence")).alias("best"), F.max("whole").alias("is_text"),
    ).select("key", F.col("best.licence").alias("own"), (-F.col("best.far")).alias("own_cosine"), "is_text")


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "path",
                  files_by_text: bool = False) -> DataFrame:
    """Per document: ``key``, ``licence``, ``cosine`` and ``inherited_from``, the folder it comes from.

    A file whose name says that it is a licence covers its folder and those below, except where a
    nearer one does. With ``files_by_text``, for documents whose names say nothing, so does one that is a
    full licence text and nothing else. Equal cosines go to the licence first in the alphabet. A null or empty text
    has no notice and may inherit; a null path inherits nothing. Documents without either have a
    null licence. A mere claim of copyright gives way to an inherited licence. Rows that repeat a key share the best notice among them. Other columns are not read.
    """
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("_text"), F.col(path).alias("path"))
    found = notices(named)
    own = found.drop("is_text")
    paths = named.select("key", "path")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    licence_file = F.col("path").rlike(LICENCE_FILE)
    files = (
        paths.join(found, "key").where(licence_file | F.col("is_text") if files_by_text else licence_file)
        .where("path IS NOT NULL").groupBy(folder.alias("folder")).agg(F.min(F.struct("own", "own_cosine")).alias("file"))
    )
    steps = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    inherited = (
        paths.where("path IS NOT NULL").distinct().select("key", "path", F.explode(F.array_distinct(above)).alias("folder"))
        .join(files, "folder").groupBy("key", "path")
        .agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "file")).alias("nearest"))
        .select(F.col("key").alias("_key"), F.col("path").alias("_path"), "nearest.folder", "nearest.file")
    )
    rows = paths.join(own, "key", "left").join(
        inherited, F.col("key").eqNullSafe(F.col("_key")) & (F.col("path") == F.col("_path")), "left")
    mine = F.col("own").isNotNull() & ((F.col("own") != CLAIMED) | F.col("folder").isNull())
    return rows.select(
        F.col("key").alias(key),
        F.when(mine, F.col("own")).otherwise(F.col("file.own")).alias("licence"),
        F.when(mine, F.col("own_cosine")).otherwise(F.col("file.own_cosine")).alias("cosine"),
        F.when(~mine, F.col("folder")).alias("inherited_from"),
    )
