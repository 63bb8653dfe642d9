"""Detect the licence of every file of a source tree.

Lines, paragraphs and comment blocks of a file, and licence files as a whole,
are compared with licence notices and full licence texts by the cosine of their
TF-IDF vectors. An SPDX tag names the licence by itself. A file without a notice
of its own takes the licence of the nearest directory above it that has a licence
file. Everything is joins on words and directories.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesight.llm.storage import stored
from linesight.operators.sizing import broadcast_if_small

MIN_SIMILARITY = 0.6
MAX_BROADCAST_WORDS = 100_000
# Common words alone resemble a long text, so it is only compared with passages of half its words or more.
_LONG_NOTICE = 20
_LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)([.-][^/]*)?$"
_SPDX_TAG = r"SPDX-License-Identifier:[ \t]*(\(?[\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*\)?)"
_NO_COMMENT = r"(?m)^(?![ \t]*(//|/?\*|#|--|;|%)).*$"
_NO_WORD = r"[^\p{L}\p{N}]+"

# Short notices by which files state their licence: (SPDX identifier, notice).
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
     "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *((f"{short}-{version}", f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
       f"License as published by the Free Software Foundation; either version {number} of the License, or (at your option) any later version.")
      for short, work, name, version, number in [
          ("GPL", "program", "General Public", "1.0", "1"), ("GPL", "program", "General Public", "2.0", "2"),
          ("GPL", "program", "General Public", "3.0", "3"), ("LGPL", "library", "Library General Public", "2.0", "2"),
          ("LGPL", "library", "Lesser General Public", "2.1", "2.1"), ("LGPL", "library", "Lesser General Public", "3.0", "3"),
          ("AGPL", "program", "Affero General Public", "3.0", "3")]),
]


def known_notices() -> list[tuple[str, str]]:
    """The short notices and the full licence texts: (SPDX identifier, text)."""
    texts = sorted(Path(__file__).with_name("license_texts").glob("*.txt"))
    return NOTICES + [(path.stem, path.read_text(encoding="utf-8")) for path in texts]


def file_licenses(files: DataFrame, notices: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The licence of every file: (path, license, similarity, origin).

    ``files`` has path and text, ``notices`` license and text, with any number
    of rows for a licence; other columns are ignored. ``origin`` is 'own' for a notice in the file, 'inherited' for
    that of a directory above, else null. An SPDX tag
    goes before all notices, and a licence file as a whole before its parts; of
    equally similar notices the first by name wins. Repeated rows of a path count as one file and are all
    returned; a null text has no notice and a null path inherits none.
    """
    notice_words = _tf(notices.select(F.struct("license", F.xxhash64("text").alias("text")).alias("id"), "text").distinct())
    n_notices = notices.select("license", "text").distinct().count()
    idf = notice_words.groupBy("word").agg((F.log((n_notices + 1) / (F.count(F.lit(1)) + 1)) + 1).alias("idf"))
    rare = F.lit(n_notices + 1.0)  # words of no notice weigh as if in none
    vectors = notice_words.join(idf, "word").withColumn("weight", F.col("tf") * F.col("idf"))
    least = F.when(F.sum("tf") > _LONG_NOTICE, F.sum("tf") / 2).otherwise(0.0)
    norms = vectors.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), least.alias("least"))
    vectors = vectors.join(norms, "id").select(F.col("id").alias("notice"), "least", "word", "idf", (F.col("weight") / F.col("norm")).alias("share"))
    vectors = broadcast_if_small(stored(vectors, "notices"), MAX_BROADCAST_WORDS)

    # only passages with a word that stands for licences can be similar enough
    telling = r"(?i)licen[sc]|copyright|public domain|permission|SPDX"
    parts = F.array_distinct(F.concat(
        F.split("text", "\n"), F.split("text", r"\n[^\p{L}\p{N}]*\n"),  # lines and paragraphs
        F.split(F.regexp_replace("text", _NO_COMMENT, "\f"), r"\f\s*"), F.regexp_extract_all("text", F.lit(r"(?s)(/\*.*?\*/)"))))
    lines = files.where(F.col("text").rlike(telling)).select("path", F.posexplode(parts).alias("line", "text"))
    whole = files.where(F.col("path").rlike(_LICENSE_FILE)).select("path", F.lit(-1).alias("line"), "text")
    passages = lines.where(F.col("text").rlike(telling)).unionByName(whole)
    words = _tf(passages.select(F.struct("path", "line").alias("id"), "text"))
    known = vectors.select("word", "idf").distinct()
    weighted = words.join(broadcast_if_small(known, MAX_BROADCAST_WORDS), "word", "left")
    weighted = stored(weighted.withColumn("weight", F.col("tf") * F.coalesce("idf", F.log(rare) + 1)), "passage-words")
    norms = weighted.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), F.sum("tf").alias("size"))
    dots = weighted.where("idf is not null").select("id", "word", "weight").join(vectors, "word")
    dots = dots.groupBy("id", "notice", "least").agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
    scored = dots.join(norms, "id").where("size >= least").select(
        "id.path", (F.col("id.line") >= 0).cast("int").alias("rank"), "notice.license", F.round(F.col("dot") / F.col("norm"), 9).alias("similarity"))
    tagged = files.where(F.col("path").isNotNull()).select(
        "path", F.lit(-1).alias("rank"), F.regexp_extract("text", _SPDX_TAG, 1).alias("license"), F.lit(1.0).alias("similarity"))
    scored = scored.where(F.col("similarity") >= min_similarity).unionByName(tagged.where("license <> ''"))
    own = scored.groupBy("path").agg(
        F.min(F.struct("rank", (-F.col("similarity")).alias("order"), "license", "similarity")).alias("own"))
    own = stored(own.select("path", "own.license", "own.similarity"), "own-licenses")

    given = own.where(F.col("path").rlike(_LICENSE_FILE)).groupBy(_directory(F.col("path")).alias("above")).agg(
        F.min(F.struct((-F.col("similarity")).alias("order"), "license", "similarity")).alias("given"))
    directories = files.select(_directory(F.col("path")).alias("directory")).where("directory is not null").distinct()
    nearest = directories.withColumn("above", F.explode(_ancestors(F.col("directory")))).join(given, "above")
    nearest = nearest.groupBy("directory").agg(F.max_by("given", F.length("above")).alias("given"))

    rows = files.select("path", _directory(F.col("path")).alias("directory")).join(own, "path", "left").join(nearest, "directory", "left")
    return rows.select("path", F.coalesce("license", "given.license").alias("license"),
                       F.coalesce("similarity", "given.similarity").alias("similarity"),
                       F.when(F.col("license").isNotNull(), "own").when(F.col("given").isNotNull(), "inherited").alias("origin"))


def _tf(texts: DataFrame) -> DataFrame:
    """How often each word stands in each text: (id, word, tf)."""
    words = texts.select("id", F.explode(F.split(F.lower("text"), _NO_WORD)).alias("word")).where("word <> ''")
    return words.groupBy("id", "word").agg(F.count(F.lit(1)).alias("tf"))


def _directory(path: Column) -> Column:
    """The path up to its last slash, without it; empty at the top."""
    return F.regexp_replace(path, r"(^|/)[^/]*$", "")


def _ancestors(directory: Column) -> Column:
    """A directory and all above it, up to the empty top."""
    parts = F.split(directory, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))
