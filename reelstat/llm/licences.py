"""Licence notices in documents, by similarity to known texts.

Texts are normalised to lower-case words, so line breaks and comment signs do
not matter, and windows of words are compared with licence templates by the
Dice coefficient of their word pairs. A text without any of a template's longest
pairs cannot be that similar, which leaves few texts to look into. Everything
is DataFrame expressions and joins.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.scratch import Scratch
from reelstat.sources.tables import read_table

MIN_DICE = 0.8

_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_3 = _BSD_2 + (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. '
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_GNU = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_GNU_ONLY = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License version {} as published by the Free Software Foundation."
_GNU_LICENCES = [("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"), ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"), ("AGPL-3.0", "program", "Affero General", "3")]

#: Notices by which works refer to their licence, and the texts of licences.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    # The first sentence alone does not tell which of the BSD licences it is; the clauses after it do.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-2-Clause", _BSD_2 + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_3),
    ("BSD-3-Clause", _BSD_3 + _BSD_DISCLAIMER),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((licence, notice.format(*names)) for licence, *names in _GNU_LICENCES for notice in (_GNU, _GNU_ONLY)),
    *((text.name.removesuffix(".txt"), text.read_text("utf-8")) for text in sorted(files("reelstat.llm").joinpath("licence_texts").iterdir(), key=lambda text: text.name)),
]


#: So many units are as many shared pairs as a template has; a window never needs more.
FRAME = 1_000_000
#: A word with the signs after it.
WORD = r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"


def word_pairs(text: Column) -> Column:
    """The neighbouring words of a text in order, as hashes; empty for fewer than two words."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda one, other: F.xxhash64(one, other))


def _telling_pairs(templates: DataFrame, min_dice: float) -> list[int]:
    """Word pairs of which every text has one that is as similar to a template as ``min_dice``.

    Such a text lacks fewer than a given share of the template's pairs, so one
    more than that many are enough; those with the longest words are rarest.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower("template"), r"[^\p{L}\p{N}]+", " ")), " ")
    pairs = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda one, other: F.struct(F.length(one) + F.length(other), F.xxhash64(one, other).alias("pair")))
    longest = F.sort_array(F.array_distinct(pairs), asc=False)["pair"]
    needed = F.ceil(F.size(longest) * min_dice / (2 - min_dice) - 1e-9)
    chosen = templates.select(F.explode(F.slice(longest, 1, (F.size(longest) - needed + 1).cast("int"))).alias("pair"))
    return [row["pair"] for row in chosen.distinct().collect()]


def licence_notices(docs: DataFrame, templates: DataFrame, min_dice: float = MIN_DICE) -> DataFrame:
    """``doc_id, line, notice, licence, score`` for every passage that resembles a licence text.

    ``templates`` has the columns ``licence`` and ``template``; it is a list
    kept by hand and so small enough to be broadcast. ``line`` is the one where
    the notice begins, counted from 0. Of overlapping passages the one with
    the most in common beyond what is asked for counts, ties going to the first
    name. Null and empty texts have no notices, and further columns are not read.
    """
    known = templates.select("licence", F.xxhash64("licence", "template").alias("template"), word_pairs(F.col("template")).alias("pairs"))
    known = known.withColumn("template_size", F.size("pairs")).withColumn("pairs", F.array_distinct("pairs")).where("template_size > 0")
    telling = F.lit(_telling_pairs(templates, min_dice)).cast("array<bigint>")
    likely = docs.select("doc_id", "text").where(F.arrays_overlap(word_pairs(F.col("text")), telling))
    likely = Scratch(docs.sparkSession, "licences").store(likely, "likely")

    shared = likely.select("doc_id", F.posexplode(word_pairs(F.col("text"))).alias("at", "pair")).join(
        F.broadcast(known.select("licence", "template", "template_size", F.explode("pairs").alias("pair"))), "pair"
    )
    # A window is similar enough if 2 * common - min_dice * length >= min_dice * template_size. The left side is a
    # difference of running totals, so the best start for each end is the one with the smallest total before it.
    group = Window.partitionBy("doc_id", "template")
    shared = shared.withColumn("hits", F.count("*").over(group)).where(F.col("hits") >= min_dice / (2 - min_dice) * F.col("template_size") - 1e-9)
    shared = shared.withColumn("rank", F.row_number().over(group.orderBy("at"))).withColumn("total", 2 * F.col("rank") - min_dice * F.col("at"))
    shared = shared.withColumn("place", F.floor(F.col("rank").cast("long") * FRAME / F.col("template_size")))
    start = F.min(F.struct("total", "rank", "at")).over(group.orderBy("place").rangeBetween(2 - FRAME, 0))
    size = F.col("at") - F.col("start.at") + 1
    common = F.col("rank") - F.col("start.rank") + 1
    margin = F.round(2 * common - min_dice * (size + F.col("template_size")), 6)
    windows = shared.withColumn("start", start).select("doc_id", (-margin).alias("order"), "licence", F.col("start.at").alias("first"), F.col("at").alias("last"), "template")
    windows = windows.where("order <= 0").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("order", "licence", "first", "last", "template"))).alias("found"))
    # Neighbouring windows may share no pair, but two notices never share a word.
    overlaps = lambda one, other: (one["first"] <= other["last"] + 1) & (other["first"] <= one["last"] + 1)
    apart = F.aggregate(
        "found",
        F.slice("found", 1, 0),
        lambda chosen, new: F.when(F.exists(chosen, lambda old: overlaps(old, new)), chosen).otherwise(F.concat(chosen, F.array(new))),
    )
    chosen = windows.select("doc_id", F.inline(apart)).join(F.broadcast(known.select("template", "pairs")), "template")

    words = likely.select("doc_id", F.regexp_extract("text", r"^[^\p{L}\p{N}]*", 0).alias("ahead"), F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    passage = F.array_join(F.slice("words", F.col("first") + 1, F.col("last") - F.col("first") + 1), "")
    notice = F.concat(passage, F.regexp_extract(F.get("words", F.col("last") + 1), r"^\S+", 0))
    line = F.regexp_count(F.concat("ahead", F.array_join(F.slice("words", F.lit(1), F.col("first")), "")), F.lit("\n"))
    placed = chosen.join(words, "doc_id").select("doc_id", line.alias("line"), notice.alias("notice"), "licence", "pairs")
    own = F.array_distinct(word_pairs(F.col("notice")))
    score = 2 * F.size(F.array_intersect(own, F.col("pairs"))) / (F.size(own) + F.size("pairs"))
    return placed.withColumn("score", score).where(F.col("score") >= min_dice).drop("pairs")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents with the licence it stands for."""
    templates = spark.createDataFrame(TEMPLATES, "licence string, template string")
    return licence_notices(read_table(spark, tables_dir, "documents"), templates)
