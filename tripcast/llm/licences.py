"""Find licence notices and licence texts in documents.

Passages of a text are compared with templates by the Dice coefficient of their sets of word bigrams.  The templates are
notices and, for full licence texts, a clause that only that licence holds.  Passages are of two kinds.

*Lines and paragraphs.*  Two sets can only reach the threshold if their sizes are close, so each template is listed under
every size that could match it, and passages look up their own size.

*Windows.*  A notice may also stand within a longer line or be wrapped over several.  So the words of a text are cut into
overlapping stretches, and wherever a stretch shares a telling pair of words with a template, the window of the
template's length that lines the pair up is compared, too.

A match shares at least two thirds of a template's bigrams at the usual threshold.  The telling words are chosen so that
more than the remaining third of the bigrams of every template hold one of them.  Every match holds such a pair, and texts
without any telling word are put aside before they are cut into words.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Notices by which authors put a text under a licence, by SPDX identifier, and clauses of the full licence texts.
#: The pairs of words in the third column tell a licence from others with nearly the same wording.
NOTICES = (
    ("MIT", "Released under the MIT License.", ()),
    ("MIT", "Licensed under the MIT License.", ()),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:", ()),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.", ()),
    # The three-clause licence holds the two-clause one.
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:", ()),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission.", ()),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", ()),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ()),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); "
                   "you may not use this file except in compliance with the License.", ()),
    ("Apache-2.0", "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, "
                   "worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare "
                   "Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such "
                   "Derivative Works in Source or Object form.", ()),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version.", ("gnu general", "version 2")),
    ("GPL-2.0", "This License applies to any program or other work which contains a notice placed by the copyright holder "
                "saying it may be distributed under the terms of this General Public License.",
     ("license applies", "this general")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", ("gnu general", "version 3")),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version.", ("gnu general", "version 3")),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
     ("gnu general",)),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the "
                 "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                 "License, or (at your option) any later version.", ("gnu lesser", "version 2")),
    ("LGPL-2.1", "This License Agreement applies to any software library or other program which contains a notice placed by "
                 "the copyright holder or other authorized party saying it may be distributed under the terms of this Lesser "
                 "General Public License", ("this lesser",)),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version.", ("gnu lesser", "version 3")),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
                 "the GNU General Public License, supplemented by the additional permissions listed below.", ("gnu lesser",)),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version.", ("gnu affero", "version 3")),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
                 "specifically designed to ensure cooperation with the community in the case of network server software.",
     ("gnu affero",)),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", ()),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", ("attribution 4",)),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
     ("attribution sharealike",)),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
     ("noncommercial 4",)),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work.", ()),
    ("CC0-1.0", "To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby overtly, "
                "fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's "
                "Copyright and Related Rights and associated claims and causes of action", ()),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ()),
    ("MPL-2.0", "Covered Software is provided under this License on an \"as is\" basis, without warranty of any kind, either "
                "expressed, implied, or statutory, including, without limitation, warranties that the Covered Software is free "
                "of defects, merchantable, fit for a particular purpose or non-infringing.", ("covered software",)),
)

#: Words too frequent in any English text to tell a licence.
FREQUENT = frozenset("a all an and any are as at be by can for form found from in is it may of on or other subject such that "
                     "the this to under use used with without work you".split())


def normal_words(text: Column) -> Column:
    """Lower-case words without punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words: Column) -> Column:
    """The distinct neighbouring pairs of words; a single word counts as a pair."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.least(F.size(words), F.lit(1)))))


def telling_words(templates: list[Row], threshold: float) -> list[str]:
    """A few words such that every passage that matches some template shares a pair with it that holds one of them."""
    telling: set[str] = set()
    for row in sorted(templates, key=lambda r: (len(r.template), r.template)):
        shared = math.ceil(len(row.template) * threshold / (2 - threshold) - 1e-9)
        while len(left := [pair.split(" ") for pair in row.template if telling.isdisjoint(pair.split(" "))]) >= shared:
            counts = Counter(word for pair in left for word in set(pair))
            telling.add(max(counts, key=lambda w: (w not in FREQUENT, counts[w] * min(len(w), 8), w)))
    return sorted(telling)


def holds_any(text: Column, words: list[str]) -> Column:
    """Whether a text holds one of the words in any case.  Longer words may be parts of others; short ones stand alone."""
    long, short = [w for w in words if len(w) > 4], [w for w in words if len(w) <= 4]
    # A word that holds another one is found with it.
    long = [w for w in long if not any(v != w and v in w for v in long)]
    alone = r"(?<![\p{L}\p{N}])(?:" + "|".join(short) + r")(?![\p{L}\p{N}])"

    def holds(lower: Column) -> Column:
        tests = [F.contains(lower, F.lit(w)) for w in long] + ([lower.rlike(alone)] if short else [])
        return reduce(or_, tests, F.lit(False))

    # As the element of an array, the text is put in lower case once, not for each word.
    return F.exists(F.array(F.lower(text)), holds)


def notices(spark) -> DataFrame:
    """The built-in templates: ``licence``, ``text`` and ``needs``, the pairs of words that a match must hold."""
    # Literals rather than local rows: Spark then knows that the list is small and joins it without a shuffle.
    rows = (F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text"),
                     F.array(*map(F.lit, needs)).cast("array<string>").alias("needs")) for name, text, needs in NOTICES)
    return spark.range(1).select(F.inline(F.array(*rows)))


def whole_passages(docs: DataFrame, templates: DataFrame, telling: list[str], threshold: float) -> DataFrame:
    """Lines and paragraphs with the templates of a fitting size."""
    own = F.size("template")
    fitting = F.sequence(F.ceil(own * threshold / (2 - threshold) - 1e-9), F.floor(own * (2 - threshold) / threshold + 1e-9))
    by_size = templates.withColumn("n", F.explode(fitting)).groupBy("n").agg(
        F.collect_list(F.struct("licence", "template", "needs")).alias("candidates"))
    passages = F.array_distinct(F.concat(F.split("text", r"\R"), F.split("text", r"\R\s*\R")))
    found = docs.select("doc_id", F.explode(passages).alias("passage")).where(holds_any(F.col("passage"), telling))
    found = found.select("doc_id", bigrams(normal_words(F.col("passage"))).alias("pairs"))
    return found.withColumn("n", F.size("pairs").cast("long")).join(by_size, "n").select("doc_id", "pairs", F.inline("candidates"))


def aligned_windows(docs: DataFrame, templates: DataFrame, telling: list[str], longest: int) -> DataFrame:
    """Windows of a template's length that share a telling pair of words with it, in the same place."""
    is_telling = lambda a, b: a.isin(telling) | F.coalesce(b.isin(telling), F.lit(False))
    pairs = lambda words: F.filter(
        F.transform(words, lambda w, i: F.struct(w.alias("a"), F.get(words, i + 1).alias("b"), i.alias("at"))),
        lambda p: is_telling(p.a, p.b))
    anchors = templates.select("licence", "template", "needs", F.size("words").alias("n"), F.inline(pairs(F.col("words")))).select(
        "licence", "template", "needs", "n", F.col("at").alias("own_at"), F.concat_ws(" ", "a", "b").alias("pair"))

    # Every window of up to ``longest`` words lies within one stretch, so no row holds more than two such lengths.
    stretches = F.transform(F.sequence(F.lit(0), F.size("words"), F.lit(longest)), lambda i: F.slice("words", i + 1, 2 * longest))
    rows = docs.select("doc_id", normal_words(F.col("text")).alias("words")).select("doc_id", F.explode(stretches).alias("words"))
    rows = rows.select("doc_id", "words", F.inline(pairs(F.col("words")))).withColumn("pair", F.concat_ws(" ", "a", "b"))
    start = F.col("at") - F.col("own_at")
    window = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n") + F.least(start, F.lit(0)))
    return rows.join(anchors, "pair").select("doc_id", bigrams(window).alias("pairs"), "licence", "template", "needs")


def find_licences(docs: DataFrame, templates: DataFrame | None = None, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``licence`` and ``dice`` (of the best passage) of each licence a document carries.

    Documents without a match, null and empty texts, empty tables and empty templates give no row.  Repeated rows give one.
    A document may carry several licences.  Very long texts are compared in stretches.  ``templates`` is a reference list of
    ``licence``, ``text`` and optionally ``needs`` (see :func:`notices`): notices and clauses of up to a few hundred
    words, small enough for the driver.
    """
    templates = templates if templates is not None else notices(docs.sparkSession)
    needs = F.col("needs") if "needs" in templates.columns else F.array().cast("array<string>")
    templates = templates.select("licence", normal_words(F.col("text")).alias("words"), F.coalesce(needs, F.array()).alias("needs"))
    templates = templates.withColumn("template", bigrams(F.col("words"))).where(F.size("template") > 0)
    known = templates.select("template", F.size("words").alias("n")).collect()
    telling = telling_words(known, threshold)
    docs = docs.where(holds_any(F.col("text"), telling)).select("doc_id", "text")

    found = whole_passages(docs, templates, telling, threshold).unionByName(
        aligned_windows(docs, templates, telling, max((row.n for row in known), default=1)))
    dice = 2 * F.size(F.array_intersect("pairs", "template")) / (F.size("pairs") + F.size("template"))
    complete = F.size(F.array_except("needs", "pairs")) == 0
    return (found.where(complete).select("doc_id", "licence", dice.alias("dice")).where(F.col("dice") >= threshold)
            .groupBy("doc_id", "licence").agg(F.max("dice").alias("dice")))
