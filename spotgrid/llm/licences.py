"""Find licence statements in texts by their similarity to templates.

Texts are normalised to lower-case words.  Lines, paragraphs and, anywhere in the text,
stretches as long as a template are compared with it by the Dice coefficient of their sets
of word bigrams.  Whatever reaches the threshold shares a certain number of bigrams with the template,
so only texts that hold as many are looked at closely, and of their lines and paragraphs only
those of a size that can reach it.  Everything is DataFrame code; only statements are shuffled.

Of overlapping statements the one that shares the most bigrams with its template counts, so
a notice is not also reported as a similar licence.

Defined results: null texts and passages of fewer than two words match nothing; repeated
rows count once, and different texts with one id as parts of one document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.\n")
BSD_THIRD = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.\n")
BSD_DISCLAIMER = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
                  "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
                  "PARTICULAR PURPOSE ARE DISCLAIMED.")

#: Public licence notices: name, text.
TEMPLATES = [
    ("MIT", "MIT License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                "or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                 "License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_THIRD + BSD_DISCLAIMER),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "CC0 1.0 Universal."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work."),
    ("All rights reserved", "All rights reserved."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in TEMPLATES} - {"All rights reserved"})]


def bigrams(text: Column) -> Column:
    """array<long>: hashes of a text's pairs of neighbouring words, in order; licence and license are one word."""
    one_spelling = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    words = F.split(F.trim(F.regexp_replace(one_spelling, r"[^\p{L}\p{N}]+", " ")), " ")
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return F.array_compact(pairs)


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def passages(text: Column, grams: Column) -> Column:
    """array<struct<start, length>>: where a text's lines and paragraphs are among its bigrams."""
    parts = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+|\n\s*\n|\n"), F.lit(0))
    breaks = F.array_compact(F.transform(parts, lambda part, i: F.when(
        part.startswith("\n"), F.struct(i.alias("at"), (F.length(part) > 1).alias("blank")))))
    # Of the parts before the k-th break, k are breaks and the others words.
    breaks = F.transform(breaks, lambda b, k: F.struct((b["at"] - k).alias("words"), b.blank.alias("blank")))

    def between(found: Column) -> Column:
        ends = F.concat(F.array(F.lit(0)), found["words"], F.array(F.size(grams) + 1))
        return once(ends, lambda e: F.filter(
            F.zip_with(e, F.slice(e, 2, 1 << 30), lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length"))),
            lambda p: p.length > 0))

    return once(breaks, lambda found: F.concat(between(found), between(F.filter(found, lambda b: b.blank))))


def template_table(spark: SparkSession, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    rows = F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in templates))
    return spark.range(1).select(F.inline(rows))


def licence_matches(docs: DataFrame, templates: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, licence, similarity, passages``: the licences stated in each document.

    ``templates(licence, text)`` is a table of notices, small enough to broadcast.
    """
    # Rounded, as 6 * 0.8 / 1.2 is a little more than 4 in binary fractions.
    ratio = threshold / (2 - threshold)
    least, most = F.ceil(F.round(F.size("grams") * ratio, 6)), F.floor(F.round(F.col("length") / ratio, 6))
    notices = (templates.select("licence", bigrams(F.col("text")).alias("all"))
               .select("licence", F.array_distinct("all").alias("grams"), F.size("all").alias("length"))
               .agg(F.array_distinct(F.flatten(F.collect_list("grams"))).alias("known"),
                    F.collect_list(F.struct("licence", "grams", "length", least.alias("least"), most.alias("most"))).alias("notices")))
    possible = once(F.array_intersect("grams", "known"), lambda held: F.filter(
        "notices", lambda n: F.size(F.array_intersect(n.grams, held)) >= n.least))
    near = (docs.select("doc_id", "text", bigrams(F.col("text")).alias("grams")).crossJoin(F.broadcast(notices))
            .withColumn("possible", possible).where(F.size("possible") > 0)
            .withColumn("passages", passages(F.col("text"), F.col("grams"))))

    def compared(notice: Column, start: Column, length: Column) -> Column:
        def score(passage: Column) -> Column:
            shared = F.size(F.array_intersect(passage, notice.grams))
            return F.struct(shared.alias("shared"), (2 * shared / (F.size(passage) + F.size(notice.grams))).alias("similarity"),
                            notice.licence.alias("licence"), start.alias("start"), (start + length).alias("end"))
        return once(F.array_distinct(F.slice("grams", start, length)), score)

    def statements(notice: Column) -> Column:
        last = F.size("grams") - notice.length + 1
        starts = F.array_distinct(F.array_compact(F.transform("grams", lambda g, i: F.when(
            F.array_contains(notice.grams, g), F.least(i + 1, last)))))
        fitting = F.filter("passages", lambda p: p.length.between(notice.least, notice.most))
        return F.filter(F.concat(
            F.transform(fitting, lambda p: compared(notice, p.start, p.length)),
            F.transform(F.filter(starts, lambda i: i > 0), lambda i: compared(notice, i, notice.length))),
            lambda s: s.similarity >= threshold)

    found = near.select("doc_id", F.xxhash64("text").alias("copy"), F.explode(F.flatten(F.transform("possible", statements))).alias("s"))
    return best_statements(found).groupBy("doc_id", "licence").agg(
        F.max("similarity").alias("similarity"), F.count("*").alias("passages"))


def best_statements(found: DataFrame) -> DataFrame:
    """Of a text's overlapping statements ``s``, those that share the most bigrams with their notices.

    Statements are compared only within a stretch of the text that they cover without a gap.
    """
    def take(taken: Column, s: Column) -> Column:
        overlaps = F.exists(taken, lambda t: (t.start < s.end) & (s.start < t.end))
        return F.when(overlaps, taken).otherwise(F.array_append(taken, s))

    in_order = Window.partitionBy("doc_id", "copy").orderBy("s.start", "s.end")
    covered = F.max("s.end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (found.withColumn("opens", F.coalesce(covered <= F.col("s.start"), F.lit(True)).cast("int"))
                 .withColumn("stretch", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("doc_id", "copy", "stretch").agg(F.sort_array(F.collect_set("s"), asc=False).alias("found")))
    return stretches.select("doc_id", F.inline(F.aggregate("found", F.slice("found", 1, 0), take)))
