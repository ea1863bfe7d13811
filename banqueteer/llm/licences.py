"""Find licence statements in documents by their likeness to templates."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Public licence notices, by SPDX identifier where there is one.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                "(at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions: The above copyright notice and this permission notice shall be "
            "included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", "
            "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
            "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
            "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
            "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
            "OTHER DEALINGS IN THE SOFTWARE."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation, either version 2 of the "
                "License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU Lesser General Public License as published by the Free Software Foundation, either version "
                 "2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 "
                 "of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU Affero General Public License as published by the Free Software Foundation, either version 3 "
                 "of the License, or (at your option) any later version."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
                     "License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives "
                        "4.0 International License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met: 1. Redistributions of source code "
                     "must retain the above copyright notice, this list of conditions and the following "
                     "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
                     "this list of conditions and the following disclaimer in the documentation and/or other "
                     "materials provided with the distribution."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met: 1. Redistributions of source code "
                     "must retain the above copyright notice, this list of conditions and the following "
                     "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
                     "this list of conditions and the following disclaimer in the documentation and/or other "
                     "materials provided with the distribution. 3. Neither the name of the copyright holder nor "
                     "the names of its contributors may be used to endorse or promote products derived from this "
                     "software without specific prior written permission."),
    ("reserved", "All rights reserved."),
)


def word_list(text: Column) -> Column:
    """The words of a text: lower-case runs of letters and digits."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _with(rows: DataFrame, **more: Column) -> DataFrame:
    """``rows`` with more columns. Exploding a single value keeps it computed once; a plain column is worked out at each use."""
    for name, value in more.items():
        rows = rows.select("*", F.explode(F.array(value)).alias(name))
    return rows


def _signs(pairs: list[str], reach: float) -> list[str]:
    """Word pairs of a template, the longest ones, of which every passage that is like it holds one at least."""
    kinds = sorted(set(pairs), key=lambda p: (-len(p), p))
    return kinds[:len(kinds) - math.ceil(reach * len(kinds)) + 1]


def _apart(spots: Column) -> Column:
    """Of ``spots`` that overlap, the one that agrees best; of equal ones a line, then the first name."""
    def add(kept: Column, spot: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        better = F.struct(spot["score"], spot["line"]) > F.struct(last["score"], last["line"])
        return (
            F.when((F.size(kept) == 0) | (spot["begin"] >= last["end"]), F.concat(kept, F.array(spot)))
            .when(better, F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(spot)))
            .otherwise(kept)
        )

    return F.aggregate(F.array_sort(spots), F.filter(spots, lambda x: F.lit(False)), add)


def scan_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text", least: float = 0.8) -> DataFrame:
    """Licence statements in each document: passages with a Dice coefficient of ``least`` or more to a template.

    Passages are the lines, the text as a whole where it has several lines, and
    stretches as long as a template wherever one of its telling word pairs
    occurs. So a statement is also found inside a longer line or wrapped over
    several. The coefficient is taken over different word pairs. It can only reach
    ``least`` if the passage has between ``least`` / (2 - ``least``) and the
    inverse of that times the template's pairs; other templates are passed over.

    Returns ``doc_id``, ``licence``, ``n_passages`` and ``likeness`` (the
    highest), a row for each document and licence found. Where lines and
    stretches overlap, the one counts that shares most word pairs with its
    template, less those that only one of them has. Stretches don't count where
    the whole text states the same licence. Of templates that fit equally well,
    the first name counts. Null and empty texts and passages of one word match
    nothing. Rows that repeat a doc_id count together.
    """
    names = [F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in templates]
    parsed = docs.sparkSession.range(1).select(F.inline(F.array(*names))).select("licence", word_list(F.col("text"))).collect()
    reach = least / (2 - least)
    known, places = [], defaultdict(list)
    for i, (licence, words) in enumerate(parsed):
        pairs = [f"{a} {b}" for a, b in pairwise(words)]
        known.append(F.struct(F.lit(licence).alias("licence"), F.lit(len(words)).alias("length"),
                              F.array(*map(F.lit, dict.fromkeys(pairs))).alias("pairs")))
        signs = set(_signs(pairs, reach))
        for at, pair in enumerate(pairs):
            if pair in signs:
                places[pair].append((i, at))
    known = F.array(*known)
    signs = F.create_map(*(x for pair, at in places.items() for x in (
        F.lit(pair), F.array(*(F.struct(F.lit(i).alias("template"), F.lit(k).alias("at")) for i, k in at)))))
    telling = F.array(*map(F.lit, sorted({max(pair.split(), key=len) for pair in places})))

    def likeness(begin: Column, end: Column, line: bool, among: Column) -> Column:
        """The templates of ``among`` that the words from ``begin`` to ``end`` are like."""
        def compared(own: Column) -> Column:
            n = F.size(own)
            near = F.filter(among, lambda t: n.between(reach * F.size(t["pairs"]), F.size(t["pairs"]) / reach))
            return F.filter(F.transform(near, lambda t: _let(F.size(F.array_intersect(own, t["pairs"])), lambda both: F.struct(
                begin.alias("begin"), t["licence"].alias("licence"), end.alias("end"), F.lit(line).alias("line"),
                (3 * both - n - F.size(t["pairs"])).alias("score"),
                (2.0 * both / (n + F.size(t["pairs"]))).alias("likeness")))), lambda x: x["likeness"] >= least)

        return _let(F.array_distinct(F.slice("pairs", begin + 1, F.greatest(end - begin - 1, F.lit(0)))), compared)

    def best(found: Column) -> Column:
        """The likest of ``found`` as an array of one; empty if there is none."""
        return F.slice(F.array_sort(found, lambda a, b: F.when(a["likeness"] > b["likeness"], -1).when(
            a["likeness"] < b["likeness"], 1).when(a["licence"] < b["licence"], -1).when(
            a["licence"] > b["licence"], 1).otherwise(0)), F.lit(1), F.lit(1))

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    plain = F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "), " ")
    rows = _with(texts.where(F.arrays_overlap(plain, telling)), lines=F.transform(F.split("text", r"\R"), word_list))
    rows = _with(rows.select("doc_id", "lines"), words=F.flatten("lines"))
    n = F.size("words")
    rows = _with(
        rows,
        pairs=F.transform(F.slice("words", F.lit(2), n), lambda word, i: F.concat_ws(" ", F.get("words", i), word)),
        numbers=F.flatten(F.transform("lines", lambda line, i: F.array_repeat(i, F.size(line)))),
    )
    rows = _with(rows, hits=F.filter(F.transform("pairs", lambda p, i: F.when(p.isin(list(places)), i)), lambda i: i.isNotNull()))
    rows = _with(
        rows.where(F.size("hits") > 0),
        begins=F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (F.get("numbers", i) != F.get("numbers", i - 1))),
        # A template's number and the first word of the stretch, in one number each.
        starts=F.array_distinct(F.flatten(F.transform("hits", lambda i: F.transform(
            F.try_element_at(signs, F.get("pairs", i)),
            lambda x: F.shiftleft(x["template"].cast("long"), 32) + F.greatest(i - x["at"], F.lit(0)))))),
    )

    def stretch(start: Column) -> Column:
        template = F.get(known, F.shiftright(start, 32).cast("int"))
        begin = start.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        return likeness(begin, F.least(begin + template["length"], n), False, F.array(template))

    rows = _with(
        rows,
        spots=F.concat(
            F.flatten(F.transform("begins", lambda begin, i: best(likeness(
                begin, F.coalesce(F.get("begins", i + 1), n), True, known)))),
            F.flatten(F.transform("starts", stretch))),
        whole=F.when(F.size("lines") > 1, best(likeness(F.lit(0), n, True, known))).otherwise(F.array()),
    )
    stated = F.get("whole", F.lit(0))["licence"]
    found = F.concat("whole", F.filter(_apart(F.col("spots")), lambda x: x["line"] | ~x["licence"].eqNullSafe(stated)))
    return (
        rows.select("doc_id", F.explode(found).alias("best"))
        .groupBy("doc_id", F.col("best.licence").alias("licence"))
        .agg(F.count("*").alias("n_passages"), F.max("best.likeness").alias("likeness"))
    )
