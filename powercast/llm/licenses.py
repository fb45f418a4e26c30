"""Find licence notices by comparing passages with licence templates.

Texts and templates are normalised alike (lower case, letters and digits only)
and compared by the Dice coefficient of their sets of word bigrams.  Line breaks
and comment signs play no part: each template is laid over the text wherever
they share one of a few anchor words, without which no passage can reach it, in
windows of about the template's length.  Size bounds spare most comparisons: if
the widest window shares too few bigrams, no narrower one can match.  Long texts
are compared in stretches, each distinct one once, so that a notice repeated all
over a text costs little.  Everything happens inside the row, in Spark's own
expressions: no shuffle and no Python.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powercast.llm.columns import let, unused

#: Licence notices as they stand in files and pages.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "This work is dedicated to the public domain under Creative Commons CC0 1.0 Universal.",
    ),
}
for _name, _title, _versions in (("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")),
                                 ("AGPL", "Affero General", ("3",))):
    for _version in _versions:
        TEMPLATES[f"{_name}-{_version if '.' in _version else _version + '.0'}"] = (
            f"This work is licensed under the GNU {_title} Public License, version {_version}.",
            f"GNU {_title} Public License, version {_version}",
            f"This program is free software: you can redistribute it and/or modify it under the terms of "
            f"the GNU {_title} Public License as published by the Free Software Foundation, either version "
            f"{_version} of the License, or (at your option) any later version.")
for _name, _title in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version, _area in (("4.0", "International"), ("3.0", "Unported")):
        TEMPLATES[f"CC-{_name}-{_version}"] = (
            f"Licensed under CC {_name} {_version}.",
            f"This work is licensed under a Creative Commons {_title} {_version} {_area} License.")

#: Words compared at a time; some around them are looked at too.
STRETCH = 512

#: Frequent words that make poor anchors.
COMMON = frozenset("a and any are as at be by following for free in is it may not of or other "
                   "permitted person that the this to under use with without work you".split())


def normal_words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def bigrams(words: list[str]) -> list[str]:
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def anchor_words(templates: list[list[str]], least: float) -> list[str]:
    """Words of which every passage that reaches ``least`` has at least one.

    A match shares at least ``least * b / (2 - least)`` of a template's ``b``
    bigrams, so among any more than ``b`` less that many is a shared one.
    Words are taken, rare ones first, until they stand in enough bigrams.
    """
    chosen: set[str] = set()
    for grams in templates:
        spare = len(grams) - least * len(grams) / (2 - least)
        words = {w for g in grams for w in g.split()}
        for word in sorted(words, key=lambda w: (w not in chosen, w in COMMON, -len(w), w)):
            if sum(any(w in chosen for w in g.split()) for g in grams) > spare:
                break
            chosen.add(word)
    return sorted(chosen)


def _grams(words: Column) -> Column:
    """The set of bigrams of an array of words."""
    return F.array_distinct(F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b)))


def _stretches(size: int, least: float) -> list[int]:
    """By how many words a window may be longer or shorter than a template of ``size`` bigrams."""
    most, steps = int(size * (2 - least) / least) - size, [0]
    step = 1
    while step <= most:
        steps += [step, -step]
        step += max(1, step // 2)
    return [d for d in steps if size + d >= size * least / (2 - least)]


def scan_licenses(docs: DataFrame, templates=TEMPLATES, least: float = 0.8,
                  text: str = "text") -> DataFrame:
    """``docs`` with ``licenses``: the licences found, each once, the most similar first.

    An entry has ``license`` and ``dice``, its best coefficient in the text;
    equal ones stand in order of name.  A passage must have the numbers of the
    template, which tell versions apart, and where passages overlap, only the
    most similar licence counts.  Null and empty texts have an empty list.  Texts
    are read whole, however long.  If ``docs`` has a column ``licenses``, the new
    one gets an underscore.  Repeated rows each get their result.
    """
    name_of_result = unused(docs, "licenses")
    none = F.expr("cast(array() as array<struct<license:string,dice:double>>)")
    known = [(name, normal_words(t)) for name, texts in templates.items() for t in texts]
    known = [(name, words) for name, words in known if len(words) > 1]
    if not known:
        return docs.select("*", none.alias(name_of_result))
    rows, anchors = [], set()
    for name, words in known:
        grams = bigrams(words)
        own = anchor_words([grams], least)
        anchors.update(own)
        stretches = _stretches(len(grams), least)
        rows.append({"license": name, "grams": grams, "numbers": sorted({w for w in words if w.isdecimal()}),
                     "size": len(words), "places": [{"word": w, "at": i} for i, w in enumerate(words) if w in own],
                     "stretches": stretches, "widest": max(stretches), "shared": len(grams) * least / (2 - least)})
    table = F.from_json(F.lit(json.dumps(rows)),
        "array<struct<license string, grams array<string>, numbers array<string>, size int, "
        "places array<struct<word string, at int>>, stretches array<int>, widest int, shared double>>")
    reach = 2 * max(r["size"] + r["widest"] for r in rows)

    def promising(words: Column, t: Column, s: Column) -> Column:
        """Whether the widest window around a start has the numbers and enough bigrams of the template."""
        begin = F.greatest(s - t["widest"], F.lit(0))
        around = F.slice(words, begin + 1, F.greatest(s + t["size"] + t["widest"] - begin, F.lit(0)))
        return let(around, lambda w: (F.size(F.array_except(t["numbers"], w)) == 0)
                   & (F.size(F.array_intersect(_grams(w), t["grams"])) >= t["shared"] - 1e-9))

    def windows(words: Column, t: Column, hits: Column) -> Column:
        """Begin and end of the passages to compare with a template."""
        starts = F.array_distinct(F.flatten(F.transform(hits, lambda h: F.transform(
            F.filter(t["places"], lambda p: p["word"] == h["word"]), lambda p: h["at"] - p["at"]))))
        starts = F.filter(starts, lambda s: promising(words, t, s))
        return F.array_distinct(F.flatten(F.transform(starts, lambda s: F.flatten(F.transform(
            t["stretches"], lambda d: F.array(
                F.struct(F.greatest(s, F.lit(0)).alias("begin"), (s + t["size"] + d).alias("end")),
                F.struct(F.greatest(s - d, F.lit(0)).alias("begin"), (s + t["size"]).alias("end"))))))))

    def compared(words: Column, t: Column, w: Column) -> Column:
        passage = F.slice(words, w["begin"] + 1, F.greatest(w["end"] - w["begin"], F.lit(0)))
        return let(_grams(passage), lambda grams: F.struct(
            F.when(F.size(F.array_except(t["numbers"], passage)) == 0,
                   2.0 * F.size(F.array_intersect(grams, t["grams"])) / (F.size(grams) + F.size(t["grams"])))
            .otherwise(0.0).alias("dice"), t["license"].alias("license"), w["begin"].alias("begin"), w["end"].alias("end")))

    def found(words: Column) -> Column:
        hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                        lambda h: h["word"].isin(sorted(anchors)))
        return let(hits, lambda some: F.filter(F.flatten(F.transform(table, lambda t: F.transform(
            windows(words, t, some), lambda w: compared(words, t, w)))), lambda m: m["dice"] >= least))

    def unrivalled(matches: Column) -> Column:
        """Matches that no more similar licence overlaps."""
        return F.filter(matches, lambda m: ~F.exists(matches, lambda o: (
            (o["license"] != m["license"]) & (o["dice"] > m["dice"]) & (o["begin"] < m["end"]) & (m["begin"] < o["end"]))))

    def in_stretches(words: Column) -> Column:
        """Matches of the whole text; each belongs to the stretch in which it begins."""
        parts = F.array_distinct(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(STRETCH)), lambda s: F.struct(
                F.slice(words, F.greatest(s - reach, F.lit(0)) + 1, STRETCH + 2 * reach).alias("words"),
                F.least(s, F.lit(reach)).alias("own"))))
        return F.flatten(F.transform(parts, lambda part: F.filter(
            let(found(part["words"]), unrivalled),
            lambda m: (m["begin"] >= part["own"]) & (m["begin"] < part["own"] + STRETCH))))

    def ranked(kept: Column) -> Column:
        return F.transform(F.array_sort(F.transform(
            F.array_distinct(F.transform(kept, lambda m: m["license"])), lambda name: F.struct(
                (-F.array_max(F.transform(F.filter(kept, lambda m: m["license"] == name), lambda m: m["dice"])))
                .alias("less"), name.alias("license")))),
            lambda m: F.struct(m["license"].alias("license"), (-m["less"]).alias("dice")))

    body = F.col(text)
    plain = F.split(F.trim(F.regexp_replace(F.lower(body), r"(?U)[\W_]+", " ")), " ")
    anchored = let(F.lower(body), lambda p: reduce(or_, [p.contains(w) for w in sorted(anchors)]))
    return docs.select("*", F.when(anchored, let(plain, lambda words: let(in_stretches(words), ranked)))
                       .otherwise(none).alias(name_of_result))
