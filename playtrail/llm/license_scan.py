"""Find license texts in documents with MinHash over overlapping windows.

Texts become hashes of five-word shingles.  Windows of doubling widths slide
over them, each step a quarter of the width, so a license text always lies
whole in a window of its size or about twice as wide.  For each of several
hash orders, the least shingle of a window is a key, and likewise for the
license text.  A key agrees as often as window and text agree in their
shingles: where that is one half, all of ``BANDS`` keys miss once in 256
cases, and texts as long as their window are never missed.  Every match is
confirmed by the exact share of the text's shingles that the window holds.

Notices of fewer than five words have no shingle: they are looked up whole.

Least values of wide windows come from those of narrower ones, so each level
costs less than the one before.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BANDS = 8
# Each band orders the shingle hashes anew by flipping the bits of such a number.
ORDERS = [Random(band).getrandbits(64) - (1 << 63) for band in range(BANDS)]

#: Notices by which works state their license, with SPDX identifiers.
LICENSE_TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either version "
                         "3 of the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]
LICENSES_SCHEMA = "license string, notice string"


def with_values(df: DataFrame, keep: list[str], **values: Column) -> DataFrame:
    """Select ``keep`` and new columns whose values are worked out once per row.

    Spark would otherwise put the expression of an array into every place that
    uses it, also into the function called for each element.  A generator of
    one row keeps them apart.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*(v.alias(k) for k, v in values.items())))))


def with_shingles(df: DataFrame, keep: list[str], text: str, **values: Column) -> DataFrame:
    """Add ``h``: hashes of all runs of five words, in order; NULL where there is none.

    Words are runs of letters and digits, in lower case.  Further ``values``
    may use them as the array ``words``.
    """
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    places = F.sequence(F.lit(1), F.size("words") - SHINGLE_WORDS + 1)
    hashes = F.transform(places, lambda i: F.xxhash64(F.slice("words", i, SHINGLE_WORDS)))
    return with_values(with_values(df, keep, words=words), keep,
                       h=F.when(F.size("words") >= SHINGLE_WORDS, hashes), **values)


def step(width: int) -> int:
    """Shingles between the starts of neighbouring windows."""
    return max(1, width // 4)


def window_width(n_shingles: int) -> int:
    """The least width of which some window always holds a whole text with so many shingles."""
    width = 1
    while n_shingles > width - step(width) + 1:
        width *= 2
    return width


def license_shingles(licenses: DataFrame) -> list[tuple[int, str, list[int]]]:
    """Number, identifier and distinct shingles of each usable license text; the list of licenses is small."""
    rows = with_shingles(licenses.where("license IS NOT NULL"), ["license"], "notice") \
        .select("license", F.array_distinct("h").alias("h")) \
        .where("h IS NOT NULL").distinct().orderBy("license", "h").collect()
    return [(i, r["license"], r["h"]) for i, r in enumerate(rows)]


def short_notices(licenses: DataFrame) -> list[tuple[str, str]]:
    """Identifier and words, joined by spaces, of the notices that have words but no shingle."""
    rows = with_shingles(licenses.where("license IS NOT NULL"), ["license"], "notice", notice=F.array_join("words", " ")) \
        .where("h IS NULL AND notice != ''").select("license", "notice").distinct().orderBy("license", "notice").collect()
    return [(r["license"], r["notice"]) for r in rows]


def licensed_documents(docs: DataFrame, licenses: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The licenses whose text each document contains.

    ``docs`` has ``doc_id, text``; ``licenses`` has ``license, notice``, where
    a license may have several texts.  Texts under five words must occur whole.
    Returns ``doc_id, licenses``, one row per input row: the identifiers, in
    order, of texts of which some window holds at least ``min_containment`` of
    the distinct shingles.  The array is empty for NULL and empty
    documents.  Other columns are ignored.
    """
    known = license_shingles(licenses)
    by_width: dict[int, list] = {}
    for entry in known:
        by_width.setdefault(window_width(len(entry[2])), []).append(entry)
    line = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    short = [F.when(F.contains(line, F.lit(f" {notice} ")), F.lit(name)) for name, notice in short_notices(licenses)]
    frame = with_shingles(docs, ["doc_id"], "text",
                          short=F.array_compact(F.array(*short)) if short else F.array().cast("array<string>"))
    if known:
        # A document that shares no shingle with any text cannot hold most of one: it needs no windows.
        every = F.array(*(F.lit(x) for x in sorted({x for _, _, own in known for x in own})))
        frame = with_values(frame, ["doc_id", "short"], h=F.when(F.arrays_overlap("h", every), F.col("h")))
        frame = with_values(frame, ["doc_id", "short", "h"], **{f"least{b}": _reordered("h", o) for b, o in enumerate(ORDERS)})
    found: list[Column] = []
    width = 1
    while by_width:
        entries = by_width.pop(width, [])
        if entries:
            # Windows as wide as the text need a single key.
            bands = range(1 if width == 1 else BANDS)
            starts = [_starts(f"least{b}", [min(x ^ ORDERS[b] for x in own) for _, _, own in entries]) for b in bands]
            frame = with_values(frame, frame.columns, **{f"starts{width}": F.array_distinct(F.concat(*starts))})
            found += [F.when(F.exists(f"starts{width}", _holds(width, own, min_containment)), F.lit(name))
                      for _, name, own in entries]
        if by_width:
            frame = with_values(frame, [c for c in frame.columns if not c.startswith("least")],
                                **{f"least{b}": _widened(f"least{b}", width) for b in range(BANDS)})
            width *= 2
    none = F.array().cast("array<string>")
    long = F.when(F.col("h").isNotNull(), F.array_compact(F.array(*found))) if found else none
    names = F.array_sort(F.array_distinct(F.concat(F.coalesce("short", none), F.coalesce(long, none))))
    return frame.select("doc_id", names.alias("licenses"))


def _reordered(hashes: str, order: int) -> Column:
    return F.transform(hashes, lambda x: x.bitwiseXOR(F.lit(order)))


def _widened(least: str, width: int) -> Column:
    """Least values of windows twice as wide, from those of windows of ``width``."""
    ratio, across = step(2 * width) // step(width), width // step(width)
    starts = F.sequence(F.lit(0), F.floor((F.size(least) - 1) / ratio).cast("int"))
    # Past the end of the text there is no second half; the least of a value and NULL is the value.
    return F.transform(starts, lambda i: F.least(F.get(least, i * ratio), F.get(least, i * ratio + across)))


def _starts(least: str, keys: list[int]) -> Column:
    """Numbers of the windows whose least value is one of the keys."""
    return F.filter(F.sequence(F.lit(0), F.size(least) - 1), lambda i: F.get(least, i).isin(keys))


def _holds(width: int, own: list[int], min_containment: float) -> Callable[[Column], Column]:
    """Whether a window holds enough of a text's shingles."""
    return lambda i: F.size(F.array_intersect(F.slice("h", i * step(width) + 1, width), F.array(*map(F.lit, own)))) \
        >= min_containment * len(own)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document."""
    return licensed_documents(read_table(spark, data_dir, "documents"),
                              spark.createDataFrame(LICENSE_TEXTS, LICENSES_SCHEMA))
