"""Finding licence notices by conditional compression.

The words around a mention of rights or permissions are a candidate block,
across lines and comment marks.  Each is compressed alone and with every
template as a raw zstandard dictionary.  Templates that shorten the block share
wording with it; they are then confirmed by comparing words: a notice counts if nearly all of the template's words stand in the block
in order, and the words that differ are reported.  The words of the best notice
are taken out and the rest is searched again, so a block may hold several.
"""

from __future__ import annotations

import bisect
import difflib
import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from airgrid.llm.tables import read_table

_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License "
    "as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
# Common notices, file headers and licence bodies, by SPDX identifier or a plain name.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
     "persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GNU.format("program", "", "3")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", _GNU.format("program", "", "2")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", _GNU.format("library", "Lesser ", "3")),
    ("LGPL-2.1", _GNU.format("library", "Lesser ", "2.1")),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", _GNU.format("program", "Affero ", "3")),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
     "endorse or promote products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "All rights reserved."),
]
HINT = re.compile(r"licen[sc]e|rights\W+reserved|public\W+domain|permission\W+(?:is|to)\b|redistribution\W+and\W+use", re.IGNORECASE)
# Tags name their licence, or an expression of several, themselves.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]*\w\+?\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*\w\+?\)*)*)")
WORD = re.compile(r"[\w.-]*\w")
WANTED = [WORD.findall(text.lower()) for _, text in TEMPLATES]
# Least share of a template's words found.
MIN_SHARE = 0.8
# In a long block a template of fewer words may save nothing, so it is always compared.
SHORT = 16
# Words looked at on either side of a mention: more than the longest template has.
REACH = 2 * max(map(len, WANTED))


def _compressors() -> list[zstandard.ZstdCompressor]:
    """A compressor without a template, and one for each."""
    options = dict(level=3, write_content_size=False, write_checksum=False, write_dict_id=False)
    raw = lambda data: zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    texts = [" ".join(words).encode() for words in WANTED]
    return [zstandard.ZstdCompressor(**options), *(zstandard.ZstdCompressor(dict_data=raw(t), **options) for t in texts)]


def wording(wanted: list[str], there: list[str]) -> tuple[float, list[str], int, int]:
    """Share of the wanted words found in order, the words that differ, and the first and last place."""
    pairs = lambda words: difflib.SequenceMatcher(None, wanted, words, autojunk=False)
    core = pairs(there).find_longest_match()
    if not core.size:
        return 0.0, [], 0, 0
    # The rest of the notice is about as far from its longest part as in the template.
    slack = 2 + len(wanted) // 4
    low = max(0, core.b - core.a - slack)
    matches = [m for m in pairs(there[low : core.b + len(wanted) - core.a + slack]).get_matching_blocks() if m.size]
    # Single words far from the others belong to the text around the notice.
    while len(matches) > 1 and matches[1].b - matches[0].b - matches[0].size > matches[0].size:
        matches.pop(0)
    while len(matches) > 1 and matches[-1].b - matches[-2].b - matches[-2].size > matches[-1].size:
        matches.pop()
    first, end = matches[0].b, matches[-1].b + matches[-1].size
    inside = set(range(first, end)) - {m.b + i for m in matches for i in range(m.size)}
    missing = set(range(len(wanted))) - {m.a + i for m in matches for i in range(m.size)}
    share = max(0.0, 1 - (len(missing) + len(inside)) / len(wanted))
    words = [*(f"-{wanted[i]}" for i in sorted(missing)), *(f"+{there[low + i]}" for i in sorted(inside))]
    return share, words, low + first, low + end


def _best_notice(words: list[str], compressors) -> tuple[int, float, int, list[str], int, int] | None:
    """The confirmed template with most words: its number, share, bytes saved, differing words and place."""
    data = " ".join(words).encode("utf-8", "surrogatepass")
    alone, found = len(compressors[0].compress(data)), []
    for k, compressor in enumerate(compressors[1:]):
        saved = alone - len(compressor.compress(data))
        if saved > 0 or len(WANTED[k]) < SHORT:
            share, differing, first, end = wording(WANTED[k], words)
            if share >= MIN_SHARE:
                found.append((k, share, saved, differing, first, end))
    return max(found, key=lambda f: f[1] * len(WANTED[f[0]]), default=None)


def find_notices(text: str, compressors) -> list[tuple[str, int, float, int, list[str]]]:
    """License, line, share, bytes saved and differing words of every notice, in order."""
    if not HINT.search(text):
        return []
    found = []
    for tag in TAG.finditer(text):
        found.append((tag.start(), tag[1], 1.0, len(tag[0].encode("utf-8", "surrogatepass")), []))
    # Tags are done; as blanks, they keep the places of what follows.
    text = TAG.sub(lambda m: " " * len(m[0]), text)
    spots = [(m.start(), m[0].lower()) for m in WORD.finditer(text)]
    starts, words = [at for at, _ in spots], [word for _, word in spots]
    hints = [max(0, bisect.bisect_right(starts, m.start()) - 1) for m in HINT.finditer(text)]
    done = 0
    for at in hints:
        if at < done:
            continue
        low, high = max(0, at - REACH), at + 2 * REACH
        while best := _best_notice(words[low:high], compressors):
            k, share, saved, differing, first, end = best
            found.append((starts[low + first], TEMPLATES[k][0], share, saved, differing))
            # No template has an empty word, so these match nothing again.
            words[low + first : low + end] = [""] * (end - first)
        # Notices around later mentions may reach past this block.
        done = high - REACH
    return [(name, text.count("\n", 0, at), *rest) for at, name, *rest in sorted(found, key=lambda f: f[:2])]


def _scan(batches):
    compressors = _compressors()
    for batch in batches:
        rows = []
        for i, text in enumerate(batch.column("_text").to_pylist()):
            rows += [(i, *notice) for notice in find_notices(text or "", compressors)]
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.int32(), pa.list_(pa.string())]
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("_id").take(columns[0]), *columns[1:]],
            names=["_id", "license", "line", "share", "bytes_saved", "differences"],
        )


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice: the document's id, license, line, share, bytes_saved and differences.

    ``line`` is where the notice starts and counts from 0.  Null and empty texts have no notice; repeated rows
    report theirs each time; other columns are ignored.
    """
    texts = docs.selectExpr(f"`{id_col}` as _id", f"`{text_col}` as _text")
    kind = texts.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, license string, line int, share double, bytes_saved int, differences array<string>"
    return texts.mapInArrow(_scan, schema).withColumnRenamed("_id", id_col)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
