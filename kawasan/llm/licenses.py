"""Finding licence notices in documents by their likeness to templates.

Texts and templates are normalised to lower-case words.  A window as long as
the template slides over all words of a text; likeness is the Dice coefficient
over sets of word pairs: twice the shared pairs over the pairs of both.  So a
notice is found within a line, across lines and inside a longer licence text.
Only templates of which the text holds enough pairs to be alike are compared.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame

from kawasan.llm.batches import add_from_text
from kawasan.llm.decontamination import WORD_BYTES, words

LEAST_DICE = 0.8

# Short notices by which documents commonly declare their licence, and the texts
# or opening sentences of the licences that are usually copied whole.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
            "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
            "Software."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License v3.0.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "Licensed under the GNU General Public License v2.0.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "proprietary": ["All rights reserved."],
}

# As WORD_BYTES, but line breaks stay.
LINE_WORDS = WORD_BYTES[:10] + b"\n" + WORD_BYTES[11:]


class Templates:
    """Templates by their word pairs."""

    def __init__(self, notices: Mapping[str, list[str]], least: float):
        self.least = least
        split = [(name, words(text.encode())) for name, texts in sorted(notices.items()) for text in texts]
        self.sets = [(name, len(own), frozenset(zip(own, own[1:]))) for name, own in split if len(own) > 1]
        self.holders: dict[tuple[bytes, bytes], list[int]] = {}
        for number, (_, _, template) in enumerate(self.sets):
            for pair in template:
                self.holders.setdefault(pair, []).append(number)

    def find(self, own: list[bytes]) -> list[tuple[float, int, int, str, int]]:
        """(dice, first word, end, licence, shared pairs) of the notices in a text,
        in order.  Of overlapping windows the one that shares most pairs stays
        (ties: the likest, then the first)."""
        pairs = list(zip(own, own[1:]))
        places: dict[int, list[int]] = {}
        for place, pair in enumerate(pairs):
            for number in self.holders.get(pair, ()):
                places.setdefault(number, []).append(place)
        found = []
        for number, at in places.items():
            name, length, template = self.sets[number]
            # Dice d needs the window to share at least d / (2 - d) of the template's pairs.
            needed = len(template) * self.least / (2 - self.least) - 1e-9
            if len(at) < needed:
                continue
            for i, start in enumerate(at):
                if bisect_left(at, start + length - 1, i) - i >= needed:
                    window = set(pairs[start:start + length - 1])
                    shared = len(window & template)
                    dice = 2 * shared / (len(window) + len(template))
                    if dice >= self.least:
                        found.append((dice, start, min(start + length, len(own)), name, shared))
        taken = bytearray(len(own))
        kept = []
        for match in sorted(found, key=lambda m: (-m[4], -m[0], *m[1:4])):
            _, start, end, _, _ = match
            if not any(taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                kept.append(match)
        return sorted(kept, key=lambda m: m[1])


def find_licenses(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES,
                  least: float = LEAST_DICE, keep: list[str] | None = None) -> DataFrame:
    """Add the licences that each document declares.

    ``notices`` names template texts of two words or more by licence; notices and
    full licence texts both work.  ``license_matches`` lists every notice found,
    with its likeness and lines (from 0).  ``license`` is that of the longest notice by
    shared word pairs (ties: the likest, then the first by name) with its
    ``dice``, both null where none is found.  Null and empty texts match nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Templates(notices, least))

    def matches(text: bytes | None) -> list[tuple[dict, int]]:
        found = shared.value.find(words(text))
        if not found:
            return []
        # The number of words up to the end of each line.
        ends = list(accumulate(len(line.split()) for line in text.translate(LINE_WORDS).split(b"\n")))
        return [({"license": name, "dice": dice, "first_line": bisect_right(ends, start), "last_line": bisect_right(ends, end - 1)},
                 both) for dice, start, end, name, both in found]

    def find(texts):
        found = [matches(text) for text in texts]
        top = [min(row, key=lambda m: (-m[1], -m[0]["dice"], m[0]["license"]), default=({}, 0))[0] for row in found]
        return [t.get("license") for t in top], [t.get("dice") for t in top], [[match for match, _ in row] for row in found]

    new = "license string, dice double, license_matches array<struct<license: string, dice: double, " \
          "first_line: int, last_line: int>>"
    return add_from_text(docs, lambda: find, new, keep)
