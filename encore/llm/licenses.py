"""Licence notices in texts, found by a positional index of rare licence words.

The templates' words are indexed with their positions and weighted by inverse
document frequency over the templates. In a text, the rarest licence words are
looked up first; places of the same template at the same relative position
(place in the text minus place in the template) speak for one notice. A notice
counts once enough of the template's weight agrees and the template's key
phrase stands there.

Besides, a licence named by a fixed phrase is always reported.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import per_text

# Phrases that name a licence by themselves, with their label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Public wording of common notices: label, notice, and the phrase it must hold.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
     "permission is hereby granted free of charge"),
    ("mit", "Released under the MIT License", "mit license"),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache license version 2"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
     "except in compliance with the license"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation", "gnu general public license"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general public license"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
     "gnu lesser general public license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted", "permission to use copy modify"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     "mozilla public license"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
     "gnu affero general public license"),
    ("bsd", "BSD 3-Clause License", "bsd 3 clause"),
    ("bsd", "BSD 2-Clause License", "bsd 2 clause"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
     "eclipse public license"),
    ("boost", "Distributed under the Boost Software License, Version 1.0", "boost software license"),
    ("zlib", "In no event will the authors be held liable for any damages arising from the use of this software. "
             "Permission is granted to anyone to use this software for any purpose, including commercial applications",
     "permission is granted to anyone to use this software"),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
    ("cc0", "has waived all copyright and related or neighboring rights to", "waived all copyright and related"),
    ("cc0", "CC0 1.0 Universal", "cc0 1"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial", "creative commons attribution noncommercial"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike", "creative commons attribution sharealike"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc by nd"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives", "creative commons attribution noderivatives"),
    ("cc-by", "Licensed under CC BY 4.0", "cc by 4"),
    # The plain licence is told from its stricter kinds by the version that follows its name.
    *[("cc-by", f"{name} {version}", f"{name} {version}".lower())
      for name in ("CC BY", "Creative Commons Attribution") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")],
]
MIN_SHARE = 0.6  # of a template's weight at one relative position
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words_of(text: str) -> list[str]:
    """Runs of ASCII letters and digits and of all other non-ASCII characters, A-Z lower-cased."""
    return WORD.findall(text.translate(_LOWER) if not text.isascii() else text.lower())


def places_of(phrase: list[str], words: list[str]) -> list[int]:
    """Where the words of ``phrase`` stand consecutively. Looks for its last word first."""
    back, found, at = len(phrase) - 1, [], -1
    while True:
        try:
            at = words.index(phrase[-1], at + 1)
        except ValueError:
            return found
        if at >= back and words[at - back:at + 1] == phrase:
            found.append(at - back)


class NoticeIndex:
    """Positional index of the templates."""

    def __init__(self, templates: list[tuple[str, str, str]]):
        self.templates = [(label, words_of(notice), words_of(key)) for label, notice, key in templates]
        self.postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, notice, _) in enumerate(self.templates):
            for at, word in enumerate(notice):
                self.postings[word].append((i, at))
        self.weight = {word: math.log((1 + len(templates)) / len({i for i, _ in found}))
                       for word, found in self.postings.items()}
        self.total = [sum(self.weight[word] for word in notice) for _, notice, _ in self.templates]
        # A notice that reaches MIN_SHARE has one of its rare words: common ones do not add up to it.
        self.rare = set()
        for total, (_, notice, _) in zip(self.total, self.templates, strict=True):
            left = total
            for word in sorted(set(notice), key=lambda w: (-self.weight[w], w)):
                if left < MIN_SHARE * total:
                    break
                self.rare.add(word)
                left -= self.weight[word] * notice.count(word)

    def notices(self, words: list[str]) -> dict[str, float]:
        """Labels of the notices in a text, with the best share of weight found."""
        starts = {(i, at - place)
                  for at, word in enumerate(words) if word in self.rare
                  for i, place in self.postings[word]}
        found: dict[str, float] = {}
        for i, start in starts:
            label, notice, key = self.templates[i]
            share = sum(self.weight[word] for at, word in enumerate(notice, start)
                        if 0 <= at < len(words) and words[at] == word) / self.total[i]
            if share >= MIN_SHARE and share > found.get(label, 0.0) \
                    and places_of(key, words[max(start, 0):start + len(notice)]):
                found[label] = share
        return found


_INDEX = NoticeIndex(TEMPLATES)
_PHRASES = [(phrase.split(), label) for phrase, label in PHRASES.items()]
_RESULT = pa.struct([
    pa.field("n_words", pa.int64()), pa.field("n_base", pa.int64()),
    pa.field("first_word", pa.int64()), pa.field("last_word", pa.int64()),
    pa.field("base_labels", pa.string()), pa.field("labels", pa.string()), pa.field("score", pa.float64())])


def scan_text(text: str) -> tuple:
    """The columns that ``add_licenses`` adds, for one text."""
    words = words_of(text)
    places = [(at, label) for phrase, label in _PHRASES for at in places_of(phrase, words)]
    base = {label for _, label in places}
    notices = _INDEX.notices(words)
    starts = [at for at, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | notices.keys())),
            1.0 if base else max(notices.values(), default=0.0))


def add_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with licence columns (replaced if present).

    n_words: words of the text. n_base, first_word, last_word: how often a
    naming phrase stands in it, and the first and last place (null if none).
    base_labels: their labels. labels: those and the labels of notices found by
    the index; both sorted and joined by commas. score: 1 with a naming phrase,
    else the best share of a notice's weight, or 0. Null and empty texts have no
    words.
    """
    scan = per_text(scan_text, "n_words long, n_base long, first_word long, last_word long, base_labels string, "
                               "labels string, score double", _RESULT)
    return (docs.withColumn("_licenses", scan(F.col(text)))
            .withColumns({field.name: F.col("_licenses")[field.name] for field in _RESULT})
            .drop("_licenses"))
