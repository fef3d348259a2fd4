"""Licence notices in documents by a positional index of rare template words.

Each template is indexed by its rarest words with their positions.  Every such word in a document proposes
templates and the places where they would start.  A proposal stands if several rare words agree on template
and place, give or take a few words, if most of the template's words, weighted by rarity, stand where they
should, and if its key phrases stand there too.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logsift.llm.texts import map_texts

#: Everything in ASCII but letters and digits parts words; capitals are lower-cased.
WORDS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)).lower() + bytes(range(128, 256))

#: Phrases that are labelled wherever they stand.
PHRASES = {b"cc by": "cc-by", b"general public license": "gpl", b"all rights reserved": "reserved"}

#: Licence notices: label, text, and the phrases without which a match does not count.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.", ("apache license version 2 0",)),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0.", ("apache license version 2 0",)),
    ("mit", "Released under the MIT License.", ("mit license",)),
    ("mit", "Licensed under the MIT License.", ("mit license",)),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction", ("free of charge",)),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3.", ("gnu general public license version 3",)),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", ("gnu general public license", "version 3")),
    ("gpl-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2", ("gnu general public license version 2",)),
    ("gpl-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", ("gnu general public license", "version 2")),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", ("gnu lesser general public license",)),
    ("agpl-3.0", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation", ("gnu affero general public license",)),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at", ("mozilla public license v 2 0",)),
    ("epl-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", ("eclipse public license",)),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ("source and binary forms",)),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ("permission to use copy modify",)),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.", ("as is without any express or implied warranty",)),
    ("boost-1.0", "Distributed under the Boost Software License, Version 1.0.", ("boost software license",)),
    ("unlicense", "This is free and unencumbered software released into the public domain.", ("free and unencumbered software",)),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", ("creative commons attribution 4 0",)),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ("creative commons attribution sharealike",)),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", ("cc by nc",)),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0.", ("cc by sa",)),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights to this work. CC0 1.0 Universal", ("waived all copyright",)),
    ("reserved", "All rights reserved.", ("all rights reserved",)),
)

#: Share of a template's words, weighted by rarity, that must stand in place.
LEAST_SCORE = 0.75


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORDS).split()


@dataclass
class Template:
    """A notice as words with their weights, its key phrases, and how far its words may be out of place."""

    label: str
    words: list[bytes]
    weights: list[float]
    keys: list[bytes]
    slack: int


@dataclass
class Index:
    """Templates, and for each of their rarest words the (template, position) pairs where it stands."""

    templates: list[Template]
    postings: dict[bytes, list[tuple[int, int]]]


def build_index(templates: tuple = TEMPLATES) -> Index:
    """Index each template's rarest third of words, two at least, weighted by inverse document frequency."""
    parsed = [(label, words_of(text.encode()), [b" " + b" ".join(words_of(k.encode())) + b" " for k in keys]) for label, text, keys in templates]
    used_by = Counter(word for _, words, _ in parsed for word in set(words))
    idf = {word: math.log(1 + len(parsed) / n) for word, n in used_by.items()}
    index = Index([], defaultdict(list))
    for i, (label, words, keys) in enumerate(parsed):
        index.templates.append(Template(label, words, [idf[w] for w in words], keys, len(words) // 6))
        rarest = sorted(set(words), key=lambda w: (-idf[w], words.index(w)))[: max(2, len(words) // 3)]
        for position, word in enumerate(words):
            if word in rarest:
                index.postings[word].append((i, position))
    return index


def find_phrase(joined: bytes, phrase: bytes) -> list[int]:
    """Word positions at which the words of ``phrase`` stand in a row; ``joined`` has a space around each word."""
    found, sought = [], b" " + phrase + b" "
    at, counted, words = joined.find(sought), 0, 0
    while at >= 0:
        words += joined.count(b" ", counted, at)
        counted = at
        found.append(words)
        at = joined.find(sought, at + 1)
    return found


def score_at(template: Template, words: list[bytes], start: int) -> float:
    """Share of the template's weighted words that stand in place if it starts at ``start``; 0 without its key phrases."""
    low, slack = max(0, start - template.slack), template.slack
    near = words[low : max(0, start + len(template.words) + slack)]
    joined = b" " + b" ".join(near) + b" "
    if not all(key in joined for key in template.keys):
        return 0.0
    found = 0.0
    for at, (word, weight) in enumerate(zip(template.words, template.weights), start - low):
        if word in near[max(0, at - slack) : max(0, at + slack + 1)]:
            found += weight
    return found / sum(template.weights)


def notices_in(index: Index, words: list[bytes]) -> dict[str, tuple[float, int]]:
    """For each licence found its best score and the first place that has it."""
    if index.postings.keys().isdisjoint(words):
        return {}
    votes: dict[tuple[int, int], set[int]] = defaultdict(set)
    for position, word in enumerate(words):
        for i, offset in index.postings.get(word, ()):
            votes[i, position - offset].add(offset)
    best: dict[str, tuple[float, int]] = {}
    for (i, start), agreeing in votes.items():
        template = index.templates[i]
        around = range(start - template.slack, start + template.slack + 1)
        if len(agreeing) > 1 or len(set().union(*(votes.get((i, s), ()) for s in around))) > 1:
            score, place = score_at(template, words, start), max(start, 0)
            known, first = best.get(template.label, (0.0, 0))
            if score >= LEAST_SCORE and (score > known or (score == known and place < first)):
                best[template.label] = score, place
    return best


def license_notices(docs: DataFrame, index: Index | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices in every whole text.

    Returns (doc_id, n_words, phrases ARRAY<STRUCT<place, label>>, notices ARRAY<STRUCT<label, place, score>>),
    places in words from 0.  A notice's score is the share of its template's words, weighted by rarity, that
    stand in place; for each label the best one is given.  Null and empty texts have no words and no notices;
    repeated rows and null ids are kept as they are.
    """
    index = index or build_index()

    def each(texts: list[bytes]) -> tuple:
        counts, phrases, notices = [], [], []
        for text in texts:
            words = words_of(text)
            joined = b" " + b" ".join(words) + b" "
            counts.append(len(words))
            plain = sorted((at, label) for phrase, label in PHRASES.items() for at in find_phrase(joined, phrase))
            phrases.append([{"place": at, "label": label} for at, label in plain])
            found = sorted(notices_in(index, words).items())
            notices.append([{"label": label, "place": place, "score": score} for label, (score, place) in found])
        return counts, phrases, notices

    schema = "n_words BIGINT, phrases ARRAY<STRUCT<place: BIGINT, label: STRING>>, notices ARRAY<STRUCT<label: STRING, place: BIGINT, score: DOUBLE>>"
    return map_texts(docs, {"doc_id": id_col}, text_col, schema, each)
