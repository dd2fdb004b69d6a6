"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression over word pairs tells licence families apart, and all of them
from ordinary text. It is trained on the notices below, whole and with words left
out, against ordinary paragraphs of the corpus. The classifier names the family, and
the text must hold most of one of that family's notices. Text that looks like a
notice but holds none is of an unknown licence; how much it must look like one is
set on texts that were held back from training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual wording of each family's notices, shortest first.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ),
    "GPL": (
        "Licensed under the GNU General Public License.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "LGPL-3.0": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", "Licensed under the Simplified BSD License."),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC0-1.0": (
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "All-Rights-Reserved": (
        "All rights reserved.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form without the prior written permission of the publisher.",
    ),
}
#: The tag that names a licence by its identifier.
TAG = "SPDX-License-Identifier: {}"
NOTICES = {family: (*notices, TAG.format(family)) for family, notices in NOTICES.items()}
UNKNOWN = "unknown"
#: Wording that notices of any licence share; it names none.
GENERAL = (
    "Licensed under the terms of the license.", "This software is licensed under the", "This work is licensed under the",
    "Released under the terms of the public license", "Distributed under the license, see the LICENSE file for details.",
    "You may use, copy, modify and distribute this software under the terms of this license", TAG.format("other"),
)
#: Sentences that use the words of notices without being one.
ORDINARY_USES = (
    "The work was released under the name of his brother, and it is licensed in many countries.",
    "She renewed her driving licence before the old version expired.", "The pub lost its license to sell alcohol to the public.",
    "The foundation published a general report on free software in schools.", "He asked for permission to use the hall free of charge.",
    "The conditions of the permission are met when all copies are returned.", "A licence fee is charged for every person in the building.",
    "The software is used in this work to modify images of the source.", "The public may copy the file at the library.",
    "Their license to practise was granted under the terms of the old law.", "All rights of the workers were reserved in the contract.",
    "The film was distributed under another title in any country that licensed it.",
)
#: Share of a notice's word pairs that a paragraph must hold.
LEAST_OVERLAP = 0.7
#: Families less probable than this aren't compared with the text.
LEAST_CHANCE = 0.05
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def word_pairs(paragraph: str) -> set[str]:
    """Pairs of neighbouring words, in lower case."""
    words = _WORD.findall(paragraph.lower())
    return {f"{a} {b}" for a, b in zip(words, words[1:], strict=False)}


@dataclass
class Classifier:
    """Weights of each known word pair per class; class 0 is ordinary text."""

    weights: dict[str, np.ndarray]
    bias: np.ndarray
    threshold: float = 0.5
    families: tuple[str, ...] = tuple(NOTICES)
    notices: list[tuple[int, set[str]]] = field(default_factory=lambda: [
        (k, word_pairs(n)) for k, notices in enumerate(NOTICES.values(), start=1) for n in notices])

    def probabilities(self, pairs: set[str]) -> np.ndarray:
        scores = sum((self.weights[p] for p in pairs & self.weights.keys()), self.bias)
        chances = np.exp(scores - scores.max())
        return chances / chances.sum()

    def chance(self, pairs: set[str]) -> float:
        """Probability that a text with these word pairs is a notice."""
        return 0.0 if self.weights.keys().isdisjoint(pairs) else 1 - float(self.probabilities(pairs)[0])

    def confirmed(self, pairs: set[str]) -> tuple[str, float, float, set[str]] | None:
        """The most probable family of which the text holds a notice: name, probability, overlap and the notice's word pairs."""
        chances = self.probabilities(pairs)[:len(self.families) + 1]
        # What the classifier can't decide goes to the family listed first.
        for k in np.argsort(-chances[1:], kind="stable") + 1:
            if chances[k] < LEAST_CHANCE:
                break
            overlap, _, notice = max(((len(pairs & n) / len(n), len(n), n) for own, n in self.notices if own == k), key=lambda x: x[:2])
            if overlap >= LEAST_OVERLAP:
                return self.families[k - 1], float(chances[k]), overlap, notice
        return None

    def known(self, text: str) -> list[tuple[str, float, float, set[str]]]:
        """Every notice in the text, the most probable first."""
        left, found = word_pairs(text) & self.weights.keys(), []
        while left and (hit := self.confirmed(left)):
            found.append(hit)
            left -= hit[3]
        return found

    def classify(self, paragraph: list[tuple[int, str]]) -> list[tuple[int, str, float, float]]:
        """Line, family, probability and overlap of each notice in a paragraph of numbered lines, wrapped or not."""
        found = []
        pairs = {n: word_pairs(line) & self.weights.keys() for n, line in paragraph}
        for *hit, notice in self.known(" ".join(line for _, line in paragraph)):
            held = {n: len(own & notice) / len(notice) for n, own in pairs.items()}
            # A notice on a line of its own is listed for each such line, a wrapped one where most of it stands.
            lines = [n for n, share in held.items() if share >= LEAST_OVERLAP] or [max(held, key=held.get)]
            found += [(n, *hit) for n in lines]
        if not found:
            chance, n = max((self.chance(own), -n) for n, own in pairs.items())
            if chance > self.threshold:
                found.append((-n, UNKNOWN, chance, 0.0))
        return sorted(found)


def paragraphs(text: str) -> list[list[tuple[int, str]]]:
    """Neighbouring lines that are not blank, with their numbers."""
    lines = enumerate(text.split("\n"))
    return [list(group) for filled, group in groupby(lines, key=lambda x: bool(x[1].strip())) if filled]


def train(ordinary: list[str], *, variants: int = 20, steps: int = 300, seed: int = 7) -> Classifier:
    """Fit the classifier on the notices and some ordinary paragraphs.

    A third of the ordinary texts, sentences with the words of notices among them, is held back.
    Text of an unknown licence must look more like a notice than any of these.
    """
    random = np.random.default_rng(seed)
    wordings = [*NOTICES.values(), GENERAL]
    known = sorted(set().union(*(word_pairs(n) for notices in wordings for n in notices)))
    column = {p: i for i, p in enumerate(known)}
    rows, classes = [], []
    for k, notices in enumerate(wordings, start=1):
        for notice in notices:
            words = notice.split()
            for v in range(variants):
                kept = [w for w in words if not v or random.random() > 0.1]
                rows.append(word_pairs(" ".join(kept)))
                classes.append(k)
    # Pieces of notices in new surroundings, and paragraphs that only share their words, are ordinary.
    every = [w for notices in NOTICES.values() for n in notices for w in n.split()]
    mixed = [" ".join(random.choice(every, 12)) for _ in range(10 * variants)]
    others = [ordinary, mixed, list(ORDINARY_USES)]
    held_back, used = [p for texts in others for p in texts[::3]], [p for texts in others for k, p in enumerate(texts) if k % 3]
    rows += [word_pairs(p) for p in used] + [set()]
    classes += [0] * (len(used) + 1)
    x = np.zeros((len(rows), len(known)))
    for row, pairs in zip(x, rows, strict=True):
        row[[column[p] for p in pairs if p in column]] = 1
    y = np.eye(len(wordings) + 1)[classes]
    share = (1 / y.sum(axis=0))[classes][:, None]  # every class counts alike
    weights, bias = np.zeros((len(known), y.shape[1])), np.zeros(y.shape[1])
    for _ in range(steps):
        scores = x @ weights + bias
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (chances / chances.sum(axis=1, keepdims=True) - y) * share
        weights -= 2.0 * (x.T @ error / y.shape[1] + 1e-4 * weights)
        bias -= 2.0 * error.sum(axis=0) / y.shape[1]
    model = Classifier(dict(zip(known, weights, strict=True)), bias)
    model.threshold = max([0.5, *(model.chance(word_pairs(p)) for p in held_back)])
    return model


def ordinary_paragraphs(docs: DataFrame, text: str = "text", limit: int = 3000) -> list[str]:
    """At most ``limit`` short paragraphs without the words of a notice, the same ones for the same corpus.

    They come from about four times as many documents, chosen by a hash, so the
    driver receives as much from a large corpus as from a small one.
    """
    share = min(1.0, 4 * limit / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 20)) < F.lit(share * (1 << 20)))
    lines = chosen.select(F.explode(F.split(F.col(text), "\n")).alias("line")).where(
        F.char_length("line").between(20, 2000) & ~F.col("line").rlike("(?i)licen[sc]e|copyright|permission|rights reserved|redistribut"))
    # One task ranks what is left of that fixed number of documents.
    return [r["line"] for r in lines.coalesce(1).orderBy(F.xxhash64("line"), "line").limit(limit).collect()]


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 3000) -> DataFrame:
    """Per row: ``doc_id``, ``n_paragraphs``, ``families`` found, and ``notices`` with line number and figures.

    Paragraphs are neighbouring lines with a character other than white space. ``sample``
    bounds the ordinary paragraphs used for training. A NULL text has no paragraphs.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(ordinary_paragraphs(docs, text, sample)))
    source = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    notice = pa.struct([("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("overlap", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for value in batch.column(1):
                parts = paragraphs(value.as_py() or "")
                counts.append(len(parts))
                found.append([dict(zip(notice.names, hit, strict=True)) for part in parts for hit in model.value.classify(part)])
            families = [sorted({h["family"] for h in hits}) for hits in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(families, pa.list_(pa.string())), pa.array(found, pa.list_(notice))],
                ["doc_id", "n_paragraphs", "families", "notices"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_paragraphs bigint, families array<string>, "
                                  "notices array<struct<line:int,family:string,probability:double,overlap:double>>")
