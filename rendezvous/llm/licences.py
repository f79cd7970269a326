"""Licence notices in texts: a trained classifier of paragraphs, confirmed by the notices' wording.

A sparse logistic model reads runs of one to three words of a paragraph (a line) and gives each
licence family a probability. It learns from TEMPLATES, cut and embedded in running text in many
ways, against paragraphs of the corpus. A second, one-dimensional fit on examples kept apart turns
the best family's score into the probability that the paragraph is a notice at all; the rest is the
probability of "unknown". A paragraph counts as confirmed if most of a template's three-word runs,
or most of its own, are the family's.

Returned are the paragraphs more likely a notice than not. Null, empty and repeated texts need no
care: a text without notices has no rows, and equal texts have equal rows.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .linear import Rows, fit, sigmoid
from .worker import slices, texts

# Short notices by which authors apply each public licence, by family.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1 or later.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Dedicated to the public domain under CC0 1.0.",
    ),
    "proprietary": ("Copyright. All rights reserved.", "No part of this publication may be reproduced without the prior written permission of the publisher."),
}
FAMILIES = tuple(TEMPLATES)
_WORDS = re.compile(r"[^\W_]+")
_MARKS = re.compile(r"^\s*(?:/?\*+/?|//+|#+|;+|%+|--+|<!--|REM\b)|(?:\*/|-->)\s*$")


def runs(text: str, longest: int = 3) -> list[str]:
    """Its runs of one to `longest` words."""
    words = _WORDS.findall(text.lower())
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _three(text: str) -> set[str]:
    return {r for r in runs(text) if r.count(" ") == 2} or set(runs(text))


@dataclass
class Model:
    weights: dict[str, np.ndarray]  # run of words -> weight for each family
    intercepts: np.ndarray
    slope: float
    offset: float
    keys: frozenset[str]  # every paragraph that isn't unknown holds one of these
    wording: dict[str, list[set[str]]]

    def judge(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, probability of being a notice, and share of the wording that agrees; None if unknown."""
        known = [self.weights[r] for r in {*runs(paragraph)} if r in self.weights]
        if not known:
            return None
        scores = self.intercepts + np.sum(known, 0)
        best = int(scores.argmax())
        chance = float(sigmoid(self.slope * scores[best] + self.offset))
        if chance < 0.5:
            return None
        own = _three(paragraph)
        return FAMILIES[best], chance, max(len(own & t) / min(len(own), len(t)) for t in self.wording[FAMILIES[best]])


def train(others: list[str], copies: int = 20) -> Model:
    """others: paragraphs of the corpus, among which notices are rare."""
    chance = np.random.default_rng(11)
    others = others or ["."]
    examples, families = [], []
    for number, notices in enumerate(TEMPLATES.values()):
        for notice in notices:
            words = notice.split()
            for copy in range(copies):
                cut = words[: max(5, len(words) - int(chance.integers(0, 1 + len(words) // 3)))] if copy else words
                around = [" ".join(others[chance.integers(len(others))].split()[: chance.integers(0, 12)]) if copy % 2 else "" for _ in range(2)]
                examples.append(" ".join([around[0], *cut, around[1]]))
                families.append(number)
    notices = [set(runs(n)) for family in TEMPLATES.values() for n in family]
    # Notices of the corpus itself would teach that notices are ordinary text.
    plain = [o for o in others if not any(len(own & n) >= 0.5 * len(own) for own in [_three(o)] for n in notices)]
    examples, families = examples + plain, np.array(families + [-1] * len(plain))
    place = {r: i for i, r in enumerate(sorted(set().union(*notices)))}
    found = [[place[r] for r in {*runs(e)} if r in place] for e in examples]
    apart = np.arange(len(examples)) % 4 == 0
    rows = Rows.of(f for f, held in zip(found, apart) if not held)
    fitted = [fit(rows, (families[~apart] == k).astype(float), len(place), 2e-5, steps=100, rate=0.3) for k in range(len(FAMILIES))]
    weights, intercepts = np.stack([w for w, _ in fitted], 1), np.array([b for _, b in fitted])
    held = Rows.of(f for f, held in zip(found, apart) if held)
    best = np.max([held.times(weights[:, k]) + intercepts[k] for k in range(len(FAMILIES))], 0)
    slope, offset, known = 1.0, 0.0, (families[apart] >= 0).astype(float)
    for _ in range(1000):
        miss = sigmoid(slope * best + offset) - known
        slope, offset = slope - 0.02 * float((miss * best).mean()), offset - 0.1 * float(miss.mean())
    kept = {r: weights[i] for r, i in place.items() if weights[i].any()}
    # By longest word, how far its runs can raise each score. The words most common in ordinary text are
    # left out of the keys as long as all their runs together couldn't make a notice.
    common = Counter(w for o in plain for w in set(_WORDS.findall(o.lower())))
    raising: dict[str, np.ndarray] = {}
    for r, w in kept.items():
        word = max(r.split(), key=len)
        raising[word] = raising.get(word, 0) + np.maximum(w, 0)
    raised = intercepts.copy()
    for word in sorted(raising, key=lambda w: (-common[w], w)):
        raised = raised + raising[word]
        if slope * raised.max() + offset >= 0:
            break
        del raising[word]
    wording = {family: [_three(n) for n in notices] for family, notices in TEMPLATES.items()}
    return Model(kept, intercepts, slope, offset, frozenset(raising), wording)


def fit_model(docs: DataFrame, sample_rows: int = 1_000) -> Model:
    """Learn what ordinary paragraphs look like from at most `sample_rows` documents, up to ten lines each and
    2000 characters of a line."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    lines = docs.join(chosen, "doc_id").select(F.explode(F.slice(F.split("text", "\n"), 1, 10)).alias("line"))
    return train(sorted(r["line"] for r in lines.select(F.substring("line", 1, 2000).alias("line")).collect()))


def paragraphs(text: str):
    """(number of its first line, text, lines) of each line, and of lines in a row without the marks of comments."""
    together: list[str] = []
    for number, line in enumerate([*text.split("\n"), ""]):
        bare = _MARKS.sub("", line).strip()
        if bare:
            together.append(bare)
            yield number, line, 1
        else:
            if len(together) > 1:
                yield number - len(together), " ".join(together), len(together)
            together = []


def scan(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, text) -> a row per notice: doc_id, paragraph (its first line, from 0), family, probability,
    agreement, confirmed.

    A notice can be one line or several up to an empty one, also inside a comment. One of several lines
    counts only if its wording agrees, as ordinary lines may surround it, and if none of its lines is a
    notice by itself.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        judge, keys = sent.value.judge, sent.value.keys
        for batch in slices(batches):
            found = []
            for i, text in enumerate(texts(batch)):
                if keys.isdisjoint(_WORDS.findall(text.lower())):
                    continue
                confirmed = -1  # last line that is a notice by itself
                for number, paragraph, lines in paragraphs(text):
                    if lines > 1 and confirmed >= number:
                        continue
                    if not keys.isdisjoint(_WORDS.findall(paragraph.lower())) and (judged := judge(paragraph)):
                        if lines == 1 or judged[2] >= 0.5:
                            found.append((i, number, *judged))
                            confirmed = number if judged[2] >= 0.5 else confirmed
            row, number, family, chance, agreement = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int32())), pa.array(number, pa.int32()), pa.array(family, pa.string()), pa.array(chance, pa.float64()), pa.array(agreement, pa.float64()), pa.array([a >= 0.5 for a in agreement], pa.bool_())],
                ["doc_id", "paragraph", "family", "probability", "agreement", "confirmed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, paragraph int, family string, probability double, agreement double, confirmed boolean")
