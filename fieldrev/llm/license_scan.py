"""Licence notices in texts: a paragraph classifier whose finds are confirmed against templates.

Every paragraph (line) gets a probability for each licence family and for
"none", from a logistic regression over hashed one- and two-word runs.  It
is trained on variations of the templates below and on ordinary lines of
the corpus.  Long lines are read in overlapping windows, so that the words
around a notice don't drown it.  A find counts only if a template of the
same family shares enough of its words in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.llm.arrow_text import LOWER, flat_ranges, hash_spans, mix, ngram_hashes, text_blocks, word_spans
from fieldrev.llm.common import read_documents

#: Usual notices and opening paragraphs of public licences, by family.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        "Released under the GPL, version 2 or later.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License",
    ],
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3."],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC0": ["Dedicated to the public domain under CC0 1.0.", "This is free and unencumbered software released into the public domain."],
    "proprietary": ["Copyright. All rights reserved.", "No part of this text may be reproduced without written permission of the publisher."],
}
#: Ordinary sentences that use the same words, so that these alone don't make a licence.
ORDINARY = [
    "You need a driving license to rent a car in this country.",
    "The general public was free to visit the software fair in version two of its programme.",
    "The university released a report under the terms of the agreement.",
    "He was granted permission to work with the foundation.",
    "Creative people share common attributes, says the author of this work.",
]

FAMILIES = list(TEMPLATES)
BUCKETS = 1 << 15
#: A window has two steps of this many words.  A find is compared with templates within ``AROUND`` words on both sides.
STEP, AROUND = 8, 40

# Letters, digits, bytes beyond ASCII and line feeds stay; A-Z become a-z and all else separates words.
_PLAIN = LOWER.copy()
_PLAIN[[b for b in range(128) if not chr(b).isalnum() and b != 10]] = 0x20


class Classifier(NamedTuple):
    weights: np.ndarray  # BUCKETS x (families + none)
    bias: np.ndarray
    temperature: float


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of all paragraphs, two for each word, each paragraph's first word, and where all words stand."""
    starts, ends, words = word_spans(data, bounds)
    hashes = hash_spans(data, starts, ends)
    pairs = np.append(ngram_hashes(hashes, 2), hashes[-1:])
    lasts = words[1:][np.diff(words) > 0] - 1
    pairs[lasts] = mix(hashes[lasts] + np.uint64(1))  # the last word of a paragraph has no successor
    return np.stack([hashes, pairs], axis=1) % np.uint64(BUCKETS), words, np.stack([starts, ends])


def _probabilities(model: Classifier, features: np.ndarray, words: np.ndarray) -> np.ndarray:
    sizes = np.diff(words)
    sums = np.zeros((len(sizes), model.weights.shape[1]), np.float32)
    full = np.flatnonzero(sizes)
    if len(full):
        each = model.weights[features[:, 0]] + model.weights[features[:, 1]]
        sums[full] = np.add.reduceat(each, words[:-1][full], axis=0) / np.sqrt(2 * sizes[full])[:, None]
    logits = (sums + model.bias) / model.temperature
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _cut_windows(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and paragraph of overlapping windows over all paragraphs; each starts a step after the last."""
    sizes = np.diff(words)
    counts = np.where(sizes > 0, np.maximum(-(-sizes // STEP) - 1, 1), 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    starts = words[owner] + flat_ranges(np.zeros(len(sizes), np.int64), counts) * STEP
    return starts, np.minimum(starts + 2 * STEP, words[owner + 1]), owner


def _lay_out(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [line.encode() for line in lines]
    return _features(_PLAIN[np.frombuffer(b"".join(parts), np.uint8)], np.array([0, *map(len, parts)]).cumsum())[:2]


def train(ordinary: list[str], copies: int = 40, epochs: int = 30, seed: int = 3) -> Classifier:
    """Fit on varied templates against ordinary lines, then calibrate on variations that were kept back."""
    rng = np.random.default_rng(seed)

    def vary(line: str) -> str:
        words = [w for w in line.split() if rng.random() > 0.08] or line.split()
        extra = rng.choice(ordinary or ORDINARY).split()[: rng.integers(0, 4)] if rng.random() < 0.3 else []
        return " ".join([*extra, *words] if rng.random() < 0.5 else [*words, *extra])

    rows = [(vary(t), k) for k, name in enumerate(FAMILIES) for t in TEMPLATES[name] for _ in range(copies)]
    rows += [(line, len(FAMILIES)) for line in ordinary]
    rows += [(vary(line), len(FAMILIES)) for line in ORDINARY for _ in range(copies)]
    rows = [rows[i] for i in rng.permutation(len(rows))]
    kept_back = len(rows) // 5
    labels = np.eye(len(FAMILIES) + 1, dtype=np.float32)[[k for _, k in rows]]
    features, words = _lay_out([line for line, _ in rows])
    model = Classifier(np.zeros((BUCKETS, len(FAMILIES) + 1), np.float32), np.zeros(len(FAMILIES) + 1, np.float32), 1.0)
    squares = np.full_like(model.weights, 1e-4)
    for _ in range(epochs):
        for part in np.array_split(np.arange(kept_back, len(rows)), max(1, len(rows) // 256)):
            own = features[words[part[0]] : words[part[-1] + 1]]
            bounds = words[part[0] : part[-1] + 2] - words[part[0]]
            error = _probabilities(model, own, bounds) - labels[part]
            sizes = np.diff(bounds)
            each = np.repeat(error / np.sqrt(2 * np.maximum(sizes, 1))[:, None], sizes, axis=0)
            slope = np.zeros_like(model.weights)
            np.add.at(slope, own.ravel(), np.repeat(each, 2, axis=0))
            squares += slope**2
            model.weights[:] -= 0.3 * slope / np.sqrt(squares)
            model.bias[:] -= 0.01 * error.sum(axis=0)
    own, bounds, truth = features[: words[kept_back]], words[: kept_back + 1], labels[:kept_back].argmax(axis=1)

    def loss(temperature: float) -> float:
        found = _probabilities(model._replace(temperature=temperature), own, bounds)
        return -np.log(found[np.arange(kept_back), truth] + 1e-9).mean()

    return model._replace(temperature=min(np.geomspace(0.25, 8, 21).tolist(), key=loss)) if kept_back else model


def _best_finds(finds: list[tuple]) -> list[tuple]:
    """One find for each line and family; where two families claim the same words, the more alike one has them."""
    best = []
    for line, group in groupby(sorted(finds, key=lambda f: (f[0], -f[1], -f[2])), key=lambda f: f[0]):
        places = {}
        for _, alike, probability, family, at in group:
            if family not in places and all(abs(at - place) > AROUND for place in places.values()):
                places[family] = at
                best.append((line, alike, probability, family))
    return best


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _shared_in_order(template: list[str], words: list[str]) -> float:
    """The largest share of ``template`` that a stretch of ``words`` holds in order.

    Each word that the stretch has too many takes off half a word, so scattered
    words make no notice.
    """
    # best[i]: the highest score of a stretch that ends here and has been compared with the first i template words.
    best, top = [0.0] * (len(template) + 1), 0.0
    for word in words:
        before, diagonal = best, 0.0
        best = [0.0]
        for i, wanted in enumerate(template, 1):
            score = max(before[i] - 0.5, best[i - 1], diagonal + (word == wanted))
            diagonal = before[i]
            best.append(max(score, 0.0))
        top = max(top, best[-1])
    return top / len(template)


def template_likeness(line: str, family: str, least: float = 0.0) -> float:
    """The share of the nearest template of ``family`` that a stretch of ``line`` has in order; text around it is free.

    Templates that can't reach ``least`` count as 0.
    """
    words = _words(line)
    there, templates = set(words), map(_words, TEMPLATES[family])
    return max((_shared_in_order(t, words) for t in templates if sum(w in there for w in t) >= least * len(t)), default=0.0)


def fit_licenses(docs: DataFrame, text: str = "text", max_lines: int = 2000, max_chars: int = 400) -> Classifier:
    """Train with at most ``max_lines`` ordinary lines of the corpus, of each at most ``max_chars`` characters."""
    first = F.element_at(F.split(text, "\n"), -1)
    rows = docs.where(F.length(text) > 0).select(F.substring(first, 1, max_chars).alias("line")).limit(max_lines).collect()
    lines = [row["line"] for row in rows]
    return train([x for x in lines if max(template_likeness(x, name, 0.5) for name in FAMILIES) < 0.5])


def scan_licenses(
    docs: DataFrame, model: Classifier, least_likeness: float = 0.6, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each licence notice: where it stands, its family, and how sure the two checks are.

    ``paragraph`` counts the lines of the text from 0.  A line gives one row
    for each family found on it.  Null and empty texts have no notices;
    repeated rows give repeated finds.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    shape = "doc_id long, paragraph long, family string, probability double, template_likeness double, notice string"
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "paragraph")] + [("family", pa.string())]
                       + [(n, pa.float64()) for n in ("probability", "template_likeness")] + [("notice", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in text_blocks(batch.column(1)):
                feeds = np.flatnonzero(data == 10) + 1
                bounds = np.unique(np.concatenate([offsets, feeds]))
                features, words, spans = _features(_PLAIN[data], bounds)
                starts, ends, lines = _cut_windows(words)
                # Windows as paragraphs of their own, their words one after the other.
                rows = flat_ranges(starts, ends - starts)
                found = _probabilities(shared.value, features[rows], np.append(0, np.cumsum(ends - starts)))
                finds = []
                for k in np.flatnonzero(found.argmax(axis=1) < len(FAMILIES)):
                    family, line = FAMILIES[found[k].argmax()], lines[k]
                    low, high = max(starts[k] - AROUND, words[line]), min(ends[k] + AROUND, words[line + 1])
                    near = data[spans[0][low] : spans[1][high - 1]].tobytes().decode("utf-8", "replace")
                    alike = template_likeness(near, family, least_likeness)
                    if alike >= least_likeness:
                        finds.append((int(line), alike, float(found[k].max()), family, int(starts[k])))
                rows = []
                for line, alike, probability, family in _best_finds(finds):
                    doc = int(np.searchsorted(offsets, bounds[line], "right")) - 1
                    number = np.searchsorted(feeds, bounds[line], "right") - np.searchsorted(feeds, offsets[doc], "right")
                    notice = data[bounds[line] : bounds[line + 1]].tobytes().decode("utf-8", "replace").strip()
                    rows.append((ids[first + doc].as_py(), int(number), family, probability, alike, notice))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(scan, shape)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = read_documents(spark, data_dir)
    return scan_licenses(docs, fit_licenses(docs))
