"""License notices in texts, found with MinHash over overlapping windows.

A notice's shingles are pairs of words, since the shortest notice has three
words. Windows of twice a notice's length, each half over the next, hold every
occurrence whole. A window and a notice meet if one of their 32 smallest
hashes agrees. A notice that is there shares at least a third of all shingles
with its window, so all 32 miss once in 400,000 times. What meets is verified:
SHARE of the notice's shingles must be in the window, and all of those in the
license's name, as one word there can make it another license.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tokens import LETTERS_DIGITS, map_text, mix, runs, split_words

PAIR = 2
SHARE = 0.8
_SEEDS = mix(np.arange(1, 33, dtype=np.uint64))

#: Licenses with the names that notices call them by.
_NAMES = (
    ("MIT", "the MIT License"), ("ISC", "the ISC License"), ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD", "the BSD License"), ("BSD", "the BSD 2-Clause License"), ("BSD", "the BSD 3-Clause License"),
    ("GPL", "the GNU General Public License"), ("AGPL", "the GNU Affero General Public License"),
    ("LGPL", "the GNU Lesser General Public License"), ("LGPL", "the GNU Lesser Public License"),
    ("LGPL", "the GNU Library General Public License"), ("AGPL", "the GNU Affero Public License"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"), ("EPL", "the Eclipse Public License"), ("CC0", "CC0 1.0"),
    *((f"CC-{kind}", f"CC {kind} {version}") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("2.0", "2.5", "3.0", "4.0")),
)
#: License, wording of its notice, and the words in it that tell it from others: these must be there whole.
NOTICES = (
    *((license_name, f"{verb} under {name}", name) for license_name, name in _NAMES for verb in ("Released", "Licensed", "Distributed")),
    *((license_name, f"you can redistribute it and/or modify it under the terms of {name} as published by the Free Software Foundation", name)
      for license_name, name in _NAMES if "GNU" in name),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ""),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ""),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License", "Mozilla Public License"),
    ("All-rights-reserved", "All rights reserved", ""),
)


def _least(shingles: np.ndarray) -> np.ndarray:
    """For each row, the smallest value under each of 32 hashes."""
    return np.stack([mix(shingles ^ seed).min(axis=1) for seed in _SEEDS], axis=1)


def _pairs(text: str) -> np.ndarray:
    return np.unique(runs(split_words(pa.array([text]), LETTERS_DIGITS).hash, PAIR))


def find_licenses(documents: DataFrame, notices: tuple[tuple[str, str, str], ...] = NOTICES) -> DataFrame:
    """One row per notice found: doc_id, license, share, first_word, last_word.

    ``share`` is that of the notice's word pairs that are there. Words are
    ASCII letters and digits and non-ASCII characters, A-Z lower-cased, and
    numbered from 0. Where notices overlap, the fullest, then longest one
    counts. Empty and null texts have none.
    """
    sets = [(license_name, _pairs(text), _pairs(name)) for license_name, text, name in notices]
    by_length = defaultdict(list)
    for license_name, own, telling in sets:
        by_length[len(own)].append((license_name, own, telling, _least(own[None, :])[0]))
    known = np.unique(np.concatenate([own for _, own, _ in sets]))

    def found(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, LETTERS_DIGITS)
        pairs = runs(words.hash, PAIR)
        hits = np.flatnonzero(np.isin(pairs, known))
        hits = hits[hits + PAIR <= words.first[np.searchsorted(words.first, hits, side="right")]]
        matches = defaultdict(list)
        for n, group in by_length.items():
            # only windows with a notice's pair can agree with one in a smallest hash
            windows = np.unique(np.r_[hits // n, hits // n - 1].clip(0)) * n
            if not len(windows):
                continue
            places = np.minimum(windows[:, None] + np.arange(2 * n), len(pairs) - 1)
            smallest = _least(pairs[places])
            for license_name, own, telling, least in group:
                for w in np.flatnonzero((smallest == least).any(axis=1)).tolist():
                    at = hits[np.searchsorted(hits, windows[w]) : np.searchsorted(hits, windows[w] + 2 * n)]
                    at = at[np.isin(pairs[at], own)]
                    texts_of = np.searchsorted(words.first, at, side="right") - 1
                    for text in np.unique(texts_of).tolist():
                        mine = at[texts_of == text]
                        share = len(np.unique(pairs[mine])) / n
                        if share >= SHARE and np.isin(telling, pairs[mine]).all():
                            a = int(words.first[text])
                            matches[text].append((share, n, license_name, int(mine[0]) - a, int(mine[-1]) + PAIR - 1 - a))
        return [pa.array([_best(matches.get(t, [])) for t in range(len(texts))], _MATCH)]

    rows = map_text(
        documents, "found array<struct<license string, share double, first_word bigint, last_word bigint>>", found, keep=["doc_id"]
    )
    return rows.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")


_MATCH = pa.list_(pa.struct([("license", pa.string()), ("share", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))


def _best(matches: list[tuple[float, int, str, int, int]]) -> list[tuple[str, float, int, int]]:
    """Of matches that overlap, only the fullest, then longest."""
    out: list[tuple[str, float, int, int]] = []
    for share, _, name, a, b in sorted(set(matches), key=lambda m: (-m[0], -m[1], m[2:])):
        if all(b < x or y < a for _, _, x, y in out):
            out.append((name, share, a, b))
    return sorted(out, key=lambda m: m[2])
