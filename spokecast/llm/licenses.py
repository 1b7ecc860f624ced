"""Detect short licence notices in documents, tolerating typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so any match contains at least one exact
seed. A single Aho-Corasick pass finds the seeds of all notices, and the `regex` library's fuzzy
matcher runs only on the text around each hit.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    length,
    lit,
    transform,
)

from spokecast.llm import arrays, frames
from spokecast.llm.arrays import LOWERCASE_PUNCTUATION_TO_SPACE, Columns, Words


class LicenseNotice(NamedTuple):
    """A phrase that indicates `label`, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Common licence and rights notices. Short phrases have low edit limits to avoid false positives.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 3),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("apache", "licensed under the apache license", 3),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc0", "cc0 1 0"),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 3),
    LicenseNotice("mit", "mit license"),
    LicenseNotice("mit", "under the mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 2),
    LicenseNotice("reserved", "all rights reserved", 2),
    LicenseNotice("reserved", "alle rechte vorbehalten", 2),
    LicenseNotice("reserved", "todos los derechos reservados", 2),
    LicenseNotice("reserved", "tous droits réservés", 2),
)

_WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_MATCH_SCHEMA = (
    "start long, end long, word long, label string, phrase string, edits int"
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Add `n_words`, `notices` in text order, their distinct `licenses`, and `license_score`.

    Texts and phrases are normalised to ASCII-lowercased words joined by single spaces, and matches
    align to word boundaries. Each notice has `start` and `end` character offsets in the original
    text, the index of its first `word`, its `label` and `phrase`, and the edit distance `edits`.
    Overlapping matches of one phrase are resolved by fewest edits, then by earliest position.

    The score is the highest similarity of any match: 1 - edits / phrase length. A text without
    notices, including a null or empty one, gets empty arrays and a score of 0. Rows are scanned
    independently.
    """
    output_schema = f"n_words long, notices array<struct<{_MATCH_SCHEMA}>>"
    inputs = {"text": frames.valid_text()}
    scanned = frames.with_arrow_columns(
        docs, inputs, _LicenseScanner(notices).scan, output_schema
    )
    similarities = transform(
        "notices", lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    return scanned.withColumns(
        {
            "licenses": array_sort(array_distinct("notices.label")),
            "license_score": coalesce(array_max(similarities), lit(0.0)),
        }
    )


def _normalise_texts(texts: pa.Array) -> tuple[list[str], Words]:
    """Return each text's words joined and padded with single spaces, and the batch's `Words`."""
    words = Words.of(texts, LOWERCASE_PUNCTUATION_TO_SPACE)
    offsets = words.starts[words.bounds]
    normalised_texts = arrays.substrings(words.joined, offsets[:-1], offsets[1:])
    return [f" {text.decode()}" for text in normalised_texts], words


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        phrases, _ = _normalise_texts(
            pa.array([notice.phrase for notice in notices], pa.string())
        )
        self._notices = [
            n._replace(phrase=phrase.strip(" ")) for n, phrase in zip(notices, phrases)
        ]
        if not notices or any(
            not 0 <= n.max_edits < len(n.phrase) for n in self._notices
        ):
            raise ValueError("give one or more notices, each longer than its max_edits")

        notices_by_seed = defaultdict(list)
        for notice in self._notices:
            n_seeds = notice.max_edits + 1
            offsets = [len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)]
            for start, end in zip(offsets, offsets[1:]):
                notices_by_seed[notice.phrase[start:end]].append((notice, end))
        self._seeds = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(notices_by_seed):
            self._seeds.add_word(seed, seed_id)
        self._seeds.make_automaton()
        self._owners = list(notices_by_seed.values())

    def scan(self, texts: pa.Array) -> Columns:
        normalised_texts, words = _normalise_texts(texts)
        matches = [
            self._report(text, normalised)
            for text, normalised in zip(texts, normalised_texts)
        ]
        return {"n_words": words.counts(), "notices": matches}

    def _report(self, text: pa.StringScalar, normalised: str) -> list[tuple]:
        matches = sorted(
            (*match, notice)
            for notice, regions in self._candidates(normalised).items()
            for region in regions
            for match in _find_fuzzy_matches(normalised, notice, *region)
        )
        word_spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text.as_py())]
            if matches
            else []
        )
        records, first_word, prev_start = [], 0, 1
        for start, end, edits, notice in matches:
            first_word = first_word + normalised.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + normalised.count(" ", start, end)
            records.append(
                (
                    word_spans[first_word][0],
                    word_spans[last_word][1],
                    first_word,
                    *notice[:2],
                    edits,
                )
            )
        return records

    def _candidates(self, normalised: str) -> dict[LicenseNotice, list[list[int]]]:
        """Return the disjoint candidate regions around each notice's seed hits."""
        starts_by_notice = defaultdict(list)
        for end_index, seed_id in self._seeds.iter(normalised):
            for notice, seed_end in self._owners[seed_id]:
                starts_by_notice[notice].append(end_index + 1 - seed_end)

        candidates = defaultdict(list)
        for notice, starts in starts_by_notice.items():
            padding = notice.max_edits + 1
            regions = candidates[notice]
            for start in sorted(starts):
                if not regions or regions[-1][1] <= start - padding:
                    regions.append([max(start - padding, 0), 0])
                regions[-1][1] = start + len(notice.phrase) + padding
        return candidates


def _find_fuzzy_matches(
    text: str, notice: LicenseNotice, start: int, end: int, edits: int = 0
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, edits) matches in a region, retrying the gaps with one more edit allowed."""
    if edits > notice.max_edits or end - start < len(notice.phrase) - notice.max_edits:
        return
    pattern = rf" (?! )((?:{regex.escape(notice.phrase)}){{e<={edits}}})(?<! )(?= )"
    for match in regex.finditer(pattern, text, pos=start, endpos=end):
        yield from _find_fuzzy_matches(text, notice, start, match.start(1), edits + 1)
        yield *match.span(1), sum(match.fuzzy_counts)
        start = match.end(1)
    yield from _find_fuzzy_matches(text, notice, start, end, edits + 1)
