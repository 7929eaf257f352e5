"""License scans: exact phrases, and short notices that may hold a few errors.

A notice of which at most ``k`` characters are wrong, missing or added still holds two
of its ``k + 2`` pieces unchanged. One pass over the text finds all pieces; where two
stand about as far apart as in the notice, the ``regex`` library matches the whole
notice with bounded errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from swapflow.llm.shingles import WordHasher, text_bytes

#: Phrases that name a license, word for word.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: The words of short notices, and what license they announce.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc",
    "licensed under cc by": "cc",
}
ERROR_SHARE = 0.1

# A word is a run of ASCII letters, digits and characters beyond ASCII.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else 32 if GAPS[b] else b for b in range(256)], np.uint8)


class NoticeSearch:
    """Finds notices in text whose words are in lower case and separated by one space each."""

    def __init__(self, notices: dict[str, str], error_share: float):
        self.notices, self.seeds, pieces = [], ahocorasick.Automaton(), {}
        for n, (notice, label) in enumerate(notices.items()):
            errors = int(len(notice) * error_share)
            self.notices.append((label, len(notice), errors, regex.compile(rf"(?e)(?:{notice}){{e<={errors}}}")))
            cuts = [len(notice) * k // (errors + 2) for k in range(errors + 3)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(notice[a:b], []).append((n, a))
        for piece, where in pieces.items():
            self.seeds.add_word(piece, (len(piece), where))
        self.seeds.make_automaton()

    def windows(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Notice, start and end of the places where a notice may stand; overlapping ones are merged."""
        found: dict[int, list[tuple[int, int]]] = {}
        for last, (size, where) in self.seeds.iter(text):
            for n, offset in where:
                found.setdefault(n, []).append((last + 1 - size - offset, offset))
        for n, hits in found.items():
            _, length, errors, _ = self.notices[n]
            hits.sort()
            begin = end = None
            for (start, piece), (other, other_piece) in zip(hits, hits[1:]):
                if piece == other_piece or other - start > errors:
                    continue
                if end is not None and start - errors > end:
                    yield n, max(0, begin), end
                    end = None
                if end is None:
                    begin = start - errors
                end = other + length + errors
            if end is not None:
                yield n, max(0, begin), end


@lru_cache(maxsize=2)
def _search(notices: tuple[tuple[str, str], ...], error_share: float) -> NoticeSearch:
    return NoticeSearch(dict(notices), error_share)


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, error_share: float = ERROR_SHARE) -> DataFrame:
    """Find license phrases and notices in every row of ``docs``.

    Returns ``doc_id, n_words, phrases, notices``. ``phrases`` has the label and the
    first word of every place where a phrase stands; ``notices`` has the label, the
    first word, the end and the errors of every notice with at most ``error_share``
    errors for each of its characters. Words count from 0. A null text counts as
    empty; repeated rows are scanned like any other.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, search = WordHasher(GAPS), _search(tuple(notices.items()), error_share)
        wanted = [(label, hasher.hash(data := np.frombuffer(phrase.encode(), np.uint8), np.array([0, len(data)]))[0]) for phrase, label in phrases.items()]
        for batch in batches:
            n_words, places, spans = [], [], []
            for data, bounds in text_bytes(batch["text"]):
                hashes, starts = hasher.hash(data, bounds)
                n_words += np.diff(starts).tolist()
                exact: list[list[dict]] = [[] for _ in range(len(bounds) - 1)]
                for label, phrase in wanted:
                    at = np.flatnonzero(hashes[:max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
                    for k in range(1, len(phrase)):
                        at = at[hashes[at + k] == phrase[k]]
                    text = np.searchsorted(starts, at, "right") - 1
                    for t, a in zip(text[at + len(phrase) <= starts[text + 1]].tolist(), at[at + len(phrase) <= starts[text + 1]].tolist()):
                        exact[t].append({"label": label, "first": a - int(starts[t])})
                places += exact

                # Runs of gaps shrink to one space, and a line feed ends each text.
                plain = LOWER[data]
                keep = plain != 32
                keep[1:] |= plain[:-1] != 32
                kept = np.concatenate(([0], np.cumsum(keep)))[bounds]
                plain = plain[keep].tobytes()
                for a, b in zip(kept[:-1].tolist(), kept[1:].tolist()):
                    # One character for each byte; the notices are ASCII.
                    text, found = plain[a:b].decode("latin-1"), []
                    for n, start, end in search.windows(text):
                        label, _, _, pattern = search.notices[n]
                        for match in pattern.finditer(text, start, end):
                            first = len(text[:match.start() + 1].split()) - (text[match.start()] != " ")
                            found.append({"label": label, "first": first, "end": len(text[:match.end()].split()), "errors": sum(match.fuzzy_counts)})
                    spans.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(places, pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))),
                 pa.array(spans, pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("errors", pa.int64())])))],
                ["doc_id", "n_words", "phrases", "notices"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        read, f"doc_id {kind}, n_words bigint, phrases array<struct<label:string,first:bigint>>, notices array<struct<label:string,first:bigint,end:bigint,errors:bigint>>")
