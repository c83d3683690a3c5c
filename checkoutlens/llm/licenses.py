"""License scan with ordered signature rules.

Each rule is a regular expression for one license, with a priority.  A rule
runs only on texts that hold its keyword.  Where detections overlap, the one of
higher priority (then the longer one) suppresses those inside its span.
Notices are often wrapped inside comments, so any white space and comment marks
between two words count as one space.
Beside the rules, plain phrases are found wherever their words stand in a row.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from checkoutlens.llm.text import batch_of, documents, map_rows, raw_texts

# Phrase -> label, found as consecutive words.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# What may stand between the name of a GNU license and its version.
_GNU = r",? ?(?:\(a?l?gpl\) ?)?(?:as published by the free software foundation[,;:] ?(?:either )?)?(?:version |v)"
# Label, keyword that any mention holds, pattern of the license's name.
LICENSES = (
    ("apache-2.0", "apache", r"apache(?: software)?(?: license)?,? ?(?:version |v)?2(?:\.0)?"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?,? ?(?:version |v)?1\.1"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("mit-0", "mit", r"mit no attribution|mit-0"),
    ("mit", "mit", r"mit(?: license)?\b"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2-clause|two-clause) bsd|bsd[ -]2[ -]clause"),
    ("bsd-3-clause", "bsd", r"(?:modified|revised|new|3-clause|three-clause) bsd|bsd[ -]3[ -]clause"),
    ("bsd-4-clause", "bsd", r"(?:original|4-clause) bsd|bsd[ -]4[ -]clause"),
    ("0bsd", "bsd", r"0bsd|zero[ -]clause bsd"),
    ("bsd", "bsd", r"bsd(?: license)?\b"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?:,? version 3| v3)?"),
    ("agpl-3.0", "agpl", r"agpl(?:[ -]?v?3(?:\.0)?)?"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public license{_GNU}2\.1"),
    ("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public license{_GNU}3"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl-2.1", "lgpl", r"lgpl[ -]?v?2\.1"),
    ("lgpl-3.0", "lgpl", r"lgpl[ -]?v?3(?:\.0)?"),
    ("gpl-2.0", "general public", rf"(?:gnu )?general public license{_GNU}2"),
    ("gpl-3.0", "general public", rf"(?:gnu )?general public license{_GNU}3"),
    ("gpl-2.0", "gpl", r"\bgpl[ -]?v?2(?:\.0)?"),
    ("gpl-3.0", "gpl", r"\bgpl[ -]?v?3(?:\.0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license,? ?(?:version |v)?1\.1"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?:,? ?(?:version |v)?2\.0)?"),
    ("mpl-2.0", "mpl", r"\bmpl[ -]?v?2\.0"),
    ("epl-1.0", "eclipse", r"eclipse public license,? ?(?:-? ?v ?|version )?1\.0"),
    ("epl-2.0", "eclipse", r"eclipse public license(?:,? ?(?:-? ?v ?|version )?2\.0)?"),
    ("cddl-1.0", "cddl", r"\bcddl(?:[ -]1\.0)?"),
    ("cddl-1.0", "common development", r"common development and distribution license"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e"),
    ("isc", "isc", r"\bisc(?: license)?\b"),
    ("artistic-2.0", "artistic", r"artistic(?: license)?,? ?(?:version |v)?2(?:\.0)?"),
    ("artistic-1.0", "artistic", r"artistic license"),
    ("bsl-1.0", "boost", r"boost software license"),
    ("zlib", "zlib", r"\bzlib(?:/libpng)?(?: license)?\b"),
    ("unlicense", "unlicense", r"\bunlicense\b"),
    ("wtfpl", "wtfpl", r"\bwtfpl\b"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("psf-2.0", "python", r"(?:python software foundation|psf) license"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license"),
    ("odbl-1.0", "open database", r"open database license|\bodbl\b"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution license"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license"),
    ("busl-1.1", "business source", r"business source license"),
    ("sspl-1.0", "server side", r"server side public license"),
    ("elastic-2.0", "elastic", r"elastic license(?: 2\.0)?"),
    ("ms-pl", "microsoft public", r"microsoft public license"),
    ("cc0-1.0", "cc0", r"\bcc0(?:[ -]1\.0)?"),
    *(
        (f"cc-by{part}-{version}", "cc", rf"(?:cc|creative commons)[ -]by{part}[ -]{re.escape(version)}")
        for part in ("", "-sa", "-nd", "-nc", "-nc-sa", "-nc-nd")
        for version in ("2.0", "2.5", "3.0", "4.0")
    ),
)

# Priority of a name that no lead-in comes before: it counts if it says "license" and has its lines to itself.
TITLE = 40
_LINE_START = re.compile(r"(?:^|\n)[^\w\n]*(?:the )?(?:gnu )?$")
_LINE_END = re.compile(r"[^\w\n(,-]*(?:\([^)\n]*\)|[,-][^\n]{0,60}[0-9])?[^\w\n]*(?:\n|$)")
# How a license is named, from the most to the least certain: priority, text before and after the name.
FORMS = (
    (90, r"spdx-license-identifier: ?", ""),
    (70, r"(?:licensed|released|(?:re)?distributed?|modify|modified|available|published|provided)(?: \w+){0,3} under (?:the )?(?:terms of (?:the )?)?", r"(?: licen[cs]e)?"),
    (50, r"licen[cs]e: ?(?:the )?", ""),
    (TITLE, r"\b", r"(?: licen[cs]e)?"),
)

# Sentences that only one license holds.
TEXTS = (
    ("mit", "hereby granted", r"permission is hereby granted, free of charge, to any person"),
    ("isc", "hereby granted", r"permission to use, copy, modify, and/or distribute this software .{0,60}is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("apache-2.0", "apache.org", r"www\.apache\.org/licenses/license-2\.0"),
    ("gpl", "gnu.org", r"www\.gnu\.org/licenses/gpl"),
    ("lgpl", "gnu.org", r"www\.gnu\.org/licenses/lgpl"),
    ("mpl-2.0", "mozilla.org", r"mozilla\.org/mpl/2\.0"),
    ("cc0-1.0", "publicdomain", r"creativecommons\.org/publicdomain/zero"),
    ("unlicense", "public domain", r"free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", r"(?:dedicated to|released into|in) the public domain"),
    ("zlib", "as-is", r"this software is provided 'as-is', without any express or implied"),
    ("bsl-1.0", "boost.org", r"www\.boost\.org/license_1_0"),
)
# A text without any of these holds no detection and skips all rules.  Single words, as lines may break between two.
ANCHORS = (b"licen", b"hereby", b"redistribution", b"domain", b"mozilla.org", b"as-is", b"under")
# White space and comment marks between two words, unless they are a single space.
_GAP = re.compile(r"(?:[^\S ]| (?=[\s*#/;%>|!]|--))(?:[\s*#/;%>|!]|--)*")


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: re.Pattern
    priority: int


def rules() -> list[Rule]:
    """All rules in order: each license in each form, then the sentences."""
    named = [Rule(label, word, re.compile(f"{before}(?:{name}){after}"), at) for at, before, after in FORMS for label, word, name in LICENSES]
    return named + [Rule(label, word, re.compile(text), 60) for label, word, text in TEXTS]


def _unwrapped(text: str) -> tuple[str, Callable[[int], int]]:
    """``text`` with one space for each gap between words, and a function from a
    place in it to the place in ``text``."""
    parts, starts, moved, at, length = [], [0], [0], 0, 0
    for gap in _GAP.finditer(text):
        parts.append(text[at : gap.start()])
        length += gap.start() - at + 1
        at = gap.end()
        starts.append(length)
        moved.append(at - length)
    parts.append(text[at:])
    return " ".join(parts), lambda i: i + moved[bisect_right(starts, i) - 1]


def _is_title(text: str, start: int, end: int) -> bool:
    """Whether nothing but marks, a version or a date shares the lines of a license's name."""
    return "licen" in text[start:end] and bool(_LINE_START.search(text[max(0, start - 80) : start]) and _LINE_END.match(text[end : end + 160]))


def detect(text: str, ordered: list[Rule]) -> list[tuple[int, int, str, int]]:
    """Start, end, label and priority of the detections in a lower-case text."""
    flat, place = _unwrapped(text)
    held = {word for word in {r.keyword for r in ordered} if word in flat}
    found = []
    for i, r in enumerate(ordered):
        for m in r.pattern.finditer(flat) if r.keyword in held else ():
            start, end = place(m.start()), place(m.end() - 1) + 1
            if r.priority != TITLE or _is_title(text, start, end):
                found.append((r.priority, end - start, -i, start, end, r.label))
    kept: list[tuple[int, int, str, int]] = []
    starts = sorted({f[3] for f in found})
    # furthest[i]: the greatest end of the detections kept in a block of starts up to the i-th (a Fenwick tree).
    furthest = [0] * (len(starts) + 1)
    for priority, _, _, start, end, label in sorted(found, reverse=True):
        at = i = bisect_right(starts, start)
        reach = 0
        while i:
            reach = max(reach, furthest[i])
            i &= i - 1
        if reach < end:
            kept.append((start, end, label, priority))
            while at < len(furthest):
                furthest[at] = max(furthest[at], end)
                at += at & -at
    return sorted(kept)


def find_words(words: bytes, phrases: dict[bytes, str]) -> list[tuple[int, str]]:
    """Word index and label of each phrase; ``words`` are joined by single spaces."""
    places = []
    padded = b" " + words + b" "
    for phrase, label in phrases.items():
        at, seen, counted = padded.find(b" " + phrase + b" "), 0, 0
        while at >= 0:
            seen += padded.count(b" ", counted, at)
            counted = at
            places.append((seen, label))
            at = padded.find(b" " + phrase + b" ", at + 1)
    return places


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places of the
    phrases), ``first_word`` and ``last_word`` (their smallest and largest word
    index, or null), ``base_labels``, ``labels`` (with those of the rules), ``score``
    (certainty of the surest detection; 0 without any) and ``detections``
    (start, end, label and priority, in code points of the lower-cased text).

    Words are runs of ASCII letters, digits and non-ASCII characters.  A null
    text counts as empty.
    """

    def make():
        ordered = rules()
        phrases = {p.encode(): label for p, label in PHRASES.items()}
        last = [p.rpartition(b" ")[2] for p in phrases]
        apart = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

        def each(batch):
            out = {k: [] for k in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections")}
            for raw in raw_texts(batch):
                text = raw.lower()
                words = text.translate(apart).split()
                places = find_words(b" ".join(words), phrases) if any(w in text for w in last) else []
                found = detect(text.decode("utf-8", "replace"), ordered) if any(a in text for a in ANCHORS) else []
                base = {label for _, label in places}
                at = [i for i, _ in places]
                row = (
                    len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
                    ",".join(sorted(base | {f[2] for f in found})), max([0.8 * bool(places), *(f[3] / 100 for f in found)]),
                    [dict(zip(("start", "end", "label", "priority"), f)) for f in found],
                )
                for column, value in zip(out.values(), row):
                    column.append(value)
            longs, texts = ("n_words", "n_base", "first_word", "last_word"), ("base_labels", "labels")
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("priority", pa.int64())]))
            kinds = dict.fromkeys(longs, pa.int64()) | dict.fromkeys(texts, pa.string()) | {"score": pa.float64(), "detections": span}
            return batch_of(doc_id=batch.column("doc_id"), **{k: (v, kinds[k]) for k, v in out.items()})

        return each

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(
        documents(docs), make,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, detections array<struct<start:long,end:long,label:string,priority:long>>",
    )
