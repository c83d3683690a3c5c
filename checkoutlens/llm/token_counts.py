"""Token counts that follow edits without encoding whole texts again.

A document's text is cut between words into segments.  A segment tree holds the
characters and tokens of each segment and of every subtree.  An edit descends
to the segments that it touches; these are encoded again, with the segment
before them if the edit joins two words across the border, and the sums above
them are updated.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from checkoutlens.llm.text import batch_of, documents, map_rows
from checkoutlens.llm.tokens import word_encoder

# Characters of a segment, up to the end of its last word.
SEGMENT = 512
_SPACE = re.compile(r"[ \t\n\r\x0b\x0c]")


def segments(text: str) -> list[int]:
    """Lengths of the segments; each but the first starts with white space."""
    cuts, at = [0], 0
    while len(text) - at > SEGMENT and (space := _SPACE.search(text, at + SEGMENT)):
        at = space.start()
        cuts.append(at)
    return [b - a for a, b in zip(cuts, [*cuts[1:], len(text)])]


class SegmentTree:
    """Characters and tokens per segment, with the sums of all subtrees."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.size = 1 << max(0, len(chars) - 1).bit_length()
        self.leaves = len(chars)
        self.sums = [[0] * self.size + list(v) + [0] * (self.size - len(v)) for v in (chars, tokens)]
        for s in self.sums:
            for i in range(self.size - 1, 0, -1):
                s[i] = s[2 * i] + s[2 * i + 1]

    def find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at`` (the last one at the end), and where it starts."""
        chars, node, start = self.sums[0], 1, 0
        at = min(at, max(0, chars[1] - 1))
        while node < self.size:
            node *= 2
            if at - start >= chars[node]:
                start += chars[node]
                node += 1
        return node - self.size, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Replaces one segment's counts and updates the sums above it."""
        for s, value in zip(self.sums, (chars, tokens)):
            i = leaf + self.size
            change = value - s[i]
            while i:
                s[i] += change
                i //= 2

    def leaf_values(self) -> list[list[int]]:
        return [s[self.size : self.size + self.leaves] for s in self.sums]


def apply_edit(tree: SegmentTree, text: str, start: int, end: int, insert: str, count) -> tuple[str, int]:
    """``text`` with the characters from ``start`` to ``end`` replaced, after updating
    ``tree``; also the number of characters that were encoded."""
    first, begin = tree.find(start)
    last, last_begin = tree.find(max(start, end - 1))
    stop = last_begin + tree.sums[0][tree.size + last]
    part = text[begin:start] + insert + text[end:stop]
    # Without white space at its start, the part continues the word before it.
    while begin and not (part and _SPACE.match(part)):
        before, at = tree.find(begin - 1)
        part, begin = text[at:begin] + part, at
        first = before
    for leaf in range(first + 1, last + 1):
        if tree.sums[0][tree.size + leaf]:
            tree.put(leaf, 0, 0)
    tree.put(first, len(part), count(part))
    return text[:begin] + part + text[stop:], len(part)


def _passed(df: DataFrame, *left_out: str) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema if f.name not in left_out)


def build_trees(docs: DataFrame, tokenizer: str, *more: str | Column) -> DataFrame:
    """``doc_id``, ``text``, the columns in ``more``, ``n_tokens`` and the segments'
    ``segment_chars`` and ``segment_tokens``.  A null text counts as empty."""

    def make():
        encode = word_encoder(tokenizer).encode

        def each(batch):
            chars, tokens = [], []
            for text in batch.column("text").to_pylist():
                text, at, counts = text or "", 0, []
                lengths = segments(text)
                for n in lengths:
                    counts.append(len(encode(text[at : at + n].encode())) // 4)
                    at += n
                chars.append(lengths), tokens.append(counts)
            lists = pa.list_(pa.int32())
            return batch_of(
                **{name: batch.column(name) for name in batch.schema.names}, n_tokens=([sum(t) for t in tokens], pa.int64()),
                segment_chars=(chars, lists), segment_tokens=(tokens, lists),
            )

        return each

    chosen = documents(docs, *more)
    return map_rows(chosen, make, _passed(chosen) + "n_tokens long, segment_chars array<int>, segment_tokens array<int>")


def update_counts(trees: DataFrame, tokenizer: str, with_text: bool = False) -> DataFrame:
    """The counts of documents after their ``edits``.

    ``trees`` comes from ``build_trees`` and has ``edits``, a list of ``start``, ``end``
    (characters of the old text, end exclusive) and ``text``.  Edits are applied
    from the last to the first; one that reaches into the next ends there,
    and positions outside the text are moved to its ends.  Returns ``doc_id``,
    ``tokens_before``, ``tokens_after``, ``chars_encoded`` and the new segments (with
    ``with_text`` also the new ``text``), ready for further edits."""

    def make():
        encode = word_encoder(tokenizer).encode

        def count(part: str) -> int:
            return len(encode(part.encode())) // 4

        def each(batch):
            out = {k: [] for k in ("tokens_after", "chars_encoded", "segment_chars", "segment_tokens", "text")}
            for text, chars, tokens, edits in zip(*(batch.column(c).to_pylist() for c in ("text", "segment_chars", "segment_tokens", "edits"))):
                text, tree, encoded, limit = text or "", SegmentTree(chars, tokens), 0, len(text or "")
                for edit in sorted((e for e in edits or () if e), key=lambda e: (e["start"] or 0, e["end"] or 0), reverse=True):
                    start = min(max(0, edit["start"] or 0), limit)
                    end = min(max(start, edit["end"] or 0), limit)
                    text, n = apply_edit(tree, text, start, end, edit["text"] or "", count)
                    encoded, limit = encoded + n, start
                for column, value in zip(out.values(), (tree.sums[1][1], encoded, *tree.leaf_values(), text)):
                    column.append(value)
            lists = pa.list_(pa.int32())
            columns = {
                "doc_id": batch.column("doc_id"), "tokens_before": batch.column("n_tokens"), "tokens_after": (out["tokens_after"], pa.int64()),
                "chars_encoded": (out["chars_encoded"], pa.int64()), "segment_chars": (out["segment_chars"], lists), "segment_tokens": (out["segment_tokens"], lists),
            }
            return batch_of(**columns, **({"text": (out["text"], pa.string())} if with_text else {}))

        return each

    kind = trees.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, tokens_before long, tokens_after long, chars_encoded long, segment_chars array<int>, segment_tokens array<int>"
    return map_rows(trees, make, schema + ", text string" * with_text)
