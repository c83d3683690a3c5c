"""Language identification by compression.

Each language has a dictionary of raw training text.  A text is compressed with
every dictionary, and the language whose dictionary makes it smallest wins.
Where the margin between the best two is narrow, the letters alone are
compressed once more at a higher level; a margin that is still narrow is a
rejection, since no dictionary then fits the text much better than the others.
"""

from __future__ import annotations

import math
import re
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checkoutlens.llm.text import batch_of, documents, map_rows, raw_texts

UNDETERMINED = "und"
# Bounds of what the driver gathers: samples of a language, and characters of each,
# taken from any place in its text.
SAMPLES, SAMPLE_CHARS = 160, 800
# Characters compressed at once, so that the dictionary stays within reach in long texts.
PART = 4096
LEVEL, STRONG_LEVEL = 5, 12
# A text is compressed again if the best dictionary saves fewer bytes than this over the
# second best, or a smaller share of the compressed size ...
NARROW, NARROW_SHARE = 16, 0.1
# ... and rejected if it then saves a smaller share than this.  Texts of a known language
# mostly save over 0.15; with their language left out of the dictionaries, most save less
# than 0.03.  What else is rejected repeats few words or mixes languages.
MIN_SHARE = 0.03
_OTHER = re.compile(r"[\W\d_]+")


def learn_dictionaries(labelled: DataFrame, samples: int = SAMPLES, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary per value of ``lang``, from pieces of at most ``samples``
    different texts each.  A hash of its id says where in a text its piece starts.  Rows without text or language are ignored."""
    known = labelled.where("lang is not null and trim(text) != ''").select(
        "lang", F.expr(f"substring(text, int(1 + pmod(xxhash64(doc_id, 1), greatest(1, char_length(text) - {chars} + 1))), {chars})").alias("text"), F.xxhash64("doc_id").alias("at")
    )
    shares = {r.lang: min(1.0, 4 * samples / r.n) for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return {}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    some = known.where(F.pmod("at", F.lit(1_000_000)) < share * 1_000_000)
    # The smallest hash stands for equal texts, so that every run learns from the same ones.
    ranked = some.groupBy("lang", "text").agg(F.min("at").alias("at")).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("at", "text")))
    texts: dict[str, list[str]] = {}
    for r in ranked.where(F.col("rank") <= samples).orderBy("lang", "rank").collect():
        texts.setdefault(r.lang, []).append(r.text.lower())
    return {lang: "\n".join(t).encode() for lang, t in texts.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], *more: str | Column, with_text: bool = False) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1, from the margin), ``margin`` (bytes
    saved over the second best) and ``rejected`` for each row of ``docs``, with the
    columns in ``more`` and, if asked for, the text.

    A text that is null or has no letter is ``und`` with score 0 and rejected; so
    is every text when there is no dictionary.  A text with a narrow margin is
    rejected but keeps its prediction; ties go to the first language in
    alphabetical order."""
    langs = sorted(dictionaries)

    def make():
        import zstandard

        def packer(text: bytes, level: int):
            d = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=level)
            return zstandard.ZstdCompressor(dict_data=d, write_content_size=False).compress

        def ranked(packers, text: str, clean=str):
            totals, length = [0] * len(langs), 0
            for at in range(0, len(text), PART):
                part = clean(text[at : at + PART]).encode()
                length += len(part)
                totals = [total + len(p(part)) for total, p in zip(totals, packers)]
            sizes = sorted(zip(totals, langs))
            margin = sizes[1][0] - sizes[0][0] if len(sizes) > 1 else length
            return sizes[0][1], margin, margin / sizes[0][0]

        only_letters = partial(_OTHER.sub, " ")
        packers = [packer(dictionaries[lang], LEVEL) for lang in langs]
        strong = [packer(only_letters(dictionaries[lang].decode()).encode(), STRONG_LEVEL) for lang in langs]

        def each(batch):
            preds, scores, margins, rejected = [], [], [], []
            for raw in raw_texts(batch):
                text = raw.decode("utf-8", "replace")
                if not packers or not any(map(str.isalpha, text)):
                    preds.append(UNDETERMINED), scores.append(0.0), margins.append(0), rejected.append(True)
                    continue
                text = text.lower()
                lang, margin, share = ranked(packers, text)
                if margin < NARROW or share < NARROW_SHARE:
                    lang, margin, share = ranked(strong, text, only_letters)
                preds.append(lang), scores.append(1 / (1 + math.exp(-min(margin, 200) / 4))), margins.append(margin), rejected.append(share < MIN_SHARE)
            kept = {name: batch.column(name) for name in batch.schema.names if with_text or name != "text"}
            return batch_of(
                **kept, lang_pred=(preds, pa.string()), score=(scores, pa.float64()), margin=(margins, pa.int64()),
                rejected=(rejected, pa.bool_()),
            )

        return each

    chosen = documents(docs, *more)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if with_text or f.name != "text")
    return map_rows(chosen, make, schema + ", lang_pred string, score double, margin long, rejected boolean")
