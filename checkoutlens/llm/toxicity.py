"""Toxicity scores from boosted trees over dense features of whole texts.

The features are the density of insults, their distance to words that address
the reader, and rates of capitals, punctuation and disguised words.  Beside a
list of insults, a lexicon is learned from one part of a bounded sample of
labelled rows: words that toxic texts hold far more often than others.  Trees
are fitted on another part, and isotonic regression on a third calibrates them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkoutlens.llm.storage import stored
from checkoutlens.llm.text import batch_of, documents, labelled_sample, map_rows, raw_texts

# Insults in English, French, German and Spanish.
INSULTS = frozenset(
    """bastard brainless clown coward creep crap damn degenerate despicable disgusting dumb dumbass filth filthy fool garbage
    hate idiot idiotic idiots imbecile jerk kill liar loser losers lowlife moron moronic morons nasty parasite pathetic pig
    repulsive retard rubbish scum shit shut sick slut stupid suck trash ugly useless vermin vile worthless
    abruti andouille bouffon connard conne cretin crétin débile dégoûtant imbécile minable nul ordure pourriture raclure salaud
    abschaum arschloch blödmann depp dreck dumm dummkopf ekelhaft erbärmlich hässlich idioten schwein trottel versager wertlos
    asqueroso basura bobo cerdo escoria estúpido idiota imbécil inútil mierda patético payaso perdedor tonto""".split()
)
# Words that address the reader.
SECOND_PERSON = frozenset("you your yours yourself u ur tu toi te vous votre ton ta du dich dir dein deine ihr euch tú ti usted vosotros".split())
# Characters that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
FEATURES = (
    "insults", "insult_rate", "insult_kinds", "addressed", "second_person_rate", "capitals", "punctuation", "symbols", "exclamations",
    "disguised", "disguised_rate", "words", "learned", "learned_rate", "learned_most", "learned_stems",
)
# Labelled rows that the trees and the calibration may see at most.
TRAINING_ROWS = 20_000
# Most entries of the learned lexicon, and the letters of a word's stem in it.
LEXICON, STEM = 4000, 6

_APART = str.maketrans({c: " " for c in "\t\n\r\x0b\x0c.,;:?\"'`()[]{}<>|/\\*#&%^~+=_-"})
_SYMBOLS = b"#$%&*@^~|<>{}[]\\_=+"


def _kept(keep: bytes) -> bytes:
    """The byte values that ``bytes.translate`` is to delete so that ``keep`` remains."""
    return bytes(set(range(256)).difference(keep))


_CAPITALS, _MARKS, _SIGNS = _kept(bytes(range(65, 91))), _kept(b".,;:!?'\"-()"), _kept(_SYMBOLS)


def _words(raw: bytes) -> list[str]:
    return raw.decode("utf-8", "replace").lower().translate(_APART).split()


def _entries(words: list[str]) -> set[str]:
    """The distinct words of a text and their stems, marked by a dash."""
    own = set(words)
    return own | {w[:STEM] + "-" for w in own if len(w) > STEM}


def features(raw: bytes, lexicon: dict[str, float]) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one text."""
    words = _words(raw)
    plain = [w.strip("!$@") for w in words] if b"!" in raw or b"$" in raw or b"@" in raw else words
    n, size = max(1, len(words)), max(1, len(raw))
    hits = [i for i, w in enumerate(plain) if w in INSULTS]
    odd = [w for w in plain if not w.isalpha() and not w.isdigit()]
    hidden = sum(w.translate(DISGUISE) in INSULTS for w in odd)
    near = 0
    if hits:
        near = sum(any(w in SECOND_PERSON for w in plain[max(0, i - 4) : i + 5]) for i in hits)
    learned = {w: lexicon[w] for w in _entries(plain) if w in lexicon}
    whole = [v for w, v in learned.items() if w[-1] != "-"]
    you = sum(map(SECOND_PERSON.__contains__, plain))
    return (
        float(len(hits)), len(hits) / n, float(len({plain[i] for i in hits})), float(near), you / n, len(raw.translate(None, _CAPITALS)) / size,
        len(raw.translate(None, _MARKS)) / size, len(raw.translate(None, _SIGNS)) / size, raw.count(b"!") / size, float(hidden), len(odd) / n, float(len(words)),
        sum(whole), sum(whole) / n, max(learned.values(), default=0.0), sum(learned.values()) - sum(whole),
    )


def learn_lexicon(sample: DataFrame, most: int = LEXICON) -> dict[str, float]:
    """Words and stems that toxic texts hold at least eight times as often as
    others, with the logarithm of that ratio; ``most`` entries at most."""

    def make():
        def each(batch):
            pairs = [(w, x) for t, x in zip(raw_texts(batch), batch.column("toxic").to_pylist()) for w in _entries(_words(t))]
            return batch_of(word=([p[0] for p in pairs], pa.string()), toxic=([p[1] for p in pairs], pa.float64()))

        return each

    rows = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = rows.get(1.0, 0), rows.get(0.0, 0)
    counts = map_rows(sample, make, "word string, toxic double").groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    ratio = F.ln((F.col("bad") + 0.5) / (bad + 1) / ((F.col("good") + 0.5) / (good + 1)))
    found = counts.where(F.col("bad") >= 3 + bad // 200).select("word", ratio.alias("weight")).where("weight > ln(8)")
    return {r.word: r.weight for r in found.orderBy(F.desc("weight"), "word").limit(most).collect()}


def dense_features(docs: DataFrame, lexicon: dict[str, float], *more: str | Column) -> DataFrame:
    """``doc_id``, the columns in ``more`` and one double per name in ``FEATURES``."""

    def make():
        def each(batch):
            columns = list(zip(*(features(t, lexicon) for t in raw_texts(batch)))) or [()] * len(FEATURES)
            kept = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            return batch_of(**kept, **{name: (values, pa.float64()) for name, values in zip(FEATURES, columns)})

        return each

    chosen = documents(docs, *more)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if f.name != "text")
    return map_rows(chosen, make, schema + "".join(f", {name} double" for name in FEATURES))


def _assemble(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(rows)


def _raw_score(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(_assemble(rows)).withColumn("_raw", vector_to_array("probability")[1].cast("double")).drop("_features", "rawPrediction", "probability", "prediction")


class ToxicityModel:
    """A lexicon and boosted trees with isotonic calibration; without both classes
    to learn from, every score is the share of toxic rows (0 without any row)."""

    def __init__(self, share: float, lexicon: dict[str, float], trees: GBTClassificationModel | None = None, calibration: IsotonicRegressionModel | None = None):
        self.share, self.lexicon, self.trees, self.calibration = share, lexicon, trees, calibration

    def score(self, docs: DataFrame, *more: str | Column) -> DataFrame:
        """``doc_id``, the columns in ``more``, the features and ``score``, the
        calibrated probability, for each row of ``docs``; null counts as empty."""
        rows = dense_features(docs, self.lexicon, *more)
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.share))
        out = self.calibration.transform(_raw_score(self.trees, rows))
        # A flat step of the calibration keeps the order of the trees within it.
        both = 0.98 * F.col("_calibrated") + 0.02 * F.col("_raw")
        return out.withColumn("score", F.least(F.lit(1.0), F.greatest(F.lit(0.0), both))).drop("_raw", "_calibrated")


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from the texts of ``docs`` and ``labels`` with ``toxic`` (0 or 1; null
    is ignored).  About ``most`` labelled rows are used: two fifths for the
    lexicon, two fifths for the trees and a fifth for the calibration."""
    sample = stored(labelled_sample(docs, labels, "toxic", most).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5))), "toxicity-sample")
    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    lexicon = learn_lexicon(sample.where("part < 2"))
    known = stored(dense_features(sample.where("part >= 2"), lexicon, "toxic", "part").coalesce(1), "toxicity-features")
    train, calibrate = known.where("part < 4"), known.where("part = 4")
    if train.agg(F.count_distinct("toxic")).first()[0] < 2 or calibrate.isEmpty():
        return ToxicityModel(share, lexicon)
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.4, seed=7).fit(_assemble(train))
    steps = IsotonicRegression(featuresCol="_raw", labelCol="toxic", predictionCol="_calibrated").fit(_raw_score(trees, calibrate))
    return ToxicityModel(share, lexicon, trees, steps)
