"""Jobs over the tables of a data folder.

Each takes a session and the folder that holds ``documents``, ``labels`` and
``benchmark`` and returns a DataFrame with one row per document (or per piece
or match, where it says so).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checkoutlens.llm import decontamination, exact_dedup, language, licenses, line_dedup, ngram_join, packing, personal_data, quality, toxicity
from checkoutlens.llm.tokens import tokenizer_path

PACKING_VOCABULARY = "word_bpe_49k.json"
# The score from which a document counts as positive.
DECISION = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(n: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of token sequences with little padding."""
    return packing.packed_documents(table(spark, data_dir, "documents"), tokenizer_path(PACKING_VOCABULARY))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 90 % similar sets of three-word shingles."""
    return ngram_join.similar_documents(table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = table(spark, data_dir, "documents")
    spans = personal_data.personal_data(docs, personal_data.learn(docs))
    count = lambda kind: F.expr(f"cast(size(filter(spans, s -> s.strict and s.kind = '{kind}')) as long)").alias(f"n_{kind}")
    places = lambda rows: f"array_join(transform({rows}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = F.expr(f"sha2({places('filter(spans, s -> s.strict)')}, 256)").alias("base_sha256")
    return spans.select("doc_id", *map(count, personal_data.PATTERNS), base, F.expr(places("spans")).alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scored = quality.score_quality(docs, quality.fit(docs, labels.where(_fold(5) != 0)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    return decontamination.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the known ones."""
    docs = table(spark, data_dir, "documents")
    found = language.identify(docs, language.learn_dictionaries(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scored = toxicity.fit(docs, labels.where(_fold(4) != 2)).score(docs)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names."""
    return licenses.scan_licenses(table(spark, data_dir, "documents")).drop("detections")


def lines_kept_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that an earlier one holds."""
    docs = table(spark, data_dir, "documents")
    kept = line_dedup.LineIndex.empty(spark).add(docs).without_repeats(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def run_digests(found: DataFrame) -> DataFrame:
    """The runs of ``periodic_runs.collapse_runs`` in figures: their number, the one that
    holds its period most often (the first of equals), and digests of all runs
    and of the text that stays."""
    most = F.expr("""aggregate(runs, cast(null as struct<start: long, length: long, period: long>),
        (a, r) -> if(a is null or r.length * a.period > a.length * r.period, r, a))""")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The result of ``conversations.repair_conversations`` with a digest in place of the turns."""
    lines = F.expr("array_join(transform(turns, t -> concat(t.role, ':', t.text)), '\\n')")
    return repaired.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")
