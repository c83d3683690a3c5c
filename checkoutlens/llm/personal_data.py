"""Personal data in texts: strict patterns, and boosted trees over wider candidates.

Strict patterns find emails, IP addresses, payment cards and phone numbers.
Generators with high recall propose further spans, such as national phone
numbers and disguised addresses.  Gradient-boosted trees judge each by its
format and the words before it, and a threshold calibrated on spans held back
decides.  The trees learn from strict spans rewritten into these looser formats,
and from numbers that can't be personal data.  Everything runs in Spark SQL: the
trees become one expression.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checkoutlens.llm.storage import stored
from checkoutlens.llm.text import documents

_LOCAL = "[A-Za-z0-9._%+-]"
# A match starts where its run of characters starts or where the last match
# ended, so that long runs are scanned once; possessive repeats keep the stack flat.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    # Shorter rows of digits are no card, and their starts are not worth a match.
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_DIGITS = "regexp_replace({value}, '[^0-9]', '')"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# What a match must also satisfy; those that fail are dropped.
CHECKS = {
    "email": "true",
    "ip": rf"{{value}} rlike '^{_PART}(?:[.]{_PART}){{{{3}}}}$'",
    "card": f"length({_DIGITS}) between 16 and 19 and luhn_check({_DIGITS})",
    "phone": f"length({_DIGITS}) between 8 and 15",
}
# Wider patterns for the trees to judge: disguised addresses, and long or grouped numbers.
WIDE = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++(?:\x20?[\[(]at[\])]\x20?|@)[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++"
    r"|(?:\+[0-9]{1,3}[\x20-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[\x20.-]?[0-9]{2,4}){2,4}+(?![0-9])"
)
# Dates with the year first or last, and rows of years.
_DATE = "^((19|20)[0-9]{2}[ .-]?[01][0-9][ .-]?[0-3][0-9]|[0-3][0-9][ .-][0-3][0-9][ .-](19|20)[0-9]{2}|((19|20)[0-9]{2}[ .-]?){2,})$"
# Features of a candidate ``c`` (value, before); none tells a strict pattern's own mark.
FEATURES = {
    "size": "length(c.value)",
    "digits": "length(regexp_replace(c.value, '[^0-9]', ''))",
    "groups": "size(split(c.value, '[^0-9]+'))",
    "dots": "length(regexp_replace(c.value, '[^.]', ''))",
    "spaces": "length(regexp_replace(c.value, '[^ ]', ''))",
    "dashes": "length(regexp_replace(c.value, '[^-]', ''))",
    "brackets": "length(regexp_replace(c.value, '[^()\\\\[\\\\]]', ''))",
    "letters": "length(regexp_replace(c.value, '[^A-Za-z]', ''))",
    "named": "int(lower(c.before) rlike '(phone|tel|call|mobile|fax|mail|contact|card|visa|address)')",
    "joined": "int(c.before rlike '[A-Za-z0-9/=_.-]$')",
    "dated": f"int(c.value rlike '{_DATE}')",
}
# Looser formats of a strict span ``b``, by kind.
REWRITTEN = {
    "email": [
        f"concat(substring_index(b.value, '@', 1), '{at}', replace(substring_index(b.value, '@', -1), '.', '{dot}'))"
        for at, dot in ((" [at] ", " [dot] "), ("[at]", "[dot]"), (" (at) ", " (dot) "), ("(at)", "."))
    ],
    # Without the country code, with the 0 that many countries put in its place, and as plain digits.
    "phone": [
        *(f"regexp_replace(b.value, '^[+][0-9]{{1,3}}[ .-]*', '{zero}')" for zero in ("", "0")),
        "regexp_replace(b.value, '^[+][0-9]{1,3}[ .-]+|[^0-9]', '')",
    ],
}
# Numbers ``c`` that are no phone number in any format: too short or too long, dates,
# four groups between dots, and plain digits that no word announces.
IMPERSONAL = (
    f"c.value not rlike '[A-Za-z]' and (length({_DIGITS.format(value='c.value')}) not between 7 and 15 or c.value rlike '{_DATE}'"
    f" or c.value rlike '^[0-9]+([.][0-9]+){{3,}}$' or c.value rlike '^[0-9]+$' and not {FEATURES['named']} = 1)"
)
# Made-up texts that show each format, for documents that hold few; ``d`` gives digits.
EXAMPLES = (
    "format_string('call +%d (%03d) %03d-%04d', 1 + d(1) % 98, 200 + d(2) % 800, 200 + d(3) % 800, d(4) % 10000)",
    "format_string('at +%d %03d %03d %04d', 1 + d(1) % 98, 200 + d(2) % 800, 200 + d(3) % 800, d(4) % 10000)",
    "format_string('or +%d-%03d-%03d-%04d', 1 + d(1) % 98, 200 + d(2) % 800, 200 + d(3) % 800, d(4) % 10000)",
    "format_string('or +%d.%03d.%03d.%04d', 1 + d(1) % 98, 200 + d(2) % 800, 200 + d(3) % 800, d(4) % 10000)",
    "format_string('tel +%d %d %d', 1 + d(1) % 98, 10 + d(2) % 900, 100000 + d(3) % 9900000)",
    "format_string('write to %s@%s.example.org', substring(md5(string(d(1))), 1, 9), substring(md5(string(d(2))), 1, 7))",
    "translate(format_string('see %s@%s.com', substring(md5(string(d(1))), 1, 1 + int(d(2) % 9)), substring(md5(string(d(3))), 1, 1 + int(d(4) % 9))), '0123456789', 'ghijklmnop')",
    "format_string('on %04d-%02d-%02d', 1950 + d(1) % 100, 1 + d(2) % 12, 1 + d(3) % 28)",
    "format_string('on %02d.%02d.%04d', 1 + d(3) % 28, 1 + d(2) % 12, 1950 + d(1) % 100)",
    "format_string('in %d %d %d', 1950 + d(1) % 100, 1950 + d(2) % 100, 1950 + d(3) % 100)",
    "format_string('number %04d %04d %04d %04d', d(1) % 10000, d(2) % 10000, d(3) % 10000, d(4) % 10000)",
    "format_string('version %d.%d.%d.%d', 300 + d(1) % 600, 10 + d(2) % 90, 10 + d(3) % 900, 10 + d(4) % 90)",
    "format_string('item %d%04d', 1000 + d(1) % 900000, d(2) % 10000)",
    "format_string('rows %d %02d %02d', 10 + d(1) % 90, d(2) % 100, d(3) % 100)",
)
EXAMPLES_EACH = 60
# Documents and candidates that the trees may learn from, and the precision that sets the threshold.
TRAINING_DOCUMENTS, TRAINING_SPANS, PRECISION = 20_000, 20_000, 0.95
# Matches gathered at once.
PART = 256
# Candidates that touch no strict span.
FREE = "filter(wide, c -> not exists(base, b -> b.start < c.end and c.start < b.end))"
_SPAN = "struct<kind:string,start:bigint,end:bigint,value:string,before:string>"


def _sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def found(pattern: str, kind: str) -> Column:
    """The matches of ``pattern`` in ``text``, in order, as kind, start and end in
    code points, value and the 20 characters before."""
    p, none = _sql(pattern), f"cast(array() as array<{_SPAN}>)"
    # Places add up match by match.  Arrays are copied as they grow, so matches are
    # gathered in parts, and the parts are joined at the end.
    part = f"""aggregate(
        slice(pairs, k * {PART} + 1, {PART}), named_struct('at', acc.at, 'spans', {none}),
        (sum, x) -> named_struct(
            'at', sum.at + length(x.gap) + length(x.m),
            'spans', array_append(sum.spans, named_struct(
                'kind', {_sql(kind)}, 'start', sum.at + length(x.gap), 'end', sum.at + length(x.gap) + length(x.m), 'value', x.m, 'before', right(x.gap, 20)))))"""
    spans = f"""flatten(aggregate(
        sequence(0, (size(pairs) - 1) div {PART}), named_struct('at', 0L, 'parts', cast(array() as array<array<{_SPAN}>>)),
        (acc, k) -> transform(array({part}), r -> named_struct('at', r.at, 'parts', array_append(acc.parts, r.spans)))[0],
        acc -> acc.parts))"""
    pairs = f"transform(arrays_zip(m, slice(split(text, {p}, -1), 1, size(m))), z -> named_struct('m', z.m, 'gap', z['1']))"
    return F.expr(f"""
        transform(array(regexp_extract_all(text, {p}, 0)), m -> if(size(m) = 0, {none}, transform(array({pairs}), pairs -> {spans})[0]))[0]""")


def strict_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and the checked ``base`` spans, by kind and start."""
    texts = documents(docs).withColumn("text", F.coalesce("text", F.lit("")))
    kinds = texts.select("doc_id", "text", *[found(p, kind).alias(kind) for kind, p in PATTERNS.items()])
    checked = [F.expr(f"filter({kind}, c -> {check.format(value='c.value')})") for kind, check in CHECKS.items()]
    return kinds.select("doc_id", "text", F.concat(*checked).alias("base"))


def _candidates(rows: DataFrame) -> DataFrame:
    return rows.withColumn("wide", found(WIDE, "other"))


def _tree_sql(node, names: list[str]) -> str:
    if node.getClass().getSimpleName() == "LeafNode":
        return repr(node.prediction())
    split = node.split()
    return f"if(f.{names[split.featureIndex()]} <= {split.threshold()!r}, {_tree_sql(node.leftChild(), names)}, {_tree_sql(node.rightChild(), names)})"


def boosted_sql(model: GBTClassificationModel, names: list[str]) -> str:
    """The probability that ``model`` gives to the struct ``f`` of ``names``, as SQL."""
    total = " + ".join(f"{w!r}D * ({_tree_sql(t._java_obj.rootNode(), names)})" for w, t in zip(model.treeWeights, model.trees))
    return f"1 / (1 + exp(-2 * ({total})))"


def _examples(spark: SparkSession) -> DataFrame:
    """The texts of ``EXAMPLES``, the same in every run."""
    texts = [re.sub(r"\bd\((\d)\)", r"pmod(xxhash64(id, \1), 1000000007)", e) for e in EXAMPLES]
    return spark.range(EXAMPLES_EACH).select(F.col("id").alias("doc_id"), F.explode(F.expr(f"array({', '.join(texts)})")).alias("text"))


def _labelled(docs: DataFrame) -> DataFrame:
    """Candidates ``c`` that look like those the trees will judge, with ``label``: 1 for
    rewritten strict spans, 0 for numbers that can't be personal data."""
    rows = _candidates(strict_spans(docs)).withColumn("free", F.expr(FREE))
    rewritten = ", ".join(f"if(b.kind = '{kind}', {new}, null)" for kind, news in REWRITTEN.items() for new in news)
    b = "struct(b.kind as kind, b.value as value, substring(text, int(greatest(b.start - 19, 1)), int(least(b.start, 20))) as before)"
    whole = f"c.value rlike {_sql(f'^(?:{WIDE})$')} and not ({IMPERSONAL})"
    true = f"filter(flatten(transform(transform(base, b -> {b}), b -> transform(array({rewritten}), v -> struct(v as value, b.before as before)))), c -> {whole})"
    false = f"filter(free, c -> {IMPERSONAL})"
    label = lambda spans, value: f"transform({spans}, c -> struct(struct(c.value as value, c.before as before) as c, {value} as label))"
    return rows.select(F.expr(f"inline(concat({label(true, '1D')}, {label(false, '0D')}))"))


def learn(docs: DataFrame) -> tuple[str, float] | None:
    """An expression that scores a candidate and the threshold for it, from the
    spans of about ``TRAINING_DOCUMENTS`` documents and of the examples.  None if
    there are no documents, or if no threshold reaches the precision."""
    total = docs.count()
    if not total:
        return None
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, TRAINING_DOCUMENTS / total)))
    features = [F.expr(f"double({f})").alias(k) for k, f in FEATURES.items()]
    spans = lambda d, first: _labelled(d).select(F.lit(first).alias("first"), F.xxhash64("c.value", "c.before").alias("at"), "label", *features)
    rows = spans(_examples(docs.sparkSession), 0).union(spans(some, 1))
    known = stored(rows.orderBy("first", "at").limit(TRAINING_SPANS), "personal-data-spans")
    train, held = known.where("pmod(at, 4) != 0"), known.where("pmod(at, 4) = 0")
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform
    model = GBTClassifier(labelCol="label", maxIter=8, maxDepth=3, stepSize=0.4, seed=7).fit(assemble(train))
    scored = model.transform(assemble(held)).select("label", (F.floor(vector_to_array("probability")[1] * 100) / 100).alias("score"))
    # Scores are rounded down, so that the threshold admits the spans that set it.
    right = total = 0
    threshold = None
    for r in scored.groupBy("score").agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("score")).collect():
        right, total = right + r.right, total + r.n
        if r.score > 0.5 and right >= PRECISION * total:
            threshold = r.score
    return threshold and (boosted_sql(model, list(FEATURES)), float(threshold))


def personal_data(docs: DataFrame, model: tuple[str, float] | None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of kind, start,
    end (code points, end exclusive), value, and ``strict``.

    Spans of the strict patterns come first, by kind and start, and always stay.
    With a ``model`` from ``learn``, accepted candidates that touch none of them
    follow as kind ``other``.  A null text counts as empty."""
    rows = strict_spans(docs)
    as_span = "struct(c.kind as kind, c.start as start, c.end as end, c.value as value, {} as strict)"
    base = F.expr(f"transform(base, c -> {as_span.format('true')})")
    if model is None:
        return rows.select("doc_id", base.alias("spans"))
    probability, threshold = model
    features = ", ".join(f"'{k}', double({f})" for k, f in FEATURES.items())
    judged = F.expr(f"filter(free, c -> exists(array(named_struct({features})), f -> {probability} >= {threshold}))")
    rows = _candidates(rows).withColumn("free", F.expr(FREE))
    return rows.select("doc_id", F.concat(base, F.transform(judged, lambda c: F.struct(c.kind.alias("kind"), c.start.alias("start"), c.end.alias("end"), c.value.alias("value"), F.lit(False).alias("strict")))).alias("spans"))
