"""Personal data in texts: exact formats, and look-alikes that a boosted-tree model accepts.

Generators propose every stretch of text that could be an address or a number of a person, with
overlaps.  Matches of the exact formats always count.  Boosted trees, learned from those matches
and from stretches that cannot be personal data, score the other candidates by format and
context; those above a calibrated threshold of their kind count too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import bound_batches, read_table
from ledgerloom.session import stored

KINDS = ("email", "ip", "card", "phone")
DIGITS = {"card": (14, 19), "phone": (10, 15)}
PARTITION_ROWS = 250_000
PRECISION = 0.95
CONTEXT = 20

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE_NUMBER = re.compile(r"[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9])++")
LOOSE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}\s?[(\[]?(?:@|\bat\b)[)\]]?\s?[\w-]{1,63}"
                         r"(?:(?:\.|\s?[(\[]?\bdot\b[)\]]?\s?)[A-Za-z][\w-]{1,62})+")

Span = tuple[int, int, str]  # start, end (exclusive) in code points, kind


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def count_digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        local = text[done:at]
        start = done + len(local.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end(), "email"
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _addresses(text: str) -> Iterator[Span]:
    for run in DOTTED.finditer(text):
        start, parts = run.start(), run.group().split(".")
        for i in range(0, len(parts) - 3, 4):
            end = start + len(".".join(parts[i:i + 4]))
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[i:i + 4]):
                yield start, end, "ip"
            start = end + 1


def exact_spans(text: str) -> list[Span]:
    """Matches of the exact formats, for each kind leftmost first and without overlap."""
    found = list(_emails(text)) + list(_addresses(text))
    for kind, pattern in (("card", CARD), ("phone", PHONE)):
        least, most = DIGITS[kind]
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((*m.span(), kind))
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def candidates(text: str) -> Iterator[Span]:
    """Anything that might be personal data, overlapping: recall matters here, not precision."""
    if "@" in text or "dot" in text:
        yield from ((*m.span(), "email") for m in LOOSE_EMAIL.finditer(text))
    for m in LOOSE_NUMBER.finditer(text):
        if count_digits(m.group()) < 7:
            continue
        if m.group().count(".") == 3:
            yield (*m.span(), "ip")
        groups = {m.span(), *((m.start() + g.start(), m.start() + g.end()) for g in re.finditer(r"\S+", m.group()))}
        for start, end in groups:
            if count_digits(text[start:end]) >= 7:
                yield start, end, "card"
                yield start, end, "phone"


def features(text: str, span: Span) -> list[float]:
    """Format of the candidate, and what stands around it."""
    start, end, kind = span
    own, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    groups = re.findall("[0-9]+", own)
    return [float(x) for x in (
        KINDS.index(kind), len(own), sum(map(len, groups)), len(groups), max(map(len, groups), default=0),
        own.count(" "), own.count("-"), own.count("."), own.count("("), own.startswith("+"),
        before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in set("\"'=_/#"), after[:1] in set("\"'=_/#"),
        sum(c.isalpha() for c in before) / CONTEXT, count_digits(before + after) / (2 * CONTEXT))]


def impossible(text: str, span: Span) -> bool:
    """Part of a longer token, or with a number of digits that its kind never has."""
    start, end, kind = span
    least, most = DIGITS.get(kind, (0, 1000))
    return (text[start - 1:start].isalnum() if start else False) or text[end:end + 1].isalnum() \
        or not least <= count_digits(text[start:end]) <= most


@dataclass(frozen=True)
class Model:
    """Weighted trees, nested as (feature, threshold, left, right), and each kind's threshold."""
    trees: list[tuple[float, tuple | float]]
    thresholds: dict[str, float]

    def score(self, row: list[float]) -> float:
        total = 0.0
        for weight, node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += weight * node
        return float(1 / (1 + np.exp(-2 * total)))


def _nested(node) -> tuple | float:
    if node.subtreeDepth() == 0:
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _nested(node.leftChild()), _nested(node.rightChild())


def learn(docs: DataFrame, text_column: str = "text") -> Model:
    """Fit the trees on the examples of all texts.

    Equal texts count once, so one that fills much of the table doesn't decide what is learned.
    Exact matches are the positive examples, also without a phone number's plus sign; impossible
    candidates are the negative ones.  Half of the examples set the thresholds: the lowest score
    from which on a kind's examples are right in PRECISION of the cases.  Without examples of
    both sorts, no candidate is ever accepted.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text")).where(F.col("text").rlike("[0-9@]"))

    def examples(batches):
        for batch in batches:
            found = []
            for text in batch["text"]:
                exact, rows = set(exact_spans(text)), []
                for span in exact.union(candidates(text)):
                    if span in exact or impossible(text, span):
                        rows.append({"kind": span[2], "label": float(span in exact), "features": features(text, span)})
                    if span in exact and text[span[0]] == "+":
                        rows.append({"kind": span[2], "label": 1.0, "features": features(text, (span[0] + 1, *span[1:]))})
                found.append(rows)
            batch = batch[["text_key"]].assign(examples=found)
            yield batch[batch["examples"].map(len) > 0]

    of_texts = texts.mapInPandas(examples, "text_key long, examples array<struct<kind:string,label:double,features:array<double>>>")
    labelled = stored(of_texts.dropDuplicates(["text_key"]).select(F.inline("examples")), "candidates")
    fold = F.pmod(F.xxhash64("kind", "features"), F.lit(2))
    if labelled.where(fold == 0).select("label").distinct().count() < 2:
        return Model([], {})
    # Equal examples are one row with a weight.  Place and order are fixed, so that the same texts give the same trees.
    weighted = labelled.where(fold == 0).groupBy("label", "features").agg(F.count("*").cast("double").alias("weight"))
    vectors = (weighted.repartition(-(-weighted.count() // PARTITION_ROWS), "features").sortWithinPartitions("features", "label")
               .checkpoint(eager=True)
               .select("label", "weight", array_to_vector("features").alias("features")))
    fitted = GBTClassifier(maxIter=12, maxDepth=4, seed=7, weightCol="weight").fit(vectors)
    trees = [(w, _nested(t._java_obj.rootNode())) for w, t in zip(fitted.treeWeights, fitted.trees)]
    unlimited = Model(trees, {})
    score = F.udf(lambda row: unlimited.score(row), "double")
    scored = (labelled.where(fold == 1).select("kind", "label", F.round(score("features"), 3).alias("score"))
              .groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("n")).toPandas())
    thresholds = {}
    for kind, rows in scored.sort_values("score", ascending=False).groupby("kind"):
        precise = rows["score"][rows["right"].cumsum() >= PRECISION * rows["n"].cumsum()]
        if len(precise):
            thresholds[kind] = max(0.5, float(precise.min()))
    return Model(trees, thresholds)


def find(text: str, model: Model) -> tuple[list[Span], list[Span]]:
    """Exact matches, and the accepted candidates that overlap neither those nor a better one."""
    exact = exact_spans(text)
    if not model.thresholds:
        return exact, []
    scored = [(model.score(features(text, s)), s) for s in set(candidates(text)).difference(exact)
              if not any(s[0] < e[1] and e[0] < s[1] for e in exact)]
    added: list[Span] = []
    for score, span in sorted(scored, key=lambda x: (-x[0], x[1])):
        if score >= model.thresholds.get(span[2], 2.0) and not any(span[0] < a[1] and a[0] < span[1] for a in added):
            added.append(span)
    return exact, added


def find_personal_data(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add ``exact`` and ``spans``: the exact matches in each whole text, and all personal data.

    Both are arrays of (kind, start, end) by start, then kind.  Positions count code points, ends
    are exclusive.  A null text is empty.  Columns of these names in ``docs`` are replaced.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = "array<struct<kind:string,start:int,end:int>>"

    def as_rows(found: list[Span]) -> list[dict]:
        return [{"kind": kind, "start": start, "end": end} for start, end, kind in in_order(found)]

    @F.pandas_udf(f"exact {spans}, spans {spans}")
    def search(texts: pd.Series) -> pd.DataFrame:
        found = [find(t or "", shared.value) for t in texts]
        return pd.DataFrame({"exact": [as_rows(exact) for exact, _ in found],
                             "spans": [as_rows(exact + added) for exact, added in found]})

    return (docs.withColumn("_found", search(F.col(text_column)))
            .withColumns({"exact": F.col("_found.exact"), "spans": F.col("_found.spans")}).drop("_found"))


def redact(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Put the kind in angle brackets in place of all personal data; a null text stays null."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def without(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else redacted(t, [s for part in find(t, shared.value) for s in part]))

    return docs.withColumn(text_column, without(F.col(text_column)))


def redacted(text: str, spans: list[Span]) -> str:
    out, done = [], 0
    for start, end, kind in in_order(spans):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def listed(spans: str) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the exact matches, and all spans."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = find_personal_data(docs, learn(docs))
    return found.select("doc_id", *(count_of(kind) for kind in KINDS), F.sha2(listed("exact"), 256).alias("base_sha256"), listed("spans").alias("spans"))
