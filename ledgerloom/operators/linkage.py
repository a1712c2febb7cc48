"""Record linkage between two lists of people that share no id.

Candidates agree in their date of birth and the start of a name's word; records without a date of birth are
compared with those of the same name and province.  Each pair is reduced to a pattern of agreement levels.

A pair's match probability weighs how likely its pattern is among matches and among unrelated records.  The
latter comes from random pairs, one per record.  The former is learned without known matches, by expectation
maximisation over the number of candidates with each pattern; pairs outside the candidates count as unrelated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import stored

ATTRIBUTES = ("name", "dob", "city", "province")
# Share of matches that reach each level before anything is learned; level 0 is full agreement.
FIRST_GUESS = {"name": [0.7, 0.2, 0.05, 0.05], "dob": [0.95, 0.05], "city": [0.85, 0.15], "province": [0.9, 0.1]}
MIN_PROBABILITY = 0.9
ROUNDS = 25
PREFIX = 3


def _prepared(people: DataFrame, key: str) -> DataFrame:
    """Names in lower case with their words also in sorted order; ``_id`` is the record's key."""
    plain = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    words = F.split(plain, " ")
    return people.select(F.col(key).alias("_id"), plain.alias("plain"), F.array_join(F.array_sort(words), " ").alias("name"), words.alias("words"), "dob", "city", "province")


def _blocks(of_list: bool) -> Column:
    """What a record must share with another to be compared; a listed record answers to every kind of key."""
    def key(kind: str, *parts: Column) -> Column:
        return F.when(F.greatest(*(p.isNull() for p in parts)) == F.lit(False), F.xxhash64(F.lit(kind), *parts))

    starts = F.coalesce(F.transform("words", lambda w: key("start", F.col("dob"), F.substring(w, 1, PREFIX))), F.array().cast("array<bigint>"))
    by_city = F.array(key("city", F.col("dob"), F.col("city")))
    by_name = F.array(key("name", F.col("name"), F.col("province")))
    chosen = F.concat(starts, by_city, by_name) if of_list else F.when(F.col("dob").isNull(), by_name).when(F.col("name").isNull(), by_city).otherwise(starts)
    return F.explode(F.array_compact(F.array_distinct(chosen)))


def _levels(pairs: DataFrame) -> DataFrame:
    """The pattern of each pair (``l`` and ``r``): a level per attribute, null where either value is missing."""
    near = (F.levenshtein("l.name", "r.name", 2) >= 0) | (F.levenshtein("l.plain", "r.plain", 2) >= 0)  # at most two letters
    name = (F.when(F.col("l.name").isNull() | F.col("r.name").isNull(), None).when(F.col("l.name") == F.col("r.name"), 0)
            .when(near, 1).when(F.arrays_overlap("l.words", "r.words"), 2).otherwise(3))
    same = {c: F.when(F.col(f"l.{c}") == F.col(f"r.{c}"), 0).when(F.col(f"l.{c}") != F.col(f"r.{c}"), 1) for c in ATTRIBUTES[1:]}
    return pairs.select(F.col("l._id").alias("left_id"), F.col("r._id").alias("right_id"), name.alias("name"), *(level.alias(c) for c, level in same.items()))


def _pattern_counts(pairs: DataFrame) -> list[tuple[dict[str, int | None], int]]:
    """Number of pairs with each pattern: at most 135 rows, whatever the number of pairs."""
    return [({c: r[c] for c in ATTRIBUTES}, r["count"]) for r in pairs.groupBy(*ATTRIBUTES).count().collect()]


def _shares(counts: list[tuple[dict[str, int | None], float]]) -> dict[str, list[float]]:
    """Per attribute, the share of pairs at each level among those that have one, never quite 0."""
    out = {}
    for attribute, guess in FIRST_GUESS.items():
        sums = [0.5 + sum(n for pattern, n in counts if pattern[attribute] == level) for level in range(len(guess))]
        out[attribute] = [s / sum(sums) for s in sums]
    return out


def match_probability(pattern: Mapping[str, int | None], matches: Mapping[str, list[float]], unrelated: Mapping[str, list[float]], prior: float) -> float:
    odds = prior / (1 - prior)
    for attribute, level in pattern.items():
        if level is not None:
            odds *= matches[attribute][level] / unrelated[attribute][level]
    return odds / (1 + odds)


def learn(candidates: list[tuple[dict[str, int | None], int]], unrelated: Mapping[str, list[float]], n_pairs: int) -> tuple[dict[str, list[float]], float]:
    """Level shares among matches, and the share of matches among all ``n_pairs``, from pattern counts alone."""
    matches, prior = dict(FIRST_GUESS), min(0.5, 1 / max(n_pairs, 1) ** 0.5)
    for _ in range(ROUNDS):
        expected = [(pattern, n * match_probability(pattern, matches, unrelated, prior)) for pattern, n in candidates]
        matches = _shares(expected)
        prior = min(0.5, max(sum(n for _, n in expected), 1e-3) / max(n_pairs, 1))
    return matches, prior


def link_records(left: DataFrame, right: DataFrame, left_id: str, right_id: str, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The record of ``right`` that each record of ``left`` most probably stands for, if any.

    Both have ``name``, ``dob``, ``city`` and ``province``, each possibly null, and a key of their own; the keys must not be
    related, since their hashes choose the random pairs.  Returns
    ``left_id``, ``right_id`` and ``match_probability``, for pairs of at least ``min_probability`` in which each
    record is the other's best partner.  Of equal ones the first by key counts, so equal inputs give equal links.
    """
    left, right = stored(_prepared(left, left_id), "linkage-left"), stored(_prepared(right, right_id), "linkage-right")
    n_left, n_right = left.count(), right.count()

    def paired(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
        a = a.select(key, F.struct(*left.columns).alias("l"))
        return a.join(b.select(key, F.struct(*right.columns).alias("r")), key)

    candidates = stored(_levels(paired(left.withColumn("block", _blocks(False)), right.withColumn("block", _blocks(True)), "block")).distinct(), "candidates")
    place = F.pmod(F.xxhash64("_id"), F.lit(max(n_left, n_right, 1)))
    random = _levels(paired(left.withColumn("place", place), right.withColumn("place", place), "place"))
    unrelated = _shares(_pattern_counts(random))
    patterns = _pattern_counts(candidates)
    matches, prior = learn(patterns, unrelated, n_left * n_right)
    scored = left.sparkSession.createDataFrame(
        [(*pattern.values(), match_probability(pattern, matches, unrelated, prior)) for pattern, _ in patterns],
        ", ".join(f"_{c} int" for c in ATTRIBUTES) + ", match_probability double")
    same_pattern = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ATTRIBUTES]
    likely = candidates.join(F.broadcast(scored), same_pattern).where(F.col("match_probability") >= min_probability)
    best = likely
    for side, other in (("left_id", "right_id"), ("right_id", "left_id")):
        rank = F.row_number().over(Window.partitionBy(side).orderBy(F.desc("match_probability"), other))
        best = best.withColumn(f"_{side}", rank)
    return best.where("_left_id = 1 and _right_id = 1").select(F.col("left_id").alias(left_id), F.col("right_id").alias(right_id), "match_probability")
