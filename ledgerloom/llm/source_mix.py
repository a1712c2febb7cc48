"""Mix sources to target weights by a low-discrepancy schedule.

Every source's documents are laid end to end in shuffled order and cut into blocks of equally
many words.  The mix is a row of slots.  Slot i belongs to the golden-ratio point i * g mod S,
and the source whose share of the cumulative weights holds that point fills the slot: so each
source comes up evenly all along the mix, not just on the whole.  A source's slots, in order,
take its blocks in order, and start over when it has none left.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import read_table
from ledgerloom.session import stored

BLOCK_WORDS = 1024
LEAST_BLOCKS = 256  # of each source, so that whole slots come near any target
MAX_SLOTS = 1 << 31  # products of two slot numbers fit into a long
ROWS_PER_RUN = 50_000
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Share:
    """One source's part of the mix; ``first_slot`` is where its cumulative weight begins."""
    source: str | None
    size: int
    target: float
    block: int
    slots: int
    first_slot: int


def targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Divide ``total`` by weight, but give none more than ``most`` times its size.

    What one can't take is divided among the others, again by weight.
    """
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(out[i] for i in range(len(sizes)) if i not in open_)
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else unit * weights[i]
        open_ = open_ - full if full else set()
    return out


def plan(sizes: dict[str | None, int], weights: tuple[float, ...], total_share: float, most: float) -> list[Share]:
    """Targets and slots of every source.  Sources in code-point order, null last, take ``weights`` in turn."""
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    words = sum(sizes.values())
    wanted = targets([sizes[s] for s in sources], [weights[i % len(weights)] for i in range(len(sources))],
                     total_share * words, most)
    largest = max(BLOCK_WORDS, math.ceil(total_share * words / MAX_SLOTS * 2))
    shares, first = [], 0
    for source, target in zip(sources, wanted):
        block = max(1, min(largest, sizes[source] // LEAST_BLOCKS))
        slots = min(round(target / block), int(most * math.ceil(sizes[source] / block)))
        shares.append(Share(source, sizes[source], target, block, slots, first))
        first += slots
    return shares


def step(slots: int) -> int:
    """The number nearest to ``slots`` over the golden ratio that has no factor in common with it."""
    g = max(1, round(slots * (math.sqrt(5) - 1) / 2))
    return next(c for d in range(slots + 1) for c in (g + d, g - d) if c > 0 and math.gcd(c, slots) == 1)


def running_start(df: DataFrame, group: str, run: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's earlier rows, by ``run`` and then ``order``.

    A group of any size is summed run by run, so no task has to hold more than one run.
    """
    before = Window.partitionBy(group).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    runs = (df.groupBy(group, run).agg(F.sum(value).alias("_sum"))
            .select(group, run, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, run).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0))).join(runs, [group, run])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within"))


def by_source(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A table with a row for each source, small enough to broadcast."""
    fields = [("source", "string"), *(c.split() for c in columns.split(", "))]
    structs = [F.struct(*(F.lit(v).cast(kind).alias(name) for v, (name, kind) in zip(row, fields))) for row in rows]
    empty = F.array().cast("array<struct<" + ",".join(f"{name}:{kind}" for name, kind in fields) + ">>")
    return F.broadcast(spark.range(1).select(F.inline(F.array(*structs) if rows else empty)))


def mix(sized: DataFrame, shares: list[Share]) -> DataFrame:
    """The mix: rows (``slot``, ``row``, ``n_words``), the words each slot takes from each document.

    ``sized`` has a unique ``row``, ``source`` and ``size`` in words; documents without words
    aren't part of any mix.
    """
    spark = sized.sparkSession
    used = [s for s in shares if s.slots]
    slots = sum(s.slots for s in used)
    if not slots:
        return spark.createDataFrame([], "slot long, row long, n_words long")
    known = by_source(spark, [(s.source, i, s.block, -(-s.size // s.block)) for i, s in enumerate(used)],
                      "source_no int, block long, n_blocks long")
    starts = F.array(*(F.lit(s.first_slot) for s in used))
    schedule = (spark.range(slots).withColumnRenamed("id", "slot")
                .withColumn("point", F.col("slot") * step(slots) % slots)
                .withColumn("source_no", F.size(F.filter(starts, lambda s: s <= F.col("point"))) - 1)
                .withColumn("run", F.floor(F.col("slot") / ROWS_PER_RUN)).withColumn("one", F.lit(1)))
    schedule = (running_start(schedule, "source_no", "run", "slot", "one", "rank").join(known, "source_no")
                .select("slot", "source_no", (F.col("rank") % F.col("n_blocks")).alias("block_no")))
    runs = max(1, sized.count() // ROWS_PER_RUN)
    shuffled = (sized.where("size > 0").alias("d").join(known.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
                .select("row", "size", "source_no", "block", F.xxhash64("row").alias("place"))
                .withColumn("run", F.pmod(F.shiftright("place", 20), F.lit(runs))))
    blocks = (running_start(shuffled, "source_no", "run", "place", "size", "start")
              .withColumn("end", F.col("start") + F.col("size"))
              .withColumn("block_no", F.explode(F.expr("sequence(start div block, (end - 1) div block)")))
              .select("source_no", "block_no", "row", (F.least("end", (F.col("block_no") + 1) * F.col("block"))
                                                       - F.greatest("start", F.col("block_no") * F.col("block"))).alias("n_words")))
    return schedule.join(blocks, ["source_no", "block_no"]).select("slot", "row", "n_words")


def with_sizes(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns, ``source`` and ``size``, the number of words (0 for a null text), stored."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select(*columns, "source", size.alias("size")), "sizes")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document: 1.5 times the corpus, sources weighted 3, 1, 2 in turn."""
    sized = with_sizes(read_table(spark, folder, "documents", "doc_id", "text", "source"), "doc_id")
    shares = source_shares(sized)
    taken = (mix(sized.withColumnRenamed("doc_id", "row"), shares)
             .groupBy(F.col("row").alias("doc_id")).agg(F.sum("n_words").alias("taken")))
    sources = by_source(spark, [(s.source, s.size, s.target) for s in shares], "source_size long, target double")
    return (sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")), "left")
            .join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def source_shares(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5,
                  most: float = 2) -> list[Share]:
    """Plan the mix.  The driver receives a row for each source."""
    return plan({r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()},
                weights, total_share, most)
