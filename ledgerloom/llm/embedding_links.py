"""Near-duplicate embeddings: an exact similarity join by subspaces.

Unit vectors with a cosine of at least the threshold are close: their squared distance has a fixed
budget.  After a rotation that spreads it evenly, the dimensions are split into blocks.  Two close
vectors must keep to a proportional part of the budget in at least one block, so joining each block
by range finds every link.  The range join puts vectors into the cells of a grid over a few of the
block's dimensions, each vector into all cells that its range touches.  Whole vectors then decide.

The vectors of each label are dealt into parts, and each pair of parts is joined in one task.  The grids exist
only inside the tasks, so a vector is sent once for each part of its label, not once for each cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import mix, read_table
from ledgerloom.llm.components import components
from ledgerloom.session import stored

THRESHOLD = 0.98
BLOCK_DIMENSIONS = 8
PART_ROWS = 1 << 15  # vectors of one label in a part; a task holds two parts
COMPARED = 1 << 21  # pairs of vectors compared at a time
SLACK = 1e-9
BUDGET = 2 - 2 * THRESHOLD + SLACK


def rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(5).standard_normal((dimensions, dimensions)))[0]


def unit(vectors: list[np.ndarray]) -> np.ndarray:
    whole = np.stack(vectors).astype(np.float64)
    whole /= np.abs(whole).max(axis=1, keepdims=True)  # no overflow when squared
    return whole / np.sqrt((whole * whole).sum(axis=1, keepdims=True))


def blocks(vectors: np.ndarray) -> list[np.ndarray]:
    turned = vectors @ rotation(vectors.shape[1])
    return np.array_split(turned, max(1, vectors.shape[1] // BLOCK_DIMENSIONS), axis=1)


def touched_cells(block: np.ndarray, radius: float, grid: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells within ``radius`` of each row: row numbers, hashed cells, and whether the row lies inside."""
    width = 2 * radius
    place = block[:, :grid] / width
    home = np.floor(place).astype(np.int64)
    side = np.where(place - home < 0.5, -1, 1)  # the nearer neighbour; the other is out of reach
    reach = np.abs(place - home - (side > 0)) <= 0.5 + SLACK
    rows, cells, inside = [], [], []
    for move in product((0, 1), repeat=home.shape[1]):
        near = np.flatnonzero((reach | (np.array(move) == 0)).all(axis=1))
        cell = np.zeros(len(near), np.uint64)
        for axis in (home[near] + side[near] * np.array(move)).T:
            cell = mix(cell * np.uint64(31) + axis.astype(np.uint64) + np.uint64(1))
        rows.append(near)
        cells.append(cell)
        inside.append(np.full(len(near), not any(move)))
    return np.concatenate(rows), np.concatenate(cells), np.concatenate(inside)


def near(a: np.ndarray, b: np.ndarray, budget: float) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None] - 2 * a @ b.T <= budget


def meetings(own: np.ndarray, others: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of two tables of one block that may lie within ``radius``: those of each cell that both touch, once."""
    grid = max(1, min(own.shape[1], round(math.log(max(1, len(others) / 2000)))))  # finer cells for more vectors
    row_a, cell_a, inside = touched_cells(own, radius, grid)
    row_a, cell_a = row_a[inside], cell_a[inside]
    row_b, cell_b, _ = touched_cells(others, radius, grid)
    order_a, order_b = np.argsort(cell_a), np.argsort(cell_b)
    row_a, cell_a, row_b, cell_b = row_a[order_a], cell_a[order_a], row_b[order_b], cell_b[order_b]
    both = np.intersect1d(cell_a, cell_b)
    bounds = [np.searchsorted(cells, both, side) for cells in (cell_a, cell_b) for side in ("left", "right")]
    for start_a, end_a, start_b, end_b in zip(*bounds):
        columns = row_b[start_b:end_b]
        step = max(1, COMPARED // len(columns))
        for start in range(start_a, end_a, step):
            yield row_a[start:min(end_a, start + step)], columns


def linked(own: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers in both tables, and which of their pairs reach the threshold; each such pair comes once."""
    blocks_a, blocks_b = blocks(own), blocks(others)
    budget = BUDGET / len(blocks_a)
    for block_no, (a, b) in enumerate(zip(blocks_a, blocks_b)):
        for rows, columns in meetings(a, b, math.sqrt(budget)):
            found = near(a[rows], b[columns], budget)
            some, other = found.any(axis=1), found.any(axis=0)
            if some.any():
                rows, columns = rows[some], columns[other]
                found = found[np.ix_(some, other)] & (own[rows] @ others[columns].T >= THRESHOLD)
                for earlier in range(block_no if found.any() else 0):
                    found &= ~near(blocks_a[earlier][rows], blocks_b[earlier][columns], budget)
                if found.any():
                    yield rows, columns, found


def groups(links: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> Iterator[np.ndarray]:
    """The ids of everything connected inside one comparison."""
    left = links.any(axis=1)
    while left.any():
        rows = np.zeros(len(left), bool)
        rows[left.argmax()] = True
        while True:
            columns = links[rows].any(axis=0)
            more = links[:, columns].any(axis=1)
            if (more == rows).all():
                break
            rows = more
        yield np.union1d(ids_a[rows], ids_b[columns])
        left &= ~rows


def compare(parts: pd.DataFrame) -> pd.DataFrame:
    """Join two parts of a label, or one with itself: ``id``, links and smallest id of its group for linked vectors."""
    parts = parts.sort_values("id", ignore_index=True)
    ids, copies, links, root = parts["id"].to_numpy(), parts["copies"].to_numpy(np.float64), np.zeros(len(parts)), np.arange(len(parts))
    vectors, in_first = unit(parts["embedding"].tolist()), (parts["part"] == parts["a"]).to_numpy()
    alone = parts["a"].iloc[0] == parts["b"].iloc[0]
    first, second = np.flatnonzero(in_first), np.flatnonzero(in_first if alone else ~in_first)
    for rows, columns, found in linked(vectors[first], vectors[second]) if len(first) and len(second) else ():
        rows, columns = first[rows], second[columns]
        found &= ids[rows][:, None] != ids[columns][None]
        links[rows] += found @ copies[columns]
        if not alone:
            links[columns] += copies[rows] @ found
        for members in groups(found, rows, columns):
            roots = np.unique(root[members])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    some = links > 0
    return pd.DataFrame({"id": ids[some], "root": ids[root[some]], "links": links[some]})


def similarity_links(vectors: DataFrame) -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``, ``kept``) for every row of ``vectors``.

    Vectors (``embedding``) link when they have equal labels (``label``, not null) and lengths and a
    cosine of at least THRESHOLD.  A vector that is null, empty or zero, or has a null or non-finite
    component, links with nothing.  Ids must be unique whole numbers.
    """
    sound = (F.col("label").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    # Equal vectors have equal keys: 128 bits that stand for the vector wherever only equality counts.
    keys = ["label", "size", "key", "second_key"]
    keyed = vectors.select("vec_id", "embedding", "label", F.size("embedding").alias("size"), F.when(sound, F.xxhash64("embedding")).alias("key"),
                           F.xxhash64(F.lit(1), "embedding").alias("second_key"))
    copies = stored(keyed.where("key is not null").groupBy(keys).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    parts = copies.groupBy("label", "size").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    placed = (copies.join(parts, ["label", "size"])
              .select("id", "copies", *keys, "parts", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")))
    # Ids may repeat, so a vector is found by its keys too.
    pairs = (keyed.withColumnRenamed("vec_id", "id").join(placed, ["id", *keys]).dropDuplicates(["id", *keys])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("label", "size", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "part", "id", "copies", "embedding"))
    found = stored(pairs.groupBy("label", "size", "a", "b").applyInPandas(compare, "id long, root long, links double"), "links")

    of_copies = (copies.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                 .join(components(found.select("id", "root")).withColumnRenamed("node", "id"), "id", "left")
                 .select(*keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
    return (keyed.join(of_copies, keys, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings with equal labels."""
    return similarity_links(read_table(spark, folder, "embeddings", "vec_id", "embedding", "label"))
