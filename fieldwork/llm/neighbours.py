"""Nearest neighbours by inner product with multiprobe p-stable hashing.

A hash table cuts space into cells by a few random projections, each rounded to
a grid. A query visits its own cell and then the neighbouring cells in the
order in which they are likely to hold near vectors: those behind the closest
cell walls first. What several tables find is merged and ranked by the exact
inner product.

Vectors are scaled by the largest length and get one more coordinate that makes
them equally long, so that the largest inner product is the smallest distance,
which is what the projections preserve. Cells with many vectors are split into
blocks that separate tasks compare; copies of one vector don't meet in a task.
Queries whose cells hold too few vectors are compared with all rows, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.llm.store import stored

#: Vectors that one task compares at a time.
BLOCK = 4096


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(float)


def _cells(vectors: np.ndarray, scale: float, planes: np.ndarray, shifts: np.ndarray, width: float) -> np.ndarray:
    """Grid coordinates of each vector in each table (vectors, tables, projections)."""
    unit = vectors / scale
    rest = np.sqrt(np.maximum(1 - (unit**2).sum(axis=1), 0))
    return np.einsum("nd,tpd->ntp", np.column_stack([unit, rest]), planes) / width + shifts


def _keys(cells: np.ndarray) -> np.ndarray:
    """One number per cell."""
    return (cells.astype(np.int64) * (1_000_003 ** np.arange(cells.shape[-1], dtype=np.int64))).sum(axis=-1)


def nearest(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    tables: int = 10,
    projections: int = 4,
    width: float = 1.4,
    probes: int = 16,
    seed: int = 0,
) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``queries`` says which rows are
    queries. Candidates are all rows but the query's own; ties go to the smaller
    vec_id, and a query gets all candidates if there are fewer than ``k``. Rows
    without a usable vector, without a vec_id or with another
    dimension than most take no part. Repeated rows count once.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), queries.alias("asks"))
    kind = rows.schema["vector"].dataType.simpleString()
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    most = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = most["size"] if most else 1
    rows = rows.where(F.size("vector") == size)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    scale = rows.agg(F.max(length)).first()[0] or 1.0
    rng = np.random.default_rng(seed)
    planes = rng.standard_normal((tables, projections, size + 1))
    shifts = rng.random((tables, projections))
    steps = np.array(list(product((0, -1, 1), repeat=projections)))

    def filed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys = _keys(np.floor(_cells(_matrix(frame["vector"]), scale, planes, shifts, width)))
            yield pd.DataFrame(
                {
                    "cell_table": np.tile(np.arange(tables), len(frame)),
                    "cell": keys.ravel(),
                    "vec_id": np.repeat(frame["vec_id"].to_numpy(), tables),
                    "vector": [v for v in frame["vector"] for _ in range(tables)],
                }
            )

    def probed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            places = _cells(_matrix(frame["vector"]), scale, planes, shifts, width)
            inside = places - np.floor(places)
            # squared distance to the walls that a step crosses
            costs = np.where(steps == 1, (1 - inside[:, :, None]) ** 2, 0) + np.where(
                steps == -1, inside[:, :, None] ** 2, 0
            )
            order = np.argsort(costs.sum(axis=-1), axis=-1, kind="stable")[:, :, :probes]
            keys = _keys(np.floor(places)[:, :, None] + steps[order])
            each = tables * keys.shape[2]
            yield pd.DataFrame(
                {
                    "cell_table": np.tile(np.repeat(np.arange(tables), keys.shape[2]), len(frame)),
                    "cell": keys.ravel(),
                    "query_id": np.repeat(frame["vec_id"].to_numpy(), each),
                    "query": [v for v in frame["vector"] for _ in range(each)],
                }
            )

    def compared(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, asks = found["vec_id"].to_numpy(), asked["query_id"].to_numpy()
        vectors, queries = _matrix(found["vector"]), _matrix(asked["query"])
        parts = []
        for at in range(0, len(asks), 256):
            own, these = asks[at : at + 256], queries[at : at + 256]
            rough = these @ vectors.T
            rough[own[:, None] == ids] = -np.inf
            last = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
            # rounding depends on a vector's place in the matrix: all that may tie are scored alike
            q, v = np.nonzero((rough >= last[:, None] - 1e-9 * scale**2) & (rough > -np.inf))
            score = (these[q] * vectors[v]).sum(axis=1)
            order = np.lexsort((ids[v], -score, q))
            q, v, score = q[order], v[order], score[order]
            first = np.arange(len(q)) - np.searchsorted(q, q) < k
            parts.append(pd.DataFrame({"query_id": own[q[first]], "vec_id": ids[v[first]], "score": score[first]}))
        return pd.concat(parts)

    index = rows.select("vec_id", "vector").mapInPandas(
        filed, f"cell_table int, cell bigint, vec_id bigint, vector {kind}"
    )
    asked = (
        rows.where("asks")
        .select("vec_id", "vector")
        .mapInPandas(probed, f"cell_table int, cell bigint, query_id bigint, query {kind}")
    )
    cell = ["cell_table", "cell"]
    blocks = index.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    blocks = stored(blocks, "hash_cells")
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    index = index.join(blocks, cell).select(*cell, own.alias("block"), "vec_id", "vector")
    asked = asked.join(blocks, cell).select(
        F.col("cell_table").alias("cell_table"), F.col("cell").alias("cell"), every.alias("block"), "query_id", "query"
    )
    scores = "query_id bigint, vec_id bigint, score double"
    keys = [*cell, "block"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compared, scores).distinct()
    found = stored(found, "near_candidates")

    # queries with too few finds meet every row, in blocks
    enough = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("finds")).where(F.col("finds") >= k)
    short = rows.where("asks").join(enough, F.col("vec_id") == F.col("query_id"), "left_anti")
    parts = -(-rows.count() // BLOCK) or 1
    short = short.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    every_row = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("block"), "vec_id", "vector")
    rest = every_row.groupBy("block").cogroup(short.groupBy("part")).applyInPandas(compared, scores)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.union(rest)
        .distinct()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
