"""The neighbour graph against all pairs, and maps and topics of groups made up here."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fieldwork import jobs
from tests.conftest import data_root


def table(spark, vectors, name="vector"):
    rows = [(i, None if v is None else [float(x) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"id bigint, {name} array<double>").repartition(4)


def groups(seed=3):
    """Three groups of unequal size and spread, and rows that belong to none."""
    rng = np.random.default_rng(seed)
    centres = 3 * np.eye(64)
    parts = [rng.normal(0, spread, (size, 64)) + centres[i] for i, (size, spread) in enumerate([(150, 0.1), (60, 0.3), (25, 0.05)])]
    return np.vstack([*parts, rng.normal(0, 1, (30, 64))]), np.repeat([0, 1, 2, -1], [150, 60, 25, 30])


def test_films_lie_next_to_alike_films(spark):
    """Although there are more themes than dimensions."""
    root = os.path.join(data_root(), "sf0.01")
    places = {r.wikipedia_movie_id: r.coords for r in jobs.reduce_embeddings(spark, root).collect()}
    rows = spark.read.parquet(f"{root}/plot_embeddings.parquet").collect()
    vectors = {r[0]: np.array(r[1]) / np.linalg.norm(r[1]) for r in rows if r[1] and np.any(r[1])}
    assert set(places) == set(vectors)
    ids = sorted(vectors)
    x, y = np.array([vectors[i] for i in ids]), np.array([places[i] for i in ids])
    alike = x @ x.T >= 0.5
    np.fill_diagonal(alike, False)
    far = ((y[:, None] - y) ** 2).sum(axis=2)
    np.fill_diagonal(far, np.inf)
    has = alike.any(axis=1)
    assert alike[np.arange(len(ids)), far.argmin(axis=1)][has].mean() >= 0.95
