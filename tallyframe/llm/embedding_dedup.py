"""Near-duplicate embedding vectors, every pair in range found.

Vectors of one label are clustered around centres fitted on a bounded sample; each is at home
in the shard of its nearest centre and visits every other shard whose vectors may be in range.
For unit vectors that follows from distances alone: if x is nearest to centre c and y to
centre d, then y lies at most |x - y| beyond the plane halfway between c and d.  So the shard
of a vector's home holds all its partners, and comparing homes with all vectors of the shard
misses no link.  Shards are compared in blocks, which bounds the memory of a task however
dense a spot is; links are settled by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.components import connected_components
from tallyframe.session import durable

COSINE = 0.98
#: Vectors that the centres are fitted on, and vectors per centre.
SAMPLE_VECTORS = 20_000
SHARD_VECTORS = 1_500
#: Vectors on each side of a block of comparisons.
BLOCK_VECTORS = 8_192


def _units(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unit vectors in double precision, as bytes; unusable vectors are left out."""
    for f in frames:
        units = []
        for v in f["embedding"]:
            v = np.array([np.nan if x is None else x for x in v] if v.dtype == object else v, dtype=float)
            top = np.abs(v).max(initial=0.0)
            units.append((v / top / np.linalg.norm(v / top)).tobytes() if np.isfinite(top) and top > 0 else None)
        out = f[["vec_id", "label", "dims", "key"]].assign(unit=units)
        yield out[out["unit"].notna()]


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


def _centres(sample: pd.DataFrame, sizes: dict[tuple[int, int], int]) -> dict[tuple[int, int], np.ndarray]:
    """Cluster centres per (label, dims), by a few rounds of spherical k-means."""
    out = {}
    for space, part in sample.groupby(["label", "dims"]):
        x = _matrix(part["unit"])
        c = x[: max(1, min(len(x) // 4, -(-sizes[space] // SHARD_VECTORS)))].copy()
        for _ in range(8):
            near = np.argmax(x @ c.T, axis=1)
            for k in range(len(c)):
                if (near == k).any():
                    mean = x[near == k].sum(axis=0)
                    c[k] = mean / (np.linalg.norm(mean) or 1.0)
        out[space] = c
    return out


def visits(x: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of every row, and which centres' shards may hold vectors in its range."""
    squares = (centres ** 2).sum(axis=1)
    gaps = np.sqrt(np.maximum(0, squares[:, None] + squares - 2 * centres @ centres.T))
    lead = x @ centres.T - squares / 2
    home = np.argmax(lead, axis=1)
    reach = np.sqrt(max(0.0, 2 - 2 * cosine))
    return home, lead[np.arange(len(x)), home][:, None] - lead <= reach * gaps[home] + 1e-6


def _compare(f: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """(a, b, links) of one block: b is the least vector known to be linked with a, over any
    number of steps, and links counts the vectors in range of a."""
    homes, others = f[f["home"]], f[~f["home"]]
    ids = np.union1d(homes["vec_id"], others["vec_id"])
    label, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
    if len(homes) and len(others):
        x, y, n = _matrix(homes["unit"]), _matrix(others["unit"]), others["n"].to_numpy()
        rows, columns = np.searchsorted(ids, homes["vec_id"]), np.searchsorted(ids, others["vec_id"])
        for a in range(0, len(x), 256):
            near = x[a: a + 256] @ y.T >= cosine
            near &= rows[a: a + 256, None] != columns
            links[rows[a: a + 256]] = near @ n
            for i in np.flatnonzero(near.any(axis=1)):
                met = np.append(label[columns[near[i]]], label[rows[a + i]])
                if (met != met[0]).any():
                    label[np.isin(label, met)] = met.min()
    keep = (links > 0) | (label != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[keep], "b": ids[label[keep]], "links": links[keep]})


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors`` (vec_id, embedding, label).

    Vectors link when they have one label and their cosine is at least ``cosine``.  A null
    label, a null, empty or zero vector, or one with null or non-finite components links with
    nothing; so do rows without an id and vectors of different lengths.  Repeated rows are one vector.  Equal vectors are searched once and all
    count as links of each other."""
    rows = vectors.select("vec_id", "label", F.size("embedding").alias("dims"), F.xxhash64("embedding").alias("key"), "embedding")
    units = durable(rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND dims > 0").mapInPandas(
        _units, "vec_id long, label int, dims int, key long, unit binary"))
    same = durable(units.groupBy("label", "dims", "key").agg(F.min("vec_id").alias("first"), F.count_distinct("vec_id").alias("n")))
    points = units.join(same.select(F.col("first").alias("vec_id"), "label", "dims", "key", "n"), ["vec_id", "label", "dims", "key"]) \
        .dropDuplicates(["vec_id", "label", "dims", "key"])
    sizes = {(r.label, r.dims): r["count"] for r in same.groupBy("label", "dims").count().collect()}
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("label", "dims", "unit").toPandas()
    centres = _centres(sample, sizes)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for space, part in f.groupby(["label", "dims"]):
                home, met = visits(_matrix(part["unit"]), centres.get(space, np.zeros((1, space[1]))), cosine)
                yield part.assign(shard=home, home=True)
                for k in np.flatnonzero(met.any(axis=0)):
                    yield part[met[:, k]].assign(shard=k, home=False)

    dealt = durable(points.select("vec_id", "label", "dims", "unit", "n").mapInPandas(
        deal, "vec_id long, label int, dims int, unit binary, n long, shard int, home boolean"))
    shard = ["label", "dims", "shard"]
    blocks = lambda side: F.ceil(F.count_if(side) / BLOCK_VECTORS).cast("int")
    sides = dealt.groupBy(*shard).agg(blocks(F.col("home")).alias("rows"), blocks(~F.col("home")).alias("columns")).where("rows > 0")
    own = lambda side: F.pmod(F.xxhash64("vec_id"), F.col(side)).cast("int")
    every = lambda side: F.sequence(F.lit(0), F.col(side) - 1)
    cells = dealt.join(sides, shard) \
        .withColumn("row", F.explode(F.when(F.col("home"), F.array(own("rows"))).otherwise(every("rows")))) \
        .withColumn("column", F.explode(F.when(F.col("home"), every("columns")).otherwise(F.array(own("columns"))))) \
        .drop("rows", "columns")
    found = durable(cells.groupBy(*shard, "row", "column").applyInPandas(lambda f: _compare(f, cosine), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    classes = same.join(links, "first", "left").join(connected_components(found, "a", "b"), F.col("first") == F.col("node"), "left")
    usable = units.select("vec_id", "label", "dims", "key").join(classes, ["label", "dims", "key"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    return vectors.select("vec_id").join(usable.dropDuplicates(["vec_id"]), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
