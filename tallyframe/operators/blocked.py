"""Blocked products over sparse (row, column, value) data.

Some results need, for every pair of columns, a sum over the rows they share (item
co-occurrence, cosine similarity), or a score for every (row, column) pair (ranking
candidates).  Emitting all pairs inside a row would make a very active row quadratic.
Instead rows and columns are hashed into blocks; one task handles one cell (a row block
and one or two column blocks), builds small dense matrices from its Arrow batch and
multiplies them with numpy.  Replication is bounded by the number of blocks, and a cell
never holds more than one row block's entries for its column blocks, however skewed the
data is.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def block_of(col: str, blocks: int, seed: int = 17) -> Column:
    """Block number of a key."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(col)), F.lit(blocks)).cast("int")


def blocks_for(count: int, per_block: int) -> int:
    return max(1, math.ceil(count / per_block))


_GRAM = T.StructType([
    T.StructField("a", T.LongType()), T.StructField("b", T.LongType()),
    T.StructField("dot", T.DoubleType()), T.StructField("co", T.LongType()),
])


def _cell_gram_fn():
    """The per-cell function, built as a closure so that Spark ships it by value."""
    def cell_gram(pdf: pd.DataFrame) -> pd.DataFrame:
        """Partial sums over one row block for every column pair (a < b) of the cell."""
        rows, rinv = np.unique(pdf["row"].to_numpy(), return_inverse=True)
        cols, cinv = np.unique(pdf["col"].to_numpy(), return_inverse=True)
        vals = np.zeros((len(rows), len(cols)))
        seen = np.zeros((len(rows), len(cols)))
        vals[rinv, cinv] = pdf["value"].to_numpy(dtype=float)
        seen[rinv, cinv] = 1.0
        dot = vals.T @ vals
        co = seen.T @ seen
        ia, ib = np.nonzero(np.triu(co, 1))
        # An off-diagonal cell keeps only pairs split across its two column blocks.
        if int(pdf["b1"].iloc[0]) != int(pdf["b2"].iloc[0]) and len(ia):
            blk = dict(zip(pdf["col"].to_numpy(), pdf["cb"].to_numpy()))
            col_blk = np.array([blk[c] for c in cols])
            keep = col_blk[ia] != col_blk[ib]
            ia, ib = ia[keep], ib[keep]
        return pd.DataFrame({"a": cols[ia].astype("int64"), "b": cols[ib].astype("int64"),
                             "dot": dot[ia, ib], "co": co[ia, ib].astype("int64")})
    return cell_gram


def column_gram(entries: DataFrame, row: str, col: str, value: str,
                row_blocks: int, col_blocks: int) -> DataFrame:
    """(a, b, dot, co) for column pairs a < b sharing at least one row: ``dot`` = sum over
    shared rows of value(row, a) * value(row, b), ``co`` = number of shared rows.

    Each entry is sent to the ``col_blocks`` cells pairing its column block with every
    block; cells are (row block, lower column block, upper column block).
    """
    e = entries.select(F.col(row).alias("row"), F.col(col).alias("col"), F.col(value).cast("double").alias("value")) \
        .withColumn("rb", block_of("row", row_blocks)).withColumn("cb", block_of("col", col_blocks))
    other = F.explode(F.sequence(F.lit(0), F.lit(col_blocks - 1))).alias("ob")
    rep = e.select("*", other)
    cells = rep.select("row", "col", "value", "rb", "cb",
                       F.least("cb", "ob").alias("b1"), F.greatest("cb", "ob").alias("b2"))
    parts = cells.groupBy("rb", "b1", "b2").applyInPandas(_cell_gram_fn(), _GRAM)
    return parts.groupBy("a", "b").agg(F.sum("dot").alias("dot"), F.sum("co").alias("co"))


def _top_scores(k: int, dim: int):
    out_schema = T.StructType([T.StructField("user", T.LongType()), T.StructField("item", T.LongType()),
                               T.StructField("score", T.DoubleType())])

    def run(factors: pd.DataFrame, rated: pd.DataFrame) -> pd.DataFrame:
        users = factors[factors["kind"] == 0]
        items = factors[factors["kind"] == 1]
        if users.empty or items.empty:
            return pd.DataFrame({c: pd.Series(dtype=t) for c, t in (("user", "int64"), ("item", "int64"), ("score", "float64"))})
        U = np.vstack(users["vec"].to_numpy())
        V = np.vstack(items["vec"].to_numpy())
        scores = U @ V.T + users["bias"].to_numpy()[:, None] + items["bias"].to_numpy()[None, :]
        uid = users["key"].to_numpy()
        iid = items["key"].to_numpy()
        if not rated.empty:
            upos = {u: i for i, u in enumerate(uid)}
            ipos = {m: j for j, m in enumerate(iid)}
            ri = [upos.get(u, -1) for u in rated["user"].to_numpy()]
            rj = [ipos.get(m, -1) for m in rated["item"].to_numpy()]
            mask = [(i, j) for i, j in zip(ri, rj) if i >= 0 and j >= 0]
            if mask:
                mi, mj = zip(*mask)
                scores[list(mi), list(mj)] = -np.inf
        rows, cols = [], []
        kk = min(k, scores.shape[1])
        for i in range(scores.shape[0]):
            # Top k by (score desc, item asc): keep everything tied with the k-th score.
            cut = np.partition(scores[i], -kk)[-kk]
            cand = np.nonzero(scores[i] >= cut)[0]
            order = np.lexsort((iid[cand], -scores[i, cand]))[:kk]
            rows.extend([i] * len(order))
            cols.extend(cand[order])
        rows, cols = np.asarray(rows, dtype=int), np.asarray(cols, dtype=int)
        s = scores[rows, cols] if len(rows) else np.zeros(0)
        ok = np.isfinite(s)
        return pd.DataFrame({"user": uid[rows][ok].astype("int64"), "item": iid[cols][ok].astype("int64"),
                             "score": s[ok]})
    return run, out_schema


def top_k_scores(user_vecs: DataFrame, item_vecs: DataFrame, exclude: DataFrame, k: int,
                 user_blocks: int, item_blocks: int) -> DataFrame:
    """(user, item, score) for each user's ``k`` best items by ``u . v + bias_u + bias_i``,
    items in ``exclude`` (user, item) left out; exact.

    ``user_vecs`` and ``item_vecs`` are (key, vec ARRAY<DOUBLE>, bias).  Each (user block,
    item block) cell scores its users against its items and keeps every user's local top
    ``k``; a user's final top ``k`` is then taken from at most ``k * item_blocks``
    candidates.
    """
    u = user_vecs.withColumn("ub", block_of("key", user_blocks)) \
        .select("key", "vec", "bias", "ub", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))).alias("ib"),
                F.lit(0).alias("kind"))
    i = item_vecs.withColumn("ib", block_of("key", item_blocks)) \
        .select("key", "vec", "bias", F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))).alias("ub"), "ib",
                F.lit(1).alias("kind"))
    factors = u.unionByName(i)
    ex = exclude.select(F.col("user"), F.col("item")) \
        .withColumn("ub", block_of("user", user_blocks)).withColumn("ib", block_of("item", item_blocks))
    run, schema = _top_scores(k, 0)
    local = factors.groupBy("ub", "ib").cogroup(ex.groupBy("ub", "ib")).applyInPandas(run, schema)
    return local
