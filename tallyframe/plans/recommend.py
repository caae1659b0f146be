"""Model-based queries over current ratings: similar movies, rater communities, rating
prediction and recommendations."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.blocked import blocks_for, column_gram, top_k_scores
from tallyframe.operators.components import bipartite_components
from tallyframe.operators.numbering import running_total
from tallyframe.plans.ratings import current_ratings
from tallyframe.session import durable

#: Users and movies per block of the blocked products; a cell holds at most this many of each.
USERS_PER_BLOCK = 4096
MOVIES_PER_BLOCK = 512


def _count(df: DataFrame, col: str) -> int:
    return int(df.agg(F.count_distinct(col)).first()[0])


def movie_similarity_top_k(ratings: DataFrame, k: int = 10, min_co_raters: int = 5) -> DataFrame:
    """(movie_id, rank, similar_id, similarity, co_raters): per movie the ``k`` most similar
    movies by cosine similarity of current ratings, over pairs with at least
    ``min_co_raters`` common raters; ties by more co-raters, then lower id.

    Dot products and co-rater counts come from the blocked Gram product; norms run over
    all raters of a movie, as cosine similarity of full rating vectors requires.
    """
    cur = current_ratings(ratings).select("user_id", "movie_id", "stars")
    norms = cur.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("stars") * F.col("stars"))).alias("norm"))
    ub = blocks_for(_count(cur, "user_id"), USERS_PER_BLOCK)
    mb = blocks_for(_count(cur, "movie_id"), MOVIES_PER_BLOCK)
    gram = column_gram(cur, "user_id", "movie_id", "stars", ub, mb).where(F.col("co") >= min_co_raters)
    na = norms.select(F.col("movie_id").alias("a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("movie_id").alias("b"), F.col("norm").alias("nb"))
    sim = gram.join(na, "a").join(nb, "b").select(
        "a", "b", (F.col("dot") / (F.col("na") * F.col("nb"))).alias("similarity"), "co")
    both = sim.select(F.col("a").alias("movie_id"), F.col("b").alias("similar_id"), "similarity", "co") \
        .unionByName(sim.select(F.col("b").alias("movie_id"), F.col("a").alias("similar_id"), "similarity", "co"))
    w = Window.partitionBy("movie_id").orderBy(F.col("similarity").desc(), F.col("co").desc(), F.col("similar_id").asc())
    ranked = both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("movie_id", F.col("rank").cast("int").alias("rank"), "similar_id", "similarity",
                         F.col("co").alias("co_raters"))


def rater_components(ratings: DataFrame) -> DataFrame:
    """(user_id, component, users): connected components of the user-movie graph of current
    ratings; component = smallest user id in it, users = its number of users."""
    edges = current_ratings(ratings).select("user_id", "movie_id")
    comp = bipartite_components(edges, "user_id", "movie_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("users"))
    return comp.join(sizes, "component").select("user_id", "component", "users")


# ---------------------------------------------------------------------------------------
# Rating model: regularised user and movie biases plus ALS factors fitted to what the
# biases leave unexplained.  Prediction = mean + user bias + movie bias + u . v.
# ---------------------------------------------------------------------------------------

#: Candidate shrinkage of the biases toward the mean (pseudo-count of mean-valued ratings).
SHRINKAGE = (10.0, 100.0, 1000.0)
#: Candidate ALS settings (rank, regularisation); None fits biases only.
FACTORS = (None, (8, 0.5))
#: Share of the training period, counted from its end, held out to choose among candidates.
VALIDATION_SHARE = 0.2


class RatingModel:
    """Biases and ALS factors fitted on (user_id, movie_id, stars) rows.

    ALS takes 32-bit ids only, so with factors the bias tables also number their users
    (``user``) and movies (``item``) from 0; ids themselves may be any BIGINT."""

    def __init__(self, mean: float, movie_bias: DataFrame, user_bias: DataFrame, als: ALSModel | None):
        self.mean = mean
        self.movie_bias = movie_bias
        self.user_bias = user_bias
        self.als = als

    def save(self, path: str) -> None:
        self.movie_bias.write.mode("overwrite").parquet(f"{path}/movie_bias")
        self.user_bias.write.mode("overwrite").parquet(f"{path}/user_bias")
        self.movie_bias.sparkSession.createDataFrame([(self.mean,)], "mean double") \
            .write.mode("overwrite").parquet(f"{path}/mean")
        if self.als is not None:
            self.als.write().overwrite().save(f"{path}/als")

    def user_vectors(self) -> DataFrame:
        """(key, vec, bias) with the global mean folded into the user bias."""
        number = F.lit(None) if self.als is None else F.col("user")
        ub = self.user_bias.select(F.col("user_id").alias("key"), (F.col("bu") + F.lit(self.mean)).alias("bias"),
                                   number.alias("number"))
        if self.als is None:
            return ub.drop("number").withColumn("vec", F.array(F.lit(0.0)))
        return self._with_factors(ub, self.als.userFactors)

    def movie_vectors(self) -> DataFrame:
        number = F.lit(None) if self.als is None else F.col("item")
        mb = self.movie_bias.select(F.col("movie_id").alias("key"), F.col("bi").alias("bias"), number.alias("number"))
        if self.als is None:
            return mb.drop("number").withColumn("vec", F.array(F.lit(0.0)))
        return self._with_factors(mb, self.als.itemFactors)

    def _with_factors(self, biases: DataFrame, factors: DataFrame) -> DataFrame:
        f = factors.select(F.col("id").alias("number"), F.col("features").cast("array<double>").alias("vec"))
        return biases.join(f, "number", "left").select(
            "key", F.coalesce("vec", F.array_repeat(F.lit(0.0), self.als.rank)).alias("vec"), "bias")

    def predict(self, pairs: DataFrame, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
        """``pairs`` plus ``predicted``, clipped to [lo, hi]; unknown users or movies get no
        bias or factor of their own."""
        p = pairs.join(self.movie_bias, "movie_id", "left").join(self.user_bias, "user_id", "left")
        base = F.lit(self.mean) + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bi", F.lit(0.0))
        if self.als is not None:
            # ALS refuses nulls; no user or movie has the number -1, so unknown ones get no factors.
            p = self.als.setPredictionCol("_als").transform(p.fillna(-1, ["user", "item"]))
            base = base + F.coalesce(F.nanvl("_als", F.lit(0.0)), F.lit(0.0))
        out = p.withColumn("predicted", F.least(F.greatest(base, F.lit(lo)), F.lit(hi)))
        return out.drop("bu", "bi", "user", "item", "_als")


def _numbered(biases: DataFrame, key: str, name: str) -> DataFrame:
    """``biases`` plus ``name``, a gapless 32-bit number of each ``key``."""
    return running_total(biases, [], key, name=name).withColumn(name, F.col(name).cast("int"))


def fit_rating_model(train: DataFrame, shrinkage: float = 100.0, factors: tuple[int, float] | None = (8, 0.5),
                     iters: int = 6, seed: int = 7) -> RatingModel:
    """Fit biases by shrunken averages, then (optionally) ALS on the residual ratings."""
    mean = train.agg(F.avg("stars")).first()[0] or 0.0
    mb = train.groupBy("movie_id").agg(
        (F.sum(F.col("stars") - F.lit(mean)) / (F.count(F.lit(1)) + F.lit(shrinkage))).alias("bi"))
    with_bi = train.join(mb, "movie_id")
    ub = with_bi.groupBy("user_id").agg(
        (F.sum(F.col("stars") - F.lit(mean) - F.col("bi")) / (F.count(F.lit(1)) + F.lit(shrinkage))).alias("bu"))
    if factors is None:
        return RatingModel(float(mean), mb, ub, None)
    rank, reg = factors
    # Written once: the fit and every later prediction read them.
    mb = durable(_numbered(mb, "movie_id", "item"))
    ub = durable(_numbered(ub, "user_id", "user"))
    resid = train.join(mb, "movie_id").join(ub, "user_id").select(
        "user", "item", (F.col("stars") - F.lit(mean) - F.col("bi") - F.col("bu")).alias("r"))
    als = ALS(rank=rank, regParam=reg, maxIter=iters, seed=seed, userCol="user", itemCol="item",
              ratingCol="r", coldStartStrategy="nan", checkpointInterval=5, nonnegative=False)
    return RatingModel(float(mean), mb, ub, als.fit(resid))


def rmse(predicted: DataFrame) -> float:
    return float(predicted.agg(F.sqrt(F.avg((F.col("stars") - F.col("predicted")) ** 2))).first()[0] or 0.0)


def shrinkage_errors(early: DataFrame, late: DataFrame, shrinkages: tuple[float, ...]) -> DataFrame:
    """(shrink, rmse) of the bias model for every candidate shrinkage, in one pass: the
    candidates are a column exploded next to the rows, so one set of aggregations and
    joins scores all of them."""
    mean = early.agg(F.avg("stars")).scalar()
    grid = F.explode(F.array(*[F.lit(float(x)) for x in shrinkages])).alias("shrink")
    per_movie = early.groupBy("movie_id").agg(F.sum(F.col("stars") - mean).alias("sdev"),
                                             F.count(F.lit(1)).alias("n"))
    mb = per_movie.select("movie_id", grid, "sdev", "n") \
        .select("movie_id", "shrink", (F.col("sdev") / (F.col("n") + F.col("shrink"))).alias("bi"))
    ub = early.join(mb, "movie_id").groupBy("shrink", "user_id").agg(
        (F.sum(F.col("stars") - mean - F.col("bi")) / (F.count(F.lit(1)) + F.col("shrink"))).alias("bu"))
    scored = late.select("user_id", "movie_id", "stars", grid) \
        .join(mb, ["movie_id", "shrink"], "left").join(ub, ["user_id", "shrink"], "left")
    pred = F.least(F.greatest(mean + F.coalesce("bi", F.lit(0.0)) + F.coalesce("bu", F.lit(0.0)), F.lit(0.5)),
                   F.lit(5.0))
    return scored.groupBy("shrink").agg(F.sqrt(F.avg((F.col("stars") - pred) ** 2)).alias("rmse"))


def select_rating_model(train: DataFrame) -> RatingModel:
    """Choose shrinkage and factors on the latest ``VALIDATION_SHARE`` of the training period
    (rows need ``rated_at``), then refit the winner on all of it."""
    bounds = train.agg(F.min(F.unix_micros("rated_at")), F.max(F.unix_micros("rated_at"))).first()
    if bounds[0] is None:
        return fit_rating_model(train, factors=None)
    split = bounds[1] - (bounds[1] - bounds[0]) * VALIDATION_SHARE
    early = train.where(F.unix_micros("rated_at") < split).select("user_id", "movie_id", "stars")
    late = train.where(F.unix_micros("rated_at") >= split).select("user_id", "movie_id", "stars")
    errors = sorted((r["rmse"] if r["rmse"] is not None else float("inf"), r["shrink"])
                    for r in shrinkage_errors(early, late, SHRINKAGE).collect())
    best_err, shrink = errors[0]
    factors = None
    for candidate in FACTORS:
        if candidate is None:
            continue
        err = rmse(fit_rating_model(early, shrink, candidate).predict(late))
        if err < best_err:
            best_err, factors = err, candidate
    return fit_rating_model(train.select("user_id", "movie_id", "stars"), shrink, factors)


PREDICTION_CUTOFF = "2023-01-01 00:00:00"


def known_current(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    cur = current_ratings(ratings)
    return cur.join(users.select("user_id").distinct(), "user_id", "left_semi") \
        .join(movies.select("movie_id").distinct(), "movie_id", "left_semi")


def rating_prediction(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                      model_dir: str | None = None) -> DataFrame:
    """(user_id, movie_id, stars, predicted) for current ratings made from 2023 on, from a
    model trained only on current ratings made before."""
    # Checkpointed once: every candidate fit rereads this table, not the raw log.
    cur = durable(known_current(ratings, users, movies))
    cutoff = F.to_timestamp(F.lit(PREDICTION_CUTOFF))
    train = cur.where(F.col("rated_at") < cutoff).select("user_id", "movie_id", "stars", "rated_at")
    test = cur.where(F.col("rated_at") >= cutoff).select("user_id", "movie_id", "stars")
    model = select_rating_model(train)
    if model_dir:
        model.save(model_dir)
    return model.predict(test).select("user_id", "movie_id", "stars", "predicted")


def top_n_recommendations(ratings: DataFrame, users: DataFrame, movies: DataFrame, n: int = 10,
                          min_ratings: int = 5, model_dir: str | None = None) -> DataFrame:
    """(user_id, rank, movie_id, score): for every user with at least ``min_ratings`` current
    ratings of known movies, the ``n`` best-scored catalogue movies they have not rated.

    Scoring is exact over the whole catalogue, in cells of a block of users and a block of
    movies, so a task's memory does not grow with either table.
    """
    # Checkpointed once: every candidate fit and the scoring reread this table, not the raw log.
    cur = durable(current_ratings(ratings))
    model = select_rating_model(cur.select("user_id", "movie_id", "stars", "rated_at"))
    if model_dir:
        model.save(model_dir)
    known = cur.join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
    active = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= min_ratings) \
        .join(users.select("user_id").distinct(), "user_id", "left_semi").select("user_id")
    uv = model.user_vectors().join(active.select(F.col("user_id").alias("key")), "key", "left_semi")
    catalogue = movies.select(F.col("movie_id").alias("key")).distinct()
    mv = catalogue.join(model.movie_vectors(), "key", "left").select(
        "key", F.coalesce("vec", F.array_repeat(F.lit(0.0), model.als.rank if model.als else 1)).alias("vec"),
        F.coalesce("bias", F.lit(0.0)).alias("bias"))
    exclude = cur.select(F.col("user_id").alias("user"), F.col("movie_id").alias("item"))
    local = top_k_scores(uv, mv, exclude, n, blocks_for(_count(active, "user_id"), USERS_PER_BLOCK),
                         blocks_for(_count(catalogue, "key"), MOVIES_PER_BLOCK))
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item").asc())
    top = local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return top.select(F.col("user").alias("user_id"), F.col("rank").cast("int").alias("rank"),
                      F.col("item").alias("movie_id"), "score")


# ---------------------------------------------------------------------------------------
# DuckDB statements over the raw ``ratings`` view (a self-join is fine at test scale).
# ---------------------------------------------------------------------------------------

def _current_sql() -> str:
    from tallyframe.plans.ratings import _STARS_CTE
    return _STARS_CTE


MOVIE_SIMILARITY_TOP_K_SQL = _current_sql() + """
, nrm AS (SELECT movie_id, sqrt(sum(stars * stars)) AS norm FROM cur GROUP BY 1),
p AS (SELECT x.movie_id AS a, y.movie_id AS b, sum(x.stars * y.stars) AS dot, count(*) AS co
      FROM cur x JOIN cur y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id
      GROUP BY 1, 2 HAVING count(*) >= 5),
s AS (SELECT a, b, dot / (na.norm * nb.norm) AS similarity, co
      FROM p JOIN nrm na ON na.movie_id = a JOIN nrm nb ON nb.movie_id = b)
SELECT a AS movie_id, rank::INTEGER AS rank, b AS similar_id, similarity, co::BIGINT AS co_raters
FROM (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, co DESC, b) AS rank FROM s)
WHERE rank <= 10"""

RATER_COMPONENTS_SQL = _current_sql().replace("WITH r0 AS", "WITH RECURSIVE r0 AS", 1) + """
, e AS (SELECT DISTINCT user_id, movie_id FROM cur),
uu AS (SELECT DISTINCT x.user_id AS u, y.user_id AS v FROM e x JOIN e y USING (movie_id)),
reach(u, v) AS (SELECT u, v FROM uu UNION SELECT r.u, uu.v FROM reach r JOIN uu ON r.v = uu.u),
comp AS (SELECT u AS user_id, min(v) AS component FROM reach GROUP BY u)
SELECT user_id, component, (count(*) OVER (PARTITION BY component))::BIGINT AS users FROM comp"""
