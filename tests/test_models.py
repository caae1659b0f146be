"""Model-based queries against brute force and their stated quality bars."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.blocked import column_gram, top_k_scores
from tallyframe.operators.components import bipartite_components, connected_components
from tallyframe.operators.numbering import running_total
from tallyframe.plans import recommend as M
from tallyframe.plans import weather as W
from tallyframe.plans.ratings import current_ratings
from tallyframe.sources import tables
from tests.conftest import assert_matches_sql, assert_same_rows, sf_dir


def test_column_gram_matches_brute_force(spark):
    entries = [(u, m, float((u * 7 + m * 3) % 9 + 1) / 2) for u in range(40) for m in range(25) if (u + 2 * m) % 3]
    df = spark.createDataFrame(entries, "u long, m long, v double")
    got = {(r.a, r.b): (r.dot, r.co) for r in column_gram(df, "u", "m", "v", row_blocks=3, col_blocks=4).collect()}
    rows = defaultdict(dict)
    for u, m, v in entries:
        rows[u][m] = v
    exp = defaultdict(lambda: [0.0, 0])
    for vals in rows.values():
        for a in vals:
            for b in vals:
                if a < b:
                    exp[(a, b)][0] += vals[a] * vals[b]
                    exp[(a, b)][1] += 1
    assert got == {k: (v[0], v[1]) for k, v in exp.items()}


def test_components_match_union_find(spark):
    # Invented graph: two communities joined through movie 3, one isolated pair.
    edges = [(1, 1), (2, 1), (2, 2), (5, 2), (5, 3), (9, 3), (7, 8), (6, 9), (4, 9)]
    got = bipartite_components(spark.createDataFrame(edges, "u long, m long"), "u", "m")
    assert_same_rows(got, [(1, 1), (2, 1), (5, 1), (9, 1), (7, 7), (6, 4), (4, 4)])


def test_components_follow_a_long_chain(spark):
    # Invented: 300 users, each sharing one movie with the next, in no particular id order.
    ids = [(i * 7919) % 1009 for i in range(300)]
    edges = [(u, m) for m, (a, b) in enumerate(zip(ids, ids[1:])) for u in (a, b)]
    got = bipartite_components(spark.createDataFrame(edges, "u long, m long"), "u", "m").collect()
    assert {(r.u, r.component) for r in got} == {(i, min(ids)) for i in ids} and len(got) == 300


def test_components_of_links(spark):
    links = [(5, 3), (3, 9), (9, 5), (7, 8), (4, 4), (None, 2), (8, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    assert_same_rows(got, [(3, 3), (5, 3), (9, 3), (7, 7), (8, 7)])
    empty = connected_components(spark.createDataFrame([], "a long, b long"), "a", "b")
    assert empty.collect() == []


def test_running_totals_have_no_gaps(spark):
    df = spark.range(500).selectExpr("id", "id % 3 as k")
    got = running_total(df, ["k"], "id").collect()
    assert sorted((r.k, r.number) for r in got) == sorted((k, i) for k in range(3) for i in range(167 if k < 2 else 166))
    sums = sorted((r.total, r.id) for r in running_total(df, [], "id", F.col("id"), "total").collect() if r.id)
    assert all(a + i == b for (a, i), (b, _) in zip(sums, sums[1:]))


@pytest.mark.parametrize("name,sql", [("similarity", M.MOVIE_SIMILARITY_TOP_K_SQL),
                                      ("components", M.RATER_COMPONENTS_SQL)])
def test_models_match_statements(spark, name, sql):
    data = sf_dir("sf0.01")
    r = tables.ratings(spark, data)
    df = M.movie_similarity_top_k(r) if name == "similarity" else M.rater_components(r)
    assert_matches_sql(df, data, sql)


def test_prediction_beats_movie_means(spark):
    data = sf_dir("sf0.01")
    r, u, m = tables.ratings(spark, data), tables.users(spark, data), tables.movies(spark, data)
    pred = M.rating_prediction(r, u, m)
    rows = pred.collect()
    assert rows and all(0.5 <= x.predicted <= 5.0 for x in rows)
    cur = M.known_current(r, u, m)
    train = cur.where(F.col("rated_at") < F.to_timestamp(F.lit(M.PREDICTION_CUTOFF)))
    means = {x.movie_id: x.a for x in train.groupBy("movie_id").agg(F.avg("stars").alias("a")).collect()}
    overall = train.agg(F.avg("stars")).first()[0]
    err = math.sqrt(sum((x.stars - x.predicted) ** 2 for x in rows) / len(rows))
    base = math.sqrt(sum((x.stars - means.get(x.movie_id, overall)) ** 2 for x in rows) / len(rows))
    assert err < base


def test_recommendations_properties(spark):
    data = sf_dir("sf0.01")
    r, u, m = tables.ratings(spark, data), tables.users(spark, data), tables.movies(spark, data)
    recs = M.top_n_recommendations(r, u, m).collect()
    rated = {(x.user_id, x.movie_id) for x in current_ratings(r).collect()}
    catalogue = {x.movie_id for x in m.collect()}
    by_user = defaultdict(list)
    for x in recs:
        by_user[x.user_id].append(x)
    assert by_user
    for user, lst in by_user.items():
        lst.sort(key=lambda x: x.rank)
        assert [x.rank for x in lst] == list(range(1, len(lst) + 1))
        assert len({x.movie_id for x in lst}) == len(lst)
        assert all((user, x.movie_id) not in rated and x.movie_id in catalogue for x in lst)
        assert all(a.score >= b.score for a, b in zip(lst, lst[1:]))
        unrated = len(catalogue - {mm for (uu, mm) in rated if uu == user})
        assert len(lst) == min(10, unrated)


def test_climate_clusters_cover_stations(spark):
    data = sf_dir("sf0.01")
    lines = tables.weather_lines(spark, data)
    out = W.station_climate_clusters(lines, k=3)
    stations = W.valid_readings(lines).where(F.col("observed_at").isNotNull()).select("station_id").distinct()
    assert out.select("station_id").distinct().count() == stations.count() == out.count()
    assert {r.cluster for r in out.collect()} <= {0, 1, 2}


def test_blocked_scoring_matches_brute_force(spark):
    # Invented factors: 30 users, 25 items, rank 3, with some rated pairs excluded.
    users = [(u, [float((u * 3 + j) % 5) / 4 for j in range(3)], float(u % 3) / 10) for u in range(30)]
    items = [(m, [float((m * 7 + j) % 6) / 5 for j in range(3)], float(m % 4) / 10) for m in range(25)]
    seen = [(u, m) for u in range(30) for m in range(25) if (u + m) % 7 == 0]
    uv = spark.createDataFrame(users, "key long, vec array<double>, bias double")
    iv = spark.createDataFrame(items, "key long, vec array<double>, bias double")
    ex = spark.createDataFrame(seen, "user long, item long")
    found = defaultdict(list)
    for r in top_k_scores(uv, iv, ex, 4, user_blocks=3, item_blocks=2).collect():
        found[r.user].append(r.score)
    for u, vec, bias in users:
        scores = [sum(a * b for a, b in zip(vec, v)) + bias + ib for m, v, ib in items if (u, m) not in seen]
        assert sorted(found[u], reverse=True)[:4] == pytest.approx(sorted(scores, reverse=True)[:4])


def test_recommendations_follow_taste_with_long_ids(spark):
    # Invented: even users love even movies, odd users odd ones; all ids exceed 32 bits.
    far = 1 << 33
    log = [(far + u, far + m, "5" if u % 2 == m % 2 else "1", 1_000_000_000 + (u * 37 + m * 101) % 997 * 86_400)
           for u in range(60) for m in range(40) if (u * 7 + m * 3) % 10 > 2]
    ratings = spark.createDataFrame(log, "user_id long, movie_id long, rating string, rated_at long")
    users = spark.createDataFrame([(far + u,) for u in range(60)], "user_id long")
    movies = spark.createDataFrame([(far + m,) for m in range(40)], "movie_id long")
    recs = M.top_n_recommendations(ratings, users, movies, n=3).collect()
    assert {r.user_id for r in recs} == {far + u for u in range(60)}
    assert sum(r.user_id % 2 == r.movie_id % 2 for r in recs) >= 0.9 * len(recs)


def test_cold_and_hot_stations_fall_into_different_clusters(spark):
    # Made-up stations: five near -20 degrees all year, five near +30.
    from tallyframe.plans.weather import station_climate_clusters
    from tests.test_weather import lines_df, record

    station = lambda i: f"{i:06d}-00000"
    lines = [record(station(i), 1990, f"{(-200 if i < 5 else 300) + 3 * i + m:+05d}", "1", f"{m:02d}011200") for i in range(10) for m in range(1, 13)]
    found = {r.station_id: r.cluster for r in station_climate_clusters(lines_df(spark, lines)).collect()}
    cold, hot = ({found[station(i)] for i in part} for part in (range(5), range(5, 10)))
    assert len(found) == 10 and not cold & hot
