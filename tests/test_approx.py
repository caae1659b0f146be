"""Approximate queries checked against brute force within their stated bounds."""

from __future__ import annotations

from collections import Counter


from tallyframe.operators.heavy_hitters import frequent_items
from tallyframe.plans import ratings as R
from tallyframe.plans import text as T
from tallyframe.plans import weather as W
from tallyframe.sources import tables
from tests.conftest import duck, sf_dir


def test_frequent_items_bounds(spark):
    # Skewed invented stream: a few heavy items and a long tail, spread over many tasks.
    items = [f"h{i}" for i in range(5) for _ in range(400 - 50 * i)] + [f"t{i}" for i in range(3000)]
    df = spark.createDataFrame([(x,) for x in items], "w string").repartition(7)
    got = {r.w: r.n_estimate for r in frequent_items(df, "w", k=5, counters=50).collect()}
    true = Counter(items)
    bound = len(items) / 51
    assert set(got) == {f"h{i}" for i in range(5)}
    for w, est in got.items():
        assert true[w] <= est <= true[w] + bound


def test_approx_top_words_bounds(spark):
    data = sf_dir("sf0.01")
    got = {r.word: r.n_estimate for r in T.approx_top_words(tables.text_lines(spark, data)).collect()}
    con = duck(data)
    exact = dict(con.execute(f"SELECT lower(t), count(*) FROM (SELECT unnest({T._TOKENS_SQL}) t FROM text_lines) "
                             "WHERE t <> '' GROUP BY 1").fetchall())
    total = sum(exact.values())
    c100 = sorted(exact.values(), reverse=True)[99]
    assert len(got) <= 100
    for w, est in got.items():
        assert exact[w] <= est <= exact[w] + 0.001 * total
    for w, n in exact.items():
        if n > c100 + 0.001 * total:
            assert w in got


def test_approx_distinct_words_within_3pct(spark):
    data = sf_dir("sf0.01")
    est = T.approx_distinct_words(tables.text_lines(spark, data)).first()[0]
    exact = duck(data).execute(f"SELECT count(DISTINCT lower(t)) FROM (SELECT unnest({T._TOKENS_SQL}) t "
                               "FROM text_lines) WHERE t <> ''").fetchall()[0][0]
    assert abs(est - exact) <= 0.03 * exact


def test_quantiles_rank_error(spark):
    data = sf_dir("sf0.01")
    got = W.approx_yearly_temperature_quantiles(tables.weather_lines(spark, data)).collect()
    con = duck(data)
    per_year = {}
    for y, t in con.execute(W.PARSED_READINGS_CTE + " SELECT year, temperature FROM valid").fetchall():
        per_year.setdefault(y, []).append(t)
    for r in got:
        vals = sorted(per_year[r.year])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.median), (0.9, r.p90)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert v in vals
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_counts_within_5pct(spark):
    data = sf_dir("sf0.1")
    con = duck(data)
    got = {r.year: r.stations for r in W.approx_distinct_stations_per_year(tables.weather_lines(spark, data)).collect()}
    exact = dict(con.execute(W.PARSED_READINGS_CTE + " SELECT year, count(DISTINCT station_id) FROM valid GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)
    got = {r.movie_id: r.raters for r in R.approx_distinct_raters_per_movie(tables.ratings(spark, data)).collect()}
    exact = dict(con.execute(R._STARS_CTE + " SELECT movie_id, count(DISTINCT user_id) FROM v GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


