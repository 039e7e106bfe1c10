"""Small hand-worked cases, built in the test, for single operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import pricing as fp
from shelfwise.functions.product_text import extract_brand, extract_pack, has_keyword
from shelfwise.operators import backtest, clean, enrich, features, policy, profile
from shelfwise.sources.tables import MOVEMENT, PRODUCTS


def test_exclude_and_keywords(spark):
    codes = spark.createDataFrame([(179,), (180,), (None,)], "upc long")
    assert sorted(r.upc or 0 for r in clean.exclude_keys(codes).collect()) == [0, 180]
    prods = spark.createDataFrame([("chocolate milk",), ("SPRING WATER",), (None,)], "descrip string")
    kept = [r.descrip for r in prods.filter(has_keyword("descrip")).collect()]
    assert kept == ["chocolate milk"]


def test_valid_sales_promo_only(spark):
    rows = [(1, 1, 1, 10, 1, 2.0, s, 20.0, 1) for s in ("B", "", None)]
    df = spark.createDataFrame(rows, MOVEMENT)
    assert clean.valid_sales(df).count() == 1
    assert clean.valid_sales(df, promo_only=False).count() == 3


def test_unit_economics_margin_and_profit(spark):
    df = spark.createDataFrame([(3.0, 2, 10, 20.0), (1.0, 1, 1, -300.0)], "price double, qty long, move long, profit double")
    out = clean.cost_and_margin(clean.unit_economics(df)).collect()
    a, b = out
    assert a.unit_price == 1.5 and a.revenue == 15.0
    assert math.isclose(a.unit_cost, 1.2) and math.isclose(a.margin_pct, 20.0)
    assert math.isclose(a.unit_price * a.margin_pct / 100 * a.units_sold, 3.0)
    assert math.isclose(b.margin_pct, -300.0)


def test_brand_and_pack(spark):
    rows = [("PEPSI COLA", "2 LT"), ("COCA COLA", "12/12 OZ"), ("SPRITE", "67.6 OZ"), ("BIRCH SODA", None),
            ("CRYSTAL PEPSI", "1.5 LT"), ("LEMON SODA", "12"), (None, "6 PK"), ("A&W ROOT BEER", "6PK 12OZ")]
    df = spark.createDataFrame(rows, "descrip string, size string")
    out = df.select(extract_brand("descrip").alias("b"), extract_pack("size", "descrip").alias("p")).collect()
    assert [(r.b, r.p) for r in out] == [
        ("PEPSI", "2L"), ("COCA", "12OZ"), ("SPRITE", "6OZ"), ("RC", None), ("PEPSI", "5L"), ("OTHER", "12L"),
        ("OTHER", "6PK"), ("A&W", "12OZ")]


def test_quantile_trim_interpolates(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "unit_price double")
    b = clean.quantile_bounds(df).first()
    assert math.isclose(b.lower_bound, 1.03) and math.isclose(b.upper_bound, 3.97)
    assert sorted(r.unit_price for r in clean.trim_quantiles(df).collect()) == [2.0, 3.0]


def test_week_start_weekday_iso_week(spark):
    df = spark.createDataFrame([(dt.date(1989, 9, 14),), (dt.date(1995, 1, 1),)], "d date")
    out = df.select(F.trunc("d", "week").alias("monday"),
                    *[v.alias(k) for k, v in features.calendar_columns("d").items()]).collect()
    assert out[0].monday == dt.date(1989, 9, 11) and out[0].day_of_week == 3
    assert out[1].week_of_year == 52 and out[1].day_of_week == 6


def test_deflate_to_base_year(spark):
    panel = spark.createDataFrame([(2.0, 1.0, 100.0)], "unit_price double, unit_cost double, cpi_bev double")
    index = spark.createDataFrame([(dt.date(1997, 1, 1), 120.0), (dt.date(1997, 2, 1), 130.0)], "date date, cpi_bev double")
    assert math.isclose(enrich.deflate(panel, index).first().price_real, 2.5)


def test_weekly_weather_sums_missing_rain_as_zero(spark):
    daily = spark.createDataFrame([(dt.date(1995, 1, 9), 10.0, 12.0, None), (dt.date(1995, 1, 10), None, 15.0, None)],
                                  "time date, tavg double, tmax double, prcp double")
    r = enrich.weekly_weather(daily).first()
    assert (r.week, r.temp_mean, r.temp_max, r.precip_sum) == (dt.date(1995, 1, 9), 10.0, 15.0, 0.0)


def test_lags_and_rolling_skip_gaps(spark):
    df = spark.createDataFrame([(1, 1, w, u, 1.0) for w, u in ((1, 10), (2, 20), (5, 30))],
                               "store long, upc long, week long, units_sold long, unit_price double")
    out = features.rolling_features(features.lag_features(df)).orderBy("week").collect()
    assert [r.lag_units_1w for r in out] == [None, 10, 20]
    assert [r.rolling_mean_4w for r in out] == [None, 10.0, 15.0]
    assert out[0].rolling_std_4w is None and out[1].rolling_std_4w is None
    assert math.isclose(out[2].rolling_std_4w, 7.0710678, rel_tol=1e-6)


def test_reference_price_is_interpolated_median(spark):
    df = spark.createDataFrame([(1, s, dt.date(1995, 1, 5), p) for s, p in ((1, 1.0), (2, 2.0), (3, 4.0), (4, 9.0))],
                               "upc long, store long, timestamp date, price_real double")
    assert {r.ref_price for r in enrich.reference_price_column(df).collect()} == {3.0}


def test_weather_fill_flags_before_filling(spark):
    df = spark.createDataFrame([(1, 1, w, 5, t, None, None) for w, t in ((1, None), (2, 5.0), (3, None), (4, 7.0))],
                               "store long, upc long, week long, units_sold long, temp_mean double, "
                               "temp_max double, precip_sum double")
    out = enrich.fill_weather(df).orderBy("week").collect()
    assert [r.temp_mean for r in out] == [5.0, 5.0, 5.0, 7.0]
    assert [r.weather_missing_flag for r in out] == [1, 0, 1, 0]
    assert [r.temp_max for r in out] == [5.0, 5.0, 5.0, 7.0] and {r.precip_sum for r in out} == {0.0}


def test_duplicates_count_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None, 3)] * 3 + [(1, 2, 3)], "store long, upc long, week long")
    r = profile.duplicate_count(df, ["store", "upc", "week"]).first()
    assert (r.duplicates, r.key_repeats) == (2, 2)


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    out = profile.histogram(df, {"v": F.col("v")}, bins=2).orderBy("bin").collect()
    assert [r.n for r in out] == [1, 2]


def test_box_stats(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)], "v double")
    r = profile.box_stats(df, {"v": F.col("v")}).first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (9.0, None, 5.0)],
                               "x double, y double, c double")
    out = {(r.x, r.y): r.corr for r in profile.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert math.isclose(out[("x", "y")], 0.5) and out[("y", "x")] == out[("x", "y")]
    assert out[("x", "c")] is None and out[("c", "c")] is None and out[("x", "x")] == 1.0


def test_action_decoding_guards_and_rewards(spark):
    df = spark.createDataFrame([(-1.0, 1), (0.0, 7), (0.5, 1)], "a double, i int")
    out = df.select(fp.scale_action("a").alias("c"), fp.decode_action("i").alias("g")).collect()
    assert [round(r.c, 10) for r in out] == [-0.3, 0.0, 0.15]
    assert out[0].g == -0.05 and out[1].g is None
    steps = spark.createDataFrame([(9.5, 0.2), (10.0, 0.1), (10.0, -0.1)], "p double, ch double")
    assert [round(r.x, 10) for r in steps.select(fp.guard_price("p", "ch").alias("x")).collect()] == [10.0, 10.0, 9.0]
    r = spark.range(1).select(fp.reward_tanh(F.lit(2000.0)).alias("t"), fp.reward_scaled(F.lit(2000.0)).alias("s")).first()
    assert math.isclose(r.t, 7.6159416, rel_tol=1e-6) and r.s == 20.0


def test_rule_backtest_three_weeks(spark):
    series = spark.createDataFrame([(1, w, 2.0, 1.0, 0) for w in (1, 2, 3)],
                                   "upc long, week long, unit_price double, unit_cost double, units_sold long")
    models = spark.createDataFrame([(1, 30.0, -10.0, 0.0)], "upc long, intercept double, price_coef double, change_coef double")
    out = backtest.backtest_rule(series, models, threshold=F.lit(9.5)).orderBy("week").collect()
    assert [round(r.price, 6) for r in out] == [2.0, 2.1, 1.995]
    assert [round(r.pred_units, 6) for r in out] == [10.0, 9.0, 10.05]
    assert [round(r.pred_profit, 6) for r in out] == [10.0, 9.9, 9.99975]


def test_uplift_and_campaign_totals(spark):
    hist = spark.createDataFrame([(1, 100.0), (2, 50.0)], "upc long, historical_profit double")
    bt = spark.createDataFrame([(1, 130.0), (2, 35.0)], "upc long, pred_profit double")
    up = backtest.uplift_by_product(hist, bt)
    assert {r.upc: r.uplift for r in up.collect()} == {1: 30.0, 2: -15.0}
    s = backtest.campaign_summary(up).first()
    assert s.total_uplift == 15.0 and math.isclose(s.uplift_pct, 10.0)


def test_double_q_target(spark):
    decisions = spark.createDataFrame(
        [(1, 1, 0, 0, 1.0, False), (2, 1, 0, 0, 1.0, True)],
        "decision_id long, upc long, store long, step int, reward double, done boolean").withColumn("action", F.lit(0))
    online, target = (spark.createDataFrame([(1, 0, 1, 0, x), (1, 0, 1, 1, y), (1, 0, 0, 0, 0.0)],
                                            "upc long, store long, step int, action int, q double")
                      for x, y in ((2.0, 5.0), (10.0, 3.0)))
    out = {r.decision_id: r.target for r in policy.double_q_targets(decisions, online, target).collect()}
    assert math.isclose(out[1], 3.97) and out[2] == 1.0


def test_fitted_q_solves_two_step_problem(spark):
    # Made-up logged runs: action 0 pays 1 and ends; action 1 pays 0 and leads to a step
    # where either action pays 10 and ends.
    rows = [(1, 1, 7, 3, 0, 0, 1.0, True), (2, 2, 7, 3, 0, 1, 0.0, False),
            (3, 2, 7, 3, 1, 0, 10.0, True), (4, 3, 7, 3, 0, 1, 0.0, False), (5, 3, 7, 3, 1, 1, 10.0, True)]
    d = spark.createDataFrame(rows, "decision_id long, run_id long, upc long, store long, step int, action int, "
                                    "reward double, done boolean")
    out = {(r.step, r.action): (r.q, r.best) for r in policy.fit_policy(d).collect()}
    assert out[(0, 1)][1] and math.isclose(out[(0, 1)][0], 9.9) and out[(0, 0)] == (1.0, False)


def test_products_schema_reads_explicit_types():
    assert [f.name for f in PRODUCTS.fields][:4] == ["upc", "com_code", "descrip", "size"]


@pytest.mark.parametrize("width", [29, 31, 33])
def test_feature_vector_width_and_non_finite(spark, width):
    cols = features.MODEL_FEATURES
    df = spark.createDataFrame([tuple([float("nan"), float("inf")] + [1.0] * (len(cols) - 2))],
                               ", ".join(f"{c} double" for c in cols))
    arr = features.feature_vector(df, width=width).first().features
    assert len(arr) == width and arr[0] == 0.0 and arr[1] == 0.0


def test_exact_quantiles_match_percentile(spark):
    # Made-up values: a hot value holding a third of the rows, repeats, nulls, a one-row group
    # and an all-null group, spread over several partitions.
    rows = ([("a", float(v % 37)) for v in range(600)] + [("a", 5.0)] * 300 + [("a", None)] * 10
            + [("b", 2.5), ("c", None)] + [("d", float(v) / 7) for v in range(1, 50)])
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    want = {r.g: r.q for r in df.groupBy("g").agg(
        F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("q")).collect() if r.q is not None}
    assert set(want) == {"a", "b", "d"}
    got = {r.g: r.q for r in profile.exact_quantiles(df, "g", "v", probs).collect()}
    assert set(got) == set(want)
    for g in want:
        assert all(math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12) for x, y in zip(got[g], want[g])), g


def test_correlation_of_a_constant_over_many_partitions(spark):
    df = spark.createDataFrame([(0.1, float(i % 7)) for i in range(196)], "flag double, x double").repartition(4)
    got = {(r.x, r.y): r.corr for r in profile.correlation_matrix(df, ["flag", "x"]).collect()}
    assert got[("flag", "flag")] is None and got[("flag", "x")] is None and got[("x", "x")] == 1.0


def test_transition_keeps_the_unrewarded_step_as_next_state(spark):
    rows = [(i, 1, "p", 1, 1, i, 1.0 + i, 2, 1.0 + i, 5.0, None if i == 1 else 1.0, i == 3) for i in range(4)]
    df = spark.createDataFrame(rows, "decision_id long, run_id long, policy string, upc long, store long, step int, price double, "
                                     "action int, new_price double, units double, reward double, done boolean")
    got = {r.step: r for r in policy.build_transitions(df).collect()}
    assert sorted(got) == [0, 2, 3]
    assert got[0].next_state[:2] == [2.0, 1.0] and not got[0].done and got[3].done


def test_shared_folder_is_required_on_a_cluster(spark, monkeypatch):
    from types import SimpleNamespace

    from shelfwise import session

    monkeypatch.setattr(session, "checkpoint_root", lambda s: None)
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(master="spark://host:7077"), conf=spark.conf)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_root(cluster)


def shuffles(df) -> int:
    """Times the plan deals rows out by key."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_duplicates_are_counted_in_one_shuffle(spark):
    df = spark.createDataFrame([(1, 2, 3, 4), (1, 2, 3, 4), (1, 2, 3, 5), (1, None, 3, 4), (1, None, 3, None)], "store long, upc long, week long, move long")
    counted = profile.duplicate_count(df, ["store", "upc", "week"])
    assert shuffles(counted) == 1
    assert tuple(counted.first()) == (1, 3)
