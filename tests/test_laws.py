"""Laws for jobs whose output has no single exact SQL: randomised, learned, approximate, streamed."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.functions.pricing import ACTION_GRID
from shelfwise.operators import backtest, clean, decisions, policy
from shelfwise.plans import learning, panel, pricing, reports
from shelfwise.sources.tables import MOVEMENT, read_table


def test_random_backtest_laws(spark, sf0001):
    a = pricing.backtest_random(spark, sf0001, seed=7).toPandas().sort_values(["upc", "week"])
    b = pricing.backtest_random(spark, sf0001, seed=7).repartition(3).toPandas().sort_values(["upc", "week"])
    pd.testing.assert_frame_equal(a.reset_index(drop=True), b.reset_index(drop=True))
    assert set(np.round(a["change"], 10)) <= set(np.round(ACTION_GRID, 10))
    series = pricing.backtest_series(spark, sf0001).toPandas()
    for upc, g in a.groupby("upc"):
        first = series[series.upc == upc].sort_values("week").unit_price.iloc[0]
        prev = first
        for price, change in zip(g.price, g.change):
            assert math.isclose(price, min(max(prev * (1 + change), 0.5), 10.0), rel_tol=1e-12)
            prev = price
    c = pricing.backtest_random(spark, sf0001, seed=8).toPandas()
    assert not np.allclose(a.sort_values(["upc", "week"]).change.values, c.sort_values(["upc", "week"]).change.values)


def test_demand_scenarios_stay_near_noiseless_profit(spark, sf0001):
    out = pricing.demand_scenarios(spark, sf0001, runs=100, noise_std=0.02, seed=3).toPandas()
    base = pricing.backtest_rule(spark, sf0001).groupBy("upc").agg(F.sum("pred_profit").alias("p")).toPandas()
    merged = out.merge(base, on="upc")
    assert out.groupby("upc").run.nunique().eq(100).all()
    tol = 0.10 * merged.p.abs() + 1e-9
    assert ((merged.profit - merged.p).abs() <= tol).all()
    means = merged.groupby("upc").agg(m=("profit", "mean"), p=("p", "first"))
    assert ((means.m - means.p).abs() <= 0.01 * means.p.abs() + 1e-9).all()


def test_demand_model_beats_product_means_on_later_weeks(spark, sf001, scratch):
    out = learning.fit_demand_model(spark, sf001, output_dir=f"{scratch}/demand").toPandas()
    assert (out.pred_units >= 0).all() and (out.week > 300).all()
    panel_rows = panel.cleaned(spark, sf001).select("upc", "week", "units_sold").toPandas()
    train = panel_rows[panel_rows.week <= 300]
    means = train.groupby("upc").units_sold.mean()
    baseline = out.upc.map(means).fillna(train.units_sold.mean())
    model_mae = (out.pred_units - out.units_sold).abs().mean()
    mean_mae = (baseline - out.units_sold).abs().mean()
    assert model_mae < mean_mae


def brute_force_q(d: pd.DataFrame, gamma=0.99, rounds=60, tol=1e-9) -> dict:
    d = d[d.reward.notna()]
    keys = list({(r.upc, r.store, r.step, r.action) for r in d.itertuples()})
    q = {k: 0.0 for k in keys}
    for _ in range(rounds):
        v = {}
        for (u, s, t, a), val in q.items():
            v[(u, s, t)] = max(v.get((u, s, t), -math.inf), val)
        new = {}
        sums = {}
        for r in d.itertuples():
            boot = 0.0 if r.done else v.get((r.upc, r.store, r.step + 1), 0.0)
            k = (r.upc, r.store, r.step, r.action)
            tot, n = sums.get(k, (0.0, 0))
            sums[k] = (tot + r.reward + gamma * boot, n + 1)
        new = {k: tot / n for k, (tot, n) in sums.items()}
        done = all(abs(new[k] - q[k]) <= tol * max(abs(new[k]), abs(q[k])) for k in keys)
        q = new
        if done:
            break
    return q


def test_fit_policy_matches_plain_iteration(spark, sf0001, scratch):
    learned = learning.fit_policy(spark, sf0001, output_dir=f"{scratch}/policy").toPandas()
    expected = brute_force_q(read_table(spark, sf0001, "price_decisions").toPandas())
    assert len(learned) == len(expected)
    for r in learned.itertuples():
        assert math.isclose(r.q, expected[(r.upc, r.store, r.step, r.action)], rel_tol=1e-9, abs_tol=1e-9)
    best = learned[learned.best]
    assert best.groupby(["upc", "store", "step"]).size().eq(1).all()


def test_moving_average_matches_pandas_rolling(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        got = learning.moving_average_profit(spark, sf001).toPandas().sort_values(["policy", "run_id"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    d = read_table(spark, sf001, "price_decisions").toPandas()
    runs = d.groupby("run_id").agg(policy=("policy", "min"), total=("reward", lambda s: s.sum(min_count=0)))
    runs = runs.reset_index().sort_values(["policy", "run_id"])
    runs["ma"] = runs.groupby("policy").total.transform(lambda s: s.rolling(20).mean())
    assert np.allclose(got.total_reward.values, runs.total.values)
    assert np.allclose(got.ma20.fillna(-1e18).values, runs.ma.fillna(-1e18).values)


def test_rank_within_is_contiguous_across_partitions(spark):
    df = spark.range(0, 2000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 2003).alias("o"))
    ranked = decisions.rank_within(df.repartition(7), "g", "o").toPandas()
    for _, grp in ranked.groupby("g"):
        grp = grp.sort_values("o")
        assert list(grp.seq) == list(range(1, len(grp) + 1))


def test_approx_price_trim_rank_error(spark, sf001):
    from shelfwise.operators import clean

    got = learning.approx_price_trim(spark, sf001).first()
    pre = clean.pre_trim_panel(read_table(spark, sf001, "movement"), read_table(spark, sf001, "products"))
    prices = np.sort(pre.select("unit_price").toPandas().unit_price.values)
    n = len(prices)
    for bound, p in ((got.lower_bound, 0.01), (got.upper_bound, 0.99)):
        first, last = np.searchsorted(prices, bound, side="left"), np.searchsorted(prices, bound, side="right") - 1
        target = p * (n - 1)
        assert first - 0.001 * n - 1 <= target <= last + 0.001 * n + 1
    assert got.kept_rows == int(((prices >= got.lower_bound) & (prices <= got.upper_bound)).sum())


def test_approx_products_per_store_within_five_percent(spark, sf001):
    got = learning.approx_products_per_store(spark, sf001).toPandas().set_index("store").products
    exact = read_table(spark, sf001, "movement").groupBy("store").agg(F.count_distinct("upc").alias("n")) \
        .toPandas().set_index("store").n
    assert set(got.index) == set(exact.index)
    got = got.reindex(exact.index)
    assert ((got - exact).abs() <= 0.05 * exact).all()


def test_consistency_check_writes_quarantine(spark, sf0001, scratch):
    out_dir = f"{scratch}/decisions"
    checked = learning.decision_consistency(spark, sf0001, output_dir=out_dir)
    assert checked.count() == read_table(spark, sf0001, "price_decisions").count()
    assert os.path.isdir(f"{out_dir}/quarantine_decisions")


def test_upload_without_required_columns_is_refused(spark):
    from shelfwise.operators.features import conform_features

    with pytest.raises(ValueError):
        conform_features(spark.createDataFrame([(1, 2.0)], "upc long, unit_price double"))
    ok = conform_features(spark.createDataFrame([(1, 3, 2.0)], "upc long, week long, unit_price double"))
    assert "week_x" in ok.columns and "lag_units_1w" in ok.columns


def test_written_tables_never_reuse_a_folder(spark, scratch):
    from shelfwise.session import new_table_path

    assert new_table_path(spark, "t", scratch) != new_table_path(spark, "t", scratch)


def test_quarantine_splits_every_raw_row_and_writes_the_clean_panel(spark, sf0001, scratch):
    out_dir = tempfile.mkdtemp(prefix="quarantine-", dir=scratch)
    rejected = panel.quarantine_movement(spark, sf0001, out_dir)
    (written,) = [p for p in Path(out_dir, "clean_panel").iterdir() if p.is_dir()]
    written_panel = spark.read.parquet(str(written))
    expected = panel.cleaned(spark, sf0001)
    assert Counter(map(tuple, written_panel.collect())) == Counter(map(tuple, expected.collect()))
    assert rejected.count() + written_panel.count() == read_table(spark, sf0001, "movement").count()
    assert rejected.filter("reason = 'kept'").count() == 0


@pytest.mark.parametrize("sign", [1, -1])
def test_learned_policy_follows_logged_rewards(spark, sf0001, sign):
    # Rewards are made up for the test: they only depend on the direction of the price change.
    logged = read_table(spark, sf0001, "price_decisions").withColumn("reward", sign * 100.0 * (F.col("action") - 2)).withColumn("done", F.lit(True))
    learned = policy.fit_price_policy(logged)
    change = learned.change(np.array([2.0]), np.array([50.0]), np.array([0.0]))
    assert change[0] == pytest.approx(sign * 0.1)
    assert policy.fit_price_policy(logged.limit(0)).change(np.ones(1), np.ones(1), np.ones(1))[0] == 0


def test_policy_jobs_agree(spark, sf0001):
    weeks = pricing.bulk_backtest(spark, sf0001).toPandas().sort_values(["upc", "week"])
    for _, walk in weeks.groupby("upc"):
        before = np.concatenate([walk["original_price"][:1], walk["policy_price"][:-1]])
        np.testing.assert_allclose(walk["policy_price"], np.clip(before * (1 + walk["price_change_pct"]), 0.5, 20.0))
    profit = weeks.groupby("upc")["pred_profit"].sum()
    report = pricing.uplift_report_export(spark, sf0001).toPandas().set_index("upc")
    np.testing.assert_allclose(report["ai_profit"].sort_index(), profit)
    now = pricing.recommend_price(spark, sf0001).toPandas().set_index("upc")
    assert sorted(now.index) == sorted(profit.index) and now["change"].abs().max() <= 0.1 + 1e-12
    np.testing.assert_allclose(now["uplift"], now["pred_profit"] - now["historical_profit"])


def test_trailing_price_bands_lie_within_their_rank_error(spark, sf001, scratch):
    bands = reports.trailing_price_bands(spark, sf001, output_dir=f"{scratch}/bands").toPandas()
    rows = clean.pre_trim_panel(read_table(spark, sf001, "movement"), read_table(spark, sf001, "products")).select("brand", "week", "unit_price").toPandas()
    assert len(bands) == len(rows.drop_duplicates(["brand", "week"]))
    for brand, own in rows.groupby("brand"):
        for band in bands[bands.brand == brand].itertuples():
            prices = np.sort(own.unit_price[own.week.between(band.week - 51, band.week)].to_numpy())
            assert band.rows == len(prices)
            found = [band.p01, band.p25, band.p50, band.p75, band.p99]
            assert found == sorted(found)
            for share, price in zip((0.01, 0.25, 0.5, 0.75, 0.99), found):
                low, high = np.searchsorted(prices, price), np.searchsorted(prices, price, side="right")
                assert high > low and low - share * len(prices) <= 1 + 0.001 * len(prices) >= share * len(prices) - high


def test_refitted_models_are_saved_with_new_ids(spark, sf0001, scratch):
    fits = pricing.refit_demand_models(spark, sf0001, output_dir=f"{scratch}/refit")
    saved = spark.read.parquet(f"{scratch}/refit/demand_models/*")
    old = read_table(spark, sf0001, "demand_models")
    assert saved.schema == old.schema and saved.count() == fits.where("intercept is not null").count()
    assert saved.join(old, "model_id").isEmpty() and saved.select("model_id").distinct().count() == saved.count()
