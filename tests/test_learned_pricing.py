"""Learned demand, saved policies and action values: quality laws, and small cases worked out by hand."""

from __future__ import annotations

import glob
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from shelfwise.operators import demand, features, learned_demand
from shelfwise.operators.features import MODEL_FEATURES
from shelfwise.plans import learning, panel, pricing
from shelfwise.sources.tables import SCHEMAS, read_table


def assert_beats_training_means(found: pd.DataFrame, sales: pd.DataFrame) -> None:
    train = sales[(sales.week <= 300) & sales.units_sold.notna()]
    usual = found.upc.map(train.groupby("upc").units_sold.mean()).fillna(train.units_sold.mean())
    known = found.units_sold.notna()
    error = lambda guess: (guess - found.units_sold)[known].abs().mean()
    assert error(found.pred_units) < error(usual) and (found.pred_units >= 0).all()


def test_candidate_prices(spark, sf0001, scratch):
    found = learning.reprice_with_learned_demand(spark, sf0001, output_dir=f"{scratch}/reprice").toPandas()
    assert set(found.promo_flag) == {0, 1} and found.week.min() > 300
    assert_beats_training_means(found, panel.cleaned(spark, sf0001, promo_only=False).select("upc", "week", "units_sold").toPandas())
    assert (found.best_profit >= found.hold_profit - 1e-9).all()
    price = (found.unit_price * (1 + found.best_change)).clip(0.5, 10)
    assert np.allclose(found.best_price, price)


@pytest.fixture(scope="module")
def walks(spark, sf0001, scratch):
    return learning.backtest_learned_demand(spark, sf0001, output_dir=f"{scratch}/walks").toPandas().sort_values(["policy", "upc", "week"])


def test_walks_follow_their_rules(spark, sf0001, walks):
    sales = panel.cleaned(spark, sf0001).select("upc", "week", "units_sold").toPandas()
    assert_beats_training_means(walks[walks.policy == "historical"], sales)
    assert not walks.duplicated(["policy", "upc", "week"]).any()
    assert len(walks) == 3 * len(sales[sales.week > 300].drop_duplicates(["upc", "week"]))
    for (policy, _), rows in walks.groupby(["policy", "upc"]):
        usual, before = rows.units_sold.astype(float).mean(), None
        for row in rows.itertuples():
            if policy == "rule":
                change = 0.0 if before is None else 0.05 if before.pred_units > usual else -0.05
                price = row.unit_price if before is None else min(max(before.price * (1 + change), 0.5), 10)
                assert math.isclose(row.change, change) and math.isclose(row.price, price)
            elif policy == "trained":
                price = (row.unit_price if before is None else before.price) * (1 + row.change)
                assert abs(row.change) <= 0.3 + 1e-12 and math.isclose(row.price, min(max(price, 0.5), 20))
            else:
                assert row.price == row.unit_price
            before = row


def test_flat_trees_predict_like_the_model(spark, scratch, walks):
    path = glob.glob(f"{scratch}/walks/feature_demand/*")[0]
    rows = spark.read.parquet(f"{scratch}/walks/feature_rows/*").limit(500)
    expected = learned_demand.with_units(rows, GBTRegressionModel.load(path), "features", "units").toPandas()
    got = learned_demand.flat_trees(spark, path).units(np.stack(expected.features.to_list()))
    assert np.allclose(got, expected.units, rtol=1e-9)


def test_saved_policy_by_hand():
    # One hidden unit looks at the price, the output doubles it: tanh(price / 4) * 2 - 1.
    weights = np.zeros((1, 32))
    weights[0, 29] = 0.25
    network = learned_demand.NetworkPolicy([(weights, np.zeros(1)), (np.array([[2.0]]), np.array([-1.0]))])
    seen = learned_demand.observation(np.ones((3, len(MODEL_FEATURES))), np.array([0.0, 2.0, 40.0]), np.zeros(3), np.zeros(3))
    assert seen.shape == (3, 32)
    assert np.allclose(network.change(seen), [-0.3, 0.3 * (2 * math.tanh(0.5) - 1), 0.3])


def test_next_prices_of_a_saved_policy(spark, sf0001):
    found = learning.saved_policy_prices(spark, sf0001).toPandas()
    latest = pricing.latest_state(spark, sf0001).toPandas()
    both = found.merge(latest, on=["upc", "week", "store", "unit_price"])
    assert len(both) == len(found) == len(latest)
    assert found.change.abs().max() <= 0.3 + 1e-12 and found.change.nunique() > 1
    assert np.allclose(found.new_price, (found.unit_price * (1 + found.change)).clip(0.5, 20))


def decision(number: int, run: int, step: int, action: int, reward: float | None, done: bool) -> tuple:
    return (number, run, "random", 1, 2, 10 + step, step, 2.0, action, 2.0, 0.0, reward, done)


def test_action_values_of_later_runs(spark, sf001, scratch):
    found = learning.fit_action_values(spark, sf001, output_dir=f"{scratch}/values").toPandas()
    best = found.sort_values(["decision_id", "q", "action"], ascending=[True, False, True]).drop_duplicates("decision_id")
    assert (found.groupby("decision_id").size() == 5).all() and best.best.all() and found.best.sum() == len(best)
    steps = read_table(spark, sf001, "price_decisions").toPandas().sort_values(["run_id", "step"])
    steps = steps[steps.decision_id.isin(best.decision_id)].merge(found[["decision_id", "action", "q"]], on=["decision_id", "action"], how="left")
    steps = steps.merge(best[["decision_id", "q"]].rename(columns={"q": "top"}), on="decision_id").sort_values(["run_id", "step"])
    ahead = steps.groupby("run_id").top.shift(-1).where(~steps.done, 0.0).fillna(0.0)
    target = (steps.reward + 0.99 * ahead)[steps.reward.notna()]
    assert ((steps.q - target) ** 2).mean() < 0.5 * target.var()
    remaining = []
    for _, run in steps.groupby("run_id", sort=False):
        total = 0.0
        for reward in reversed(run.reward.tolist()):
            total = reward + 0.99 * total
            remaining.append(total)
        remaining[-len(run):] = remaining[-len(run):][::-1]
    remaining = np.array(remaining)
    known = ~np.isnan(remaining)
    assert np.corrcoef(steps.q[known], remaining[known])[0, 1] > 0.4


@pytest.fixture(scope="module")
def bare(spark, scratch):
    for name in ("movement", "products", "calendar", "cpi_responses", "weather_daily"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/bare/{name}.parquet")
    return f"{scratch}/bare"


def test_rows_are_dealt_out_before_features_widen_them(spark, bare):
    rows = features.feature_vector(pricing.feature_rows(spark, bare, promo_only=False)).select(*learning.FEATURE_ROW, "features")
    plan = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "formatted")
    dealt = re.findall(r"\) Exchange\nInput \[(\d+)\].*\nArguments: hashpartitioning\((?:store|upc)#", plan)
    assert len(dealt) == 2 and max(map(int, dealt)) < 20


def test_feature_code_is_small_enough_to_be_compiled(spark, bare):
    # Java only interprets methods of more than 8000 bytes, which takes several times as long.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for promo_only in (True, False):
            rows = features.feature_vector(pricing.feature_rows(spark, bare, promo_only, complete_only=False)).select(*learning.FEATURE_ROW, "complete", "features")
            code = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "codegen")
            assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_features_without_a_finite_value_are_zero(spark):
    values = [None, float("nan"), float("inf"), -float("inf"), -2.5, 1e308]
    rows = spark.createDataFrame([(values,)], "v array<double>").select(F.explode("v").alias("v"))
    assert [r[0] for r in rows.select(features.finite_or_zero(F.col("v"))).collect()] == [0.0, 0.0, 0.0, 0.0, -2.5, 1e308]


def test_no_task_holds_many_training_rows(spark, scratch, monkeypatch):
    # Made-up sales of one product: five stores, a deal in each of 320 weeks.
    sales = [(store, 1, week, week % 9 + store, 1, 1.0 + week % 3, "B", 20.0, 1) for store in range(5) for week in range(1, 321)]
    spark.createDataFrame(sales, SCHEMAS["movement"]).write.parquet(f"{scratch}/deals/movement.parquet")
    spark.createDataFrame([(1, 1, "PEPSI COLA", "12 OZ", 1)], SCHEMAS["products"]).write.parquet(f"{scratch}/deals/products.parquet")
    held, fit = [], demand.fit_demand

    def watched(train):
        held.extend(r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect())
        return fit(train)

    monkeypatch.setattr(learning, "PART_ROWS", 100)
    monkeypatch.setattr(demand, "fit_demand", watched)
    found = learning.fit_demand_model(spark, f"{scratch}/deals", output_dir=f"{scratch}/parts")
    assert sum(held) == 5 * 300 and max(held) <= 200 and found.count() == 5 * 20
