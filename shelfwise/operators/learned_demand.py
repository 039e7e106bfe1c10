"""Pricing against demand that is learned from all model features: candidate prices and weekly walks of policies.

Boosted trees learn the logarithm of weekly units, so that rare huge weeks don't dominate. To
score recorded rows and candidate prices the model runs as it is. A walk needs a prediction for
every week before it can price the next, so there the trees are laid out as flat arrays, which
all products of a group run through together.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import clamp
from shelfwise.functions.pricing import (
    ACTION_GRID,
    CHANGE_BOUNDS,
    CONTINUOUS_CHANGE_BOUNDS,
    CONTINUOUS_PRICE_BOUNDS,
    DEFAULT_COST_SHARE,
    PRICE_BOUNDS,
    cost_or_default,
)
from shelfwise.operators.backtest import RULE_DOWN, RULE_UP
from shelfwise.operators.features import MODEL_FEATURES

PRICE, CHANGE = MODEL_FEATURES.index("unit_price"), MODEL_FEATURES.index("price_change")
OTHERS = [i for i in range(len(MODEL_FEATURES)) if i not in (PRICE, CHANGE)]

# Products walked together. Each week asks the trees for few rows, so small groups spend most of their time on calls.
PRODUCTS_PER_GROUP = 200

WALKED = ("policy string, upc long, week long, unit_price double, units_sold long, price double, change double, "
          "pred_units double, pred_profit double")


def fit_feature_demand(train: DataFrame, trees: int = 20, depth: int = 5, seed: int = 7) -> GBTRegressionModel:
    """Boosted trees for the logarithm of ``units_sold`` from ``features``; rows with unknown units don't count."""
    rows = train.where(F.col("units_sold").isNotNull()).select(
        array_to_vector("features").alias("features"), F.log1p(F.greatest(F.col("units_sold").cast("double"), F.lit(0.0))).alias("label"))
    return GBTRegressor(maxIter=trees, maxDepth=depth, stepSize=0.2, minInstancesPerNode=20, seed=seed).fit(rows)


def with_units(rows: DataFrame, model: GBTRegressionModel, features: str, name: str) -> DataFrame:
    """``rows`` with the predicted units for the array column ``features``, never negative."""
    scorer = model.copy().setFeaturesCol("_x").setPredictionCol("_y")
    scored = scorer.transform(rows.withColumn("_x", array_to_vector(features)))
    return scored.withColumn(name, F.greatest(F.expm1("_y"), F.lit(0.0))).drop("_x", "_y")


def best_candidate_prices(rows: DataFrame, model: GBTRegressionModel, grid=ACTION_GRID, bounds=PRICE_BOUNDS) -> DataFrame:
    """Per row the predicted units as recorded, the most profitable price change of the grid and the profit of holding.

    Ties go to the smallest change. Each candidate is a set of columns, so rows are neither multiplied nor shuffled.
    """
    cost = cost_or_default("unit_cost", "unit_price")
    out = with_units(rows, model, "features", "pred_units")
    found = []
    for i, change in enumerate(grid):
        price = clamp(F.col("unit_price") * (1 + change), *bounds)
        x = F.transform("features", lambda value, at: F.when(at == PRICE, price).when(at == CHANGE, F.lit(change)).otherwise(value))
        out = with_units(out.withColumn(f"_candidate_{i}", x), model, f"_candidate_{i}", f"_units_{i}")
        units = F.col(f"_units_{i}")
        found.append(F.struct(((price - cost) * units).alias("profit"), F.lit(-change).alias("order"), F.lit(change).alias("change"),
                              price.alias("price"), units.alias("units")))
    out = out.withColumn("best", F.array_max(F.array(*found))).withColumn("hold", found[grid.index(0.0)].getField("profit"))
    return out.select("store", "upc", "week", "promo_flag", "units_sold", "unit_price", "pred_units", F.col("best.change").alias("best_change"),
                      F.col("best.price").alias("best_price"), F.col("best.units").alias("best_units"), F.col("best.profit").alias("best_profit"),
                      F.col("hold").alias("hold_profit"))


class FlatTrees(NamedTuple):
    """Boosted trees as arrays over all their nodes; a leaf leads to itself."""

    roots: np.ndarray
    weights: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def units(self, x: np.ndarray) -> np.ndarray:
        """Predicted units for the rows of ``x``."""
        node = np.tile(self.roots, (len(x), 1))
        while True:
            below = np.where(np.take_along_axis(x, self.feature[node], axis=1) <= self.threshold[node], self.left[node], self.right[node])
            if (below == node).all():
                return np.maximum(np.expm1(self.value[node] @ self.weights), 0.0)
            node = below


def flat_trees(spark: SparkSession, path: str) -> FlatTrees:
    """The trees of a saved model; their number and depth bound how many nodes there are."""
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").select(
        "treeID", "id", "prediction", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas().sort_values(["treeID", "id"]).reset_index(drop=True)
    weights = spark.read.parquet(f"{path}/treesMetadata").toDF("treeID", "about", "weight").orderBy("treeID").toPandas()["weight"].to_numpy()
    sizes = nodes.groupby("treeID").size().to_numpy()
    roots = np.cumsum(sizes) - sizes
    own = np.arange(len(nodes))
    first, leaf = np.repeat(roots, sizes), (nodes["leftChild"] < 0).to_numpy()
    below = lambda name: np.where(leaf, own, first + nodes[name].to_numpy())
    return FlatTrees(roots, weights, np.where(leaf, 0, nodes["feature"]), np.where(leaf, 0.0, nodes["threshold"]),
                     below("leftChild"), below("rightChild"), nodes["prediction"].to_numpy())


class NetworkPolicy(NamedTuple):
    """A pricing policy trained elsewhere: weights and constant terms of each layer of a small network."""

    layers: list[tuple[np.ndarray, np.ndarray]]

    def change(self, observed: np.ndarray) -> np.ndarray:
        """The next price change for each row: hidden units squash by tanh, the output in [-1, 1] spans the allowed changes."""
        for weights, bias in self.layers[:-1]:
            observed = np.tanh(observed @ weights.T + bias)
        weights, bias = self.layers[-1]
        low, high = CONTINUOUS_CHANGE_BOUNDS
        return low + (np.clip((observed @ weights.T + bias)[:, 0], -1.0, 1.0) + 1.0) * (high - low) / 2.0


def latest_policy(policies: DataFrame) -> NetworkPolicy:
    """The network with the highest version in the table of saved weights."""
    rows = policies.join(policies.agg(F.max("version").alias("version")), "version").orderBy("layer", "unit").toPandas()
    return NetworkPolicy([(np.stack(layer["weights"].to_list()), layer["bias"].to_numpy()) for _, layer in rows.groupby("layer")])


def observation(features: np.ndarray, price: np.ndarray, units: np.ndarray, change: np.ndarray) -> np.ndarray:
    """What a saved policy sees: the features but price and change, then the current price and the units and change of the week before."""
    return np.column_stack([features[:, OTHERS], price, units, change])


def next_prices(latest: DataFrame, network: NetworkPolicy) -> DataFrame:
    """``latest`` rows (one per product, with ``features``) with the saved policy's ``change`` for the week after and the ``new_price``.

    The week before that decision is the row itself; unknown units count as 0.
    """
    @F.pandas_udf("double")
    def decided(features: pd.Series, price: pd.Series, units: pd.Series) -> pd.Series:
        x = np.stack(features.to_list())
        return pd.Series(network.change(observation(x, price.to_numpy(), units.to_numpy(), x[:, CHANGE])))

    priced = latest.withColumn("change", decided("features", "unit_price", F.coalesce(F.col("units_sold").cast("double"), F.lit(0.0))))
    return priced.withColumn("new_price", clamp(F.col("unit_price") * (1 + F.col("change")), *CONTINUOUS_PRICE_BOUNDS))


def walk_group(rows: pd.DataFrame, demand: FlatTrees, network: NetworkPolicy) -> pd.DataFrame:
    """Walk a group of products through their weeks under each policy."""
    rows = rows.sort_values(["upc", "week"]).reset_index(drop=True)
    x = np.stack(rows["features"].to_list())
    product, position = pd.factorize(rows["upc"])[0], rows.groupby("upc").cumcount().to_numpy()
    recorded, known_cost = rows["unit_price"].to_numpy(dtype=float), rows["unit_cost"].to_numpy(dtype=float)
    cost = np.where(np.isnan(known_cost), DEFAULT_COST_SHARE * recorded, known_cost)
    usual = rows.groupby("upc")["units_sold"].transform("mean").to_numpy(dtype=float)

    def predicted(at: np.ndarray, price: np.ndarray, change: np.ndarray) -> np.ndarray:
        seen = x[at].copy()
        seen[:, PRICE], seen[:, CHANGE] = price, change
        return demand.units(seen)

    def by_rule(at, price, units, change, start):
        step = np.zeros(len(at)) if start else np.clip(np.where(units > usual[at], RULE_UP, RULE_DOWN), *CHANGE_BOUNDS)
        return step, price if start else np.clip(price * (1 + step), *PRICE_BOUNDS)

    def by_network(at, price, units, change, start):
        step = network.change(observation(x[at], price, units, change))
        return step, np.clip(price * (1 + step), *CONTINUOUS_PRICE_BOUNDS)

    found = {"historical": (recorded, x[:, CHANGE], predicted(np.arange(len(rows)), recorded, x[:, CHANGE]))}
    for name, decide in (("rule", by_rule), ("trained", by_network)):
        prices, changes, units = np.zeros((3, len(rows)))
        held = np.zeros((3, product.max() + 1))  # price, units and change of each product's week before
        held[0, product[position == 0]] = recorded[position == 0]
        for week in range(position.max() + 1):
            at = np.flatnonzero(position == week)
            changes[at], prices[at] = decide(at, *held[:, product[at]], week == 0)
            units[at] = predicted(at, prices[at], changes[at])
            held[:, product[at]] = prices[at], units[at], changes[at]
        found[name] = (prices, changes, units)
    return pd.concat([pd.DataFrame({
        "policy": name, "upc": rows["upc"], "week": rows["week"], "unit_price": recorded, "units_sold": rows["units_sold"].astype("Int64"),
        "price": price, "change": change, "pred_units": units, "pred_profit": (price - cost) * units}) for name, (price, change, units) in found.items()])


def compare_walks(series: DataFrame, demand: FlatTrees, network: NetworkPolicy) -> DataFrame:
    """Recorded prices, the threshold rule and a saved policy over the same weeks of ``series``, one row per policy, product and week.

    The rule and the saved policy start at a product's first recorded price; the latter with no units and no change before.
    """
    groups = max(1, math.ceil(series.select("upc").distinct().count() / PRODUCTS_PER_GROUP))
    rows = series.select("upc", "week", "unit_price", "unit_cost", "units_sold", "features", F.pmod(F.xxhash64("upc"), F.lit(groups)).alias("_group"))
    # The walk takes far longer than its rows' size suggests: a given number of parts keeps Spark from joining small ones.
    return rows.repartition(groups, "_group").groupBy("_group").applyInPandas(lambda group: walk_group(group.drop(columns="_group"), demand, network), WALKED)
