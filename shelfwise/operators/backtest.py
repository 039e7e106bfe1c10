"""Week-by-week pricing backtests over whole catalogues, and their profit summaries.

A backtest is a recurrence: each week's price depends on the previous
computed price (and, for the rule policy, on the previous predicted units),
so no window function expresses it. Products are independent, so Spark
shuffles the product-week series once into groups of a bounded number of
products, and inside ``applyInPandas`` a loop over week positions advances
all products of a group at once with NumPy. A product's series holds at most
one row per calendar week. (A fold with
Spark's ``aggregate`` over a collected array expresses the same recurrence,
but higher-order functions are interpreted and copy the growing output
array at every step, which measured several times slower.)

Random draws come from hashes of the seed and the row key, never from
``rand()``, so a rerun or a recomputed partition gives the same rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.pricing import (
    ACTION_GRID,
    CHANGE_BOUNDS,
    CONTINUOUS_PRICE_BOUNDS,
    DEFAULT_COST_SHARE,
    PRICE_BOUNDS,
    reward_scaled,
    reward_tanh,
)
from shelfwise.operators.policy import PricePolicy

# Price steps of the threshold rule policy.
RULE_UP, RULE_DOWN = 0.05, -0.05

WALK_SCHEMA = ("upc long, week long, original_price double, price double, change double, "
               "pred_units double, pred_revenue double, pred_profit double, cost double")

MODEL_INPUTS = ["intercept", "price_coef", "change_coef"]

# Products walked together in one pandas group; the number of groups grows with the catalogue.
PRODUCTS_PER_GROUP = 25


class _Grid:
    """One group's rows as product x week-position matrices (rows sorted by product, week)."""

    def __init__(self, pdf: pd.DataFrame):
        self.pdf = pdf
        self.row, uniq = pd.factorize(pdf["upc"], sort=True)
        self.pos = pdf.groupby("upc", sort=True).cumcount().to_numpy()
        self.shape = (len(uniq), int(self.pos.max()) + 1 if len(pdf) else 0)

    def matrix(self, col: str) -> np.ndarray:
        out = np.full(self.shape, np.nan)
        out[self.row, self.pos] = self.pdf[col].to_numpy(dtype=float)
        return out

    def first(self, col: str) -> np.ndarray:
        return self.matrix(col)[:, 0]

    def rows(self, m: np.ndarray) -> np.ndarray:
        return m[self.row, self.pos]


def _walk_frame(grid: _Grid, prices: np.ndarray, changes: np.ndarray, preds: np.ndarray) -> pd.DataFrame:
    pdf = grid.pdf
    price, change, pred = grid.rows(prices), grid.rows(changes), grid.rows(preds)
    unit_cost = pdf["unit_cost"].to_numpy(dtype=float)
    cost = np.where(np.isnan(unit_cost), DEFAULT_COST_SHARE * price, unit_cost)
    return pd.DataFrame({
        "upc": pdf["upc"].to_numpy(), "week": pdf["week"].to_numpy(),
        "original_price": pdf["unit_price"].to_numpy(dtype=float), "price": price, "change": change,
        "pred_units": pred, "pred_revenue": price * pred, "pred_profit": (price - cost) * pred, "cost": cost,
    })


def _coefficients(grid: _Grid) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    a, b, c = (grid.first(k) for k in MODEL_INPUTS)
    return a, b, np.where(np.isnan(c), 0.0, c)


def _clip(x: np.ndarray, bounds) -> np.ndarray:
    return np.minimum(np.maximum(x, bounds[0]), bounds[1])


def _demand(a, b, c, price, change):
    return np.maximum(0.0, a + b * price + c * change)


def _group_count(models: DataFrame, per_group: int = PRODUCTS_PER_GROUP) -> int:
    """Number of walk groups: enough that none holds more than ``per_group`` products."""
    return max(1, math.ceil(models.select("upc").distinct().count() / per_group))


def _walk(series: DataFrame, models: DataFrame, kernel, extra: list[str] | None = None) -> DataFrame:
    """Run ``kernel(grid)`` on groups of products, each product's rows in week order.

    Products are hashed into groups of bounded size; a product's series holds
    at most one row per calendar week, so a group is bounded by
    ``PRODUCTS_PER_GROUP`` times the calendar length.
    """
    cols = ["upc", "week", "unit_price", "unit_cost", *(extra or [])]
    rows = series.select(*cols).join(models.select("upc", *MODEL_INPUTS), "upc", "inner")
    groups = _group_count(models)
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("upc"), F.lit(groups)))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["upc", "week"], kind="stable").reset_index(drop=True)
        return kernel(_Grid(pdf))

    return rows.groupBy("_group").applyInPandas(run, WALK_SCHEMA)


def backtest_rule(series: DataFrame, models: DataFrame, threshold: Column | None = None,
                  up: float = RULE_UP, down: float = RULE_DOWN, change_bounds=CHANGE_BOUNDS,
                  price_bounds=PRICE_BOUNDS, keep_cost: bool = False) -> DataFrame:
    """Threshold rule: hold in week one; then raise after predicted units above the threshold, else cut.

    The default threshold is the product's mean recorded units over its series,
    computed by Spark before the walk. ``keep_cost`` keeps the unit cost used
    for each week's profit.
    """
    thr = threshold if threshold is not None else F.avg(F.col("units_sold").cast("double"))
    series = series.join(series.groupBy("upc").agg(thr.alias("threshold")), "upc")

    def kernel(grid: _Grid) -> pd.DataFrame:
        a, b, c = _coefficients(grid)
        t = grid.first("threshold")
        start = grid.first("unit_price")
        prices, changes, preds = (np.empty(grid.shape) for _ in range(3))
        for i in range(grid.shape[1]):
            if i == 0:
                ch, price = np.zeros(len(start)), start
            else:
                ch = _clip(np.where(preds[:, i - 1] > t, up, down), change_bounds)
                price = _clip(prices[:, i - 1] * (1.0 + ch), price_bounds)
            prices[:, i], changes[:, i], preds[:, i] = price, ch, _demand(a, b, c, price, ch)
        return _walk_frame(grid, prices, changes, preds)

    out = _walk(series, models, kernel, ["threshold"])
    return out if keep_cost else out.drop("cost")


def random_change(seed: int, grid=ACTION_GRID) -> Column:
    """A uniform grid change per ``(seed, upc, week)``, the same whatever the partitioning."""
    idx = F.pmod(F.xxhash64(F.lit(seed), F.col("upc"), F.col("week")), F.lit(len(grid))).cast("int")
    return F.get(F.array(*[F.lit(float(c)) for c in grid]), idx)


def backtest_random(series: DataFrame, models: DataFrame, seed: int = 0, grid=ACTION_GRID,
                    change_bounds=CHANGE_BOUNDS, price_bounds=PRICE_BOUNDS) -> DataFrame:
    """Control policy: a random grid change every week, compounded within the guards.

    Draws are made by Spark from hashes of the seed and row key before the walk.
    """
    series = series.withColumn("draw", random_change(seed, grid))

    def kernel(g: _Grid) -> pd.DataFrame:
        a, b, c = _coefficients(g)
        draws = g.matrix("draw")
        price = g.first("unit_price")
        prices, changes, preds = (np.empty(g.shape) for _ in range(3))
        for i in range(g.shape[1]):
            ch = _clip(draws[:, i], change_bounds)
            price = _clip(price * (1.0 + ch), price_bounds)
            prices[:, i], changes[:, i], preds[:, i] = price, ch, _demand(a, b, c, price, ch)
        return _walk_frame(g, prices, changes, preds)

    out = _walk(series, models, kernel, ["draw"])
    return out.select("upc", "week", "price", "change", "pred_units", "pred_profit")


def backtest_policy(series: DataFrame, models: DataFrame, policy: PricePolicy,
                    change_bounds=CHANGE_BOUNDS, price_bounds=CONTINUOUS_PRICE_BOUNDS) -> DataFrame:
    """Walk every product week by week under a learned policy.

    Carries the price, the previous predicted units and the previous change, starting from the first recorded
    price and ``start_units``, which ``series`` needs (unknown counts as 0). Changes stay within
    ``change_bounds``, by default those of the logged decisions that the policy was learned from.
    """
    def kernel(g: _Grid) -> pd.DataFrame:
        a, b, c = _coefficients(g)
        price, units = g.first("unit_price"), np.nan_to_num(g.first("start_units"))
        change = np.zeros(len(price))
        prices, changes, preds = (np.empty(g.shape) for _ in range(3))
        for i in range(g.shape[1]):
            change = policy.change(price, units, change, change_bounds)
            price = _clip(price * (1.0 + change), price_bounds)
            units = _demand(a, b, c, price, change)
            prices[:, i], changes[:, i], preds[:, i] = price, change, units
        return _walk_frame(g, prices, changes, preds)

    return _walk(series, models, kernel, ["start_units"])


def historical_profit(series: DataFrame) -> DataFrame:
    """Recorded dollar profit, units and weeks per product: the uplift baseline."""
    cost = F.col("unit_price") * (F.lit(1.0) - F.col("margin_pct") / F.lit(100.0))
    amount = (F.col("unit_price") - cost) * F.col("units_sold")
    return series.groupBy("upc").agg(
        F.sum(amount).alias("historical_profit"),
        F.sum("units_sold").cast("long").alias("units"),
        F.count(F.lit(1)).alias("weeks"))


def _uniform(*key: Column) -> Column:
    """A uniform draw in (0, 1) from a hash of ``key``."""
    h = F.pmod(F.xxhash64(*key), F.lit(2 ** 53))
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


def normal_noise(seed: int, *key: Column, std: float = 1.0) -> Column:
    """A standard normal draw (Box-Muller on two hashed uniforms) scaled by ``std``."""
    u1 = _uniform(F.lit(seed), F.lit(1), *key)
    u2 = _uniform(F.lit(seed), F.lit(2), *key)
    return F.lit(std) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def demand_scenarios(backtest: DataFrame, runs: int = 100, noise_std: float = 0.02, seed: int = 0) -> DataFrame:
    """Profit per product and run with multiplicative demand noise on fixed backtest prices.

    ``backtest`` needs ``upc, week, price, pred_units`` and ``cost``.
    """
    df = backtest.withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(runs))))
    e = normal_noise(seed, F.col("upc"), F.col("week"), F.col("run"), std=noise_std)
    noisy = F.greatest(F.lit(0.0), F.col("pred_units") * (F.lit(1.0) + e))
    return df.groupBy("upc", "run").agg(
        F.sum((F.col("price") - F.col("cost")) * noisy).alias("profit")).select(
        "upc", F.col("run").cast("int").alias("run"), "profit")


def uplift_by_product(history: DataFrame, backtest: DataFrame, profit_col: str = "pred_profit") -> DataFrame:
    """Recorded and backtested profit per product and their difference (a model estimate).

    Uplift compares predicted with recorded profit, so demand-model bias counts as uplift.
    """
    ai = backtest.groupBy("upc").agg(F.sum(profit_col).alias("ai_profit"))
    out = ai.join(history.select("upc", "historical_profit"), "upc", "left")
    return out.select("upc", "historical_profit", "ai_profit",
                      (F.col("ai_profit") - F.col("historical_profit")).alias("uplift"))


def campaign_summary(uplift: DataFrame) -> DataFrame:
    """Product count, total predicted profit, total uplift and uplift in percent of history."""
    t = uplift.agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("ai_profit"), F.lit(0.0)).alias("total_ai_profit"),
        F.coalesce(F.sum("historical_profit"), F.lit(0.0)).alias("total_historical"),
        F.coalesce(F.sum("uplift"), F.lit(0.0)).alias("total_uplift"))
    return t.withColumn("uplift_pct", F.when(F.col("total_historical") != 0, F.try_divide(
        F.lit(100.0) * F.col("total_uplift"), F.col("total_historical"))))


def top_uplift(uplift: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` products with the largest uplift (ties by smaller upc), ranked from 1."""
    top = uplift.filter(F.col("uplift").isNotNull()).orderBy(F.desc("uplift"), F.asc("upc")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("uplift"), F.asc("upc"))).cast("int")
    return top.select("upc", rank.alias("rank"), "historical_profit", "ai_profit", "uplift")


def compare_policies(history: DataFrame, backtest: DataFrame, name: str = "rule") -> DataFrame:
    """Total profit and units of recorded history and of a backtested policy, same products."""
    walked = backtest.groupBy("upc").agg(F.sum("pred_profit").alias("walk_profit"), F.sum("pred_units").alias("walk_units"))
    sums = {"historical_profit": "historical_profit", "units": F.col("units").cast("double"),
            "walk_profit": "walk_profit", "walk_units": "walk_units"}
    totals = walked.join(history, "upc", "left").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(n) for n, c in sums.items()])
    return totals.select(F.inline(F.array(
        F.struct(F.lit("historical").alias("policy"), F.col("historical_profit").alias("profit"), "units"),
        F.struct(F.lit(name).alias("policy"), F.col("walk_profit").alias("profit"), F.col("walk_units").alias("units")))))


def reward_shaping(backtest: DataFrame) -> DataFrame:
    """The raw, tanh-squashed and scaled reward of each backtest week."""
    return backtest.select("upc", "week", F.col("pred_profit").alias("reward_raw"),
                           reward_tanh("pred_profit").alias("reward_tanh"),
                           reward_scaled("pred_profit").alias("reward_scaled"))
