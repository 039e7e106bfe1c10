"""Offline learning of a pricing policy from logged decisions.

The state of a logged step is ``(upc, store, step)``; the next state of a run
is the same product and store one step later. Every state therefore belongs to
exactly one store-product chain, and chains never exchange value. Fitted
action-value iteration (Ernst, Geurts and Wehenkel, 2005) is thus run per
chain: logged rows are first reduced per ``(state, action)`` to a mean reward
and a continuation share (map-side partial aggregation), then each chain,
bounded by the run horizon times the number of actions, is hashed into a
pandas group with other chains, and the group's chains iterate together with
NumPy. A converged chain is a fixed point, so iterating chains in separate
groups gives the values of iterating all of them together.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.pricing import CHANGE_BOUNDS, decode_action

GAMMA = 0.99
MAX_ROUNDS = 60
TOLERANCE = 1e-9

STATE = ["upc", "store", "step"]

Q_SCHEMA = ("upc long, store long, step int, action int, q double, q_prev double, rounds int")


def state_action_table(decisions: DataFrame) -> DataFrame:
    """Per logged ``(state, action)``: mean reward, share of rows that continue, row count."""
    logged = decisions.filter(F.col("reward").isNotNull())
    return logged.groupBy(*STATE, "action").agg(
        F.avg("reward").alias("mean_reward"),
        F.avg((~F.col("done")).cast("double")).alias("continue_share"),
        F.count(F.lit(1)).alias("rows"))


def _iterate_chains(pdf: pd.DataFrame, gamma: float, max_rounds: int, tol: float) -> pd.DataFrame:
    """Fitted action-value iteration on a group of chains at once; also returns the previous iterate.

    The next state of ``(upc, store, step)`` is ``(upc, store, step + 1)``;
    its value is the best logged action's value there, 0 when nothing was
    logged there.
    """
    pdf = pdf.sort_values(["upc", "store", "step", "action"]).reset_index(drop=True)
    states = pdf[STATE].drop_duplicates().reset_index(drop=True)
    states["sid"] = np.arange(len(states))
    nxt = states.assign(step=states["step"] - 1).rename(columns={"sid": "next_sid"})
    pdf = pdf.merge(states, on=STATE, how="left").merge(nxt, on=STATE, how="left")
    sid = pdf["sid"].to_numpy()
    has_next = pdf["next_sid"].notna().to_numpy()
    next_sid = pdf["next_sid"].fillna(0).to_numpy(dtype=np.int64)
    r = pdf["mean_reward"].to_numpy(dtype=float)
    cont = pdf["continue_share"].to_numpy(dtype=float)
    q = np.zeros(len(pdf))
    prev = q.copy()
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        v = np.full(len(states), -np.inf)
        np.maximum.at(v, sid, q)
        q_new = r + gamma * cont * np.where(has_next, v[next_sid], 0.0)
        settled = np.abs(q_new - q) <= tol * np.maximum(np.abs(q_new), np.abs(q))
        prev, q = q, q_new
        if settled.all():
            break
    out = pdf[["upc", "store", "step", "action"]].copy()
    out["q"] = q
    out["q_prev"] = prev
    out["rounds"] = rounds
    return out


# Logged rows per pandas group of chains; the number of groups grows with the log.
ROWS_PER_GROUP = 2_000


def fit_q_values(decisions: DataFrame, gamma: float = GAMMA, max_rounds: int = MAX_ROUNDS,
                 tol: float = TOLERANCE) -> DataFrame:
    """Action values of every logged ``(state, action)``, with the iterate before the last.

    Chains are hashed into groups holding about ``ROWS_PER_GROUP`` logged rows
    or fewer; the aggregated table a group receives is smaller still.
    """
    table = state_action_table(decisions)
    groups = max(1, math.ceil(decisions.count() / ROWS_PER_GROUP))
    table = table.withColumn("_group", F.pmod(F.xxhash64("upc", "store"), F.lit(groups)))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _iterate_chains(pdf, gamma, max_rounds, tol)

    return table.groupBy("_group").applyInPandas(run, Q_SCHEMA)


def greedy_action(q: DataFrame, value: str = "q", keys=STATE) -> DataFrame:
    """The best-scoring action per state; the lowest action index on ties."""
    best = q.groupBy(*keys).agg(F.min_by(F.col("action"), F.struct(-F.col(value), F.col("action"))).alias("best_action"))
    return best


def fit_policy(decisions: DataFrame, gamma: float = GAMMA, max_rounds: int = MAX_ROUNDS,
               tol: float = TOLERANCE) -> DataFrame:
    """The learned policy table: value of each logged action per state, and the greedy choice."""
    q = fit_q_values(decisions, gamma, max_rounds, tol)
    w = Window.partitionBy(*STATE).orderBy(F.desc("q"), F.asc("action"))
    return q.withColumn("best", F.row_number().over(w) == 1).select(*STATE, "action", "q", "best")


def build_transitions(decisions: DataFrame) -> DataFrame:
    """``(state, action, reward, next_state, done)`` per logged step with a reward.

    The state is ``[price, step, previous units, previous change]``; the last
    step's next state is all zeros. Windows run per ``run_id``, so a group is
    one run, bounded by the run horizon.
    """
    w = Window.partitionBy("run_id").orderBy("step")
    prev_units = F.coalesce(F.lag("units", 1).over(w), F.lit(0.0))
    prev_change = F.coalesce(F.lag(F.try_divide(F.col("new_price"), F.col("price")) - 1.0, 1).over(w), F.lit(0.0))
    df = decisions.withColumn("state", F.array(F.col("price").cast("float"), F.col("step").cast("float"),
                                            prev_units.cast("float"), prev_change.cast("float")))
    nxt = F.lead("state", 1).over(w)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), 4)
    df = df.withColumns({"next_state": F.when(F.col("done") | nxt.isNull(), zeros).otherwise(nxt),
                         "done": F.col("done") | nxt.isNull()})
    # Steps without a reward are no transitions, but they are states on the way.
    df = df.filter(F.col("reward").isNotNull())
    return df.select("decision_id", "run_id", "policy", "upc", "store", "step", "state",
                     F.col("action").cast("int").alias("action"), "reward", "next_state", "done")


def fit_q_halves(decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Action values learned from two disjoint halves of the runs: an online and a target model."""
    half = F.pmod(F.xxhash64("run_id"), F.lit(2))
    return fit_q_values(decisions.filter(half == 0)), fit_q_values(decisions.filter(half == 1))


def double_q_targets(decisions: DataFrame, online: DataFrame, target: DataFrame, gamma: float = GAMMA) -> DataFrame:
    """Double-Q targets of each logged step with a reward.

    ``target = reward + gamma * Q_target(s', argmax_a Q_online(s', a)) * (1 - done)``
    plus the squared error against ``Q_online(s, a)``. The two models must come
    from different runs; an action that the target model has not seen counts 0.
    """
    logged = decisions.filter(F.col("reward").isNotNull())
    pick = greedy_action(online).withColumnRenamed("best_action", "action").join(
        target.select(*STATE, "action", F.col("q").alias("next_target_q")), [*STATE, "action"], "left")
    nxt = pick.select("upc", "store", (F.col("step") - 1).alias("step"),
                      F.col("action").alias("next_action"), "next_target_q")
    cur = online.select(*STATE, "action", F.col("q").alias("online_q"))
    df = logged.join(nxt, STATE, "left").join(cur, [*STATE, "action"], "left")
    boot = F.when(F.col("done"), F.lit(0.0)).otherwise(F.coalesce(F.col("next_target_q"), F.lit(0.0)))
    df = df.withColumn("target", F.col("reward") + F.lit(gamma) * boot)
    return df.select("decision_id", *STATE, "action", "reward", "done", "next_action", "online_q", "target",
                     F.pow(F.col("target") - F.col("online_q"), 2).alias("squared_error"))


class PricePolicy(NamedTuple):
    """Learned value of a price change ``x``: ``bend * x**2 + x * (slope + by_price * price + by_units * units + by_change * previous)``."""

    bend: float
    slope: float
    by_price: float
    by_units: float
    by_change: float

    def change(self, price: np.ndarray, units: np.ndarray, previous: np.ndarray, bounds=CHANGE_BOUNDS) -> np.ndarray:
        """The best change within ``bounds`` given price, units and change of the week before; 0 if nothing tells changes apart."""
        low, high = bounds
        gain = self.slope + self.by_price * price + self.by_units * units + self.by_change * previous
        if self.bend < 0:
            return np.clip(-gain / (2 * self.bend), low, high)
        better = self.bend * (high ** 2 - low ** 2) + gain * (high - low)
        return np.where(better > 0, high, np.where((better < 0) | (self.bend > 0), low, 0.0))


def fit_price_policy(decisions: DataFrame) -> PricePolicy:
    """Carry the action values of logged steps over to any product, by linear regression on the transition state.

    Steps with a null in their state, or an action off the grid, are left out. Without any step the policy holds prices.
    """
    values = fit_q_values(decisions).select(*STATE, "action", "q")
    steps = build_transitions(decisions).join(values, [*STATE, "action"]).withColumn("x", decode_action("action"))
    price, step, units, previous = (F.col("state")[k].cast("double") for k in range(4))
    x = F.col("x")
    terms = {"bend": x * x, "slope": x, "by_price": x * price, "by_units": x * units, "by_change": x * previous,
             "price": price, "step": step, "units": units, "previous": previous}
    rows = VectorAssembler(inputCols=list(terms), outputCol="terms", handleInvalid="skip").transform(
        steps.select("q", *[term.alias(name) for name, term in terms.items()]))
    if rows.isEmpty():
        return PricePolicy(0.0, 0.0, 0.0, 0.0, 0.0)
    model = LinearRegression(featuresCol="terms", labelCol="q", solver="normal", regParam=1e-6).fit(rows)
    return PricePolicy(*map(float, model.coefficients[:len(PricePolicy._fields)]))
