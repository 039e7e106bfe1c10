"""Demand models and one-step pricing: active model choice, scoring, what-if grids, guard bands,
and a boosted-tree demand model learned from the panel.

Linear product models are a small table joined on ``upc``; scoring is a
native expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.pricing import (
    ACTION_GRID,
    CHANGE_BOUNDS,
    PRICE_BOUNDS,
    cost_or_default,
    guard_price,
    linear_demand,
)

# Values closer together than this, and correlations closer to 1, do not determine a fit.
LEAST_SPREAD = 1e-6

MODEL_COLUMNS = ["upc", "model_id", "version", "trained_through_week", "intercept", "price_coef", "change_coef"]

# Inputs of the learned demand model (lags are rows earlier in the store-product series).
DEMAND_INPUTS = ["unit_price", "price_change", "lag_units_1w", "lag_units_2w",
                 "lag_units_3w", "lag_units_4w", "week_of_year"]

# Stand-in for a lag that does not exist yet (first rows of a series): below any real count.
MISSING_LAG = -1.0


def active_demand_models(models: DataFrame) -> DataFrame:
    """Each product's current linear model: highest version, then largest ``model_id``.

    A grouped ``max_by`` rather than a window: partial aggregation keeps one
    candidate per product per task before the shuffle.
    """
    rest = [c for c in MODEL_COLUMNS if c != "upc"]
    best = models.groupBy("upc").agg(
        F.max_by(F.struct(*rest), F.struct("version", "model_id")).alias("m"))
    return best.select("upc", *[F.col(f"m.{c}").alias(c) for c in rest])


def product_price_change(series: DataFrame, price: str = "unit_price") -> DataFrame:
    """Change of ``price`` from the product's previous week row; 0 on its first row."""
    w = Window.partitionBy("upc").orderBy("week")
    prev = F.lag(price, 1).over(w)
    return series.withColumn("price_change", F.when(prev.isNull(), F.lit(0.0))
                             .otherwise(F.try_divide(F.col(price), prev) - F.lit(1.0)))


def refit_models(series: DataFrame, models: DataFrame) -> DataFrame:
    """Least-squares fit of units on price and price change per product, as the version after its latest one.

    The fit comes from means and co-moments, which merge across tasks, so no task holds a whole
    product. Coefficients are null where the rows can't tell them apart: a product whose price or
    price change hardly varies, or whose two columns move in step.
    """
    rows = product_price_change(series).where(F.col("units_sold").isNotNull()).withColumn("units", F.col("units_sold").cast("double"))
    p, c, u = (F.col(name) for name in ("unit_price", "price_change", "units"))
    moments = rows.groupBy("upc").agg(
        F.count(F.lit(1)).alias("weeks"), F.max("week").alias("trained_through_week"),
        F.avg(p).alias("p"), F.avg(c).alias("c"), F.avg(u).alias("u"),
        F.var_pop(p).alias("pp"), F.var_pop(c).alias("cc"), F.covar_pop(p, c).alias("pc"), F.covar_pop(p, u).alias("pu"), F.covar_pop(c, u).alias("cu"),
        ((F.max(p) - F.min(p) >= LEAST_SPREAD) & (F.max(c) - F.min(c) >= LEAST_SPREAD)).alias("spread"))
    told_apart = F.col("spread") & (F.col("pc") * F.col("pc") <= (1 - LEAST_SPREAD) * F.col("pp") * F.col("cc"))
    divisor = F.when(told_apart, F.col("pp") * F.col("cc") - F.col("pc") * F.col("pc"))
    fits = moments.withColumns({"price_coef": (F.col("pu") * F.col("cc") - F.col("cu") * F.col("pc")) / divisor,
                                "change_coef": (F.col("cu") * F.col("pp") - F.col("pu") * F.col("pc")) / divisor})
    fits = fits.withColumn("intercept", F.col("u") - F.col("price_coef") * F.col("p") - F.col("change_coef") * F.col("c"))
    latest = models.groupBy("upc").agg(F.max("version").alias("latest"))
    return fits.join(latest, "upc", "left").select(
        "upc", (F.coalesce("latest", F.lit(0)) + 1).alias("version"), "trained_through_week", "weeks", "intercept", "price_coef", "change_coef")


def as_saved_models(fits: DataFrame, models: DataFrame) -> DataFrame:
    """Fits with coefficients in the columns of the table of ``models``, with ids above those in it."""
    last = models.agg(F.coalesce(F.max("model_id"), F.lit(0)).alias("last"))
    numbered = fits.where(F.col("intercept").isNotNull()).withColumns({"number": F.monotonically_increasing_id() + 1, "trained_at": F.current_timestamp()})
    return numbered.join(F.broadcast(last)).withColumn("model_id", F.col("last") + F.col("number")).select(*models.columns)


def model_accuracy(series: DataFrame, models: DataFrame) -> DataFrame:
    """Errors of every model over the weeks in which it was in force, beside those of repeating the week before.

    In force is a product's highest version among those trained on earlier weeks only. A product
    has few models, so they travel as one array and no row is multiplied.
    """
    before = F.lag("units_sold").over(Window.partitionBy("upc").orderBy("week"))
    rows = product_price_change(series).withColumn("previous_units", before).where(F.col("units_sold").isNotNull())
    fields = ["version", "model_id", "trained_through_week", "intercept", "price_coef", "change_coef"]
    known = models.groupBy("upc").agg(F.collect_list(F.struct(*fields)).alias("models"))
    in_force = F.array_max(F.filter("models", lambda m: m.trained_through_week < F.col("week")))
    rows = rows.join(known, "upc").withColumn("m", in_force).where(F.col("m").isNotNull()).select("*", "m.*")
    error = linear_demand("unit_price", "price_change") - F.col("units_sold")
    return rows.groupBy("model_id", "upc", "version").agg(
        F.count(F.lit(1)).alias("weeks"), F.avg(F.col("units_sold").cast("double")).alias("mean_units"), F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"), F.avg(F.abs(F.col("previous_units") - F.col("units_sold")).cast("double")).alias("naive_mae"))


def score_demand(series: DataFrame, models: DataFrame) -> DataFrame:
    """Predicted units of every product-week under the product's active model, never negative."""
    scored = product_price_change(series).join(models, "upc", "inner")
    return scored.select("upc", "week", "unit_price", "price_change",
                         linear_demand("unit_price", "price_change").alias("pred_units"))


def price_what_if(state: DataFrame, models: DataFrame, grid=ACTION_GRID, change_bounds=CHANGE_BOUNDS,
                  price_bounds=PRICE_BOUNDS) -> DataFrame:
    """Predicted units, revenue and profit of each product's state under each grid change.

    The model sees the requested change even when the price band cuts it; the
    change actually realised is reported beside it.
    """
    actions = F.array(*[F.struct(F.lit(i).alias("action"), F.lit(float(c)).alias("change"))
                        for i, c in enumerate(grid)])
    df = state.join(models, "upc", "inner").withColumn("a", F.explode(actions))
    df = df.select("*", "a.action", "a.change").drop("a")
    df = df.withColumn("new_price", guard_price("unit_price", "change", change_bounds, price_bounds))
    df = df.withColumns({
        "realised_change": F.try_divide(F.col("new_price"), F.col("unit_price")) - F.lit(1.0),
        "pred_units": linear_demand("new_price", "change"),
        "_cost": cost_or_default("unit_cost", "unit_price"),
    })
    return df.select(
        "upc", F.col("action").cast("int").alias("action"), "change", "new_price", "realised_change", "pred_units",
        (F.col("new_price") * F.col("pred_units")).alias("pred_revenue"),
        ((F.col("new_price") - F.col("_cost")) * F.col("pred_units")).alias("pred_profit"))


def best_price(what_if: DataFrame) -> DataFrame:
    """Each product's most profitable candidate; ties go to the lowest action index."""
    best = what_if.groupBy("upc").agg(F.min_by(
        F.struct("action", "new_price", "pred_units", "pred_profit"),
        F.struct(F.coalesce(-F.col("pred_profit"), F.lit(float("inf"))), F.col("action"))).alias("b"))
    return best.select("upc", "b.action", "b.new_price", "b.pred_units", "b.pred_profit")


def price_bounds(panel: DataFrame, pad: float = 0.2, floor: float = 0.5) -> DataFrame:
    """Per-product guard band: ``max(floor, (1 - pad) * min)`` to ``(1 + pad) * max`` unit price."""
    return panel.groupBy("upc").agg(
        F.greatest(F.lit(floor), F.lit(1.0 - pad) * F.min("unit_price")).alias("min_price"),
        (F.lit(1.0 + pad) * F.max("unit_price")).alias("max_price"))


def demand_training_rows(panel: DataFrame) -> DataFrame:
    """Model inputs of panel rows: missing lags marked, week of year as a number."""
    df = panel.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(MISSING_LAG))
                            for c in DEMAND_INPUTS if c.startswith("lag_")})
    return df.withColumn("label", F.col("units_sold").cast("double"))


def fit_demand(train: DataFrame, inputs=DEMAND_INPUTS, max_iter: int = 20, max_depth: int = 4,
               seed: int = 7) -> PipelineModel:
    """Boosted-tree regression of weekly units on price, change, lags and season.

    Training is distributed by MLlib; each boosting round is one pass over the
    cached training rows.
    """
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                       stepSize=0.1, subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def predict_demand(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Model predictions floored at 0 as ``pred_units``."""
    out = model.transform(rows)
    return out.withColumn("pred_units", F.greatest(F.col("prediction"), F.lit(0.0))).drop("features", "prediction")
