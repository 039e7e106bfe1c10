"""Cleaning raw weekly movement into the soft-drink store x product x week panel.

The whole cleaning is one lazy plan: the product filter runs on the (small)
product side before the join, the validity filter is pushed into the movement
scan, and the only global step is the unit-price quantile trim, whose two
bounds come from one exact ``percentile`` aggregate and reach every row as a
one-row broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import clamp
from shelfwise.functions.product_text import (
    BRANDS,
    SOFT_DRINK_KEYWORDS,
    extract_brand,
    extract_pack,
    has_keyword,
)

# Product codes that are placeholders, not real items.
PLACEHOLDER_UPCS = (179,)

# Quantiles of unit price outside which rows are trimmed as outliers.
PRICE_TRIM = (0.01, 0.99)

# Clip of the margin ratio before it is turned into percent.
MARGIN_CLIP = (-200.0, 200.0)

PANEL_COLUMNS = [
    "store", "week", "upc", "descrip", "brand", "pack", "size",
    "unit_price", "unit_cost", "margin_pct", "units_sold", "revenue",
    "promo_flag", "promo_code", "profit", "sale",
]

MOVEMENT_COLUMNS = ["store", "upc", "week", "move", "qty", "price", "sale", "profit", "ok"]

# Cleaning rules in the order a raw movement row is tested against them.
REJECT_RULES = (
    "null_upc", "placeholder", "no_product", "not_soft_drink",
    "invalid", "no_deal", "price_outlier", "kept",
)


def exclude_keys(df: DataFrame, col: str = "upc", values=PLACEHOLDER_UPCS) -> DataFrame:
    """Drop rows whose ``col`` is one of ``values``; null keys survive."""
    c = F.col(col)
    return df.filter(c.isNull() | ~c.isin(list(values)))


def keyword_filter(products: DataFrame, col: str = "descrip", keywords=SOFT_DRINK_KEYWORDS) -> DataFrame:
    """Keep products whose upper-cased text contains any keyword."""
    return products.filter(has_keyword(col, keywords))


def product_attributes(products: DataFrame, brands=BRANDS) -> DataFrame:
    """Brand and pack size of each product, derived once per product rather than per sale."""
    return products.withColumns({
        "brand": extract_brand("descrip", brands),
        "pack": extract_pack("size", "descrip"),
    })


def join_products(movement: DataFrame, products: DataFrame) -> DataFrame:
    """Inner equi-join on ``upc``: adds description, size and any derived product columns.

    Null codes never match.
    """
    cols = ["upc", "descrip", "size"] + [c for c in ("brand", "pack") if c in products.columns]
    return movement.join(products.select(*cols), "upc", "inner")


def is_valid_sale(promo_only: bool = True) -> Column:
    """Store-validated row with a positive price and bundle size (and a deal code)."""
    cond = (F.col("ok") == 1) & (F.col("price") > 0) & (F.col("qty") > 0)
    if promo_only:
        cond = cond & has_deal()
    return F.coalesce(cond, F.lit(False))


def has_deal() -> Column:
    return F.col("sale").isNotNull() & (F.col("sale") != F.lit(""))


def valid_sales(df: DataFrame, promo_only: bool = True) -> DataFrame:
    return df.filter(is_valid_sale(promo_only))


def unit_economics(df: DataFrame) -> DataFrame:
    """Per-item price, units and revenue: ``price`` buys a bundle of ``qty`` items."""
    return df.withColumns({
        "unit_price": F.try_divide(F.col("price"), F.col("qty")),
        "units_sold": F.col("move"),
        "revenue": F.try_divide(F.col("price") * F.col("move"), F.col("qty")),
    })


def cost_and_margin(df: DataFrame, clip=MARGIN_CLIP) -> DataFrame:
    """Unit cost from the margin percent, and the margin re-derived in percent.

    The clip bounds the ratio before it is multiplied by 100, so the effective
    bound is 100 times ``clip``.
    """
    unit_cost = F.col("unit_price") * (F.lit(1.0) - F.col("profit") / F.lit(100.0))
    df = df.withColumn("unit_cost", unit_cost)
    ratio = F.lit(1.0) - F.try_divide(F.col("unit_cost"), F.col("unit_price"))
    return df.withColumn("margin_pct", F.lit(100.0) * clamp(ratio, clip[0], clip[1]))


def promo_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "promo_flag": F.coalesce(has_deal(), F.lit(False)).cast("int"),
        "promo_code": F.coalesce(F.col("sale"), F.lit("")),
    })


def quantile_bounds(df: DataFrame, col: str = "unit_price", lo: float = PRICE_TRIM[0],
                    hi: float = PRICE_TRIM[1], approx_accuracy: int | None = None) -> DataFrame:
    """One row ``(lower_bound, upper_bound)``: quantiles of the non-null ``col``.

    Exact bounds interpolate linearly between neighbouring values; the exact
    aggregate keeps one counter per distinct value, which suits prices. For
    high-cardinality columns pass ``approx_accuracy`` to use a bounded sketch.
    """
    if approx_accuracy is None:
        q = F.percentile(F.col(col), F.array(F.lit(lo), F.lit(hi)))
    else:
        q = F.percentile_approx(F.col(col), F.array(F.lit(lo), F.lit(hi)), approx_accuracy)
    return df.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("double").alias("lower_bound"),
        F.col("_q")[1].cast("double").alias("upper_bound"),
    )


def trim_quantiles(df: DataFrame, col: str = "unit_price", lo: float = PRICE_TRIM[0],
                   hi: float = PRICE_TRIM[1], approx_accuracy: int | None = None) -> DataFrame:
    """Keep rows whose ``col`` lies within the global quantile bounds, ends included."""
    bounds = quantile_bounds(df, col, lo, hi, approx_accuracy)
    kept = df.crossJoin(F.broadcast(bounds)).filter(
        F.col(col).between(F.col("lower_bound"), F.col("upper_bound")))
    return kept.drop("lower_bound", "upper_bound")


def derive_panel_columns(df: DataFrame, clip=MARGIN_CLIP) -> DataFrame:
    """Unit economics, margin and promotion columns of joined movement rows."""
    df = unit_economics(df)
    df = cost_and_margin(df, clip)
    return promo_columns(df)


def pre_trim_panel(movement: DataFrame, products: DataFrame, keywords=SOFT_DRINK_KEYWORDS,
                   brands=BRANDS, exclude=PLACEHOLDER_UPCS, promo_only: bool = True,
                   clip=MARGIN_CLIP) -> DataFrame:
    """Cleaned rows before the price trim."""
    prods = product_attributes(keyword_filter(exclude_keys(products, "upc", exclude), "descrip", keywords), brands)
    df = join_products(exclude_keys(movement, "upc", exclude), prods)
    df = valid_sales(df, promo_only)
    return derive_panel_columns(df, clip)


def clean_panel(movement: DataFrame, products: DataFrame, keywords=SOFT_DRINK_KEYWORDS,
                brands=BRANDS, exclude=PLACEHOLDER_UPCS, promo_only: bool = True,
                trim=PRICE_TRIM, clip=MARGIN_CLIP, approx_accuracy: int | None = None) -> DataFrame:
    """The cleaned soft-drink panel, one row per surviving movement row (repeats stay)."""
    df = pre_trim_panel(movement, products, keywords, brands, exclude, promo_only, clip)
    df = trim_quantiles(df, "unit_price", trim[0], trim[1], approx_accuracy)
    return df.select(*PANEL_COLUMNS)


def classify_movement(movement: DataFrame, products: DataFrame, keywords=SOFT_DRINK_KEYWORDS,
                      exclude=PLACEHOLDER_UPCS, trim=PRICE_TRIM) -> DataFrame:
    """Every raw movement row with ``reason``: the first cleaning rule it fails, or ``kept``.

    Products are reduced to one flag row per code before the join, so a raw
    row is counted exactly once whatever the product table holds.
    """
    flags = (products
             .select("upc", has_keyword("descrip", keywords).alias("_soft"))
             .groupBy("upc")
             .agg(F.bool_or("_soft").alias("_any_soft")))
    m = movement.join(flags, "upc", "left")
    upc = F.col("upc")
    reason = (F.when(upc.isNull(), "null_upc")
              .when(upc.isin(list(exclude)), "placeholder")
              .when(F.col("_any_soft").isNull(), "no_product")
              .when(~F.col("_any_soft"), "not_soft_drink")
              .when(~is_valid_sale(promo_only=False), "invalid")
              .when(~F.coalesce(has_deal(), F.lit(False)), "no_deal"))
    m = m.withColumns({"_reason": reason,
                       "_unit_price": F.try_divide(F.col("price"), F.col("qty"))})
    bounds = quantile_bounds(m.filter(F.col("_reason").isNull()), "_unit_price", trim[0], trim[1])
    m = m.crossJoin(F.broadcast(bounds))
    final = F.coalesce(
        F.col("_reason"),
        F.when(F.col("_unit_price").between(F.col("lower_bound"), F.col("upper_bound")), "kept")
        .otherwise("price_outlier"))
    return m.withColumn("reason", final).select(*MOVEMENT_COLUMNS, "reason")


def cleaning_rejects(movement: DataFrame, products: DataFrame, keywords=SOFT_DRINK_KEYWORDS,
                     exclude=PLACEHOLDER_UPCS, trim=PRICE_TRIM) -> DataFrame:
    """Row count per cleaning rule, all rules present; the counts add up to the input."""
    spark = movement.sparkSession
    counts = classify_movement(movement, products, keywords, exclude, trim).groupBy("reason").count()
    rules = spark.createDataFrame([(r, i) for i, r in enumerate(REJECT_RULES)], "rule string, _order int")
    out = rules.join(F.broadcast(counts), rules["rule"] == counts["reason"], "left")
    return (out.select("rule", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows"), "_order")
            .orderBy("_order").drop("_order"))


def split_movement(movement: DataFrame, products: DataFrame, keywords=SOFT_DRINK_KEYWORDS,
                   exclude=PLACEHOLDER_UPCS, trim=PRICE_TRIM) -> tuple[DataFrame, DataFrame]:
    """(accepted raw rows, rejected raw rows with their ``reason``)."""
    classified = classify_movement(movement, products, keywords, exclude, trim)
    accepted = classified.filter(F.col("reason") == "kept").drop("reason")
    rejected = classified.filter(F.col("reason") != "kept")
    return accepted, rejected
