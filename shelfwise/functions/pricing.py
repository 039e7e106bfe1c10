"""Pricing expressions: the action grid, price guards, linear demand and reward scales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.columns import clamp, col_of

# Discrete price actions: index 0..4 means these fractional price changes.
ACTION_GRID = (-0.10, -0.05, 0.0, 0.05, 0.10)

# Guards of the discrete policies: change limit and absolute price band.
CHANGE_BOUNDS = (-0.10, 0.10)
PRICE_BOUNDS = (0.5, 10.0)

# Guards of the continuous trained policy: its action in [-1, 1] maps to +-30%.
CONTINUOUS_CHANGE_BOUNDS = (-0.30, 0.30)
CONTINUOUS_PRICE_BOUNDS = (0.5, 20.0)

# Share of the price assumed as unit cost when a row has no cost.
DEFAULT_COST_SHARE = 0.7


def action_grid() -> Column:
    return F.array(*[F.lit(float(x)) for x in ACTION_GRID])


def decode_action(action: Column | str, grid=ACTION_GRID) -> Column:
    """Fractional change of a grid action index; null when the index is off the grid."""
    a = col_of(action)
    arr = F.array(*[F.lit(float(x)) for x in grid])
    return F.when((a >= 0) & (a < len(grid)), F.get(arr, a.cast("int")))


def scale_action(a: Column | str, low: float = CONTINUOUS_CHANGE_BOUNDS[0],
                 high: float = CONTINUOUS_CHANGE_BOUNDS[1]) -> Column:
    """Map a continuous action in [-1, 1] linearly onto ``[low, high]``."""
    return F.lit(low) + (col_of(a) + F.lit(1.0)) * F.lit((high - low) / 2.0)


def guard_price(price: Column | str, change: Column | str, change_bounds=CHANGE_BOUNDS,
                price_bounds=PRICE_BOUNDS) -> Column:
    """Clip the change, apply it, then clip the new price into the price band."""
    ch = clamp(change, change_bounds[0], change_bounds[1])
    return clamp(col_of(price) * (F.lit(1.0) + ch), price_bounds[0], price_bounds[1])


def linear_demand(price: Column | str, change: Column | str, intercept: Column | str = "intercept",
                  price_coef: Column | str = "price_coef", change_coef: Column | str = "change_coef") -> Column:
    """Predicted units ``max(0, a + b*price + c*change)``; a null change slope counts as 0."""
    raw = (col_of(intercept) + col_of(price_coef) * col_of(price)
           + F.coalesce(col_of(change_coef), F.lit(0.0)) * col_of(change))
    return F.when(raw.isNull(), F.lit(None)).otherwise(F.greatest(raw, F.lit(0.0)))


def cost_or_default(unit_cost: Column | str, price: Column | str, share: float = DEFAULT_COST_SHARE) -> Column:
    """Unit cost, or ``share`` of the price when the cost is unknown."""
    return F.coalesce(col_of(unit_cost), F.lit(share) * col_of(price))


def reward_tanh(profit: Column | str, scale: float = 2000.0, height: float = 10.0) -> Column:
    return F.lit(height) * F.tanh(col_of(profit) / F.lit(scale))


def reward_scaled(profit: Column | str, divisor: float = 100.0) -> Column:
    return col_of(profit) / F.lit(divisor)
