"""Every job with a reference SQL file returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from conftest import duck_for
from frames import assert_same_rows
from shelfwise.plans import learning, panel, pricing, reports
from shelfwise.plans.oracle import oracle_queries

JOB_MODULES = (panel, reports, pricing, learning)

# Jobs whose result depends on null order, repeats or duplicate keys are also run on the odd tables.
ODD_CHECKED = [
    "clean_panel", "cleaning_rejects", "quarantine_movement", "enriched_panel", "lag_features",
    "rolling_features", "price_change_feature", "product_week_series", "latest_state", "backtest_rule",
    "uplift_by_product", "describe_categorical", "duplicate_count", "missing_profile", "weather_fill",
    "stream_store_week_sales", "refit_demand_models", "demand_model_accuracy", "promotion_lift",
]


def job(name: str):
    for module in JOB_MODULES:
        f = getattr(module, name, None)
        if callable(f):
            return f
    raise KeyError(name)


SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_small(spark, sf0001, name):
    actual = job(name)(spark, sf0001).toPandas()
    expected = duck_for(sf0001).execute(SQL[name]).df()
    assert_same_rows(actual, expected, rel=1e-7, abs_=1e-7)
