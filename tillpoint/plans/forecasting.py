"""Feature, covariate, seasonal-model and evaluation jobs over a table root.

The daily series feeds many windows and joins here, so it is checkpointed
once per job into the shared checkpoint folder; later stages read it back
instead of recomputing the line-to-order join.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from ..operators import covariates as X
from ..operators import evaluation as M
from ..operators import features as FT
from ..operators import inventory as I
from ..operators import matrix as MX
from ..operators import promotions as P
from ..operators import seasonal as SE
from ..session import cut_lineage
from . import context


def _daily(p):
    return cut_lineage(p.daily)


def calendar_features(spark, root):
    _, p = context(spark, root)
    return FT.calendar_features(p.daily.select("store_id", "date")).select("store_id", "date", *FT.CALENDAR_COLUMNS)


def lag_rolling_features(spark, root):
    _, p = context(spark, root)
    return FT.lag_rolling_features(p.daily)


def ewm_features(spark, root):
    _, p = context(spark, root)
    return FT.ewm_features(p.daily)


def yoy_features(spark, root):
    _, p = context(spark, root)
    return FT.yoy_features(p.daily)


def web_traffic_features(spark, root):
    _, p = context(spark, root)
    return FT.web_traffic_features(p.daily, p.traffic)


def seasonal_model_fit(spark, root):
    _, p = context(spark, root)
    return SE.fit_seasonal(p.daily)


def holiday_effects(spark, root):
    _, p = context(spark, root)
    daily = _daily(p)
    return SE.holiday_effects(daily, SE.fit_seasonal(daily))


def seasonal_components(spark, root):
    _, p = context(spark, root)
    daily = _daily(p)
    coefs = SE.fit_seasonal(daily)
    dates = daily.select("store_id", "date").unionByName(X.horizon_grid(daily))
    return SE.seasonal_components(coefs, dates)


def feature_matrix_frame(t, p, daily):
    """Training feature matrix with month means and seasonal features fitted on all rows."""
    promo_days = P.daily_promo_features(t.dim("campaigns"), P.date_range(t.purchases))
    inv = I.monthly_inventory_features(p.stock)
    x = MX.base_features(daily, p.traffic, promo_days, inv)
    x = MX.add_month_mean(x, FT.month_means(daily))
    x = FT.trend_and_logs(x)
    comps = SE.seasonal_components(SE.fit_seasonal(daily), daily.select("store_id", "date"))
    return MX.add_seasonal(x, comps)


def feature_matrix(spark, root):
    t, p = context(spark, root)
    return feature_matrix_frame(t, p, _daily(p))


def project_promotions(spark, root):
    t, p = context(spark, root)
    return X.project_promotions(t.campaigns, X.horizon_dates(p.daily))


def project_web_traffic(spark, root):
    _, p = context(spark, root)
    return X.project_web_traffic(p.traffic, X.horizon_dates(p.daily))


def project_inventory(spark, root):
    _, p = context(spark, root)
    return X.project_inventory(I.monthly_inventory_features(p.stock), X.horizon_dates(p.daily))


def horizon_covariates(t, p, daily):
    hz = X.horizon_dates(daily)
    grid = X.horizon_grid(daily)
    web = X.traffic_features_with_projection(p.traffic, X.project_web_traffic(p.traffic, hz), grid)
    promo = P.daily_promo_features(X.project_promotions(t.campaigns, hz), hz)
    inv = X.project_inventory(I.monthly_inventory_features(p.stock), hz)
    future = X.inventory_by_day(web.join(F.broadcast(promo), "date", "left"), inv)
    train_web = FT.web_traffic_features(daily, p.traffic)
    train = X.inventory_by_day(train_web, I.monthly_inventory_features(p.stock))
    filled = X.fill_from_trailing(future, train, list(X.TRAFFIC_FEATURES) + list(X.INVENTORY_FEATURES))
    coverage = promo.agg(F.avg((F.col("n_active_promos") > 0).cast("double")).alias("promo_coverage"))
    return filled.crossJoin(F.broadcast(coverage))


def horizon_covariate_fill(spark, root):
    t, p = context(spark, root)
    out = horizon_covariates(t, p, _daily(p))
    return out.select("store_id", "date", *X.TRAFFIC_FEATURES, "n_active_promos", "has_stackable_promo",
                      "promo_discount_avg", *X.INVENTORY_FEATURES, "promo_coverage")


def forecast_metrics(spark, root):
    _, p = context(spark, root)
    return M.forecast_metrics(p.daily)


def walk_forward_splits(spark, root):
    _, p = context(spark, root)
    history = {**FT.lag_rolling_columns("revenue"), **FT.yoy_columns("revenue")}
    x = p.daily.select("date", *(c.alias(name) for name, c in history.items()))
    return M.walk_forward_splits(M.complete_dates(x, FT.LAG_ROLL_YOY_COLUMNS))


def ensemble_blend(spark, root):
    _, p = context(spark, root)
    return M.ensemble_blend(M.lagged_forecast(p.daily, 7), M.lagged_forecast(p.daily, 364))


def _ramped(p):
    daily = _daily(p)
    return daily, M.ramp_scale(M.seasonal_naive_horizon(daily))


def ramp_scale(spark, root):
    _, p = context(spark, root)
    return _ramped(p)[1]


def cogs_from_margin(spark, root):
    _, p = context(spark, root)
    daily, scaled = _ramped(p)
    return M.cogs_from_margin(scaled, M.cost_ratios(daily))


def forecast_summary(spark, root):
    _, p = context(spark, root)
    return M.forecast_summary(_ramped(p)[1])


def feature_drift_ks(spark, root):
    t, p = context(spark, root)
    x = feature_matrix_frame(t, p, _daily(p))
    return M.feature_drift_ks(x, MX.feature_columns(x))
