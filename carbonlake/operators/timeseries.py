"""Annual series: least-squares trends, forecasts with bands, rolling z-scores.

A series is rows ``(key..., year, value)`` with one row per key and year, so a
series never holds more rows than the span of years. The fit runs as window
aggregates partitioned by the key (one shuffle, sharing its partitioning with
the final per-key grouping), with the residuals summed explicitly: computing
the error as ``Syy - Sxy^2 / Sxx`` cancels catastrophically for large, nearly
linear series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonlake.functions import is_finite, pct_change_signed


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def linear_trend(series: DataFrame, key: str | Sequence[str], x: str = "year",
                 y: str = "total_emissions_tonnes") -> DataFrame:
    """Per key: n_years, slope, intercept, stderr and last_year of an OLS fit of ``y`` on ``x``.

    Rows with a null ``x`` or ``y`` are dropped. slope = Sxy / Sxx, intercept =
    mean(y) - slope * mean(x), stderr = sqrt(SSE / max(n - 2, 1)). With fewer
    than two rows, or all ``x`` equal: slope 0, intercept mean(y), stderr 0.
    """
    keys = _keys(key)
    w = Window.partitionBy(*keys)
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    d = series.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *keys, xc.alias("_x"), yc.alias("_y"))
    d = d.withColumns({
        "_n": F.count(F.lit(1)).over(w),
        "_mx": F.avg("_x").over(w),
        "_my": F.avg("_y").over(w),
        "_last": F.max("_x").over(w),
    })
    d = d.withColumns({
        "_sxx": F.sum((F.col("_x") - F.col("_mx")) * (F.col("_x") - F.col("_mx"))).over(w),
        "_sxy": F.sum((F.col("_x") - F.col("_mx")) * (F.col("_y") - F.col("_my"))).over(w),
    })
    fit_ok = (F.col("_n") >= 2) & (F.col("_sxx") != 0)
    d = d.withColumn("_slope", F.when(fit_ok, F.col("_sxy") / F.col("_sxx")).otherwise(F.lit(0.0)))
    d = d.withColumn("_icpt", F.col("_my") - F.col("_slope") * F.col("_mx"))
    resid = F.col("_y") - (F.col("_slope") * F.col("_x") + F.col("_icpt"))
    d = d.withColumn("_sse", F.sum(resid * resid).over(w))
    stderr = F.when(fit_ok, F.sqrt(F.col("_sse") / F.greatest(F.col("_n") - 2, F.lit(1)))).otherwise(F.lit(0.0))
    return d.groupBy(*keys).agg(
        F.first("_n").cast("long").alias("n_years"),
        F.first("_slope").alias("slope"),
        F.first("_icpt").alias("intercept"),
        F.first(stderr).alias("stderr"),
        F.first("_last").cast("int").alias("last_year"),
    )


def forecast(fits: DataFrame, key: str | Sequence[str], horizon_years: int = 5,
             min_history_years: int = 4, z: float = 1.96, model: str = "ols_linear") -> DataFrame:
    """Project each fitted series ``horizon_years`` past its last year with a widening band.

    Series with fewer than ``min_history_years`` rows get no rows. For h in
    1..H: year = last_year + h, point = slope * year + intercept, band =
    z * stderr * sqrt(h); forecast, lower and upper are each floored at 0, the
    bands computed from the unfloored point. A horizon below 1 yields no rows.
    """
    keys = _keys(key)
    eligible = fits.where(F.col("n_years") >= min_history_years)
    if horizon_years < 1:
        eligible = eligible.where(F.lit(False))
    h = F.col("_h")
    stepped = eligible.withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(max(horizon_years, 1)))))
    year = F.col("last_year") + h
    point = F.col("slope") * year.cast("double") + F.col("intercept")
    band = F.lit(z) * F.col("stderr") * F.sqrt(h.cast("double"))
    zero = F.lit(0.0)
    return stepped.select(
        *keys,
        year.cast("int").alias("year"),
        F.greatest(zero, point).alias("forecast_tonnes"),
        F.greatest(zero, point - band).alias("lower_band"),
        F.greatest(zero, point + band).alias("upper_band"),
        F.lit(model).alias("model"),
    )


def rolling_zscore(series: DataFrame, key: str | Sequence[str], value: str = "total_emissions_tonnes",
                   year: str = "year", window: int = 3) -> DataFrame:
    """Score each row's percent change against the ``window`` changes before it.

    change = (v - prev) * 100 / prev against the series' previous row; null for
    the first row and for 0 to 0, +Infinity for a rise from 0. The baseline is
    the up to ``window`` preceding rows, ignoring null and infinite changes,
    and needs at least two changes. z = (change - mean) / sample stddev; null
    without a baseline, for a null change, or when the deviation is 0.
    Adds ``yoy_pct`` and ``z_score``.
    """
    keys = _keys(key)
    ordered = Window.partitionBy(*keys).orderBy(year)
    before = ordered.rowsBetween(-window, -1)
    prev = F.lag(value).over(ordered)
    d = series.withColumn("yoy_pct", pct_change_signed(F.col(value).cast("double"), prev))
    base = F.when(is_finite(F.col("yoy_pct")), F.col("yoy_pct"))
    d = d.withColumns({
        "_bn": F.count(base).over(before),
        "_bm": F.avg(base).over(before),
        "_bs": F.stddev_samp(base).over(before),
    })
    scored_ok = (F.col("_bn") >= 2) & F.col("yoy_pct").isNotNull() & (F.col("_bs") != 0)
    d = d.withColumn("z_score", F.when(scored_ok, (F.col("yoy_pct") - F.col("_bm")) / F.col("_bs")))
    return d.drop("_bn", "_bm", "_bs")


def flag_anomalies(scored: DataFrame, threshold: float = 2.5, critical_above: float = 4.0) -> DataFrame:
    """Rows with ``|z_score| > threshold``, labelled ``critical`` above ``critical_above`` else ``warning``."""
    az: Column = F.abs(F.col("z_score"))
    return scored.where(az > F.lit(threshold)).withColumn(
        "severity", F.when(az > F.lit(critical_above), F.lit("critical")).otherwise(F.lit("warning")))


def country_trend(country_rows: DataFrame) -> DataFrame:
    """Linear trend of total emissions against year per country."""
    return linear_trend(country_rows, "country_code").drop("last_year")


def emissions_forecast(country_rows: DataFrame, horizon_years: int = 5, min_history_years: int = 4) -> DataFrame:
    """Five-year country forecasts with a widening band, for countries with four or more years."""
    fits = linear_trend(country_rows, "country_code")
    return forecast(fits, "country_code", horizon_years, min_history_years)


def forecast_backtest(country_rows: DataFrame, horizon_years: int = 5, min_history_years: int = 4) -> DataFrame:
    """How well forecasts from each past year would have met the country's later totals, by years ahead.

    Every row of a country with at least ``min_history_years`` rows up to it is an origin. Each origin's forecast
    is fitted on the rows up to it alone, and compared with the actual totals of the next ``horizon_years`` years;
    years without a row are left out. One row per country and horizon with a comparison. A country has at most one
    row per year, so pairing origins with earlier rows stays small.
    """
    actual = country_rows.select("country_code", "year", "total_emissions_tonnes")
    origins = actual.select("country_code", F.col("year").alias("origin"))
    known = actual.join(origins, "country_code").where("year <= origin")
    series = ["country_code", "origin"]
    predicted = forecast(linear_trend(known, series), series, horizon_years, min_history_years)
    total = F.col("total_emissions_tonnes")
    return predicted.join(actual, ["country_code", "year"]).groupBy("country_code", (F.col("year") - F.col("origin")).alias("horizon")).agg(
        F.count("*").alias("comparisons"),
        F.avg(F.abs(total - F.col("forecast_tonnes"))).alias("mean_abs_error_tonnes"),
        F.count_if(total.between(F.col("lower_band"), F.col("upper_band"))).alias("in_band"))


def country_zscores(country_rows: DataFrame, window: int = 3) -> DataFrame:
    """Per country-year: total, change and its rolling z-score."""
    base = country_rows.select("country_code", "year", "total_emissions_tonnes")
    return rolling_zscore(base, "country_code", window=window)


def emissions_anomalies(country_rows: DataFrame, threshold: float = 2.5, window: int = 3) -> DataFrame:
    """Country-years whose change is an outlier against the previous changes."""
    return flag_anomalies(country_zscores(country_rows, window), threshold)


def installation_trend(installation_yoy_rows: DataFrame) -> DataFrame:
    """Linear trend of annual emissions against year per installation."""
    return linear_trend(installation_yoy_rows, "installation_id").drop("last_year")


def installation_forecast(installation_yoy_rows: DataFrame, horizon_years: int = 5,
                          min_history_years: int = 4) -> DataFrame:
    """Five-year forecasts per installation with four or more reported years."""
    fits = linear_trend(installation_yoy_rows, "installation_id")
    return forecast(fits, "installation_id", horizon_years, min_history_years)


def installation_anomalies(installation_year_rows: DataFrame, threshold: float = 2.5,
                           window: int = 3) -> DataFrame:
    """Installation-years whose change is an outlier against the installation's previous changes."""
    base = installation_year_rows.select("installation_id", "year", "total_emissions_tonnes")
    scored = rolling_zscore(base, "installation_id", window=window)
    return flag_anomalies(scored, threshold)
