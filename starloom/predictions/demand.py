"""Daily demand per genre and category: prior-year level times growth, weekday and seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.model import views
from starloom.model.shops import SOURCE, Shop, ShopTables
from starloom.sources.scratch import materialize

# A day's seasonal factor pools this many days on either side, across all years of history.
SEASON_HALF_WIDTH = 7
# The projected growth rate is clamped to plus or minus this fraction.
MAX_GROWTH = 0.5

# Zero-based day of year on a leap-year calendar, so that dates align across years.
_DAY_OF_YEAR_EXPR = "dayofyear(make_date(2000, month(date), day(date))) - 1"


def demand_forecast(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Forecast daily units for ``year`` from all earlier sales and return them with the actuals.

    Sales per product group are too sparse to estimate the factors, so shop-level factors are used.
    """
    tables = ShopTables.open(spark, data_dir)

    def aggregate_daily_units(shop: Shop) -> DataFrame:
        by_product_day = views.sales(tables, shop).groupBy("productid", "date")
        totals = by_product_day.agg(F.sum("quantity").alias("units"))
        with_groups = totals.join(views.products(tables, shop), "productid")
        return with_groups.groupBy("group_id", "date").agg(
            F.sum("units").alias("units")
        )

    def select_group_ids(shop: Shop) -> DataFrame:
        return tables[shop.groups].select(F.col(shop.group_id).alias("group_id"))

    actuals = materialize(views.union_shops(aggregate_daily_units))
    history = actuals.filter(F.year("date") < year)
    days_last_year = (date(year, 1, 1) - date(year - 1, 1, 1)).days
    levels = (
        history.filter(F.year("date") == year - 1)
        .groupBy(SOURCE, "group_id")
        .agg((F.sum("units") / days_last_year).alias("level"))
    )
    factors = F.broadcast(
        compute_daily_factors(history, year)
    )  # One row per shop and day of the year.
    return (
        views.union_shops(select_group_ids)
        .join(levels, [SOURCE, "group_id"], "left")
        .join(factors, SOURCE)
        .join(actuals, [SOURCE, "group_id", "date"], "left")
        .selectExpr(
            SOURCE,
            "group_id",
            "date",
            "coalesce(units, 0) AS actual_units",
            "round(greatest(level, 0) * factor, 6) AS forecast_units",
        )
    )


def compute_daily_factors(history: DataFrame, year: int) -> DataFrame:
    """Compute a ``factor`` per shop and ``date`` of ``year`` to scale the prior-year daily mean.

    Each year with sales is weighted by its volume, so an old outlier date has negligible effect.
    The window functions run over one row per shop and day of those years.
    """
    target_year = views.union_shops(
        lambda _: history.sparkSession.range(year, year + 1, 1, 1)
    )
    years = (
        target_year.union(history.select(SOURCE, F.year("date")))
        .toDF(SOURCE, "year")
        .distinct()
    )
    dates_expr = (
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date"
    )
    date_spine = years.selectExpr(SOURCE, dates_expr, "0 AS units")
    by_shop_day = date_spine.unionByName(history.drop("group_id")).groupBy(
        SOURCE, "date"
    )
    daily_totals = by_shop_day.agg(F.expr("double(greatest(sum(units), 0)) AS units"))

    def estimate_effect(feature: str) -> Column:
        window = f"OVER (PARTITION BY {SOURCE}, {feature})"
        return F.expr(
            f"coalesce(try_divide(sum(units) {window}, sum(expected) {window}), 1)"
        )

    def mean_units(years_back: int) -> Column:
        units_in_year = F.when(F.year("date") == year - years_back, F.col("units"))
        return F.avg(units_in_year).over(Window.partitionBy(SOURCE))

    # Assume last year's absolute change repeats. Forecast dates have zero units, so no weight.
    trend = F.when(
        mean_units(2) > 0, F.try_divide(mean_units(1) - mean_units(2), mean_units(1))
    )
    growth = 1 + F.least(
        F.greatest(F.zeroifnull(trend), F.lit(-MAX_GROWTH)), F.lit(MAX_GROWTH)
    )
    day_offsets = F.sequence(F.lit(-SEASON_HALF_WIDTH), F.lit(SEASON_HALF_WIDTH))
    decomposed = (
        daily_totals.withColumn("growth", growth)
        .withColumn(
            "expected", F.avg("units").over(Window.partitionBy(SOURCE, F.year("date")))
        )
        .withColumn("weekday", estimate_effect("weekday(date)"))
        .withColumn("expected", F.col("expected") * F.col("weekday"))
        .withColumn("shift", F.explode(day_offsets))
        .withColumn(
            "season", estimate_effect(f"pmod({_DAY_OF_YEAR_EXPR} + shift, 366)")
        )
    )
    forecast_days = decomposed.filter(f"shift = 0 AND year(date) = {year}")
    return forecast_days.selectExpr(
        SOURCE, "date", "growth * weekday * season AS factor"
    )
