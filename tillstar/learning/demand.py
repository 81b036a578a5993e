"""Daily demand forecast per product category: recent level times weekday share times yearly seasonal factor."""

from datetime import date

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.runtime.scratch import materialize

# Windows cover whole weeks so that all weekdays are weighted equally.
LEVEL_DAYS = 56
YEAR_DAYS = 364
# An estimate from this many units has the same weight as its prior: the overall weekday shares, or no seasonality.
PRIOR_UNITS = 2000


def forecast_demand(
    facts: DataFrame, products: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily units for `horizon_days` starting at `cutoff`, for each category with earlier sales.

    Actual units are included for comparison (0 on days without sales) and are never used in the forecast.
    """
    if not 1 <= horizon_days <= YEAR_DAYS:
        raise ValueError(
            f"the horizon must be 1 to {YEAR_DAYS} days, not {horizon_days}"
        )
    history = materialize(
        _category_history(facts, products, cutoff, horizon_days), "demand"
    )
    weekday_columns = [f"weekday_{offset}" for offset in range(7)]
    overall = history.selectExpr(
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("level_year_ago", "horizon_year_ago", *weekday_columns)
        ),
        "coalesce(min(first_day), 0) AS first_day",
    ).first()

    # Given enough history, estimate seasonality by comparing the same period last year with the weeks before it.
    seasonal_factor = 1.0
    if overall.first_day <= -YEAR_DAYS - LEVEL_DAYS:
        seasonal_factor = (overall.horizon_year_ago + PRIOR_UNITS) / (
            overall.level_year_ago * horizon_days / LEVEL_DAYS + PRIOR_UNITS
        )
    smoothed_yearly_units = sum(overall[name] + 1 for name in weekday_columns)
    weekday_shares = ", ".join(
        f"({name} + {PRIOR_UNITS * (overall[name] + 1) / smoothed_yearly_units!r}D) / ({' + '.join(weekday_columns)} + {PRIOR_UNITS})"
        for name in weekday_columns
    )
    weekly_units = f"level * 7 / {min(LEVEL_DAYS, max(-overall.first_day, 1))} * {seasonal_factor!r}D"
    return history.selectExpr(
        "*", f"explode(sequence(0, {horizon_days - 1})) AS day"
    ).selectExpr(
        "product_category",
        f"date_add(DATE '{cutoff}', day) AS sale_date",
        "coalesce(try_element_at(actual, day), 0) AS actual_quantity",
        f"{weekly_units} * array({weekday_shares})[day % 7] AS forecast_quantity",
    )


def _category_history(
    facts: DataFrame, products: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return one row per category with the units sold in each window the model uses. Day 0 is the cutoff."""

    def sum_units(start_day: int, end_day: int, condition: str = "true") -> str:
        return (
            f"sum(IF(day >= {start_day} AND day < {end_day} AND {condition}, units, 0))"
        )

    return (
        facts.where(
            f"sale_quantity > 0 AND sale_date < date_add(DATE '{cutoff}', {horizon_days})"
        )
        .groupBy(
            "product_id", *named_columns(day=f"datediff(sale_date, DATE '{cutoff}')")
        )
        .agg(*named_columns(units="sum(sale_quantity)"))
        .join(products, "product_id")
        .groupBy("product_category", "day")
        .agg(*named_columns(units="sum(units)"))
        .groupBy("product_category")
        .agg(
            *named_columns(
                first_day="min(day)",
                level=sum_units(-LEVEL_DAYS, 0),
                level_year_ago=sum_units(-YEAR_DAYS - LEVEL_DAYS, -YEAR_DAYS),
                horizon_year_ago=sum_units(-YEAR_DAYS, horizon_days - YEAR_DAYS),
                actual="map_from_entries(collect_list(struct(day, units)) FILTER (WHERE day >= 0))",
                **{
                    f"weekday_{offset}": sum_units(
                        -YEAR_DAYS, 0, f"pmod(day, 7) = {offset}"
                    )
                    for offset in range(7)
                },
            )
        )
        .where("first_day < 0")
    )
