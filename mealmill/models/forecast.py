"""Daily calorie intake forecasting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    median,
    percentile,
    percentile_approx,
    sequence,
    weekday,
)

from mealmill.sources.scratch import materialize


def forecast_intake(
    totals: DataFrame, horizon: int = 7, min_days: int = 3
) -> DataFrame:
    """Forecast each user's daily total for the last ``horizon`` days from earlier data, alongside the ``actual``.

    The forecast is the user's baseline times a weekday seasonality factor shared by all users. The baseline is Tukey's
    trimean, which is robust to outliers such as mistyped entries or partially logged days.
    """
    totals = materialize(totals)
    last_day = totals.agg(F.max("day")).scalar()
    train = totals.where(datediff(last_day, "day") >= horizon)

    # Each user has one total per day, so the input to the exact quantiles here and below is bounded by the day count.
    with_median = train.withColumn(
        "usual", median("total").over(Window.partitionBy("user_id"))
    )
    factors = materialize(
        with_median.where("usual > 0 AND total > 0")
        .groupBy(weekday("day").alias("weekday"))
        .agg(
            percentile_approx(F.round(col("total") / col("usual"), 2), 0.5).alias(
                "factor"
            )
        )
        .where("factor > 0")
    )

    def with_weekday_factor(df: DataFrame) -> DataFrame:
        # Broadcast the factors, which have at most seven rows.
        return df.withColumn("weekday", weekday("day")).join(
            broadcast(factors), "weekday", "left"
        )

    factor = coalesce("factor", lit(1.0))
    quartiles = percentile(col("total") / factor, [0.25, 0.5, 0.75]).alias("q")
    user_stats = (
        with_weekday_factor(train)
        .groupBy("user_id")
        .agg(quartiles, count("*").alias("days"))
    )
    forecast_day = explode(sequence(date_sub(last_day, horizon - 1), last_day))
    user_days = with_weekday_factor(
        user_stats.where(col("days") >= min_days).withColumn("day", forecast_day)
    )
    predicted = greatest(expr("(q[0] + 2 * q[1] + q[2]) / 4") * factor, lit(0.0))
    actuals = totals.where(datediff(last_day, "day") < horizon).withColumnRenamed(
        "total", "actual"
    )
    with_actuals = user_days.join(actuals, ["user_id", "day"], "left")
    return with_actuals.select("user_id", "day", "actual", predicted.alias("predicted"))
