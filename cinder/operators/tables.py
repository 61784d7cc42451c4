"""People, spending and weather summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.functions import tenths_c_to_f, to_cents


def people_in_age_range(people: DataFrame, lo: int = 13, hi: int = 19) -> DataFrame:
    """Every row with ``lo <= age <= hi``, both bounds included; NULL ages are excluded. Expressed in SQL."""
    return people.sparkSession.sql(
        "SELECT * FROM {people} WHERE age BETWEEN :lo AND :hi", args={"lo": lo, "hi": hi}, people=people)


def count_by_age(people: DataFrame) -> DataFrame:
    """(age, n): head count per age over all rows; NULL ages form one row; age ascending, NULL first."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("age").asc_nulls_first())


def avg_friends_by_age(people: DataFrame) -> DataFrame:
    """(age, avg_friends): sum of friends over row count per age, unrounded; age ascending, NULL first."""
    return (people.groupBy("age").agg(F.avg(F.col("num_friends").cast("double")).alias("avg_friends"))
            .orderBy(F.col("age").asc_nulls_first()))


def customer_totals(purchases: DataFrame) -> DataFrame:
    """(customer_id, total DECIMAL(18,2)): exact sum of each amount rounded to cents; smallest total first."""
    cents = purchases.where(F.col("amount").isNotNull()).select("customer_id", to_cents("amount").alias("amount"))
    totals = cents.groupBy("customer_id").agg(F.sum("amount").cast("decimal(18,2)").alias("total"))
    return totals.orderBy("total", "customer_id")


def temperatures(weather: DataFrame, kind: str = "TMIN") -> DataFrame:
    """(station_id, obs_date, temp_f): rows whose obs_type contains ``kind`` (case-sensitive) with a value."""
    kept = weather.where(F.col("obs_type").contains(kind) & F.col("value").isNotNull())
    return kept.select("station_id", "obs_date", tenths_c_to_f("value").alias("temp_f"))


def station_extreme(weather: DataFrame, kind: str, use_max: bool, out_col: str) -> DataFrame:
    """(station_id, out_col): per station the lowest (or highest) ``kind`` reading in °F, rounded to two places."""
    temps = temperatures(weather, kind)
    agg = F.max("temp_f") if use_max else F.min("temp_f")
    return temps.groupBy("station_id").agg(F.round(agg, 2).alias(out_col))


def min_temperature(weather: DataFrame, kind: str = "TMIN") -> DataFrame:
    return station_extreme(weather, kind, False, "min_temp_f")


def max_temperature(weather: DataFrame, kind: str = "TMAX") -> DataFrame:
    return station_extreme(weather, kind, True, "max_temp_f")


def monthly_climate(weather: DataFrame) -> DataFrame:
    """(station_id, month, avg_max_f, avg_min_f, rain_mm, n_days) from readings that passed their checks.

    Exact repeats count once; a measure without readings in the month is NULL.
    """
    is_kind = {kind: F.col("obs_type").contains(kind) for kind in ("TMAX", "TMIN", "PRCP")}
    sound = weather.where(F.col("value").isNotNull() & F.col("q_flag").isNull()
                          & (is_kind["TMAX"] | is_kind["TMIN"] | is_kind["PRCP"])).distinct()
    mean = lambda kind: F.avg(F.when(is_kind[kind], tenths_c_to_f("value")))
    return sound.groupBy("station_id", F.substring("obs_date", 1, 6).alias("month")).agg(
        mean("TMAX").alias("avg_max_f"), mean("TMIN").alias("avg_min_f"),
        (F.sum(F.when(is_kind["PRCP"], F.col("value"))) * F.lit(0.1)).alias("rain_mm"),
        F.countDistinct("obs_date").alias("n_days"))
