"""Jobs over the people export, shop order lines and station observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinder.operators import tables as ops
from cinder.sources.tables import read_table

TEENAGERS_SQL = "SELECT id, name, age, num_friends FROM people WHERE age BETWEEN 13 AND 19"

COUNT_BY_AGE_SQL = "SELECT age, count(*) AS n FROM people GROUP BY age ORDER BY age NULLS FIRST"

AVG_FRIENDS_BY_AGE_SQL = """
    SELECT age, avg(CAST(num_friends AS DOUBLE)) AS avg_friends FROM people GROUP BY age ORDER BY age NULLS FIRST
"""

# Amounts are rounded to cents from their shortest decimal text, half away from zero, before summing.
CUSTOMER_TOTALS_SQL = """
    SELECT customer_id, CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
    FROM purchases WHERE amount IS NOT NULL
    GROUP BY customer_id ORDER BY total, customer_id
"""

TEMPERATURES_SQL = """
    SELECT station_id, obs_date, value * 0.1::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE AS temp_f
    FROM weather WHERE contains(obs_type, 'TMIN') AND value IS NOT NULL
"""

MIN_TEMPERATURE_SQL = """
    SELECT station_id, round(min(value * 0.1::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE), 2) AS min_temp_f
    FROM weather WHERE contains(obs_type, 'TMIN') AND value IS NOT NULL GROUP BY station_id
"""

MAX_TEMPERATURE_SQL = """
    SELECT station_id, round(max(value * 0.1::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE), 2) AS max_temp_f
    FROM weather WHERE contains(obs_type, 'TMAX') AND value IS NOT NULL GROUP BY station_id
"""

MONTHLY_CLIMATE_SQL = """
    WITH w AS (SELECT DISTINCT * FROM weather
               WHERE value IS NOT NULL AND q_flag IS NULL AND regexp_matches(obs_type, 'TMAX|TMIN|PRCP'))
    SELECT station_id, substr(obs_date, 1, 6) AS month,
           avg(value * 0.1::DOUBLE * 1.8 + 32.0) FILTER (WHERE contains(obs_type, 'TMAX')) AS avg_max_f,
           avg(value * 0.1::DOUBLE * 1.8 + 32.0) FILTER (WHERE contains(obs_type, 'TMIN')) AS avg_min_f,
           sum(value * 0.1::DOUBLE) FILTER (WHERE contains(obs_type, 'PRCP')) AS rain_mm,
           count(DISTINCT obs_date) AS n_days
    FROM w GROUP BY ALL
"""


def teenagers(spark: SparkSession, tables_dir: str, lo: int = 13, hi: int = 19) -> DataFrame:
    """People aged lo to hi, both included; copies stay copies."""
    return ops.people_in_age_range(read_table(spark, tables_dir, "people"), lo, hi)


def count_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count per age over every row."""
    return ops.count_by_age(read_table(spark, tables_dir, "people"))


def avg_friends_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean friend count per age."""
    return ops.avg_friends_by_age(read_table(spark, tables_dir, "people"))


def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact money spent per customer, smallest first."""
    return ops.customer_totals(read_table(spark, tables_dir, "purchases"))


def temperatures(spark: SparkSession, tables_dir: str, kind: str = "TMIN") -> DataFrame:
    """Minimum-temperature observations in °F."""
    return ops.temperatures(read_table(spark, tables_dir, "weather"), kind)


def min_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's lowest minimum temperature in °F."""
    return ops.min_temperature(read_table(spark, tables_dir, "weather"))


def max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's highest maximum temperature in °F."""
    return ops.max_temperature(read_table(spark, tables_dir, "weather"))


def monthly_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's mean highs and lows and total rain, month by month."""
    return ops.monthly_climate(read_table(spark, tables_dir, "weather"))
