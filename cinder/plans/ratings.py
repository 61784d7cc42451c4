"""Jobs over the rating log and the item catalog: histograms, counts, rankings and title lookups.

Each job takes ``(spark, tables_dir)``, reads the raw tables it needs and returns a lazy DataFrame. The ``*_SQL``
constants state the same results in plain SQL over views named after the raw tables; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinder.operators import ratings as ops
from cinder.sources import lines
from cinder.sources.tables import read_table

# Usable catalog lines: split at '|', integer id in the first field, the largest line_no wins per id.
ITEM_NAMES_SQL = r"""
    SELECT item_id, arg_max(name, line_no) AS name
    FROM (SELECT line_no,
                 TRY_CAST(NULLIF(regexp_extract(string_split(line, '|')[1],
                                 '^[ \t\n\r\f]*([+-]?[0-9]+)[ \t\n\r\f]*$', 1), '') AS BIGINT) AS item_id,
                 string_split(line, '|')[2] AS name
          FROM title_lines WHERE strpos(line, '|') > 0)
    WHERE item_id IS NOT NULL
    GROUP BY item_id
"""

RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST"

ITEM_COUNTS_SQL = "SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id"

USER_COUNTS_SQL = "SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS n_items FROM ratings GROUP BY user_id"

TOP_ITEMS_SQL = """
    SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INT) AS rank_no, item_id, n
    FROM (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id)
    ORDER BY n DESC, item_id LIMIT 10
"""

TOP_ITEMS_NAMED_SQL = f"""
    WITH names AS ({ITEM_NAMES_SQL}),
    top AS ({TOP_ITEMS_SQL})
    SELECT t.rank_no, t.item_id, coalesce(n.name, CAST(t.item_id AS VARCHAR)) AS name, t.n
    FROM top t LEFT JOIN names n USING (item_id) ORDER BY t.rank_no
"""

ITEM_POPULARITY_SQL = f"""
    WITH names AS ({ITEM_NAMES_SQL})
    SELECT c.item_id, coalesce(n.name, CAST(c.item_id AS VARCHAR)) AS name, c.n
    FROM ({ITEM_COUNTS_SQL}) c LEFT JOIN names n USING (item_id)
    ORDER BY c.n, c.item_id
"""

ITEM_AVERAGE_RATING_SQL = """
    SELECT item_id, count(*) AS n_rows, count(rating) AS n_rated, avg(rating) AS avg_rating
    FROM ratings GROUP BY item_id
"""

RATED_ITEMS_WITHOUT_TITLE_SQL = f"""
    WITH names AS ({ITEM_NAMES_SQL})
    SELECT item_id, count(*) AS n FROM ratings
    WHERE item_id NOT IN (SELECT item_id FROM names)
    GROUP BY item_id
"""

# A rating counts once in each genre of its item; of an id's full catalog lines the largest line_no wins.
GENRE_TRENDS_SQL = rf"""
    WITH f AS (SELECT line_no, string_split(line, '|') AS f FROM title_lines),
    t AS (SELECT line_no, f[6:24] AS flags,
                 TRY_CAST(NULLIF(regexp_extract(f[1], '^[ \t\n\r\f]*([+-]?[0-9]+)[ \t\n\r\f]*$', 1), '') AS BIGINT) AS item_id
          FROM f WHERE len(f) >= 24),
    i AS (SELECT item_id, arg_max(flags, line_no) AS flags FROM t WHERE item_id IS NOT NULL GROUP BY item_id),
    g AS (SELECT item_id, unnest(flags) AS flag,
                 unnest(string_split('{"|".join(lines.GENRES).replace("'", "''")}', '|')) AS genre FROM i)
    SELECT CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year, genre, count(*) AS n_ratings,
           avg(rating) AS avg_rating
    FROM ratings JOIN g USING (item_id) WHERE flag = '1' AND rating IS NOT NULL GROUP BY ALL
"""


def ratings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def item_names_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.item_names(read_table(spark, tables_dir, "title_lines"))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per rating value, NULL and off-scale values included, in rating order."""
    return ops.rating_histogram(ratings_table(spark, tables_dir))


def item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per item."""
    return ops.item_counts(ratings_table(spark, tables_dir))


def user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows and distinct items per user: the size of each user's history."""
    return ops.user_counts(ratings_table(spark, tables_dir))


def top_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most-rated items by id."""
    return ops.top_items(ratings_table(spark, tables_dir), k)


def top_items_named(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most-rated items with their catalog titles (the id when a title is missing)."""
    return ops.top_items_named(ratings_table(spark, tables_dir), item_names_table(spark, tables_dir), k)


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated item with its title and count, least rated first."""
    return ops.item_popularity(ratings_table(spark, tables_dir), item_names_table(spark, tables_dir))


def item_average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: all rows, rated rows and the mean rating."""
    return ops.item_average_rating(ratings_table(spark, tables_dir))


def rated_items_without_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated items the catalog gives no usable title."""
    return ops.rated_items_without_title(ratings_table(spark, tables_dir), item_names_table(spark, tables_dir))


def genre_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each genre is rated, and how well, year by year."""
    genres = lines.item_genres(read_table(spark, tables_dir, "title_lines"))
    return ops.genre_trends(read_table(spark, tables_dir, "ratings"), genres)
