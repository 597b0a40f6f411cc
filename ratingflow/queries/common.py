"""Input helpers and SQL fragments shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators.intake import parse_requests
from ratingflow.sources.rating_log import RatingLog
from ratingflow.sources.scratch import new_scratch_path
from ratingflow.sources.tables import RATINGS, REQUESTS


def create_log_copy(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch copy of the rating log that a job can modify, and return its path."""
    path = new_scratch_path(spark, "log")
    RatingLog(spark, path, create=True).overwrite(RATINGS.load(spark, data_dir))
    return path


def load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the requests in ``data_dir``, dropping invalid rows."""
    return parse_requests(REQUESTS.load(spark, data_dir))


def _extract_trimmed_sql(column: str, pattern: str, suffix_pattern: str = "") -> str:
    return f"regexp_extract({column}, '^[[:space:]]*({pattern}){suffix_pattern}[[:space:]]*$', 1)"


def integer_sql(column: str, data_type: str = "BIGINT") -> str:
    return f"TRY_CAST({_extract_trimmed_sql(column, '[+-]?[0-9]+')} AS {data_type})"


def export_id_sql(column: str) -> str:
    return f"TRY_CAST({_extract_trimmed_sql(column, '[+-]?[0-9]+', '([.][0-9]*)?')} AS BIGINT)"


def rating_sql(column: str) -> str:
    decimal_pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = f"TRY_CAST({_extract_trimmed_sql(column, decimal_pattern)} AS FLOAT)"
    return f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} END"


def dot_sql(left: str, right: str) -> str:
    return f"list_dot_product({left}.features::DOUBLE[], {right}.features::DOUBLE[])"


TYPED_EXPORT = f"""(
    SELECT {export_id_sql("user_id")} AS user_id, {export_id_sql("recipe_id")} AS recipe_id,
           {rating_sql("rating")} AS rating,
           CASE WHEN regexp_full_match(review_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{8}}')
                 AND review_date NOT LIKE '0000%'
                THEN try_strptime(replace(review_date, '-', ''), '%Y%m%d')::DATE END AS review_date
    FROM raw_interactions)"""

CLEAN_EXPORT = f"""(
    SELECT * FROM {TYPED_EXPORT} WHERE user_id IS NOT NULL AND recipe_id IS NOT NULL AND rating <> 0)"""

USABLE_RATINGS = """(
    SELECT * FROM interactions WHERE user_id IS NOT NULL AND recipe_id IS NOT NULL AND isfinite(rating))"""

ELIGIBLE_RATINGS = f"""(
    SELECT *, count(*) OVER (PARTITION BY recipe_id) AS num_reviews
    FROM {USABLE_RATINGS} QUALIFY num_reviews >= 5)"""

PAIR_HASH = "('0x' || md5('42:' || user_id || ':' || recipe_id)[:8])::BIGINT"

CUISINE_MENU = """['american', 'asian', 'italian', 'mexican', 'barbecue', 'indian',
                   'african', 'greek', 'french', 'german', 'thai', 'middle-eastern']"""

PARSED_REQUESTS = f"""(
    SELECT * EXCLUDE (cuisine_codes), CASE user_kind WHEN 'new' THEN 50 ELSE 20 END AS k,
           [({CUISINE_MENU})[{integer_sql("piece")}]
            FOR piece IN string_split(coalesce(cuisine_codes, ''), ',')
            IF user_kind = 'new' AND {_extract_trimmed_sql("piece", "[1-9]|1[0-2]")} <> ''] AS cuisines
    FROM (SELECT DISTINCT * REPLACE (lower(user_kind) AS user_kind,
                                     {integer_sql("cook_time", "INTEGER")} AS cook_time,
                                     {integer_sql("spicy_pref", "INTEGER")} AS spicy_pref)
          FROM requests)
    WHERE user_id IS NOT NULL AND user_kind IN ('new', 'returning')
      AND cook_time IS NOT NULL AND spicy_pref IS NOT NULL)"""

STARTER_RATINGS = f"""(
    SELECT request_id, user_id, recipe_id, sum_of_average_rating AS rating
    FROM {PARSED_REQUESTS} JOIN onboarding_recipes ON list_contains(cuisines, cuisine)
    WHERE recipe_id IS NOT NULL AND isfinite(sum_of_average_rating))"""

TYPED_SUBMISSIONS = f"""(
    SELECT DISTINCT * REPLACE ({integer_sql("user_id")} AS user_id, {integer_sql("recipe_id")} AS recipe_id,
                               {rating_sql("rating")} AS rating,
                               coalesce(lower(has_review) = 'yes', false) AS has_review)
    FROM submissions)"""

ACCEPTED_REVIEWS = f"""(
    SELECT * FROM {TYPED_SUBMISSIONS}
    WHERE has_review AND user_id IS NOT NULL AND recipe_id IS NOT NULL AND rating IS NOT NULL)"""

ALL_SCORES = f"""(
    SELECT u.id AS user_id, r.id AS recipe_id, {dot_sql("u", "r")} AS rating
    FROM user_factors u, item_factors r)"""

RANKED_SCORES = f"""(
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, recipe_id)::INT AS pos,
           recipe_id, rating
    FROM {ALL_SCORES})"""
