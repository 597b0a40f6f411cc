"""Parse raw user input from requests and review submissions into typed rows and new ratings.

Rows that share an id are duplicate deliveries. Rows with invalid input are dropped and never fail a
batch. ``parse_requests`` and ``accepted_submissions`` also support streaming DataFrames.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ratingflow.config import (
    CANDIDATES_BY_KIND,
    CUISINES,
    MAX_RATING,
    MIN_RATING,
    NO_SPICE_ANSWER,
    SHARED_NEW_USER_ID,
)
from ratingflow.functions.preferences import decode_cuisines
from ratingflow.functions.ratings import is_finite
from ratingflow.functions.text import equals_ignore_case, parse_integer, parse_rating
from ratingflow.operators.skew import join_lookup
from ratingflow.sources.scratch import materialize


def parse_requests(requests: DataFrame) -> DataFrame:
    """Return valid, deduplicated requests with typed answers, the candidate count ``k`` and ``cuisines``.

    A request is valid if it has a user id, is ``new`` or ``returning`` (case-insensitive), and has
    integer answers for cook time and spice preference. Only new users have cuisines.
    """
    user_kind = coalesce(
        *[
            when(equals_ignore_case(col("user_kind"), kind), kind)
            for kind in CANDIDATES_BY_KIND
        ]
    )
    parsed_cols = {
        "user_kind": user_kind,
        "cook_time": parse_integer(col("cook_time"), "int"),
        "spicy_pref": parse_integer(col("spicy_pref"), "int"),
    }
    valid_df = (
        requests.withColumns(parsed_cols)
        .dropna(subset=["user_id", *parsed_cols])
        .dropDuplicates(["request_id"])
    )
    k = coalesce(
        *[
            when(col("user_kind") == kind, count)
            for kind, count in CANDIDATES_BY_KIND.items()
        ]
    )
    cuisines = decode_cuisines(when(col("user_kind") == "new", col("cuisine_codes")))
    return valid_df.withColumns({"k": k, "cuisines": cuisines}).drop("cuisine_codes")


def _explode_cuisines(requests: DataFrame) -> DataFrame:
    return requests.withColumn("cuisine", explode(array_distinct("cuisines")))


def _valid_onboarding_recipes(onboarding: DataFrame) -> DataFrame:
    """Return onboarding rows with a recipe id and a finite rating. Ratings are not clipped, even above 5."""
    recipes = onboarding.select(
        "cuisine", "recipe_id", col("sum_of_average_rating").alias("rating")
    )
    return recipes.filter(col("recipe_id").isNotNull() & is_finite(col("rating")))


def match_cuisines(preferences: DataFrame, onboarding: DataFrame) -> DataFrame:
    """Join each row to the ``recipe_id`` and starter ``rating`` of every onboarding recipe in its ``cuisines``.

    Duplicate cuisines are ignored, but a recipe listed under two selected cuisines appears twice.
    """
    return join_lookup(
        _explode_cuisines(preferences), _valid_onboarding_recipes(onboarding), "cuisine"
    )


def starter_ratings(requests: DataFrame, onboarding: DataFrame) -> DataFrame:
    """Generate a rating for every onboarding recipe in each parsed request's selected cuisines."""
    return match_cuisines(requests, onboarding).select(
        "request_id", "user_id", "recipe_id", "rating"
    )


def cuisine_demand(requests: DataFrame, onboarding: DataFrame) -> DataFrame:
    """Count the requests, users and resulting starter ratings for every supported cuisine."""
    cuisines = requests.sparkSession.range(1).select(
        explode(lit(list(CUISINES.values()))).alias("cuisine")
    )
    request_counts = (
        _explode_cuisines(requests)
        .groupBy("cuisine")
        .agg(
            F.count("*").alias("request_count"),
            count_distinct("user_id").alias("user_count"),
            count_if(col("spicy_pref") == NO_SPICE_ANSWER).alias("no_spice_requests"),
        )
    )
    recipe_counts = (
        _valid_onboarding_recipes(onboarding)
        .groupBy("cuisine")
        .agg(F.count("*").alias("starters"))
    )
    joined = (
        cuisines.join(request_counts, "cuisine", "left")
        .join(recipe_counts, "cuisine", "left")
        .fillna(0)
    )
    return joined.withColumn(
        "starter_ratings", col("request_count") * col("starters")
    ).drop("starters")


def parse_submissions(submissions: DataFrame) -> DataFrame:
    """Parse submission fields: ``has_review`` becomes a boolean, and malformed numbers become null."""
    return submissions.withColumns(
        {
            "has_review": equals_ignore_case(col("has_review"), "yes").eqNullSafe(True),
            "user_id": parse_integer(col("user_id")),
            "recipe_id": parse_integer(col("recipe_id")),
            "rating": parse_rating(col("rating")),
        }
    )


def accepted_submissions(submissions: DataFrame) -> DataFrame:
    """Return deduplicated submissions with a parsable review, without checking the rating range or catalog."""
    reviews = parse_submissions(submissions).filter("has_review").drop("has_review")
    return reviews.dropna(subset=["user_id", "recipe_id", "rating"]).dropDuplicates(
        ["submission_id"]
    )


def validate_submissions(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate and parse submissions, setting ``status`` to ``accepted`` or the rejection reason.

    ``raw`` holds the original, unparsed submission.
    """
    deduplicated = submissions.dropDuplicates(["submission_id"]).withColumn(
        "raw", struct(*submissions.columns)
    )
    known_recipes = (
        catalog.select("recipe_id").distinct().withColumn("known", lit(True))
    )
    status = (
        when(~col("has_review"), "declined")
        .when(
            col("user_id").isNull()
            | col("recipe_id").isNull()
            | col("rating").isNull(),
            "unparsable",
        )
        .when(~col("rating").between(MIN_RATING, MAX_RATING), "out_of_range")
        .when(col("known").isNull(), "unknown_recipe")
        .otherwise("accepted")
    )
    joined = join_lookup(
        parse_submissions(deduplicated), known_recipes, "recipe_id", "left"
    )
    return joined.select(
        "submission_id", "user_id", "recipe_id", "rating", status.alias("status"), "raw"
    )


def build_starter_entries(requests: DataFrame, onboarding: DataFrame) -> DataFrame:
    """Build ``RatingLog.append_once`` entries from the starter ratings of parsed requests."""
    return _to_log_entries(
        starter_ratings(requests, onboarding), "starter", "request_id"
    )


def build_review_entries(submissions: DataFrame) -> DataFrame:
    """Build ``RatingLog.append_once`` entries from the ratings in raw submissions."""
    return _to_log_entries(accepted_submissions(submissions), "review", "submission_id")


def _to_log_entries(ratings: DataFrame, source: str, id_column: str) -> DataFrame:
    source_cols = [lit(source).alias("source"), col(id_column).alias("source_id")]
    return ratings.select(*source_cols, "user_id", "recipe_id", "rating")


def find_new_users_without_id(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, old_user_id)`` for raw requests from new users with a null or shared placeholder id."""
    lacks_id = col("user_id").isNull() | (col("user_id") == SHARED_NEW_USER_ID)
    new_users = requests.filter(equals_ignore_case(col("user_kind"), "new") & lacks_id)
    return new_users.select(
        "request_id", col("user_id").alias("old_user_id")
    ).distinct()


def assign_user_ids(new_users: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Assign each new user a unique, positive ``new_user_id`` that is not in ``used_ids``.

    Ids are generated by hashing the request id, which needs no global counter and cannot overflow.
    Collisions are rare and are retried with a new salt.
    """
    reserved = used_ids.toDF("new_user_id")
    assigned = new_users.withColumn("new_user_id", lit(None).cast("bigint")).limit(0)
    pending, attempt = new_users, 0
    while attempt == 0 or not pending.isEmpty():
        hashed = pending.withColumn(
            "new_user_id", shiftrightunsigned(xxhash64("request_id", lit(attempt)), 1)
        )
        collisions = (
            reserved.distinct()
            .join(hashed, "new_user_id", "left_semi")
            .withColumn("taken", lit(True))
        )
        is_first = (
            row_number().over(Window.partitionBy("new_user_id").orderBy("request_id"))
            == 1
        )
        is_free = (
            is_first & col("taken").isNull() & (col("new_user_id") > SHARED_NEW_USER_ID)
        )
        candidates = materialize(
            hashed.join(collisions, "new_user_id", "left").withColumn(
                "is_free", is_free
            )
        )
        accepted = candidates.filter("is_free").select(*assigned.columns)
        assigned = assigned.union(accepted)
        reserved = reserved.union(accepted.select("new_user_id"))
        pending = candidates.filter(~col("is_free")).select(*new_users.columns)
        attempt = attempt + 1
    return assigned
