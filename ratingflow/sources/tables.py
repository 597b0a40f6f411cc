"""The service's input tables and their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ratingflow.sources.csv_files import read_csv
from ratingflow.sources.files import DATA_FILE_GLOB
from ratingflow.sources.plain_folder import PlainFolder

_ID = LongType()
_TEXT = StringType()
_FLOAT = FloatType()
_TIME = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """An input table's name, schema and any CSV headers that differ from the column names."""

    name: str
    schema: StructType
    csv_headers: Mapping[str, str] = field(default_factory=dict)

    def path(self, data_dir: str) -> str:
        """Return the table's Parquet path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read(self, spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
        """Read the table from a job's output store or ``.csv`` files at ``path``, falling back to Parquet."""
        store = PlainFolder(spark, path).store
        if store.tables:
            return self.conform(store.read(self.name))
        if fnmatch(
            store.root.uri.rpartition("/")[2].lower(), "*.csv*"
        ) or store.root.holds(f"{DATA_FILE_GLOB}.csv*"):
            return read_csv(spark, path, self.schema, self.csv_headers, multiline)
        return spark.read.schema(self.schema).parquet(path)

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast the declared columns in schema order, followed by ``extra_cols``."""
        return df.select(
            *[col(f.name).cast(f.dataType) for f in self.schema], *extra_cols
        )


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_REVIEWS = Table(
    "raw_interactions",
    _schema(
        user_id=_TEXT, recipe_id=_TEXT, review_date=_TEXT, rating=_TEXT, review=_TEXT
    ),
    {"review_date": "date"},
)
REVIEW_FILES = Table("review_files", _schema(file_name=_TEXT, csv_text=_TEXT))
RATINGS = Table("interactions", _schema(user_id=_ID, recipe_id=_ID, rating=_FLOAT))
CATALOG = Table(
    "recipes",
    _schema(
        recipe_id=_ID,
        name=_TEXT,
        recipe_url=_TEXT,
        time_to_cook=_TEXT,
        spicy_or_no=_TEXT,
    ),
)
RAW_RECIPES = Table("raw_recipes", _schema(id=_TEXT, name=_TEXT))
ONBOARDING = Table(
    "onboarding_recipes",
    _schema(cuisine=_TEXT, recipe_id=_ID, sum_of_average_rating=_FLOAT),
    {"cuisine": "Cuisine", "sum_of_average_rating": "Sum of average_rating"},
)
REQUESTS = Table(
    "requests",
    _schema(
        request_id=_ID,
        requested_at=_TIME,
        user_id=_ID,
        user_kind=_TEXT,
        cook_time=_TEXT,
        spicy_pref=_TEXT,
        cuisine_codes=_TEXT,
    ),
)
SUBMISSIONS = Table(
    "submissions",
    _schema(
        submission_id=_ID,
        submitted_at=_TIME,
        received_at=_TIME,
        user_id=_TEXT,
        has_review=_TEXT,
        recipe_id=_TEXT,
        rating=_TEXT,
    ),
)
USER_FACTORS = Table("user_factors", _schema(id=_ID, features=ArrayType(_FLOAT)))
RECIPE_FACTORS = Table("item_factors", USER_FACTORS.schema)
