"""Tests for parsing and cleaning. The malformed values are synthetic."""

import datetime
import random

import pytest
from pyspark.sql.functions import col

from ratingflow.functions import text
from ratingflow.operators import cleaning
from ratingflow.plans import catalog, ingest
from ratingflow.sources.csv_files import read_csv, write_csv
from ratingflow.sources.rating_log import read_ratings
from ratingflow.sources.tables import CATALOG, ONBOARDING, RATINGS, RAW_REVIEWS
from tests.brute_force import csv_records, five_fields
from tests.support import to_multiset, physical_plan, session_settings

DIRTY_EXPORT = """user_id,recipe_id,date,rating,review
1,10,2020-01-01,5,great
1,10,2020-01-02,4,again
2,10,20200103,4.5,half star
3,11,20200104,0,no stars
-4,11,2020-01-05,3,negative id
5,,2020-01-06,2,no recipe
6,12,2020-01-07,five,word rating
7.9,12,2020-01-08,9,"serves
2,3,or,4,people"
8,13,2020-01-09,NaN,not a number
2147483648,13,20200110,1,needs 64 bits
"""
CLEANED = [
    (1, 10, 5.0),
    (1, 10, 4.0),
    (2, 10, 4.5),
    (-4, 11, 3.0),
    (7, 12, 9.0),
    (2147483648, 13, 1.0),
]

# Input text and its expected value when parsed as an integer, an export ID and a rating.
TOKENS = [
    (" 12 ", 12, 12, 12.0),
    ("\t+007\r\n", 7, 7, 7.0),
    ("-3", -3, -3, -3.0),
    ("4.5", None, 4, 4.5),
    ("-0.5", None, 0, -0.5),
    ("4.", None, 4, 4.0),
    (".5", None, None, 0.5),
    ("1e2", None, None, 100.0),
    ("9223372036854775808", None, None, 2.0**63),
    ("-9223372036854775808", -(2**63), -(2**63), -(2.0**63)),
    *[
        (bad, None, None, None)
        for bad in [None, "", "NaN", "inf", "1e39", "5f", "4,5", "５", "7\u2028", "1 2"]
    ],
]


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(DIRTY_EXPORT)
    return str(path)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsers_do_not_depend_on_ansi_mode(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        tokens = spark.createDataFrame([row[:1] for row in TOKENS], "token string")
        parsers = text.parse_integer, text.parse_export_id, text.parse_rating
        assert to_multiset(
            tokens.select("token", *[parse(col("token")) for parse in parsers])
        ) == to_multiset(TOKENS)


def test_date_parser_requires_valid_date_and_exact_format(spark):
    leap_day = datetime.date(2020, 2, 29)
    cases = [("2020-02-29", leap_day), ("20200229", leap_day)]
    cases += [
        (bad, None)
        for bad in [
            "2019-02-29",
            "2020-0229",
            "2020-2-9",
            "2020-02-29 ",
            "2020",
            "00000101",
            None,
        ]
    ]
    tokens = spark.createDataFrame([row[:1] for row in cases], "token string")
    assert to_multiset(
        tokens.select("token", text.parse_review_date(col("token")))
    ) == to_multiset(cases)


def test_clean_export_is_idempotent(spark, export, tmp_path):
    log_path = str(tmp_path / "log")
    for _ in range(2):
        results = ingest.clean_export(spark, export, log_path)
    assert (
        to_multiset(read_ratings(spark, log_path))
        == to_multiset(results["log_preview"])
        == to_multiset(CLEANED)
    )
    assert results["raw_preview"].count() == 10
    assert tuple(results["digit_check"].first()) == (3, 1, True)


def test_line_mode_parses_review_continuation_as_rating(spark, export, tmp_path):
    results = ingest.clean_export(spark, export, str(tmp_path / "log"), by_line=True)
    assert to_multiset(results["log_preview"]) == to_multiset([*CLEANED, (2, 3, 4.0)])


def test_quarantine_accounts_for_every_dropped_row(spark, export, tmp_path):
    results = ingest.quarantine_export(spark, export, str(tmp_path / "out"))
    assert dict(results["rows_per_reason"].collect()) == {
        "unrated": 1,
        "bad_recipe_id": 1,
        "bad_rating": 2,
    }


def test_clean_ratings_is_idempotent(spark, awkward_dir):
    cleaned = cleaning.clean_ratings(RAW_REVIEWS.load(spark, awkward_dir))
    assert to_multiset(cleaning.clean_ratings(cleaned)) == to_multiset(cleaned)


def test_cleaning_avoids_shuffle_and_prunes_review_column(spark, data_dir):
    plan = physical_plan(cleaning.clean_ratings(RAW_REVIEWS.load(spark, data_dir)))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<user_id:string,recipe_id:string,rating:string>" in plan
    assert plan.count("RLIKE") == 3


def test_preview_is_limited_and_can_be_ordered(spark):
    df = spark.range(100).repartition(4)
    assert cleaning.preview(df).count() == 40
    assert [row.id for row in cleaning.preview(df, 3, ["id"]).collect()] == [0, 1, 2]


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "onboarding.csv"
    path.write_text(
        "Sum of average_rating,note,recipe_id,Cuisine\n4.5,x,5000000000,thai\nhigh,y,,\n"
    )
    assert to_multiset(ONBOARDING.read(spark, str(path))) == to_multiset(
        [("thai", 5_000_000_000, 4.5), (None, None, None)]
    )
    assert dict(read_csv(spark, str(path)).dtypes)["recipe_id"] == "bigint"


def test_master_tables_round_trip_through_csv(spark, awkward_dir, tmp_path):
    for table in (CATALOG, ONBOARDING):
        write_csv(
            table.load(spark, awkward_dir).repartition(3),
            str(tmp_path / table.name),
            table.csv_headers,
        )
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        catalog.load_master_tables(
            spark,
            str(tmp_path / CATALOG.name),
            str(tmp_path / ONBOARDING.name),
            output_dir,
        )
    for table in (CATALOG, ONBOARDING):
        assert to_multiset(table.read(spark, output_dir)) == to_multiset(
            table.load(spark, awkward_dir).replace("", None)
        )


def test_random_text_round_trips_through_csv(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "\t",
        "\\",
        "#",
        "\ufeff",
        "\u2028",
        "😀",
        "null",
        "\0",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5))) or None

    rows = [
        (
            rng.choice([None, n]),
            generate_text(),
            generate_text(),
            generate_text(),
            generate_text(),
        )
        for n in range(3000)
    ]
    write_csv(spark.createDataFrame(rows, CATALOG.schema), str(tmp_path / "catalog"))
    assert to_multiset(CATALOG.read(spark, str(tmp_path / "catalog"))) == to_multiset(
        rows
    )


def test_single_multiline_csv_is_read_in_parallel(spark, tmp_path):
    rng = random.Random(8)
    # Synthetic input: stray quotes, a review that spans several splits, and an unterminated final quote.
    noise = "".join(
        rng.choices(
            ['"', '""', ',"', ",", "\n", "\r\n", "\r", "1", "a", " ", "😀"], k=12_000
        )
    )
    long_review = '1,2,,5,"' + "3,4,,5,x\n" * 300 + '"\n'
    csv_text = (
        "\n" * 600
        + f'user_id,recipe_id,date,rating,review\r\n{long_review}{noise}\n,"open\nend'
    )
    (tmp_path / "export.csv").write_bytes(csv_text.encode())
    settings = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        reviews = RAW_REVIEWS.read(spark, str(tmp_path / "export.csv"))
        assert reviews.rdd.getNumPartitions() > 20
        assert to_multiset(reviews) == to_multiset(
            map(five_fields, csv_records(csv_text)[1:])
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_records_spanning_splits_are_not_collected_to_driver(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    # Each synthetic review spans several splits.
    reviews = "".join(
        f'{user},2,,5,"' + 'more, ""and"" more\r\n' * 60 + '"\r\n' for user in range(20)
    )
    csv_text = f"user_id,recipe_id,date,rating,review\n{reviews}"
    (tmp_path / "export.csv").write_bytes(csv_text.encode())
    dataframe_cls = type(spark.range(0))
    collected = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        collected.append(original_collect(df))
        return collected[-1]

    settings = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with session_settings(spark, settings):
        monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
        result = RAW_REVIEWS.read(spark, str(tmp_path / "export.csv"))
        assert sum(map(len, collected)) == 1
        assert to_multiset(result) == to_multiset(
            map(five_fields, csv_records(csv_text)[1:])
        )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    (tmp_path / "b.csv").write_text("name,id\nx,1\n")
    with pytest.raises(ValueError, match="one header"):
        catalog.look_up_recipe(spark, str(tmp_path), "1")


def test_refreshed_onboarding_list_can_be_reloaded(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "list")
    for _ in range(2):
        results = catalog.refresh_onboarding_list(
            spark, ONBOARDING.path(awkward_dir), RATINGS.path(awkward_dir), output_path
        )
    assert read_csv(spark, output_path).columns == [
        "Cuisine",
        "recipe_id",
        "Sum of average_rating",
    ]
    expected = results["onboarding"].select(
        "cuisine", "recipe_id", col("average_rating").cast("float")
    )
    assert to_multiset(ONBOARDING.read(spark, output_path)) == to_multiset(expected)


def test_csv_recipe_lookup_uses_exact_string_match(spark, tmp_path):
    path = tmp_path / "recipes.csv"
    path.write_text(
        'name,id,minutes\n"stew, slow",27208,90\nother, 27208,5\nother,027208,5\n,27208,1\n'
    )
    names = catalog.look_up_recipe(spark, str(path), "27208")["names"]
    assert to_multiset(names) == to_multiset([("27208", "stew, slow"), ("27208", None)])
