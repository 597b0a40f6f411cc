"""Test parsing of delivered CSV files against a character-by-character reference parser."""

import datetime
import random
import re

from ratingflow.operators import deliveries
from ratingflow.plans import ingest
from ratingflow.queries import cleaning, streams
from tests import brute_force
from tests.awkward_tables import HEADER
from tests.support import to_multiset

COLUMNS = ["user_id", "recipe_id", "review_date", "rating", "review"]


def load_review_files(data_dir):
    return dict(brute_force.fetch(data_dir, "FROM review_files"))


def parse_data_records(text):
    return brute_force.csv_records(text)[1:]


def is_real_date(text):
    try:
        return datetime.date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def narrowest_type(values):
    def is_integer(text, bits):
        return re.fullmatch("[+-]?[0-9]+", text) and -(2**bits) <= int(text) < 2**bits

    type_checks = {
        "int": lambda text: is_integer(text, 31),
        "bigint": lambda text: is_integer(text, 63),
        "double": lambda text: text == "NaN" or brute_force.is_decimal(text),
        "date": is_real_date,
    }
    return next(
        (
            name
            for name, is_valid in type_checks.items()
            if values and all(map(is_valid, values))
        ),
        "string",
    )


def test_records_are_read_intact(spark, either_dir):
    expected = [
        (name, *brute_force.five_fields(record))
        for name, text in load_review_files(either_dir).items()
        for record in parse_data_records(text)
    ]
    assert to_multiset(cleaning.read_review_files(spark, either_dir)) == to_multiset(
        expected
    )


def test_line_mode_treats_each_line_as_a_record(spark, either_dir):
    lines = [
        line
        for text in load_review_files(either_dir).values()
        for line in re.split("\r\n|\r|\n", text)[1:]
    ]
    expected = brute_force.cleaned(
        record for line in lines for record in brute_force.csv_records(line)
    )
    assert to_multiset(
        cleaning.clean_review_files_by_line(spark, either_dir)
    ) == to_multiset(expected)


def test_streaming_to_log_preserves_record_boundaries(spark, either_dir):
    expected = brute_force.cleaned(
        record
        for text in load_review_files(either_dir).values()
        for record in parse_data_records(text)
    )
    assert to_multiset(
        streams.stream_review_files_to_log(spark, either_dir)
    ) == to_multiset(expected)


def test_audit_counts_lines_and_ragged_records(spark, either_dir):
    expected = []
    for name, text in load_review_files(either_dir).items():
        records = parse_data_records(text)
        expected.append(
            (
                name,
                len(list(filter(None, re.split("\r?\n", text)))[1:]),
                len(records),
                sum("\n" in "".join(record) for record in records),
                sum(len(record) < 5 for record in records),
                sum(len(record) > 5 for record in records),
            )
        )
    assert to_multiset(cleaning.audit_review_files(spark, either_dir)) == to_multiset(
        expected
    )


def test_types_are_inferred_from_all_values(spark, either_dir):
    expected = []
    for name, text in load_review_files(either_dir).items():
        rows = [brute_force.five_fields(record) for record in parse_data_records(text)]
        for index, column in enumerate(COLUMNS):
            values = [row[index] for row in rows if row[index] is not None]
            expected.append((name, column, narrowest_type(values), len(values)))
    assert to_multiset(
        cleaning.infer_review_column_types(spark, either_dir)
    ) == to_multiset(expected)


def test_parser_matches_reference_on_random_text(spark):
    rng = random.Random(6)
    fragments = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "1",
        "a",
        " ",
        "\\",
        "\0",
        "\u2028",
        "😀",
    ]
    texts = {
        str(n): "".join(rng.choices(fragments, k=rng.randrange(30)))
        for n in range(2000)
    }
    files = spark.createDataFrame(
        list(texts.items()), "file_name string, csv_text string"
    )
    expected = [
        (name, *brute_force.five_fields(record))
        for name in texts
        for record in parse_data_records(texts[name])
    ]
    assert to_multiset(deliveries.parse_multiline_reviews(files)) == to_multiset(
        expected
    )


def test_malformed_quotes_do_not_affect_other_files(spark):
    # The malformed files are synthetic.
    files = spark.createDataFrame(
        [
            ("unclosed", f'{HEADER}\n1,2,3,4,"never ends\n5,6,7,8,x\n'),
            ("stray", f'{HEADER}\n1,2,3,4,a 9" pan\n"5"6,7,8,9,""x"\n'),
            ("sound", f"{HEADER}\n1,2,3,4,5\n"),
        ],
        "file_name string, csv_text string",
    )
    assert to_multiset(
        deliveries.parse_multiline_reviews(files).filter("file_name = 'sound'")
    ) == to_multiset([("sound", *"12345")])
    line_counts = deliveries.audit_files(files).select("file_name", "line_count")
    assert dict(line_counts.collect()) == {"unclosed": 2, "stray": 2, "sound": 1}


def test_inspect_deliveries_preserves_file_names_and_includes_empty_files(
    spark, tmp_path
):
    texts = {
        "a%20b.csv": f"{HEADER}\n1,2,,3,\n",
        "a b.csv": f"{HEADER}\n",
        "a+b.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    results = ingest.inspect_deliveries(spark, str(tmp_path))
    record_counts = dict(results["audit"].select("file_name", "record_count").collect())
    assert record_counts == {"a%20b.csv": 1, "a b.csv": 0, "a+b.csv": 0}
    assert results["column_types"].count() == 15
