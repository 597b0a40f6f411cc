"""A small test dataset of schema-valid edge cases.

All text here, including the malformed values, is synthetic. The data is skewed: one user and one recipe
each account for about a third of the rows. Some IDs are 64-bit boundary values.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ratingflow.config import CUISINES
from ratingflow.sources import tables
from tests.support import INF, NAN

LOWEST, HIGHEST = -(2**63), 2**63 - 1
USERS = [7, -4, 0, 5_000_000_000, LOWEST, HIGHEST, *range(100, 150)]
RECIPES = [27208, 7, -1, 6_000_000_000, LOWEST, HIGHEST, *range(100, 170)]

INVALID_IDS = [
    None,
    "",
    " ",
    "1e2",
    "1 2",
    "x",
    "１２",
    "+",
    ".5",
    "7\u2028",
    "7\x1f",
    str(2**63),
    "0x10",
    "1_0",
]
ID_FORMATS = ["{}"] * 8 + [
    " {} ",
    "\t{}\r\n",
    "\x0b{}\x0c",
    "{}.0",
    "{}.9",
    "{}.",
    "+{}",
    "00{}",
]
RATING_TEXTS = [
    *"1234512345455",
    "0",
    "-0",
    "0.0",
    "1e-50",
    "4.5",
    ".5",
    "4.",
    "+3",
    " 4 ",
    "4e0",
    "-1",
    "9",
]
INVALID_RATINGS = [
    None,
    "",
    "NaN",
    "inf",
    "Infinity",
    "1e39",
    "4,5",
    "5f",
    "5d",
    "five",
    "５",
    "0x4",
    ".",
    "1e",
]
INVALID_DATES = [
    None,
    "",
    "2019-02-30",
    "20171341",
    "2020-1-1",
    " 2020-01-01",
    "2020-0101",
    "0000-01-01",
    "soon",
]
NAMES = [
    None,
    "",
    " padded ",
    'a "quoted", dish',
    "two\nlines",
    "back\\slash\\",
    "Ａ",
    "😀",
    "zest",
    "Zest",
]
COOK_TIME_LABELS = [f"{n}-minutes-or-less" for n in (15, 30, 30, 60, 60)] + [
    None,
    "",
    " 30-Minutes-or-less",
    "a while",
]
SPICE_LABELS = [
    "not spicy",
    "not spicy",
    "spicy",
    None,
    "",
    "Not Spicy ",
    "\tnot spicy",
]

HEADER = "user_id,recipe_id,date,rating,review"
REVIEW_FILES = {
    "plain.csv": f"{HEADER}\n1,10,2024-01-01,5,fine\n2,11,2024-01-02,4,\n2,11,2024-01-02,4,\n",
    "no end.csv": f"{HEADER}\r\n3000000000,10,20240101,4.5, spaced \r\n\r\n-4,+11,20240102,NaN,last",
    "mixed+ends%41.csv": f'{HEADER}\r\n1,2,2024-02-30,3,"a\r\nb\nc\rd"\n\n4,5,,6,x\ry\r\n \n,\n""\n',
    "tail.csv": f'{HEADER}\n1,2,2024-01-01,5,"it said:\n8,9,then,4,""more""\n\n7,7,x,""3"\n',
    "quoted.csv": f'{HEADER}\n"1","2","a,b","3","\\"\n"","","","",""\n"""",1.9," ",".5","""",6,7\n',
    "_hidden/näme:[1].csv.gz": f"{HEADER}\n{2**63},1e3\n#1,2,3,4,5\n5,6,2024-01-01,0,😀\n",
    "long.csv": f'{HEADER}\n1,2,2024-01-01,5,"'
    + 'ab,""\n' * 5000
    + '"\n3,4,,2'
    + "," * 25000,
    "header only.csv": f"{HEADER}\n",
    "numbers for a header.csv": "1,2,3,4,5\n6,7,8,9,10",
    "blank lines first.csv": f"\n\r\n{HEADER}\n1,2,,3,x\n",
    f"{'料理' * 50}.csv": f"{HEADER}\n1,2,,3,a name too long for a file\n",
    "empty.csv": "",
}


def write_table(
    output_dir: Path,
    table: tables.Table,
    rows: list[tuple],
    file_stem: str | None = None,
) -> str:
    """Write rows to a single Parquet file with the table's schema and return its path."""
    schema = to_arrow_schema(table.schema)
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / f"{file_stem or table.name}.parquet"
    pq.write_table(pa.Table.from_arrays(columns, schema=schema), path)
    return str(path)


def make_edge_case_rows() -> list[tuple[tables.Table, list[tuple]]]:
    rng = random.Random(5)
    choice = rng.choice

    def sample_skewed_id(ids):
        return (
            ids[0] if rng.random() < 1 / 3 else ids[int(len(ids) * rng.random() ** 1.5)]
        )

    def maybe_corrupt(value, edge_cases):
        return choice(edge_cases) if rng.random() < 0.1 else value

    def make_raw_id(ids):
        return maybe_corrupt(
            choice(ID_FORMATS).format(sample_skewed_id(ids)), INVALID_IDS
        )

    def make_raw_rating():
        return maybe_corrupt(choice(RATING_TEXTS), INVALID_RATINGS)

    def make_raw_date():
        day = datetime(2019, 11, 1) + timedelta(rng.randrange(150))
        return maybe_corrupt(
            day.strftime(choice(["%Y-%m-%d", "%Y%m%d"])), INVALID_DATES
        )

    def make_timestamp():
        # Span a daylight saving transition in 12-hour steps, so ties and exact 24-hour gaps are common.
        return datetime(2024, 3, 8, 2, 30) + timedelta(
            hours=12 * rng.randrange(9), microseconds=choice([0, 0, 1])
        )

    def add_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_factors(ids):
        vectors = [[rng.randrange(12) / 4 for _ in range(5)] for _ in ids]
        vectors[3::4] = [vectors[2]] * len(vectors[3::4])
        vectors[1], vectors[8], vectors[9] = (
            [0.0] * 5,
            [2 * value for value in vectors[2]],
            [1.0, 0.0, 0.0, 0.0, 0.0],
        )
        return list(zip(ids, vectors))

    def make_request(request_id):
        user_kind = maybe_corrupt(
            choice(["new", "NEW", "returning", "Returning"]),
            [None, "", " new", "new\n", "guest"],
        )
        preferences = [
            maybe_corrupt(
                choice(["1", "2", "3", " +2\t", "01", "-7"]),
                [None, "", "2.0", str(2**31)],
            )
            for _ in "ts"
        ]
        cuisine_codes = choice(
            [
                None,
                "",
                "1,4,6",
                " 2 ,\t2,12",
                "11,x,13,01",
                "1;2",
                ",,3,",
                "1 2",
                ",".join([*CUISINES] * 30),
            ]
        )
        return (
            request_id,
            make_timestamp(),
            maybe_corrupt(sample_skewed_id(USERS), [None, 999]),
            user_kind,
            *preferences,
            cuisine_codes,
        )

    def make_submission(submission_id):
        submitted_at = make_timestamp()
        delay = choice(
            [
                timedelta(0),
                timedelta(hours=1),
                timedelta(days=1),
                timedelta(days=1, microseconds=1),
            ]
        )
        has_review = maybe_corrupt(
            choice(["yes", "YES", "Yes", "yes", "no"]), [None, "", "y", " yes"]
        )
        return (
            submission_id,
            submitted_at,
            submitted_at + delay,
            make_raw_id(USERS),
            has_review,
            make_raw_id([888, *RECIPES[::-1]]),
            make_raw_rating(),
        )

    ratings = [
        (
            maybe_corrupt(sample_skewed_id(USERS), [None]),
            maybe_corrupt(sample_skewed_id(RECIPES), [None]),
            maybe_corrupt(
                choice([1.0, 2.0, 3.0, 4.0, 4.0, 4.3, 5.0, 5.0]),
                [None, NAN, INF, -INF, 0.0, -0.0, -1.0, 9.0, 0.5],
            ),
        )
        for _ in range(900)
    ]
    ratings += (
        [(300, 400, 5.0)] * 5
        + [(301, 401, 4.0)] * 4
        + [(302, 402, None), (400, 300, 3.0)]
    )
    catalog = [
        (
            recipe_id,
            choice(NAMES),
            choice([None, "https://kitchen.example/1"]),
            choice(COOK_TIME_LABELS),
            choice(SPICE_LABELS),
        )
        for recipe_id in [
            *RECIPES[:-8],
            *RECIPES[5:25],
            None,
            None,
            555,
            *[RECIPES[2]] * 150,
        ]
    ]
    onboarding = [
        (
            maybe_corrupt(cuisine, [None, "Thai", " greek"]),
            maybe_corrupt(choice(RECIPES), [None, 777]),
            maybe_corrupt(4.5, [None, NAN, INF, 9.5]),
        )
        for cuisine in list(CUISINES.values())[1:] * 4
    ]
    raw_reviews = [
        (
            make_raw_id(USERS),
            make_raw_id(RECIPES),
            make_raw_date(),
            make_raw_rating(),
            choice(NAMES),
        )
        for _ in range(900)
    ]
    return [
        (tables.RATINGS, add_duplicates(ratings)),
        (
            tables.RAW_REVIEWS,
            add_duplicates([*raw_reviews, ("", "", "", "4.5", None), (None,) * 5]),
        ),
        (tables.REVIEW_FILES, list(REVIEW_FILES.items())),
        (tables.CATALOG, add_duplicates([*catalog, (None,) * 5])),
        (
            tables.RAW_RECIPES,
            add_duplicates([(make_raw_id(RECIPES), choice(NAMES)) for _ in range(150)]),
        ),
        (tables.ONBOARDING, add_duplicates(onboarding)),
        (
            tables.REQUESTS,
            add_duplicates(
                [
                    make_request(request_id)
                    for request_id in [LOWEST, HIGHEST, *range(120)]
                ]
            ),
        ),
        (
            tables.SUBMISSIONS,
            add_duplicates(
                [make_submission(submission_id) for submission_id in range(-5, 300)]
            ),
        ),
        (tables.USER_FACTORS, make_factors([*USERS[:-10], 998])),
        (tables.RECIPE_FACTORS, make_factors([*RECIPES[:10], *RECIPES[16:], 997])),
    ]
