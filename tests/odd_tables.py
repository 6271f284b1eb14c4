"""Small input tables covering edge cases. All users, titles and malformed lines are synthetic."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.schemas import INPUT_TABLES

HOT_MOVIE = 0
LONELY_MOVIE = 900
UNRATED_MOVIE = 901
UNKNOWN_MOVIE = 999
MOVIE_IDS = [HOT_MOVIE, *range(3, 207, 3), 2**40]
USER_IDS = [0, *range(10, 248, 2), 2**35]
LONELY_USER, UNKNOWN_USER = 777, 778
DUPLICATE_USERS = range(500, 550)
FIRST_DAY = date(2021, 1, 1)
LOG_START = datetime(2024, 1, 1, 23, 30)

EDGE_CASE_TITLES = [
    "Night, Again",
    "NIGHT, AGAIN",
    "",
    'The "Quoted" One',
    "100% Rain_Or\\Shine",
    "  Padded  Twice ",
    "Élan à Deux",
    "Жара カ 🎬",
    "long " * 300,
]

RATING_FILES = {
    "first.txt": [
        *(
            "1,5,2021-01-01",
            "",
            "007:",
            " 1,4,2021-01-02 \r",
            "1,4,2021-01-02",
            "1,2,2021-01-02",
            "0002,3,2021-12-31",
        ),
        *(
            "3,0,2021-01-01",
            "3,4.5,2021-01-01",
            "3, 4,2021-01-01",
            "3,4,2021-02-30",
            "3,4,2021-1-1",
            "3,4,",
            "3,4",
        ),
        *(
            "3,4,2021-01-01,",
            "x3,4,2021-01-01",
            f"{2**63},4,2021-01-01",
            "٣,4,2021-01-01",
            " \t",
        ),
        *(
            "3,4,2021-01-01" * 300,
            "7,1,0001-01-01",
            "8,1,1582-10-10",
            "9,1,9999-12-31",
            "3,4,2021-01-01\u2028",
        ),
        *(
            "8:",
            "#9:",
            "4,4,2021-01-01",
            "nonsense",
            ":",
            f"{2**63}:",
            "4,4,2021-01-01",
            "\t0: ",
            "4,4,2020-02-29",
        ),
    ],
    "headless.txt": ["5,5,2021-01-01", "6,1,2021-01-01"],
    "blank.txt": [""],
}

TITLE_LINES = [
    *(
        "0,1999,Zero, the First",
        "3,NULL,No Year",
        "6,,Café Olé",
        "7,19??,Replaced",
        "9,Two Fields",
        "12",
        "",
        " \r",
    ),
    *(
        "x15,2001,Bad Id",
        ' 15 , 1988 , Say "Cheese", Please\t\r',
        "18,2005,",
        "007,2007,Kept",
        "21,12345,Long Year",
    ),
]

POST_BODIES = [
    '{"ratings":{"0":5,"3":2.5}}',
    '{\n "client": {"build": 3},\n "ratings": { "6": "4.5", "006": 1, "9": 4 }\n}',
    '{"ratings":{"3":9,"3":4}}',
    '{"ratings":{"3":4,"3":9}}',
    f'{{"ratings":{{"{UNKNOWN_MOVIE}":5}}}}',
    *(
        None,
        "",
        "{}",
        "[]",
        "7",
        '{"ratings":{"3":4',
        '{"ratings":{"3":4}} x',
        '[{"ratings":{"3":4}}]',
    ),
    *(
        '{"ratings":null}',
        '{"ratings":{}}',
        '{"ratings":[4]}',
        '{"Ratings":{"3":4}}',
        "{'ratings':{'3':4}}",
    ),
    *(
        '{"ratings":{"x":4}}',
        '{"ratings":{"-3":4}}',
        '{"ratings":{"3":null}}',
        '{"ratings":{"3":"good"}}',
    ),
]


def generate_synthetic_ratings(
    user_ids: Sequence[int],
    movie_ids: Sequence[int],
    rating_counts: list[int],
    seed: int,
) -> list[tuple]:
    """Generate ratings from biases and two latent factors, skewed so that nearly every user rates the first movie."""
    rng = np.random.default_rng(seed)
    movie_biases = rng.normal(0, 0.5, len(movie_ids))
    movie_factors = rng.normal(0, 0.8, (len(movie_ids), 2))
    popularity = 1 / np.arange(5, len(movie_ids) + 5)
    popularity[0] = popularity.sum()
    rows = []
    for user_id in user_ids:
        user_bias = rng.normal(0, 0.4)
        user_factors = rng.normal(0, 0.8, 2)
        for movie_idx in rng.choice(
            len(movie_ids),
            rng.choice(rating_counts),
            replace=False,
            p=popularity / popularity.sum(),
        ):
            stars = (
                3.4
                + user_bias
                + movie_biases[movie_idx]
                + user_factors @ movie_factors[movie_idx]
                + rng.normal(0, 0.3)
            )
            day = FIRST_DAY + timedelta(int(rng.integers(700)))
            rows.append(
                (user_id, movie_ids[movie_idx], int(np.clip(round(stars), 1, 5)), day)
            )
    return rows


def _invalid_ratings() -> list[tuple]:
    late_date = date(2030, 1, 1)
    rows_with_nulls = [
        (None, 3, 4, late_date),
        (10, None, 4, late_date),
        (10, 0, None, late_date),
        (10, 0, 4, None),
    ]
    return [*rows_with_nulls, (10, 0, 0, late_date), (9, 0, 6, late_date)]


def _ratings() -> list[tuple]:
    rows = generate_synthetic_ratings(
        USER_IDS, MOVIE_IDS, [1, 2, 3, 5, 6, 8, 13, 25, 41, 52, 66], seed=1
    )
    rows += [(user, HOT_MOVIE, 4, FIRST_DAY) for user in DUPLICATE_USERS]
    rows += [(LONELY_USER, LONELY_MOVIE, 5, date(1969, 12, 31))]
    rows += [
        (user, movie, 6 - stars, day + timedelta(user % 3 - 1))
        for user, movie, stars, day in rows[::17]
    ]
    return rows + rows[::29] + _invalid_ratings()


def _to_event_log(rows: list[tuple]) -> list[tuple]:
    """Add an event ID and timestamp to each row, then append some duplicates to simulate redelivery."""
    events = [
        (event_id, LOG_START + timedelta(hours=event_id), *row)
        for event_id, row in enumerate(rows)
    ]
    return events + events[::7]


def _rating_feed() -> list[tuple]:
    rows = generate_synthetic_ratings(
        [*USER_IDS[:40], *range(600, 610)],
        [*MOVIE_IDS, UNRATED_MOVIE],
        [1, 2, 7],
        seed=2,
    )
    rows += [
        (user, movie, 6 - stars, day + timedelta(user % 3 - 1))
        for user, movie, stars, day in rows[::5]
    ]
    return [
        (event_id, *rating, sent_at)
        for event_id, sent_at, *rating in _to_event_log(rows + _invalid_ratings())
    ]


def _session_ratings() -> list[tuple]:
    ratings = generate_synthetic_ratings(range(30), MOVIE_IDS, [1, 2, 3, 6, 45], seed=3)
    rows = [
        (session, movie, max(stars - movie % 2 / 2, 1.0), LOG_START)
        for session, movie, stars, _ in ratings
    ]
    without_neighbours = [
        (40, UNKNOWN_MOVIE, 5.0),
        (41, UNKNOWN_MOVIE, 1.0),
        (42, LONELY_MOVIE, 4.0),
    ]
    only_dislikes = [(43, movie, 1.5) for movie in (3, 9, 12)]
    invalid = [(44, None, 4.0), (44, 3, None), (44, 3, 0.5), (44, 3, float("nan"))]
    rows += [(*row, LOG_START) for row in without_neighbours + only_dislikes + invalid]
    rows += [
        (session, movie, 2.0, rated_at + timedelta(movie % 4 - 1))
        for session, movie, _, rated_at in rows[:200:9]
    ]
    all_movies_rated = [
        (45, movie, 4.0, LOG_START) for movie in [*MOVIE_IDS, LONELY_MOVIE]
    ]
    return all_movies_rated[:3] + rows + all_movies_rated[3:]


def _rating_lines() -> list[tuple]:
    ratings = generate_synthetic_ratings(
        range(100, 160), MOVIE_IDS[:25], [2, 4, 8, 15], seed=4
    )
    blocks = [
        [
            f"{movie_id}:",
            *(
                f"{user},{stars},{day}"
                for user, movie, stars, day in ratings
                if movie == movie_id
            ),
        ]
        for movie_id in MOVIE_IDS[:26]
    ]
    files = {
        **RATING_FILES,
        "bulk_1.txt": sum(blocks[::2], []),
        "bulk_2.txt": sum(blocks[1::2], []),
    }
    return [
        (name, 5000 * line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines)
    ][::-1]


def build_edge_case_rows() -> dict[str, list[tuple]]:
    catalogue_ids = [*MOVIE_IDS[:-3], LONELY_MOVIE, UNRATED_MOVIE, 1]
    titles = EDGE_CASE_TITLES + [
        f"Feature {movie}" for movie in catalogue_ids[len(EDGE_CASE_TITLES) :]
    ]
    request_users = [
        *USER_IDS[:50],
        USER_IDS[-1],
        DUPLICATE_USERS[-1],
        LONELY_USER,
        UNKNOWN_USER,
        None,
    ]
    models = [
        "hybrid",
        "svd",
        "user_cf",
        "item_cf",
        None,
        "USER_CF",
        " svd",
        "",
        "other",
    ]
    k_values = [None, 10, 3, 1, 0, -1, 5000, 2**31 - 1]
    queries = [
        *EDGE_CASE_TITLES,
        "night, again",
        "ÉLAN",
        "feature",
        "e",
        "%",
        "_",
        "\\",
        ".",
        " ",
        "🎬",
        "Feature 900",
        None,
    ]
    request_movies = [
        *MOVIE_IDS[::9],
        LONELY_MOVIE,
        UNRATED_MOVIE,
        UNKNOWN_MOVIE,
        HOT_MOVIE,
        None,
    ]
    return {
        "ratings": _ratings(),
        "movies": [
            (movie, None if movie % 4 else 1990, title)
            for movie, title in zip(catalogue_ids, titles)
        ],
        "rating_lines": _rating_lines(),
        "title_lines": [
            (line_no, line.encode("iso-8859-1"))
            for line_no, line in enumerate(TITLE_LINES)
        ][::-1],
        "rating_feed": _rating_feed(),
        "session_ratings": _session_ratings(),
        "session_posts": _to_event_log([(body,) for body in POST_BODIES]),
        "recommend_requests": _to_event_log(
            [
                (user, models[n % 9], k_values[n % 8])
                for n, user in enumerate(request_users * 4)
            ]
        ),
        "pair_requests": _to_event_log(
            [(user, movie) for user in request_users for movie in request_movies]
        ),
        "title_requests": _to_event_log(
            [
                (query, k)
                for query in [*queries, "Feature 901", "long " * 400]
                for k in k_values
            ]
        ),
    }


def write_part(folder: Path, table: str, rows: list[tuple], part: int = 0) -> None:
    """Write one Parquet part file to an input table."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table]))
    (folder / f"{table}.parquet").mkdir(exist_ok=True, parents=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(arrow_table, folder / f"{table}.parquet" / f"part-{part}.parquet")


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables. Tables missing from `rows_by_table` are written empty."""
    for table in INPUT_TABLES:
        write_part(folder, table, rows_by_table.get(table, []))
    return str(folder)
