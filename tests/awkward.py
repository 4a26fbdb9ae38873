"""Synthetic landing tables for tests, with deliberately corrupted values, duplicate keys and skewed movie IDs."""

from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from reelkit import schemas
from tests.support import create_arrow_table

NAN, INFINITY = float("nan"), float("inf")
OVERFLOW_INTEGER = "9" * 20

LEXICON = [
    ("good", 1.9, None),
    ("bad", -1.9, None),
    ("joyful", 2.9, None),
    ("grim", -2.7, None),
    ("calm", 0.7, None),
    ("plain", 0.0, None),
    ("naïve", -1.1, None),
    ("warm-hearted", 1.1, None),
    ("endless", INFINITY, None),
    ("but", 0.3, None),
    ("very", None, "booster"),
    ("remarkably", 0.5, "booster"),
    ("slightly", None, "dampener"),
    ("not", None, "negator"),
    ("isn't", None, "negator"),
    ("no", -0.6, "negator"),
    ("a\\b${env:HOME}'c", 1.0, "unheard-of"),
]
_WORDS = [token for token, _, _ in LEXICON]
_WORDS += [
    "GOOD",
    "BUT",
    "NAÏVE",
    "(grim)",
    "good!",
    "bad!!!",
    "“good”",
    "...",
    "tale",
    "海",
]
_TITLES = [
    "Harbor",
    "The Harbor",
    "Harbor, The",
    "A Lantern",
    "LANTERN!",
    "Café Society Blues",
    "Cafe Society Blues",
    "Thé Dansant",
    "Dansant",
    "Orchard, An",
    "Salt, Sand",
    'The "Long" Winter Road',
    "Theory 9",
    " The  Meadow ",
    "The",
    "?",
    *(f"Voyage to Island {number}" for number in range(12)),
]
_NF_ONLY_TITLES = [
    "An Orchard",
    "Méadow",
    "Voyage to Iland 3",
    "Vovage to Island 44",
    "Long Winter Raod",
    "Nowhere",
]
_GENRES = [
    "Drama",
    "Action|Comedy|Drama",
    "Comedy||Comedy",
    "horror",
    "Sci-Fi",
    "Romance",
    "(no genres listed)",
    "",
    None,
]
_CATEGORIES = [
    "Dramas",
    "Dramas",
    "Horror, Dramas",
    "Comedies",
    "STAND-UP COMEDY",
    "Anime",
    ", Dramas",
    "",
    None,
]
_YEARS = ["1995", "1995", "2010", "1980", "2019"]
_EDGE_CASE_INTEGERS = [
    None,
    "",
    " ",
    "guest",
    " 3\t",
    "+4",
    "-1",
    "007",
    "3.0",
    "1a2",
    "\x013",
    "٣",
    OVERFLOW_INTEGER,
    "500000000001",
]


def write_tables(folder: Path, seed: int = 7, empty: bool = False) -> str:
    """Write all landing tables to ``folder``; with ``empty``, only the small static tables have rows."""
    rng = Random(seed)
    delivery_column = ", delivered_on date"
    generated_tables = {
        "ml_ratings": (schemas.ML_RATINGS + delivery_column, _ml_ratings(rng)),
        "ml_movies": (schemas.ML_MOVIES + delivery_column, _ml_movies(rng)),
        "ml_tags": (schemas.ML_TAGS + delivery_column, _ml_tags(rng)),
        "title_metadata": (
            schemas.TITLE_METADATA,
            [(item_id, *_random_title_fields(rng)) for item_id in range(-2, 160)],
        ),
        "title_revisions": (schemas.TITLE_REVISIONS, _revisions(rng)),
        "nf_titles_csv": (
            schemas.NF_TITLE_RECORDS,
            _split_into_files(rng, _nf_records(rng)),
        ),
        "nf_titles_txt": (
            schemas.NF_TITLE_LINES,
            _split_into_files(rng, _nf_title_lines(rng)),
        ),
        "nf_rating_lines": (
            schemas.NF_RATING_LINES,
            _split_into_files(rng, _nf_rating_lines(rng)),
        ),
    }
    static_tables = {
        "sentiment_lexicon": (schemas.SENTIMENT_LEXICON, LEXICON),
        "start_centres": (
            schemas.CENTRES,
            [
                (9, [1.0, None, NAN, 0.5]),
                (-3, [-0.7, 0.4]),
                (4, [1.0, 0.0, INFINITY, 0.5]),
                (2**40, []),
                (5, [50.0] * 20),
            ],
        ),
        "explorer_requests": (schemas.EXPLORER_REQUESTS, _requests()),
    }
    for name, (schema, rows) in (generated_tables | static_tables).items():
        pq.write_table(
            create_arrow_table(
                schema, [] if empty and name in generated_tables else rows
            ),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _maybe_edge_case(rng: Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _random_id(
    rng: Random, cardinality: int, hot_key_fraction: float = 0.0
) -> str | None:
    return _maybe_edge_case(
        rng,
        "1" if rng.random() < hot_key_fraction else str(rng.randrange(cardinality)),
        _EDGE_CASE_INTEGERS,
    )


def _random_delivery_date(rng: Random) -> date:
    return rng.choice(
        [date(2010, 5, 1), date(2017, 12, 31), date(2018, 1, 1), date(2020, 2, 1)]
    )


def _with_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _random_epoch(rng: Random) -> str | None:
    around_new_year = 1_514_764_800 + rng.choice(
        [-1, 0, 40_000, -40_000, 9_000_000, -90_000_000]
    )
    edge_cases = [
        "0",
        "-12.5",
        "ts=7",
        "-62135596800",
        "-62135596801",
        "253402300799",
        "253402300800",
        "1514764800000",
    ]
    return _maybe_edge_case(rng, str(around_new_year), edge_cases + _EDGE_CASE_INTEGERS)


def _text(rng: Random) -> str | None:
    words = rng.choices(_WORDS, k=rng.choice([1, 2, 3, 5, 8, 40]))
    text = "".join(
        word
        + rng.choice(
            [" ", " ", " ", "\t", "\N{NO-BREAK SPACE}", ", ", "\N{EM SPACE}", "\n"]
        )
        for word in words
    )
    return _maybe_edge_case(
        rng,
        text.rstrip(" "),
        [None, "", " ", text.upper(), "good bad!", 'say "good",\r\nC:\\'],
    )


def _ml_ratings(rng: Random) -> list[tuple]:
    edge_case_ratings = [
        None,
        "",
        "3,5",
        "n/a",
        " 4.0 ",
        "4",
        "-1",
        "10",
        ".5",
        "4.",
        "35e-1",
        "1e999",
        "NaN",
        "1d",
        "0x1p2",
    ]
    rows = [
        (
            _random_id(rng, 25),
            _random_id(rng, 70, 0.33),
            _maybe_edge_case(rng, str(rng.randint(1, 10) / 2), edge_case_ratings),
        )
        + (_random_epoch(rng), _random_delivery_date(rng))
        for _ in range(900)
    ]
    return _with_duplicates(
        rng, [*rows, (None, None, None, None, _random_delivery_date(rng))]
    )


def _ml_movies(rng: Random) -> list[tuple]:
    rows = [("1", "Harbor (1995)", "Drama", date(2019, 1, 1))]
    for _ in range(70):
        name = rng.choice(_TITLES)
        year = rng.choice(_YEARS)
        edge_case_titles = [
            None,
            "",
            name,
            f"{name} (1984) ({year}) cut",
            f"{name}({year})\t",
            f"海 ({year})",
            f"{name}\n({year})",
        ]
        rows.append(
            (
                _random_id(rng, 70),
                _maybe_edge_case(rng, f"{name} ({year})", edge_case_titles),
                rng.choice(_GENRES),
                _random_delivery_date(rng),
            )
        )
    return _with_duplicates(rng, rows)


def _ml_tags(rng: Random) -> list[tuple]:
    rows = [
        (
            _random_id(rng, 5),
            _random_id(rng, 40, 0.33),
            _text(rng),
            _random_epoch(rng),
            _random_delivery_date(rng),
        )
        for _ in range(150)
    ]
    return _with_duplicates(rng, rows)


def _random_title_fields(rng: Random) -> tuple:
    return (
        _maybe_edge_case(rng, "Movie", [None, "MOVIE", " Movie", "TV Show"]),
        _maybe_edge_case(
            rng, rng.choice(_TITLES), [None, "", "海", "Ａ wide", "🎞 reel", "ÉCLAIR"]
        ),
        _text(rng),
        rng.choice(_CATEGORIES),
        _maybe_edge_case(
            rng,
            rng.choice(_YEARS),
            [
                "0",
                "-5",
                "unknown",
                "1999.0",
                " 2001 ",
                "2147483647",
                "2147483648",
                None,
            ],
        ),
    )


def _revisions(rng: Random) -> list[tuple]:
    timestamps = [datetime(2021, month, 1, tzinfo=UTC) for month in (1, 2, 3)]
    return _with_duplicates(
        rng,
        [
            (
                rng.randrange(130, 175),
                rng.choice(timestamps),
                *_random_title_fields(rng),
            )
            for _ in range(120)
        ],
    )


def _random_nf_fields(rng: Random) -> tuple[str, str, str]:
    year = _maybe_edge_case(
        rng,
        rng.choice(_YEARS),
        ["NULL", "19??", "", " 1995", "-2147483648", "2147483648"],
    )
    return (
        (_random_id(rng, 50) or "").replace("٣", "?"),
        year,
        rng.choice(_TITLES + 2 * _NF_ONLY_TITLES),
    )


def _nf_records(rng: Random) -> list[str]:
    records = [
        "1,1995,The Harbor",
        "",
        "  ",
        "5,2001",
        "6,,",
        " ,",
        "7",
        '8,1995,"Two\nLines"',
        '"9","1995",""',
    ]
    for _ in range(55):
        movie_id, year, name = _random_nf_fields(rng)
        escaped = name.replace('"', '""')
        records.append(
            f'{movie_id},{year},"{escaped}"'
            if '"' in name or rng.random() < 0.5
            else f"{movie_id},{year},{name}"
        )
    return _with_duplicates(rng, records)


def _nf_title_lines(rng: Random) -> list[bytes]:
    lines = [
        "",
        "5,2001",
        "6,,",
        "spilled, over, here",
        *(",".join(_random_nf_fields(rng)) for _ in range(40)),
    ]
    return [line.encode("latin-1", "replace") for line in _with_duplicates(rng, lines)]


def _nf_rating_lines(rng: Random) -> list[str]:
    edge_case_dates = [
        "",
        "2019-02-29",
        "2020-02-29",
        "2019-2-3",
        "2019/01/01",
        " 2019-01-01",
        "0000-01-01",
        "0001-01-01",
    ]
    edge_case_lines = [
        "",
        "junk",
        "12: x",
        " 3:",
        f"{OVERFLOW_INTEGER}:",
        "007:",
        "5,x",
        "5,3,2004-01-02,web",
        ",,",
    ]
    lines = []
    for _ in range(700):
        rating = _maybe_edge_case(
            rng, str(rng.randint(1, 5)), ["3.5", "0", "x", "", " 4", "2147483648"]
        )
        rated_on = _maybe_edge_case(
            rng, rng.choice(["2017-12-31", "2018-01-01", "2012-06-15"]), edge_case_dates
        )
        header = f"{1 if rng.random() < 0.33 else rng.randrange(55)}:"
        lines.append(
            header
            if rng.random() < 0.12
            else _maybe_edge_case(
                rng, f"{_random_id(rng, 25) or ''},{rating},{rated_on}", edge_case_lines
            )
        )
    return lines


def _split_into_files(rng: Random, values: list) -> list[tuple]:
    """Assign values round-robin to three files with sparse line numbers, and return the rows in random order."""
    rows = [
        (f"part {index % 3}.txt", 1 + index * 400, value)
        for index, value in enumerate(values)
    ]
    return rng.sample(rows, len(rows))


def _requests() -> list[tuple]:
    request_params = [
        (None, None, None, None, None),
        ("Drama", None, None, None, 0),
        ("Drama", -10, 2000, "", 5000),
        ("General", 0, None, " \t", 12),
        ("General", None, None, "  HARBOR|éclair ", None),
        ("General", None, None, r"\d$", None),
        ("General", None, None, "(unclosed", None),
        ("General", -5, 0, None, None),
        ("Drama", 2010, 1990, None, None),
        ("drama", None, None, None, None),
    ]
    return [(request_id, *params) for request_id, params in enumerate(request_params)]
