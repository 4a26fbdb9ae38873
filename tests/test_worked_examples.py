"""Test queries against hand-computed results on a small synthetic dataset with deliberately malformed rows."""

import math
import statistics
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelkit import schemas
from reelkit.operators.audience import top_rated_by_mood
from reelkit.queries import all_queries
from tests.support import (
    create_arrow_table,
    assert_same_table,
    create_df,
    collect_sorted_rows,
    run_queries_concurrently,
)

# The last second of 2017 and the first of 2018, as raw epoch strings and timestamps, and their months.
EVE, NEW = "1514764799", "1514764800"
EVE_TS = datetime(2017, 12, 31, 23, 59, 59, tzinfo=UTC)
NEW_TS = datetime(2018, 1, 1, tzinfo=UTC)
EVE_DAY = datetime(2017, 12, 31, tzinfo=UTC)
DECEMBER = date(2017, 12, 1)
JANUARY = date(2018, 1, 1)

# In isolation, these words have sentiment scores of 0.4588, 0.25, -0.4588 and 0.05.
LEXICON = [
    ("good", 2.0, None),
    ("calm", 1.0, None),
    ("grim", -2.0, None),
    ("okay", 0.1939, None),
]
LEXICON += [("not", None, "negator")]

ML_MOVIES = [
    ("1", "Harbor (1995)", "Drama|Drama|"),
    ("1", "Harbor (1995)", "drama"),
    ("2", "Harbor (2005)", "Drama"),
    ("3", "Lantern", None),
    ("4", "Meadow (1980)", "(no genres listed)"),
    ("5", "Meadow (2010)", "Drama"),
    ("6", "Orchard, The (1990)", None),
    ("7", "Café (2000)", None),
    ("8", "海 (2000)", None),
    ("x", "Nowhere (2000)", None),
]
# Bridge pairs (NF-ML): 10-1 and 13-4 are strict matches; 11-1, 11-2 and 12-3 are title-only fallback matches.
NF_TITLES = [
    "10,1995,The Harbor",
    "11,2000,HARBOR",
    "12,1970,Lantern",
    "13,1980,Meadow",
    "14,1990,The Orchard",
    "15,2001,Cafe",
    "16,2000,Nowhere",
]
ML_RATINGS = [
    ("7", "1", "5", EVE),
    ("7", "1", "2", NEW),
    ("7", "1", "3", NEW),
    ("7", "1", "3", NEW),
    ("7", "4", "3", EVE),
    ("8", "1", "1", NEW),
    ("8", "3", "10", NEW),
    ("8", "3", "n/a", NEW),
    ("guest", "1", "4", NEW),
    ("9", "5", "2", None),
    ("9", " ", "", NEW),
]
NF_LINES = [
    "7,5,2017-12-31",
    "10:",
    "7,4,2017-12-31",
    "11:",
    "7,2,2018-01-01",
    "9,5,2017-12-31",
]
NF_LINES += ["13:", "9,5,2017-12-31", "14:", "9,x,2018-01-01"]
TAGS = [
    ("7", "1", "calm", "ts=7"),
    ("7", "1", "calm", NEW),
    ("8", "1", "okay", "never"),
    ("8", "1", "plain", None),
    (None, "99", "grim", NEW),
    ("guest", "99", "grim", NEW),
    ("guest", "99", "grim ", NEW),
    ("7", "2", "plain", NEW),
    ("7", "3", None, NEW),
    ("7", None, "good", NEW),
]
# ML movie moods: 1 is Dark and Inspirational, 2 is Dark, and 4 and 5 are Inspirational.
METADATA = [
    (100, "Movie", "Harbor", "good", "Dramas", "1995"),
    (101, "Movie", "Harbor", "Grim, not calm", "Dramas", "unknown"),
    (102, "Movie", "Meadow", "good", "Dramas", "1999"),
    (103, "Movie", "Quay", "good grim good grim", "Dramas", "1990"),
    (104, "Movie", "Reef", "calm", "Dramas", "2011"),
    (105, "Movie", "Shoal", None, "Dramas", "0"),
    (106, "TV Show", "Lantern", "good", "Dramas", ""),
]
REQUESTS = [
    (1, "Drama", 0, None, None, None),
    (2, "Drama", None, 2010, None, None),
    (3, "Drama", 0, 0, None, None),
]

EXPECTED = {
    "latest_ratings": [
        ("ml", 7, 1, 3.0, NEW_TS, 8),
        ("ml", 7, 4, 3.0, EVE_TS, 1),
        ("ml", 8, 1, 1.0, NEW_TS, 2),
        ("ml", 8, 3, 10.0, NEW_TS, 1),
        ("nf", 7, 1, 2.0, NEW_TS, 2),
        ("nf", 7, 2, 2.0, NEW_TS, 1),
        ("nf", 9, 1, 5.0, EVE_DAY, 1),
        ("nf", 9, 2, 5.0, EVE_DAY, 1),
        ("nf", 9, 4, 5.0, EVE_DAY, 1),
    ],
    "movie_rating_summary": [
        (1, 2, 2, 2.75, statistics.stdev([1, 2, 3, 5]), 2.5, EVE_DAY, NEW_TS),
        (2, 0, 2, 3.5, math.sqrt(4.5), 3.5, EVE_DAY, NEW_TS),
        (3, 1, 0, 10.0, None, 10.0, NEW_TS, NEW_TS),
        (4, 1, 1, 4.0, math.sqrt(2), 4.0, EVE_DAY, EVE_TS),
    ],
    "unify_reconciliation": [("ml", 11, 1, 1, 9, 6, 15), ("nf", 6, 1, 1, 4, 2, 6)],
    "source_counts": [(15, 6, 21)],
    # ML movies 1 and 4 both have a mean rating of 3 (zero variance), so correlation is null for strict pairs too.
    "source_agreement": [
        ("strict", 2, 1.5, 1.5, None),
        ("fallback", 1, 0.5, 0.5, None),
    ],
    "genre_rating_stats": [
        ("(no genres listed)", 2017, 1, 1, 3.0),
        ("Drama", 2017, 1, 1, 5.0),
        ("Drama", 2018, 5, 2, 2.6),
        ("drama", 2017, 1, 1, 5.0),
        ("drama", 2018, 5, 2, 2.6),
    ],
    "bridge_counts": [(7, 10, 5, 2, 3)],
    "bridge_best_match": [
        (10, 1, 0, "strict", 1),
        (11, 1, 5, "fallback", 2),
        (12, 3, None, "fallback", 1),
        (13, 4, 0, "strict", 1),
    ],
    "bridge_relaxed_titles": [(14, 6, "strict"), (15, 7, "fallback")],
    "unmatched_titles": [
        ("ml", 5, "other_year", 1),
        ("ml", 6, "no_partner", 0),
        ("ml", 7, "no_partner", 0),
        ("ml", 8, "no_key", 0),
        ("nf", 14, "no_partner", 1),
        ("nf", 15, "no_partner", 0),
        ("nf", 16, "no_partner", 0),
    ],
    "ingest_field_profile": [
        ("ml_ratings", "user_id", 11, 0, 1, 10),
        ("ml_ratings", "movie_id", 11, 0, 1, 10),
        ("ml_ratings", "rating", 11, 1, 1, 9),
        ("ml_ratings", "epoch_s", 11, 1, 0, 10),
        ("ml_movies", "movie_id", 10, 0, 1, 9),
        ("ml_tags", "user_id", 10, 1, 2, 7),
        ("ml_tags", "movie_id", 10, 1, 0, 9),
        ("ml_tags", "epoch_s", 10, 1, 1, 8),
        ("title_metadata", "release_year", 7, 1, 1, 5),
    ],
    # Movie 1 scores exactly at the Positive threshold.
    "tag_moods": [
        (1, 3, 2, 0.15, "Positive"),
        (2, 1, 0, 0.0, "Neutral"),
        (99, 2, 2, -0.4588, "Dark"),
    ],
    "mood_driving_words": [
        ("Dark", 1, "calm", 1.0, 1, 1),
        ("Dark", 2, "grim", -2.0, 1, 1),
        ("Inspirational", 1, "good", 2.0, 2, 2),
        ("Neutral", 1, "good", 2.0, 1, 2),
        ("Neutral", 2, "grim", -2.0, 1, 2),
        ("Positive", 1, "calm", 1.0, 1, 1),
    ],
    "mood_genre_decades": [
        ("Drama", 1990, "Inspirational", 2, 0.4588, 2 / 3),
        ("Drama", 1990, "Neutral", 1, 0.0, 1 / 3),
        ("Drama", 2010, "Positive", 1, 0.25, 1.0),
    ],
    "mood_rating_trend": [
        ("ml", DECEMBER, "Inspirational", 1, 3.0, 1.0),
        ("ml", JANUARY, "Dark", 2, 2.0, 0.5),
        ("ml", JANUARY, "Inspirational", 2, 2.0, 0.5),
        ("nf", DECEMBER, "Dark", 2, 5.0, 0.5),
        ("nf", DECEMBER, "Inspirational", 2, 5.0, 0.5),
        ("nf", JANUARY, "Dark", 2, 2.0, 2 / 3),
        ("nf", JANUARY, "Inspirational", 1, 2.0, 1 / 3),
    ],
    # Each user's mean ratings tie across moods. Ties break by count for user 7 in both sources, else alphabetically.
    "user_mood_profiles": [
        ("ml", 7, 1, 0, 0, 2, "Inspirational", 3.0),
        ("ml", 8, 1, 0, 0, 1, "Dark", 1.0),
        ("nf", 7, 2, 0, 0, 1, "Dark", 2.0),
        ("nf", 9, 2, 0, 0, 2, "Dark", 5.0),
    ],
    # The mean of the nine latest ratings is 4. Unrated titles and the Dark title with no release year are excluded.
    "rated_mood_playlists": [
        ("Inspirational", 1, 102, "Meadow", 2, (8 + 20 * 4) / 22),
        ("Inspirational", 2, 100, "Harbor", 4, (11 + 20 * 4) / 24),
    ],
    # A 21-year range needs a bin width of 2; a 9-year range uses a bin width of 1.
    "year_histogram": [
        *((1, year, year + 2, 1) for year in (1990, 1994, 1998, 2010)),
        *((2, year, year + 1, 1) for year in (1990, 1995, 1999)),
    ],
}

# The extended dataset adds twelve unmatched Inspirational titles, a Dark title with a release year, and more likes.
EXTRA_METADATA = [
    (200 + n, "Movie", f"Isle {n}", "good", "Dramas", str(2004 - n)) for n in range(12)
]
EXTRA_METADATA += [(300, "Movie", "Lantern", "grim", "Dramas", "1970")]
EXTRA_RATINGS = [
    (user, movie, "4", EVE)
    for user, movies in (("20", "124"), ("21", "14"))
    for movie in movies
]
EXTRA_RATINGS += [("20", "3", "4", NEW), ("21", "2", "3.5", NEW)]
EXTRA_EXPECTED = {
    "personal_mood_playlists": [
        *(
            ("ml", user, n + 1, "Inspirational", 200 + n)
            for user in (7, 21)
            for n in range(10)
        ),
        ("nf", 7, 1, "Dark", 300),
        ("nf", 9, 1, "Dark", 300),
    ],
    # Movies 1 and 4 are each liked by three users, two of whom also like movie 2.
    "also_liked_movies": [
        (1, 1, 4, 3, 1.0),
        (1, 2, 2, 2, 2 / math.sqrt(6)),
        (2, 1, 1, 2, 2 / math.sqrt(6)),
        (2, 2, 4, 2, 2 / math.sqrt(6)),
        (4, 1, 1, 3, 1.0),
        (4, 2, 2, 2, 2 / math.sqrt(6)),
    ],
    # Only user 20 has a profile and a held-out like. That title had no prior ratings; the user had rated all the rest.
    "playlist_backtest": [
        ("sentiment", "ml", 1, 1, 1, 1.0, 1.0),
        ("rated", "ml", 1, 0, 0, 0.0, 0.0),
        ("popular", "ml", 1, 0, 0, 0.0, 0.0),
    ],
}


def write_example(data_dir, ml_ratings, metadata):
    tables = {
        "ml_ratings": (schemas.ML_RATINGS, ml_ratings),
        "ml_movies": (schemas.ML_MOVIES, ML_MOVIES),
        "ml_tags": (schemas.ML_TAGS, TAGS),
        "nf_titles_csv": (
            schemas.NF_TITLE_RECORDS,
            [("titles", *record) for record in enumerate(NF_TITLES, 1)],
        ),
        "nf_rating_lines": (
            schemas.NF_RATING_LINES,
            [("ratings", *line) for line in enumerate(NF_LINES, 1)],
        ),
        "title_metadata": (schemas.TITLE_METADATA, metadata),
        "sentiment_lexicon": (schemas.SENTIMENT_LEXICON, LEXICON),
        "explorer_requests": (schemas.EXPLORER_REQUESTS, REQUESTS),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(create_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_queries(query_names, *table_rows):
        data_dir = write_example(tmp_path_factory.mktemp("example"), *table_rows)
        return run_queries_concurrently(
            spark, {name: all_queries()[name] for name in query_names}, data_dir
        )

    return run_queries(EXPECTED, ML_RATINGS, METADATA) | run_queries(
        EXTRA_EXPECTED, ML_RATINGS + EXTRA_RATINGS, METADATA + EXTRA_METADATA
    )


@pytest.mark.parametrize("name", EXPECTED | EXTRA_EXPECTED)
def test_query_returns_expected_rows(results, name):
    actual = results[name].result()
    expected_rows = (EXPECTED | EXTRA_EXPECTED)[name]
    expected = pa.Table.from_pylist(
        [dict(zip(actual.column_names, row, strict=True)) for row in expected_rows],
        actual.schema,
    )
    assert_same_table(actual, expected)


def test_top_rated_by_mood_breaks_ties_by_most_ratings_then_lowest_id(spark):
    rows = [(3, 1, 4.0), (2, 1, 4.0), (9, 5, 4.0), (1, 9, 3.9)]
    rated_df = create_df(spark, "item_id bigint, n_ratings bigint, score double", *rows)
    ranked_df = top_rated_by_mood(
        rated_df.selectExpr("*", "'Dark' AS mood", "'Harbor' AS nf_title"), n=3
    )
    assert collect_sorted_rows(ranked_df.select("rank_in_mood", "item_id")) == [
        (1, 9),
        (2, 2),
        (3, 3),
    ]
