"""Tests for record linkage, using hand-built catalogs and brute-force references for its two search algorithms."""

from collections import Counter
from datetime import date
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from reelkit.operators import fuzzy, linkage
from reelkit.operators.audience import propagate_moods
from reelkit.operators.components import connected_components, group_linked_titles
from reelkit.operators.ratings import unify_ratings
from reelkit.operators.twins import CompactBridge, bridge_counts
from tests.support import create_arrow_table, create_df, collect_sorted_rows

ML_MOVIES = [
    (1, "Harbor (1995)"),
    (2, "Harbor (2010)"),
    (3, "Lantern"),
    (4, "Orchard, The (1980)"),
    (5, "海 (2000)"),
]
NF_TITLES = [
    (10, 1995, "The Harbor"),
    (11, 1996, "HARBOR!"),
    (12, None, "Lantern"),
    (13, 1980, "The Orchard"),
    (14, 2000, "山"),
]


def create_catalog_dfs(spark, nf_rows=NF_TITLES, ml_rows=ML_MOVIES):
    return (
        create_df(
            spark, "nf_movie_id bigint, nf_release_year int, nf_title string", *nf_rows
        ),
        create_df(spark, "movie_id bigint, title string", *ml_rows),
    )


def test_unify_ratings_emits_one_row_per_pair_and_drops_unmatched(spark):
    bridge_df = linkage.bridge_titles(*create_catalog_dfs(spark))
    assert collect_sorted_rows(bridge_df.select(*linkage.PAIR_KEYS)) == [
        (10, 1),
        (11, 1),
        (11, 2),
        (12, 3),
    ]
    ml_df = create_df(
        spark,
        "user_id bigint, movie_id bigint, rating double, epoch_s bigint",
        (7, 1, 4.5, 60),
        (7, 4, 1.0, 60),
    )
    nf_df = create_df(
        spark,
        "nf_movie_id bigint, user_id bigint, rating int, rated_on date",
        (11, None, 3, date(1970, 1, 2)),
    )
    unified_df = unify_ratings(ml_df, nf_df, bridge_df).selectExpr(
        "* EXCEPT (event_ts)", "unix_seconds(event_ts)"
    )
    assert collect_sorted_rows(unified_df) == [
        ("ml", 7, 1, 10, 4.5, 60),
        ("ml", 7, 1, 11, 4.5, 60),
        ("nf", None, 1, 11, 3.0, 86_400),
        ("nf", None, 2, 11, 3.0, 86_400),
    ]


def test_strict_match_on_any_title_excludes_fallback_matches(spark):
    nf_rows = [
        (10, 1995, "Harbor"),
        (10, None, "Lantern"),
        (11, None, "Lantern"),
        (11, 1999, "Lantern"),
        (11, 1950, "lantern"),
    ]
    assert collect_sorted_rows(
        linkage.bridge_titles(*create_catalog_dfs(spark, nf_rows))
    ) == [
        (10, 1, "Harbor", 1995, "Harbor (1995)", 1995, "harbor"),
        (11, 3, "Lantern", 1999, "Lantern", None, "lantern"),
    ]


@pytest.mark.parametrize("crowded_above", [1_000, 2, 0])
def test_edit_distance_matches_equal_brute_force(spark, crowded_above):
    rng = Random(3)
    base_titles = [
        "".join(rng.choices("abc", k=length))
        for length in (9, 10, 11, 12, 13, 14, 23, 60)
    ] + ["a" * 12]

    def generate_misspelled_title():
        """Return a random (year, title) pair with up to three typos in the title."""
        letters = list(rng.choice(base_titles))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(letters) + 1)
            letters[position : position + rng.randrange(2)] = rng.choices(
                "abc", k=rng.randrange(2)
            )
        return rng.choice([1995, 1995, 1995, 2010]), "".join(letters)

    schema = "year int, title_key string"
    probes, targets = (
        create_arrow_table(
            schema, sorted({generate_misspelled_title() for _ in range(400)})
        )
        for _ in range(2)
    )
    expected = duckdb.sql(
        "SELECT year, p.title_key, t.title_key, levenshtein(p.title_key, t.title_key) AS edits "
        "FROM probes p JOIN targets t USING (year) WHERE edits <= 2"
    ).fetchall()
    matches_df = fuzzy.match_by_edit_distance(
        spark.createDataFrame(probes), spark.createDataFrame(targets), crowded_above
    )
    assert len(expected) > 500
    assert collect_sorted_rows(matches_df) == sorted(expected)


@pytest.mark.parametrize(
    "n_probes, n_targets", [(1_000, 1_000), (3, 1_000), (1_000, 3)]
)
def test_blocking_bounds_key_count_and_block_size_for_long_shared_prefix(
    spark, n_probes, n_targets
):
    series_name = "".join(Random(4).choices("abcdefgh", k=600))

    def create_episodes_df(count):
        return spark.range(count).selectExpr(
            "1995 AS year", f"'{series_name}' || (1000000 + id * 7919) AS title_key"
        )

    keys_df = fuzzy.build_blocking_keys(
        create_episodes_df(n_probes), create_episodes_df(n_targets)
    )
    assert (
        keys_df.groupBy("title_key", "is_probe")
        .count()
        .groupBy()
        .max("count")
        .first()[0]
        < 200
    )
    assert (
        keys_df.filter("is_probe <> mostly_probes")
        .groupBy("key")
        .count()
        .groupBy()
        .max("count")
        .first()[0]
        <= 128
    )


def test_groups_shared_title_without_materializing_all_pairs(spark):
    ids_df = spark.range(50_000)
    groups_df = group_linked_titles(
        ids_df.selectExpr(
            "id AS nf_movie_id", "1995 AS nf_release_year", "'Harbor' AS nf_title"
        ),
        ids_df.selectExpr("id + 7 AS movie_id", "'Harbor (1995)' AS title"),
        ids_df.selectExpr(
            "id AS item_id", "int(NULL) AS release_year", "'The Harbor' AS nf_title"
        ),
    )
    assert collect_sorted_rows(groups_df.groupBy("group_id", "group_size").count()) == [
        (7, 150_000, 150_000)
    ]


def test_compact_bridge_counts_and_best_matches_equal_full_bridge(spark, no_broadcast):
    rng = Random(6)

    def generate_catalog_rows(years):
        """Generate rows where most movies share a title and year, and IDs often repeat with different values."""
        return [
            (rng.randrange(300), rng.choice([None, *years]), rng.choice("BCDEFb"))
            for _ in range(250)
        ]

    ml_rows = [
        (movie_id, f"{title} ({year})" if year else title)
        for movie_id, year, title in generate_catalog_rows([1990, 1994, 2000])
    ]
    catalog_dfs = create_catalog_dfs(
        spark, generate_catalog_rows([1990, 1992, 1999]), ml_rows
    )
    pairs = linkage.bridge_titles(*catalog_dfs).collect()
    compact_bridge = CompactBridge.of(*catalog_dfs)
    assert compact_bridge.links.count() < len(pairs) / 2
    for key in linkage.PAIR_KEYS:
        assert collect_sorted_rows(compact_bridge.pair_counts(key)) == sorted(
            Counter(pair[key] for pair in pairs).items()
        )

    def get_year_gap(pair):
        return (
            abs(pair.nf_release_year - pair.ml_year)
            if pair.nf_release_year and pair.ml_year
            else None
        )

    worst_first = sorted(
        pairs,
        key=lambda pair: (
            get_year_gap(pair) is None,
            get_year_gap(pair),
            pair.movie_id,
        ),
        reverse=True,
    )
    best_matches = {
        pair.nf_movie_id: (pair.nf_movie_id, pair.movie_id, get_year_gap(pair))
        for pair in worst_first
    }
    assert collect_sorted_rows(
        compact_bridge.best_matches().drop("tier", "n_candidates")
    ) == sorted(best_matches.values())


def test_counts_pairs_and_propagates_moods_without_materializing_all_pairs(spark):
    ids_df = spark.range(100_000)
    nf_df = ids_df.selectExpr(
        "id AS nf_movie_id",
        "int(1995 + id % 2) AS nf_release_year",
        "'Harbor' AS nf_title",
    )
    ml_df = ids_df.selectExpr(
        "id AS movie_id", "if(id % 4 = 3, 'Harbor (1995)', 'Harbor (2010)') AS title"
    )
    assert collect_sorted_rows(bridge_counts(nf_df, ml_df)) == [
        (100_000, 100_000, 6_250_000_000, 1_250_000_000, 5_000_000_000)
    ]
    match_counts_df = (
        CompactBridge.of(nf_df, ml_df)
        .best_matches()
        .groupBy("movie_id", "tier", "n_candidates")
        .count()
    )
    assert collect_sorted_rows(match_counts_df) == [
        (3, "fallback", 100_000, 50_000),
        (3, "strict", 25_000, 50_000),
    ]
    mood_dfs = propagate_moods(
        nf_df,
        ml_df,
        ml_df.select("movie_id", F.expr("if(movie_id % 4 = 3, 1, 2) AS moods")),
    )
    mood_counts = [collect_sorted_rows(df.groupBy("moods").count()) for df in mood_dfs]
    assert mood_counts == [[(1, 25_000), (2, 75_000)], [(1, 50_000), (3, 50_000)]]


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    nodes = Random(5).sample(range(-500, 500), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (900, 900),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(
                create_df(spark, "a bigint, b bigint", *edges, *edges[:5])
            )
        )
        == expected
    )
