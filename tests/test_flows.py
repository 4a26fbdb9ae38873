"""End-to-end tests for the batch flows and CLI, from raw files to warehouse tables."""

import re
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from reelkit import schemas, tables
from reelkit.cli import main
from reelkit.operators import kmeans
from reelkit.plans.everything import (
    CountingWarehouse,
    build_warehouse,
    count_output_rows,
)
from reelkit.plans.flow import Flow, Stage
from reelkit.plans.playlists import build_playlists_flow, run_playlists
from reelkit.plans.ratings import RATINGS_FLOW, run_ratings, unify
from reelkit.sources.files import RawFiles
from reelkit.sources.warehouse import Table
from tests.support import (
    create_arrow_table,
    assert_same_table,
    create_df,
    collect_sorted_rows,
    write_files,
)

# Synthetic exports with a few intentionally malformed values.
EXPORTS = {
    "ml/ratings.csv": "userId,movieId,rating,timestamp\n7,1,4.5,60\n7,3,n/a,60\n8,9,2,60\n",
    "ml/movies.csv": (
        "movieId,title,genres\n1,Joyful Harbor (1995),Drama\n2,Joyful Harbor (2010),Drama\n3,Grim Lantern,Horror\n"
        '4,"Grim Orchard, The (1980)",Horror\n4,"Grim Orchard, The (1980)",Horror\n,Meadow (2001),\n'
    ),
    "ml/tags.csv": "userId,movieId,tag,timestamp\n7,1,calm,60\n",
    "nf/movie_titles.csv": "10,1996,JOYFUL HARBOR\n11,NULL,Grim Lantern\n",
    "nf/combined_data_1.txt": "10:\n5,3,2004-01-02\n12:\n6,9,2004-01-03\n",
    "lexicon/words.csv": "token,valence,modifier_kind\njoyful,2.9,\ngrim,-2.7,\n",
}
FIRST = Table("first")
SECOND = Table("second")
ASIDE = Table("aside")


def build_test_flow(spark, failing_table=None):
    def build_stage(table, input_tables=()):
        def write_table(_, warehouse):
            if table == failing_table:
                raise RuntimeError("stopped")
            warehouse.replace(table, spark.range(1, numPartitions=1))

        return Stage(table.name, write_table, [table], input_tables)

    return Flow(
        "toy", [build_stage(FIRST), build_stage(ASIDE), build_stage(SECOND, [FIRST])]
    )


@pytest.fixture
def exports(tmp_path):
    return write_files(tmp_path / "exports", EXPORTS)


@pytest.fixture
def run(spark, exports, warehouse, capsys):
    """Provide a function that runs a CLI command against the test exports and warehouse and returns its stdout."""

    def run_command(name, *options):
        input_args = [] if name in ("verify", "explore") else ["--input", exports]
        main([name, *options, *input_args, "--warehouse", warehouse.root], spark)
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "failing, unfinished", [(ASIDE, ["aside"]), (FIRST, ["first", "second"])]
)
def test_resume_skips_only_stages_completed_by_interrupted_run(
    spark, warehouse, failing, unfinished
):
    assert build_test_flow(spark).run(None, warehouse, resume=True) == [
        "first",
        "aside",
        "second",
    ]
    with pytest.raises(RuntimeError, match="stopped"):
        build_test_flow(spark, failing).run(None, warehouse)
    assert build_test_flow(spark).run(None, warehouse, resume=True) == unfinished
    assert build_test_flow(spark).run(None, warehouse, resume=True) == []


def test_resume_rebuilds_incomplete_table_and_downstream_tables(spark, warehouse):
    build_test_flow(spark).run(None, warehouse)
    Path(warehouse.path(FIRST), "_SUCCESS").unlink()
    assert build_test_flow(spark).run(None, warehouse, resume=True) == [
        "first",
        "second",
    ]


def test_flow_can_be_pruned_to_target_table(spark):
    assert [
        stage.name for stage in build_test_flow(spark).leading_to(SECOND).stages
    ] == ["first", "second"]
    with pytest.raises(ValueError, match="first"):
        build_test_flow(spark).stage("third")


def test_ratings_flow_full_load_and_incremental_merge(
    spark, tmp_path, exports, warehouse, run
):
    assert dict(run_ratings(spark, exports, warehouse.root).collect()) == {
        "ml_ratings_etl": 3,
        "ml_movies_etl": 6,
        "ml_tags_etl": 1,
        "nf_titles_ingest": 2,
        "nf_ratings_ingest": 2,
        "bridge_titles": 3,
        "unified_ratings": 4,
        "unified_ml": 2,
        "unified_nf": 2,
    }
    assert RATINGS_FLOW.run(RawFiles(spark, exports), warehouse, resume=True) == []

    batch_dir = write_files(
        tmp_path / "delivery",
        {"movies.csv": "id,title,genres\n9,Joyful Harbor (1996),Drama\n"},
    )
    run("merge", "movies", batch_dir)
    run("ratings", "--stage", "unified_ratings")
    unified_df = warehouse.read(tables.UNIFIED_RATINGS).select(
        "source", "movie_id", "nf_movie_id"
    )
    assert collect_sorted_rows(unified_df) == [
        ("ml", 3, 11),
        ("ml", 9, 10),
        ("nf", 9, 10),
    ]
    assert unify(None, warehouse) == {"ml_rows": 2, "nf_rows": 1, "total_rows": 3}


def test_build_command_populates_warehouse_and_is_idempotent(warehouse, run):
    first_output = run("build")
    assert re.search(r"unified_ratings\| +ml\| +2\|", first_output) and re.search(
        r"mood_playlists\| +Dark\| +2\|", first_output
    )
    assert (
        run("build") == first_output
        and warehouse.read(tables.CLUSTER_MODEL).count() > 1
    )


def test_build_scans_only_skipped_tables_for_row_counts(spark, exports, warehouse):
    # With no tags and no matching titles between sources, three tables are empty.
    write_files(
        Path(exports),
        {
            "ml/tags.csv": "userId,movieId,tag,timestamp\n",
            "nf/movie_titles.csv": "10,,Salt\n",
        },
    )
    counts_df = build_warehouse(spark, exports, warehouse.root)
    expected = collect_sorted_rows(count_output_rows(warehouse))
    assert not counts_df.inputFiles() and collect_sorted_rows(counts_df) == expected
    assert not {"ml_tags_etl", "bridge_titles", "unified_ratings"} & {
        name for name, _, _ in expected
    }

    Path(warehouse.path(tables.PREDICTIONS), "_SUCCESS").unlink()
    resumed_counts_df = build_warehouse(spark, exports, warehouse.root, resume=True)
    assert resumed_counts_df.inputFiles() and not any(
        tables.PREDICTIONS.name in file for file in resumed_counts_df.inputFiles()
    )
    assert collect_sorted_rows(resumed_counts_df) == expected


@pytest.mark.parametrize("mood", [None, "Wistful"])
def test_row_counts_are_discarded_on_null_or_unknown_group(spark, tmp_path, mood):
    warehouse = CountingWarehouse(spark, str(tmp_path))
    warehouse.replace(
        tables.CLUSTERED, create_df(spark, "mood string", ("Dark",), ("Dark",))
    )
    assert warehouse.counts[tables.CLUSTERED]["Dark"] == 2
    warehouse.replace(
        tables.CLUSTERED, create_df(spark, "mood string", ("Dark",), (mood,))
    )
    assert not warehouse.counts


def test_shared_kmeans_sweep_runs_once_and_matches_separate_sweeps(
    spark, exports, warehouse, monkeypatch
):
    monkeypatch.setattr(kmeans, "sweep", Mock(wraps=kmeans.sweep))
    build_warehouse(spark, exports, warehouse.root)
    assert kmeans.sweep.call_count == 1

    clustering_tables = (tables.CLUSTERED, tables.CLUSTER_MODEL, tables.PREDICTIONS)
    shared_results = [warehouse.read(table).toArrow() for table in clustering_tables]
    inputs = RawFiles(spark, exports)
    for stage_name in ("mood_clustering", "explorer_clustering"):
        build_playlists_flow(inputs).stage(stage_name).run(inputs, warehouse)
    for table, shared_result in zip(clustering_tables, shared_results):
        assert_same_table(shared_result, warehouse.read(table).toArrow())


def test_check_command_quarantines_invalid_ratings(warehouse, run):
    run("check")
    rejected_df = warehouse.read(tables.QUARANTINE).select(
        "source", "reason", "raw_text", "line_no"
    )
    assert collect_sorted_rows(rejected_df) == [
        ("ml", "rating", "7,3,n/a,60", None),
        ("nf", "rating", "6,9,2004-01-03", 4),
    ]
    assert warehouse.read(tables.ACCEPTED_RATINGS).count() == 3
    assert collect_sorted_rows(
        warehouse.read(tables.BLOCK_AUDIT).select("start_line", "is_listed")
    ) == [(1, True), (3, False)]


def test_playlists_flow_and_explorer_work_without_metadata(
    spark, exports, warehouse, run
):
    playlists_df = run_playlists(spark, exports, warehouse.root)
    assert collect_sorted_rows(
        playlists_df.select("mood", "rank_in_mood", "item_id")
    ) == [
        ("Dark", 1, 4),
        ("Dark", 2, 4),
        ("Inspirational", 1, 2),
        ("Inspirational", 2, 1),
        ("Neutral", 1, None),
    ]
    assert warehouse.read(tables.CLUSTER_PLAYLISTS).count() == 5
    run("playlists", "--resume")
    assert "n_titles" in run("verify")
    page = run("explore", "--genre", "Drama", "--from-year", "2000")
    assert "Joyful Harbor (2010)" in page and "Joyful Harbor (1995)" not in page


def test_catalog_prefers_metadata_export_and_merges_revisions(
    spark, tmp_path, exports, warehouse, run
):
    metadata_csv = "id,type,title,description,listed_in,release_year\n1,Movie,Harbor,A grim tale,Dramas,1995\n"
    write_files(Path(exports), {"metadata/titles.csv": metadata_csv})
    inputs = RawFiles(spark, exports)
    assert build_playlists_flow(inputs).leading_to(tables.SCORED_CATALOG).run(
        inputs, warehouse
    ) == ["catalog", "sentiment_scoring"]
    assert warehouse.read(tables.SCORED_CATALOG).first().mood == "Dark"
    revision = create_arrow_table(
        schemas.TITLE_REVISIONS,
        [(1, 0, "Movie", "Harbor", "A joyful tale", None, None)],
    )
    pq.write_table(revision, tmp_path / "revisions.parquet")
    run("merge", "revisions", str(tmp_path / "revisions.parquet"))
    assert warehouse.read(tables.SCORED_CATALOG).first().mood == "Inspirational"


@pytest.mark.parametrize(
    "command, export, table",
    [
        (("merge", "ratings"), "ml/ratings.csv", tables.CURRENT_RATINGS),
        (("stream", "nf-totals"), "nf/combined_data_1.txt", tables.NF_RATING_TOTALS),
    ],
)
def test_cli_applies_incremental_batch(
    tmp_path, warehouse, run, command, export, table
):
    run(*command, write_files(tmp_path / "delivery", {"file": EXPORTS[export]}))
    assert warehouse.read(table).count() == 2


def test_cli_writes_query_result_to_parquet(spark, tmp_path, sample_tables):
    main(
        [
            "query",
            "year_bounds",
            "--tables",
            sample_tables,
            "--output",
            str(tmp_path / "bounds"),
        ],
        spark,
    )
    assert pq.read_table(tmp_path / "bounds").column_names == ["year_lo", "year_hi"]
