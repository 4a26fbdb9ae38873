"""Tests for the raw file readers. The malformed records are synthetic."""

import gzip
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from reelkit.operators import blocks, curate
from reelkit.operators.catalog import catalog_from_metadata
from reelkit.plans.ratings import read_nf_ratings, read_nf_titles
from reelkit.sources.files import FileLayout, RawFiles, read_first_available
from tests.support import collect_sorted_rows, write_files

TITLES_CSV = "1,1999, Café \n2,NULL,Lantern\n3,2001,Salt, Sand\n\n  \nx,2001,Orchard\n5,2001\n".encode(
    "latin-1"
)


def test_quoted_fields_preserve_commas_quotes_backslashes_and_newlines(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "ml/tags.csv": 'userId,movieId,tag,timestamp\n1,x," a ""b"",\nc\\",ts=7\n2,3,,\n'
        },
    )
    assert collect_sorted_rows(
        curate.curate_tags(RawFiles(spark, input_dir).ml_tags())
    ) == [
        (1, None, ' a "b",\nc\\', 7),
        (2, 3, None, None),
    ]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "ratings.csv/a [1].csv": "\ufeffmovieId,userId,rating,timestamp\r\n900,7,4,60\r\n",
        "ratings.csv/b.csv.gz": gzip.compress(
            b'\n,"a,b",Timestamp,rating,user_id,movieId,\n0,x,61,5,8,901,y\n'
        ),
        "ratings.csv/empty.csv": "",
    }
    assert collect_sorted_rows(
        RawFiles(spark, write_files(tmp_path, files)).ml_ratings()
    ) == [
        ("7", "900", "4", "60"),
        ("8", "901", "5", "61"),
    ]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    with pytest.raises(ValueError, match="tags.csv has no column timestamp or epoch_s"):
        RawFiles(
            spark,
            write_files(tmp_path, {"any/tags.csv": "userId,movieId,tag\n1,2,x\n"}),
        ).ml_tags()


def test_csv_is_split_into_partitions_unless_multiline(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 10_000)
    csv_text = "userId,movieId,tag,timestamp\n" + 5_000 * '1,2,"a ""b"", c",60\n'
    for extra_record, n_partitions in (("", 11), ('1,2,"two\nlines",60\n', 1)):
        tags_df = RawFiles(
            spark,
            write_files(
                tmp_path / str(n_partitions), {"tags.csv": csv_text + extra_record}
            ),
        ).ml_tags()
        assert (tags_df.count(), tags_df.rdd.getNumPartitions()) == (
            5_000 + bool(extra_record),
            n_partitions,
        )


def test_metadata_allows_extra_columns_and_missing_id_column(spark, tmp_path):
    csv_text = (
        "type,title,director,release_year,listed_in,description\n"
        + 2 * "Movie,Harbor,Anyone,1999,Dramas,A tale\n"
    )
    metadata_df = RawFiles(
        spark, write_files(tmp_path, {"metadata/all.csv": csv_text})
    ).title_metadata()
    first, second = catalog_from_metadata(metadata_df).collect()
    assert first.item_id != second.item_id and first[1:] == second[1:] == (
        "Harbor",
        "A tale",
        "Dramas",
        1999,
    )


def test_titles_reader_prefers_csv(spark, tmp_path):
    files = {
        "nf/titles.csv": TITLES_CSV + b'6,1980,"Two\n""Lines"", Quoted"\n',
        "nf/titles.txt": "9,1999,Ignored",
    }
    assert collect_sorted_rows(
        read_nf_titles(RawFiles(spark, write_files(tmp_path, files)))
    ) == [
        (None, 2001, "Orchard", "Orchard"),
        (1, 1999, " Café ", "Café"),
        (2, None, "Lantern", "Lantern"),
        (3, 2001, "Salt", "Salt"),
        (5, 2001, None, None),
        (6, 1980, 'Two\n"Lines", Quoted', 'Two\n"Lines", Quoted'),
    ]


def test_titles_reader_falls_back_to_text_when_csv_is_missing(spark, tmp_path):
    assert collect_sorted_rows(
        read_nf_titles(
            RawFiles(spark, write_files(tmp_path, {"nf/titles.txt": TITLES_CSV}))
        )
    ) == [
        (1, 1999, " Café ", "Café"),
        (2, None, "Lantern", "Lantern"),
        (3, 2001, "Salt, Sand", "Salt, Sand"),
    ]


def test_missing_titles_error_lists_both_formats(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=r"titles\*\.csv.*titles\*\.txt"):
        read_nf_titles(RawFiles(spark, str(tmp_path)))


def test_only_missing_file_triggers_fallback():
    def raise_permission_error():
        raise PermissionError

    with pytest.raises(PermissionError):
        read_first_available(raise_permission_error, lambda: pytest.fail("fell back"))


def test_each_export_is_read_from_first_matching_directory(spark, tmp_path):
    primary_dir = write_files(tmp_path / "a", {"nf/titles.csv": "1,1999,Preferred"})
    fallback_dir = write_files(
        tmp_path / "b",
        {"nf/titles.csv": "1,1999,Second", "ml/movies.csv": "id,title,genres\n1,Only,"},
    )
    inputs = RawFiles(spark, [primary_dir, fallback_dir])
    assert read_nf_titles(inputs).first().nf_title == "Preferred"
    assert inputs.ml_movies().first().title == "Only"


def test_metadata_supports_custom_column_names(spark, tmp_path):
    csv_text = "key,year,kind,cast,name,plot,shelf\ns1,1999,Movie,Anyone,Harbor,A tale,Dramas\n7,x,movie,,Lantern,,\n"
    layout = FileLayout(
        title_metadata_columns=["key", "kind", "name", "plot", "shelf", "year"]
    )
    metadata_df = RawFiles(
        spark, write_files(tmp_path, {"metadata/all.csv": csv_text}), layout
    ).title_metadata()
    harbor, lantern = catalog_from_metadata(metadata_df).orderBy("nf_title").collect()
    assert harbor.item_id is not None and harbor[1:] == (
        "Harbor",
        "A tale",
        "Dramas",
        1999,
    )
    assert tuple(lantern) == (7, "Lantern", None, None, None)


def test_reads_lexicon_from_tab_separated_word_list(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"words.txt": "# made up\nGood\t2\t0.5\t[1, 3]\ngood\t1\nno\t-1.2\n"}
    )
    lexicon_df = RawFiles(
        spark, input_dir, FileLayout(sentiment_lexicon="words.txt")
    ).sentiment_lexicon()
    assert collect_sorted_rows(
        lexicon_df.filter(
            "valence IS NOT NULL OR token = 'very' OR modifier_kind IS NULL"
        )
    ) == [
        ("good", 1.5, None),
        ("no", -1.2, "negator"),
        ("very", None, "booster"),
    ]


def test_block_header_applies_to_following_lines_in_same_file(spark, tmp_path):
    files = {
        "nf/rating_blocks_1.txt": (
            f"9,1,2003-05-06\n1:\r\n5,3,2004-01-02\n2:\n3:\n12: x\n{'9' * 20}:\n6,3.5,2005-13-40\n"
        ),
        "nf/rating_blocks_2.txt.gz": gzip.compress(b"7,2\n4:\n\n"),
    }
    inputs = RawFiles(
        spark, write_files(tmp_path, files), FileLayout(nf_ratings="nf/rating_blocks*")
    )
    assert collect_sorted_rows(read_nf_ratings(inputs)) == [
        (None, 7, 2, None),
        (None, 9, 1, date(2003, 5, 6)),
        (1, 5, 3, date(2004, 1, 2)),
        (3, None, None, None),
        (3, 6, None, None),
        (4, None, None, None),
    ]


def test_inconsistent_input_splits_raise_instead_of_dropping_headers(spark, tmp_path):
    lines_df = RawFiles(
        spark, write_files(tmp_path, {"nf/rating_blocks_1.txt": "1:\n5,3,2004-01-02"})
    ).nf_rating_lines()
    nondeterministic_chunk = F.expr("bigint(reflect('java.lang.System', 'nanoTime'))")
    for operator in (blocks.parse_block_ratings, blocks.number_lines):
        with pytest.raises(Exception, match="split the input differently"):
            operator(lines_df.withColumn("chunk", nondeterministic_chunk)).collect()


@pytest.mark.parametrize(
    "split_bytes, broadcast_limit", [(700, "10m"), (700, "-1"), (1 << 20, "10m")]
)
def test_blocks_and_line_numbers_do_not_depend_on_splits(
    spark, tmp_path, set_conf, split_bytes, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng, files, expected = Random(1), {}, []
    for file_index in range(3):
        lines, movie_id = [], None
        for block_size in (20, 0, 1, 400, 3, 60):
            for _ in range(block_size):
                lines.append(f"{len(lines) + 1},{file_index}")
                expected.append((movie_id, len(lines), file_index, None))
            movie_id = rng.randrange(2**62)
            lines.append(f"{movie_id}:")
        files[f"nf/rating_blocks_{file_index}.txt"] = "\n".join(lines)
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    set_conf("spark.sql.files.openCostInBytes", 0)
    set_conf("spark.sql.files.minPartitionNum", 1)
    inputs = RawFiles(spark, write_files(tmp_path, files))
    assert sorted(map(tuple, read_nf_ratings(inputs).collect()), key=str) == sorted(
        expected, key=str
    )
    numbered_df = blocks.assign_movie_ids(blocks.number_lines(inputs.nf_rating_lines()))
    assert collect_sorted_rows(
        numbered_df.select("nf_movie_id", "position", "rating", "rated_on")
    ) == collect_sorted_rows(read_nf_ratings(inputs))
