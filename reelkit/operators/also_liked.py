"""People-also-liked lists: each movie's exact nearest neighbours by cosine similarity over user likes.

Co-occurrence counts come from a tiled multiplication of the user-movie like matrix with its transpose. Movies are
hashed into blocks, and the task for each pair of blocks (a tile) receives every user's likes in those two blocks as
short lists, which is all it needs to count its movie pairs. As a result, a user sends at most one row to a tile
regardless of how many movies they like, partial counts are never shuffled, and skew from popular movies or very active
users is spread across many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.operators.joins import join_lookup
from reelkit.operators.ordering import top_per_group
from reelkit.operators.ratings import MIN_LIKED_RATING, USER_KEYS
from reelkit.session import shuffle_partitions
from reelkit.sources.scratch import materialize

NUM_NEIGHBOURS = 10
MIN_COMMON_FANS = 2


def find_similar_movies(
    latest_ratings: DataFrame,
    n: int = NUM_NEIGHBOURS,
    min_common_fans: int = MIN_COMMON_FANS,
) -> DataFrame:
    """Return ``(movie_id, neighbour_rank, neighbour_id, n_common, similarity)`` from each user's latest ratings.

    Similarity is the number of common fans (users who like both movies) divided by the geometric mean of the two
    movies' fan counts. Ties are broken by most common fans, then by lowest neighbour id.
    """
    likes = materialize(
        latest_ratings.filter(F.col("rating") >= MIN_LIKED_RATING).select(
            *USER_KEYS, "movie_id"
        )
    )
    fan_counts = (
        likes.groupBy("movie_id")
        .agg(F.count("*").alias("fans"))
        .filter(F.col("fans") >= min_common_fans)
    )
    cooccurrences = (
        _partition_into_tiles(join_lookup(likes, fan_counts, "movie_id"))
        .selectExpr("*", "inline(movies)")
        .selectExpr("*", "inline(coalesce(others, movies)) AS (other_id, other_fans)")
        .filter("others IS NOT NULL OR movie_id < other_id")
        .groupBy("tile", "movie_id", "fans", "other_id", "other_fans")
        .agg(F.count("*").alias("n_common"))
        .filter(F.col("n_common") >= min_common_fans)
    )
    left_cols = "movie_id, fans"
    right_cols = "other_id, other_fans"
    symmetric_pairs = cooccurrences.selectExpr(
        f"stack(2, {left_cols}, {right_cols}, {right_cols}, {left_cols}) AS (movie_id, fans, neighbour_id, its_fans)",
        "n_common",
    )
    # For a given movie, similarity increases with n_common^2 / its_fans. Sort by its integer, then fractional part.
    integer_part = F.expr("n_common * n_common div its_fans")
    fractional_part = F.expr("n_common * n_common % its_fans / its_fans")
    order_by = [
        integer_part.desc(),
        fractional_part.desc(),
        F.desc("n_common"),
        "neighbour_id",
    ]
    ranked = top_per_group(symmetric_pairs, ["movie_id"], order_by, n, "neighbour_rank")
    similarity = "n_common / sqrt(double(fans) * its_fans) AS similarity"
    return ranked.selectExpr(
        "movie_id", "neighbour_rank", "neighbour_id", "n_common", similarity
    )


def _partition_into_tiles(likes: DataFrame) -> DataFrame:
    """Return each user's likes in a tile's two blocks as ``(tile, movies, others)``, with one partition per tile.

    ``others`` is null for diagonal tiles, which pair a block with itself. Each like is replicated up to once per block,
    so the block count is just high enough that no tile exceeds one shuffle partition's share of all movie pairs.
    """
    n_partitions = shuffle_partitions(likes.sparkSession)
    n_blocks = math.ceil(math.sqrt(2 * n_partitions))
    block = F.pmod(F.xxhash64("movie_id"), F.lit(n_blocks)).alias("block")
    # The aggregation and both sides of the self-join reuse this shuffle.
    block_likes = likes.repartition(n_partitions, *USER_KEYS).groupBy(*USER_KEYS, block)
    block_likes = block_likes.agg(
        F.collect_list(F.struct("movie_id", "fans")).alias("movies")
    )
    other_block_likes = block_likes.selectExpr(
        *USER_KEYS, "block AS other_block", "movies AS others"
    )
    tile_expr = "int(other_block * (other_block + 1) div 2 + block) AS tile"
    return (
        block_likes.join(other_block_likes, USER_KEYS)
        .filter("block < other_block OR block = other_block AND size(movies) > 1")
        .selectExpr(
            tile_expr, "movies", "if(block < other_block, others, NULL) AS others"
        )
        .repartitionById(n_blocks * (n_blocks + 1) // 2, "tile")
    )
