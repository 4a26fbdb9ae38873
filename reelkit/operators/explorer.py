"""Catalog explorer queries: facets, search, top-N lists, KPIs and histograms.

A selection is a row of ``(request_id, genre, year_lo, year_hi, title_query, top_n)``, where null
means the default. Any number of selections are evaluated together in a single scan of the catalog.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit import schemas
from reelkit.functions.expressions import constant_expr, string_literal
from reelkit.operators.frames import (
    is_broadcastable,
    materialize_if_needed,
    create_small_df,
)
from reelkit.operators.joins import join_lookup
from reelkit.operators.ordering import top_per_large_group, number_rows
from reelkit.operators.sentiment import SCORE_SCALE, to_fixed_point

KNOWN_COLUMNS = (
    "item_id",
    "nf_title",
    "nf_description",
    "main_cat",
    "release_year",
    "mood",
    "compound",
    "cluster",
)
UNKNOWN_CATEGORY = "Unknown"
DEFAULT_YEAR_RANGE = (0, 3000)
SHORTEST_LIST = 10
DEFAULT_LIST = 50
LONGEST_LIST = 500
MAX_BINS = 20

_MAX_LITERAL_PATTERNS = 100
_BIN_WIDTHS = [factor * 10**power for power in range(12) for factor in (1, 2, 5)]


def build_explorer_base(titles: DataFrame) -> DataFrame:
    """Select the explorer's columns, drop null titles, and fill null years with 0 and categories with 'Unknown'."""
    if "main_cat" not in titles.columns:
        raise ValueError(
            f"The explorer needs a main_cat column for its genre filter, but got {titles.columns}"
        )
    base = titles.select(*(name for name in KNOWN_COLUMNS if name in titles.columns))
    if "nf_title" in base.columns:
        base = base.filter(F.col("nf_title").isNotNull())
    defaults = {"main_cat": UNKNOWN_CATEGORY, "release_year": 0}
    return base.fillna(
        {name: value for name, value in defaults.items() if name in base.columns}
    )


def sort_catalog(base: DataFrame) -> DataFrame:
    """Add a zero-based ``sort_position``, ordered by category, year and sentiment."""
    sort_keys = ("main_cat", "release_year", "compound", "nf_title", "item_id")
    return number_rows(
        base,
        "sort_position",
        [F.asc_nulls_last(name) for name in sort_keys if name in base.columns],
    )


def genre_facets(base: DataFrame) -> DataFrame:
    """Return ``(main_cat, list_rank, n_titles)``, ranked alphabetically. Only the small aggregate is sorted."""
    counts = base.groupBy("main_cat").agg(F.count("*").alias("n_titles"))
    return counts.select(
        "main_cat",
        F.row_number().over(Window.orderBy("main_cat")).alias("list_rank"),
        "n_titles",
    )


def year_bounds(base: DataFrame) -> DataFrame:
    """Return one ``(year_lo, year_hi)`` row with the range of positive years, or the default if there are none."""
    return base.agg(*_year_bounds(base))


def build_selection(
    spark: SparkSession,
    genre: str | None = None,
    year_range: tuple[int | None, int | None] = (None, None),
    query: str | None = None,
    top_n: int | None = None,
) -> DataFrame:
    """Build a single selection. The default arguments give the explorer's initial selection."""
    row = dict(
        request_id=0,
        genre=genre,
        year_lo=year_range[0],
        year_hi=year_range[1],
        title_query=query,
        top_n=top_n,
    )
    return create_small_df(spark, [row], schemas.EXPLORER_REQUESTS)


def resolve_selections(
    requests: DataFrame, titles: DataFrame, literal: bool = False
) -> DataFrame:
    """Apply defaults (the first genre and full year range of ``titles``) and validate the queries.

    A query is a Java regular expression, or plain text if ``literal`` is set. An invalid query matches nothing.
    """
    genre, year_lo, year_hi = titles.agg(
        F.min("main_cat"), *_year_bounds(titles)
    ).first()
    return requests.select(
        "request_id",
        F.coalesce("genre", F.lit(genre)).alias("main_cat"),
        F.coalesce("year_lo", F.lit(year_lo)).alias("year_lo"),
        F.coalesce("year_hi", F.lit(year_hi)).alias("year_hi"),
        _search_pattern("title_query", literal).alias("pattern"),
        F.expr(
            f"least(greatest(coalesce(top_n, {DEFAULT_LIST}), {SHORTEST_LIST}), {LONGEST_LIST}) AS top_n"
        ),
    )


def match_titles(
    base: DataFrame,
    selections: DataFrame,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the titles matching each resolved selection, with its ``request_id`` and ``top_n``.

    A title must match the genre, year range and case-insensitive query. ``enrich`` adds expensive columns, such as
    scores, once per title. If the selections are small enough to broadcast, only matching titles are enriched.
    """
    selections = materialize_if_needed(selections)
    in_range = (
        f"{_column_or_default(base, 'release_year', '0')} BETWEEN year_lo AND year_hi"
    )
    is_match = F.expr(
        f"{in_range} AND {_title_match_sql(_column_or_default(base, 'nf_title', 'NULL'), selections)}"
    )
    if enrich and is_broadcastable(selections):
        broadcast_selections = F.broadcast(
            selections.withColumnRenamed("main_cat", "genre")
        )
        base = base.join(
            broadcast_selections, F.expr("main_cat = genre") & is_match, "left_semi"
        )
    base = enrich(base) if enrich else base
    return (
        join_lookup(base, selections, "main_cat")
        .filter(is_match)
        .select("request_id", "top_n", *base.columns)
    )


def top_by_intensity(matches: DataFrame) -> DataFrame:
    """Return the ``top_n`` titles per selection by absolute sentiment, then newest year, with ``list_rank``."""
    intensity = F.expr(
        f"zeroifnull(abs({_column_or_default(matches, 'compound', '0D')}))"
    )
    tie_breakers = (
        F.asc_nulls_last(name)
        for name in ("compound", "nf_title", "item_id")
        if name in matches.columns
    )
    order = [
        F.desc(intensity),
        F.desc(F.expr(_column_or_default(matches, "release_year", "int(0)"))),
        *tie_breakers,
    ]
    ranked = top_per_large_group(
        matches, ["request_id"], order, LONGEST_LIST, "list_rank"
    )
    return ranked.filter("list_rank <= top_n").drop("top_n")


def compute_selection_kpis(top: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute KPIs for every selection, using only its top-N titles."""
    kpis = top.groupBy("request_id").agg(
        *(agg_expr.alias(name) for name, agg_expr in _kpi_aggregates(top).items())
    )
    return (
        requests.select("request_id")
        .join(kpis, "request_id", "left")
        .fillna(0, ["n_rows"])
    )


def build_page(
    base: DataFrame, requests: DataFrame, literal: bool = False
) -> DataFrame:
    """Return the top-N titles for each selection, with ``genre_size`` and the KPIs on every row."""
    top = top_by_intensity(
        match_titles(base, resolve_selections(requests, base, literal))
    )
    kpis = {
        name: agg_expr.over(Window.partitionBy("request_id"))
        for name, agg_expr in _kpi_aggregates(top).items()
    }
    return top.withColumns(kpis).join(
        base.groupBy("main_cat").agg(F.count("*").alias("genre_size")), "main_cat"
    )


def sentiment_histogram(top: DataFrame, max_bins: int = MAX_BINS) -> DataFrame:
    """Bin the sentiment scores of the top-N titles into ``(request_id, bin_lo, bin_hi, n_titles)``."""
    bins = _build_histogram(top, to_fixed_point("compound"), max_bins)
    return bins.withColumns(
        {edge: F.col(edge) / SCORE_SCALE for edge in ("bin_lo", "bin_hi")}
    )


def year_histogram(top: DataFrame, max_bins: int = MAX_BINS) -> DataFrame:
    """Bin the positive release years of the top-N titles into ``(request_id, bin_lo, bin_hi, n_titles)``."""
    return _build_histogram(top, _positive_year(top).cast("bigint"), max_bins)


def _build_histogram(top: DataFrame, integer_col: Column, max_bins: int) -> DataFrame:
    """Bin at multiples of the smallest width (1, 2 or 5 times a power of ten) that ``max_bins`` allows."""
    value, step = F.col("value"), F.col("step")
    request_window = Window.partitionBy("request_id")
    valid_widths = f"filter({constant_expr(_BIN_WIDTHS, 'array<bigint>')}, width -> width * {max_bins} >= span)"
    bin_lo = value - F.pmod(value, step)
    return (
        top.select("request_id", integer_col.alias("value"))
        .filter(value.isNotNull())
        .withColumn(
            "span",
            F.max(value).over(request_window) - F.min(value).over(request_window),
        )
        .withColumn("step", F.expr(f"{valid_widths}[0]"))
        .groupBy("request_id", bin_lo.alias("bin_lo"), (bin_lo + step).alias("bin_hi"))
        .agg(F.count("*").alias("n_titles"))
    )


def _search_pattern(query: str, literal: bool) -> Column:
    """Build the case-insensitive search regex: empty for a blank query and null for an invalid one."""
    trimmed = rf"regexp_replace(coalesce({query}, ''), r'\A\p{{IsWhite_Space}}+|\p{{IsWhite_Space}}+\z', '')"
    validated = f"try_reflect('java.util.regex.Pattern', '{'quote' if literal else 'compile'}', {trimmed})"
    return F.expr(f"if({trimmed} = '', '', '(?iu)' || {validated})")


def _title_match_sql(title: str, selections: DataFrame) -> str:
    """Build a SQL predicate that tests a title against its row's ``pattern``.

    Spark recompiles a non-literal regex for every row, so as many patterns as practical are inlined as literals.
    """
    patterns = selections.select("pattern").take(_MAX_LITERAL_PATTERNS)
    pattern_literals = sorted(
        {string_literal(row.pattern) for row in patterns if row.pattern}
    )
    cases = "".join(
        f" WHEN {pattern} THEN {title} RLIKE {pattern}" for pattern in pattern_literals
    )
    return f"CASE pattern WHEN '' THEN true{cases} ELSE {title} RLIKE pattern END"


def _kpi_aggregates(top: DataFrame) -> dict[str, Column]:
    return {
        "n_rows": F.count("*"),
        "avg_sentiment": F.expr(
            f"avg({_column_or_default(top, 'compound', 'double(NULL)')})"
        ),
        "newest_year": F.max(_positive_year(top)),
    }


def _year_bounds(base: DataFrame) -> list[Column]:
    year, (default_lo, default_hi) = _positive_year(base), map(
        F.lit, DEFAULT_YEAR_RANGE
    )
    return [
        F.coalesce(F.min(year), default_lo).alias("year_lo"),
        F.coalesce(F.max(year), default_hi).alias("year_hi"),
    ]


def _positive_year(df: DataFrame) -> Column:
    year = _column_or_default(df, "release_year", "0")
    return F.expr(f"if({year} > 0, {year}, NULL)")


def _column_or_default(df: DataFrame, name: str, default_sql: str) -> str:
    """Return the column name if it exists in ``df``, otherwise ``default_sql``."""
    return name if name in df.columns else default_sql
