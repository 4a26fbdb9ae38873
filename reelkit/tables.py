"""Warehouse table definitions."""

from reelkit.sources.warehouse import Table

ML_RATINGS = Table("curated/ml_ratings")
ML_MOVIES = Table("curated/ml_movies")
ML_TAGS = Table("curated/ml_tags")
NF_TITLES = Table("curated/nf_titles")
NF_RATINGS = Table("curated/nf_ratings")

BRIDGE = Table("ratings/bridge", keys=("nf_movie_id", "movie_id"))
UNIFIED_RATINGS = Table("ratings/unified")
ACCEPTED_RATINGS = Table("ratings/accepted")
QUARANTINE = Table("ratings/quarantine")
BLOCK_AUDIT = Table("ratings/block_audit")
CURRENT_RATINGS = Table(
    "ratings/current", keys=("user_id", "movie_id"), bucketed_by=("user_id",)
)

CATALOG = Table("catalog/titles")
SCORED_CATALOG = Table("catalog/scored", keys=("item_id",), bucketed_by=("item_id",))
APPLIED_REVISIONS = Table(
    "catalog/applied_revisions", keys=("item_id",), bucketed_by=("item_id",)
)
FEATURES = Table("catalog/features")
CLUSTERED = Table("catalog/clustered")
PREDICTIONS = Table("catalog/predictions")

FEATURE_MODEL = Table("models/features")
CLUSTER_MODEL = Table("models/clusters")
CLUSTER_SWEEP = Table("models/cluster_sweep")

MOOD_PLAYLISTS = Table("playlists/by_mood")
CLUSTER_PLAYLISTS = Table("playlists/by_cluster")

LIVE_UNIFIED_RATINGS = Table("live/unified_ratings", appended=True)
LIVE_PREDICTIONS = Table("live/predictions", appended=True)
NF_RATING_TOTALS = Table("live/nf_rating_totals", keys=("nf_movie_id",))
MONTHLY_RATINGS = Table(
    "live/monthly_ratings",
    keys=("movie_id", "month_start"),
    bucketed_by=("month_start",),
)
DISTINCT_RATINGS = Table(
    "live/distinct_ratings",
    keys=("user_id", "movie_id", "rating", "event_ts", "month_start"),
    bucketed_by=("month_start",),
    new_keys=True,
)
MOOD_LEADERS = Table("live/mood_leaders", keys=("bucket", "mood", "rank_in_mood"))
LIVE_MOOD_PLAYLISTS = Table("live/mood_playlists", keys=("mood", "rank_in_mood"))
