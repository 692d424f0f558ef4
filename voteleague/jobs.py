"""Entry points that run one job over a league stored under a root folder.

Each function takes a SparkSession and the folder holding the tables as
``<root>/<table>.parquet`` and returns the job's result as a DataFrame.
Report jobs are lazy; jobs that store tables write under the session's
shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voteleague.plans import enrichment, voting
from voteleague.plans.catalog import REPORTS
from voteleague.plans.refresh import refresh_reports
from voteleague.session import work_dir, written_once
from voteleague.sources import quality
from voteleague.sources.league import League, read_table
from voteleague.sources.schemas import ENRICHED_SUBMISSIONS, EXPORT_TABLES
from voteleague.sources.snapshot import publish_snapshot, snapshot_row_counts
from voteleague.sources.store import ingest_exports as store_exports
from voteleague.sources.store import season_pieces, write_table, write_together
from voteleague.streaming.enrich import start_submission_enrichment
from voteleague.streaming.ingest import read_ingested_votes, start_vote_ingest
from voteleague.streaming.live import (
    live_leaderboard,
    live_round_scores,
    read_daily_vote_counts,
    start_daily_vote_counts,
    start_vote_totals,
)
from voteleague.operators.votes import BY_ROUND, BY_TRACK


def _league(spark: SparkSession, root: str) -> League:
    return League.read(spark, root)


def _report(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job that builds one report over the tables under a folder."""
    def run(spark: SparkSession, root: str) -> DataFrame:
        return REPORTS[name].build(_league(spark, root))

    run.__name__ = run.__qualname__ = name
    return run


leaderboard = _report("leaderboard")
leaderboard_by_round = _report("leaderboard_by_round")
song_popularity = _report("song_popularity")
song_unpopularity = _report("song_unpopularity")
artist_popularity = _report("artist_popularity")
artist_unpopularity = _report("artist_unpopularity")
unvoted_songs = _report("unvoted_songs")
competitor_names = _report("competitor_names")
round_scores = _report("round_scores")
round_winners = _report("round_winners")
round_losers = _report("round_losers")
round_standings = _report("round_standings")
winner_upvotes = _report("winner_upvotes")
winner_downvotes = _report("winner_downvotes")
loser_upvotes = _report("loser_upvotes")
comment_only_votes = _report("comment_only_votes")
cumulative_standings = _report("cumulative_standings")
point_breakdown = _report("point_breakdown")
point_matrix = _report("point_matrix")
point_matrix_scaled = _report("point_matrix_scaled")
voter_submitter_matrix = _report("voter_submitter_matrix")
votes_given = _report("votes_given")
vote_reciprocity = _report("vote_reciprocity")
voter_round_budgets = _report("voter_round_budgets")
voter_participation = _report("voter_participation")
self_votes = _report("self_votes")
position_votes = _report("position_votes")
position_trend = _report("position_trend")
position_trend_band = _report("position_trend_band")
cross_season_position_votes = _report("cross_season_position_votes")
cross_season_trend = _report("cross_season_trend")
submitted_genres = _report("submitted_genres")
voted_genres = _report("voted_genres")
genre_popularity = _report("genre_popularity")
genre_unpopularity = _report("genre_unpopularity")
submitter_genre_sets = _report("submitter_genre_sets")
genre_affinity = _report("genre_affinity")
enrich_votes_with_tags = _report("enrich_votes_with_tags")
enrichment_coverage = _report("enrichment_coverage")
league_overview = _report("league_overview")
daily_vote_activity = _report("daily_vote_activity")
theme_performance = _report("theme_performance")
global_track_popularity = _report("global_track_popularity")
round_turnout = _report("round_turnout")
late_submissions = _report("late_submissions")
resubmitted_tracks = _report("resubmitted_tracks")
track_length_by_round = _report("track_length_by_round")
approx_distinct_tracks = _report("approx_distinct_tracks")
approx_points_quantiles = _report("approx_points_quantiles")
vote_comment_words = _report("vote_comment_words")
submission_comment_words = _report("submission_comment_words")
comment_term_weights = _report("comment_term_weights")
submission_term_weights = _report("submission_term_weights")
comment_collocations = _report("comment_collocations")
genre_similarity = _report("genre_similarity")
taste_similarity = _report("taste_similarity")
competitor_season_summary = _report("competitor_season_summary")
cross_season_competitor_history = _report("cross_season_competitor_history")
competitor_name_variants = _report("competitor_name_variants")
namesake_names = _report("namesake_names")
genre_similarity_lsh = _report("genre_similarity_lsh")
also_liked_tracks = _report("also_liked_tracks")
season_leagues = _report("season_leagues")
competitor_lookback = _report("competitor_lookback")
competitor_ratings = _report("competitor_ratings")
song_catalogue = _report("song_catalogue")


# Jobs that store tables. Each run writes under a new folder of the
# session's shared checkpoint folder and returns what it wrote.


def ingest_exports(spark: SparkSession, root: str) -> DataFrame:
    """Validate the export tables under ``root`` and load them into a new store."""
    tables = {name: read_table(spark, root, name) for name in EXPORT_TABLES}
    return store_exports(tables, work_dir(spark, "store"), work_dir(spark, "quarantine"))


def publish_sql_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Copy the export tables to a snapshot and count their rows through SQL."""
    return snapshot_row_counts(publish_snapshot(spark, root, work_dir(spark, "snapshot")))


def enrich_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Enrich every submission from the lookups, store the result and read it back."""
    return _with_stored_enrichment(spark, root).submissions


def vote_scope_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Store the enriched submissions, then set reports beside themselves with votes matched by round."""
    return REPORTS["vote_scope_comparison"].build(_with_stored_enrichment(spark, root))


def _with_stored_enrichment(spark: SparkSession, root: str) -> League:
    lg = _league(spark, root)
    path = f"{work_dir(spark, 'enriched')}/submissions.parquet"
    write_together(enrichment.enrich_submissions(lg), path, season_pieces(lg.submissions))
    return lg.with_enriched(path)


def dedupe_export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Store submissions and votes without exact repeats; report the copies dropped."""
    lg = _league(spark, root)
    out = work_dir(spark, "deduped")
    tables = {"submissions": lg.submissions, "votes": lg.votes}
    for name, df in tables.items():
        write_together(quality.dedupe_rows(df), f"{out}/{name}.parquet", season_pieces(df))
    return quality.dedupe_report(tables)


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Set aside rows breaking reference or value rules; store clean rows; count per reason."""
    flagged = {name: written_once(df, f"flagged-{name}")
               for name, df in quality.flag_rows(_league(spark, root)).items()}
    out = work_dir(spark, "quarantine")
    for name, df in flagged.items():
        quality.offending_rows(df, name).write.parquet(f"{out}/offending/{name}.parquet")
        write_together(quality.clean_rows(df), f"{out}/clean/{name}.parquet")
    return quality.quarantine_summary(flagged)


def season_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recompute every report for the seasons under ``root`` and write each to its folder.

    Submissions are enriched once; every genre report reads the stored columns.
    """
    return refresh_reports(spark, _with_stored_enrichment(spark, root), work_dir(spark, "reports"))


def voter_submitter_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    """The voter-to-submitter grid of the lowest-numbered season, one column per submitter."""
    lg = _league(spark, root)
    season = lg.votes.agg(F.min("season")).first()[0]
    return voting.voter_submitter_matrix_wide(lg, season)


def store_table(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back."""
    path = work_dir(spark, purpose)
    write_table(df, path)
    return spark.read.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_vote_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the votes into a new store, file by file, then resume once; read the store."""
    base = work_dir(spark, "vote-ingest")
    for _ in range(2):
        _run(start_vote_ingest(spark, root, f"{base}/votes", f"{base}/checkpoint",
                               max_files_per_trigger=1))
    return read_ingested_votes(spark, f"{base}/votes")


def stream_round_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stream the votes into live per-round totals and read the round scores from them."""
    base = work_dir(spark, "live-scores")
    _run(start_vote_totals(spark, root, BY_ROUND, f"{base}/totals", f"{base}/checkpoint"))
    return live_round_scores(spark, f"{base}/totals", _league(spark, root))


def stream_live_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Stream the votes into live per-track totals and read the leaderboard from them."""
    base = work_dir(spark, "live-leaderboard")
    _run(start_vote_totals(spark, root, BY_TRACK, f"{base}/totals", f"{base}/checkpoint"))
    return live_leaderboard(spark, f"{base}/totals", _league(spark, root))


def stream_daily_vote_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the votes into per-day counts with a watermark per season; read them."""
    base = work_dir(spark, "daily-counts")
    _run(start_daily_vote_counts(spark, root, f"{base}/days", f"{base}/checkpoint"))
    return read_daily_vote_counts(spark, f"{base}/days")


def stream_enrich_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Stream the submissions through the lookups into a new enriched table; read it."""
    base = work_dir(spark, "enrich-stream")
    _run(start_submission_enrichment(spark, root, _league(spark, root), f"{base}/submissions",
                                     f"{base}/checkpoint"))
    return spark.read.schema(ENRICHED_SUBMISSIONS).parquet(f"{base}/submissions").select(
        *ENRICHED_SUBMISSIONS.fieldNames())
