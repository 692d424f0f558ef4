"""Every league report by name, with the DuckDB statement stating its result.

``season_report_refresh`` recomputes the reports listed here, and the tests
compare each report that has a statement with it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voteleague.plans import (
    enrichment,
    genres,
    leagues,
    lookback,
    outcomes,
    overview,
    positions,
    rankings,
    ratings,
    roster,
    scopes,
    similarity,
    songs,
    text,
    voting,
)
from voteleague.sources.league import League


@dataclass(frozen=True)
class Report:
    """A report, and whether a season's rows depend on that season alone."""

    name: str
    build: Callable[[League], DataFrame]
    sql: str | None = None
    per_season: bool = True


REPORTS: dict[str, Report] = {r.name: r for r in [
    Report("leaderboard", rankings.leaderboard, rankings.LEADERBOARD_SQL),
    Report("leaderboard_by_round", rankings.leaderboard_by_round, rankings.LEADERBOARD_BY_ROUND_SQL),
    Report("song_popularity", rankings.song_popularity, rankings.SONG_POPULARITY_SQL),
    Report("song_unpopularity", rankings.song_unpopularity, rankings.SONG_UNPOPULARITY_SQL),
    Report("artist_popularity", rankings.artist_popularity, rankings.ARTIST_POPULARITY_SQL),
    Report("artist_unpopularity", rankings.artist_unpopularity, rankings.ARTIST_UNPOPULARITY_SQL),
    Report("unvoted_songs", rankings.unvoted_songs, rankings.UNVOTED_SONGS_SQL),
    Report("competitor_names", rankings.competitor_names, rankings.COMPETITOR_NAMES_SQL),
    Report("round_scores", outcomes.round_scores, outcomes.ROUND_SCORES_SQL),
    Report("round_winners", outcomes.round_winners, outcomes.ROUND_WINNERS_SQL),
    Report("round_losers", outcomes.round_losers, outcomes.ROUND_LOSERS_SQL),
    Report("round_standings", outcomes.round_standings, outcomes.ROUND_STANDINGS_SQL),
    Report("winner_upvotes", outcomes.winner_upvotes, outcomes.WINNER_UPVOTES_SQL),
    Report("winner_downvotes", outcomes.winner_downvotes, outcomes.WINNER_DOWNVOTES_SQL),
    Report("loser_upvotes", outcomes.loser_upvotes, outcomes.LOSER_UPVOTES_SQL),
    Report("comment_only_votes", outcomes.comment_only_votes, outcomes.COMMENT_ONLY_VOTES_SQL),
    Report("cumulative_standings", outcomes.cumulative_standings, outcomes.CUMULATIVE_STANDINGS_SQL),
    Report("point_breakdown", voting.point_breakdown, voting.POINT_BREAKDOWN_SQL),
    Report("point_matrix", voting.point_matrix, voting.POINT_MATRIX_SQL),
    Report("point_matrix_scaled", voting.point_matrix_scaled, voting.POINT_MATRIX_SCALED_SQL),
    Report("voter_submitter_matrix", voting.voter_submitter_matrix,
           voting.VOTER_SUBMITTER_MATRIX_SQL),
    Report("votes_given", voting.votes_given, voting.VOTES_GIVEN_SQL),
    Report("vote_reciprocity", voting.vote_reciprocity, voting.VOTE_RECIPROCITY_SQL),
    Report("voter_round_budgets", voting.voter_round_budgets, voting.VOTER_ROUND_BUDGETS_SQL),
    Report("voter_participation", voting.voter_participation, voting.VOTER_PARTICIPATION_SQL),
    Report("self_votes", voting.self_votes, voting.SELF_VOTES_SQL),
    Report("position_votes", positions.position_votes, positions.POSITION_VOTES_SQL),
    Report("position_trend", positions.position_trend, positions.POSITION_TREND_SQL),
    Report("position_trend_band", positions.position_trend_band),
    Report("cross_season_position_votes", positions.cross_season_position_votes,
           positions.CROSS_SEASON_POSITION_VOTES_SQL),
    Report("cross_season_trend", positions.cross_season_trend, positions.CROSS_SEASON_TREND_SQL),
    Report("enrich_submissions", enrichment.enriched_submissions,
           enrichment.ENRICH_SUBMISSIONS_SQL),
    Report("enrich_votes_with_tags", enrichment.enrich_votes_with_tags,
           enrichment.ENRICH_VOTES_WITH_TAGS_SQL),
    Report("enrichment_coverage", enrichment.enrichment_coverage,
           enrichment.ENRICHMENT_COVERAGE_SQL),
    Report("submitted_genres", genres.submitted_genres, genres.SUBMITTED_GENRES_SQL),
    Report("voted_genres", genres.voted_genres, genres.VOTED_GENRES_SQL),
    Report("genre_popularity", genres.genre_popularity, genres.GENRE_POPULARITY_SQL),
    Report("genre_unpopularity", genres.genre_unpopularity, genres.GENRE_UNPOPULARITY_SQL),
    Report("submitter_genre_sets", genres.submitter_genre_sets, genres.SUBMITTER_GENRE_SETS_SQL),
    Report("genre_affinity", genres.genre_affinity, genres.GENRE_AFFINITY_SQL),
    Report("competitor_name_variants", lambda lg: roster.competitor_name_variants(lg.competitors),
           roster.COMPETITOR_NAME_VARIANTS_SQL, per_season=False),
    Report("namesake_names", lambda lg: roster.namesake_names(lg.competitors),
           roster.NAMESAKE_NAMES_SQL),
    Report("competitor_season_summary", roster.competitor_season_summary,
           roster.COMPETITOR_SEASON_SUMMARY_SQL),
    Report("cross_season_competitor_history", roster.cross_season_competitor_history,
           roster.CROSS_SEASON_COMPETITOR_HISTORY_SQL, per_season=False),
    Report("competitor_directory", lambda lg: roster.competitor_directory(lg.competitors),
           roster.COMPETITOR_DIRECTORY_SQL, per_season=False),
    Report("league_overview", overview.league_overview, overview.LEAGUE_OVERVIEW_SQL),
    Report("daily_vote_activity", overview.daily_vote_activity, overview.DAILY_VOTE_ACTIVITY_SQL),
    Report("theme_performance", overview.theme_performance, overview.THEME_PERFORMANCE_SQL,
           per_season=False),
    Report("global_track_popularity", overview.global_track_popularity,
           overview.GLOBAL_TRACK_POPULARITY_SQL, per_season=False),
    Report("round_turnout", overview.round_turnout, overview.ROUND_TURNOUT_SQL),
    Report("late_submissions", overview.late_submissions, overview.LATE_SUBMISSIONS_SQL),
    Report("resubmitted_tracks", overview.resubmitted_tracks, overview.RESUBMITTED_TRACKS_SQL),
    Report("track_length_by_round", overview.track_length_by_round,
           overview.TRACK_LENGTH_BY_ROUND_SQL),
    Report("approx_distinct_tracks", overview.approx_distinct_tracks),
    Report("approx_points_quantiles", overview.approx_points_quantiles),
    Report("vote_comment_words", text.vote_comment_words, text.VOTE_COMMENT_WORDS_SQL),
    Report("submission_comment_words", text.submission_comment_words,
           text.SUBMISSION_COMMENT_WORDS_SQL),
    Report("comment_term_weights", text.comment_term_weights, text.COMMENT_TERM_WEIGHTS_SQL),
    Report("submission_term_weights", text.submission_term_weights,
           text.SUBMISSION_TERM_WEIGHTS_SQL),
    Report("comment_collocations", text.comment_collocations),
    Report("genre_similarity", similarity.genre_similarity, similarity.GENRE_SIMILARITY_SQL),
    Report("genre_similarity_lsh", similarity.genre_similarity_lsh),
    Report("taste_similarity", similarity.taste_similarity, similarity.TASTE_SIMILARITY_SQL),
    Report("also_liked_tracks", similarity.also_liked_tracks, similarity.ALSO_LIKED_TRACKS_SQL, per_season=False),
    Report("season_leagues", leagues.season_leagues, leagues.SEASON_LEAGUES_SQL, per_season=False),
    Report("competitor_lookback", lookback.competitor_lookback, lookback.COMPETITOR_LOOKBACK_SQL),
    Report("competitor_ratings", ratings.competitor_ratings, per_season=False),
    Report("song_catalogue", songs.song_catalogue, songs.SONG_CATALOGUE_SQL, per_season=False),
    Report("vote_scope_comparison", scopes.vote_scope_comparison, scopes.VOTE_SCOPE_COMPARISON_SQL),
]}
