"""Round outcomes: scores, winners and losers, standings, and how people voted on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voteleague.functions import song_label
from voteleague.operators.grid import axis_pairs
from voteleague.operators.ranking import best_row, number_rows_spread
from voteleague.operators.votes import BY_ROUND, roster, roster_names, scope_keys, vote_totals
from voteleague.sources.league import League


def round_scores(lg: League) -> DataFrame:
    """Score of every voted song in every round, votes matched by round.

    Rounds sharing a name in a season merge; songs without a vote row are
    absent. ``score`` is NULL when every matching vote has NULL points.
    """
    totals = vote_totals(lg.votes, BY_ROUND)
    rounds = lg.rounds.select("season", "round_id", F.col("name").alias("round"))
    subs = lg.submissions.select(*BY_ROUND, song_label().alias("song"))
    joined = rounds.join(subs, ["season", "round_id"]).join(totals, list(BY_ROUND))
    return (joined.groupBy("season", "round", "song", "track_uri")
            .agg(F.sum("points").alias("score")))


def _scored(lg: League) -> DataFrame:
    return round_scores(lg).where(F.col("score").isNotNull())


def round_winners(lg: League) -> DataFrame:
    """One top-scoring song per round name; ties to the smallest URI, then song."""
    return best_row(_scored(lg), ["season", "round"],
                    [-F.col("score"), F.col("track_uri"), F.col("song")],
                    ["song", "track_uri", "score"])


def round_losers(lg: League) -> DataFrame:
    """One lowest-scoring voted song per round name; ties to the smallest URI, then song."""
    return best_row(_scored(lg), ["season", "round"],
                    [F.col("score"), F.col("track_uri"), F.col("song")],
                    ["song", "track_uri", "score"])


def round_standings(lg: League) -> DataFrame:
    """Every voted song's place within its round name, and its share of the round's points."""
    scores = round_scores(lg)
    sums = scores.groupBy("season", "round").agg(F.sum("score").alias("_total"))
    ranked = number_rows_spread(scores, ["season", "round"],
                                [F.desc_nulls_last("score"), F.asc("track_uri"), F.asc("song")],
                                name="place")
    out = ranked.join(sums, ["season", "round"])
    share = F.when(F.col("_total") != 0, F.col("score") / F.col("_total"))
    return out.select("season", "round", "place", "song", "track_uri", "score",
                      share.cast("double").alias("share"))


def _names(lg: League, name: str | None) -> DataFrame:
    names = roster_names(lg.competitors)
    return names if name is None else names.where(F.col("name") == F.lit(name))


def _votes_on_tracks(lg: League, picks: DataFrame, keep, name: str | None, vote_scope: str) -> DataFrame:
    """Per roster name: how many kept votes hit a picked track, and their point sum.

    Votes match picks by (season, track_uri) in any round, or with
    ``vote_scope="round"`` in rounds of the name the track was picked for; a
    track picked twice counts twice. Every non-NULL roster name gets a row, ``(0, NULL)``
    without a match.
    """
    per_voter = vote_totals(lg.votes, [*scope_keys(vote_scope), "voter_id"], where=keep)
    keys = ["season", "track_uri"]
    if vote_scope == "round":
        keys.append("round")
        rounds = lg.rounds.select("season", "round_id", F.col("name").alias("round"))
        per_voter = per_voter.join(rounds, ["season", "round_id"])
    hits = (picks.select(*keys)
            .join(per_voter, keys)
            .join(roster(lg.competitors, "voter_id"), ["season", "voter_id"])
            .groupBy("season", "name")
            .agg(F.sum("rows").alias("times"), F.sum("points").alias("votes")))
    return (_names(lg, name).join(hits, ["season", "name"], "left")
            .select("season", "name", F.coalesce("times", F.lit(0)).cast("bigint").alias("times"),
                    "votes"))


def winner_upvotes(lg: League, name: str | None = None, vote_scope: str = "track",
                   winners: DataFrame | None = None) -> DataFrame:
    """How often, and with how many points, each person upvoted round winners.

    ``winners`` may hold the rows of :func:`round_winners`, where they are known already.
    """
    winners = round_winners(lg) if winners is None else winners
    return _votes_on_tracks(lg, winners, F.col("points") > 0, name, vote_scope)


def winner_downvotes(lg: League, name: str | None = None, vote_scope: str = "track",
                     winners: DataFrame | None = None) -> DataFrame:
    """How often, and with how many points, each person downvoted round winners.

    ``winners`` may hold the rows of :func:`round_winners`, where they are known already.
    """
    winners = round_winners(lg) if winners is None else winners
    return _votes_on_tracks(lg, winners, F.col("points") < 0, name, vote_scope)


def loser_upvotes(lg: League, name: str | None = None, vote_scope: str = "track",
                  losers: DataFrame | None = None) -> DataFrame:
    """How often, and with how many points, each person upvoted round losers.

    ``losers`` may hold the rows of :func:`round_losers`, where they are known already.
    """
    losers = round_losers(lg) if losers is None else losers
    return _votes_on_tracks(lg, losers, F.col("points") > 0, name, vote_scope)


def comment_only_votes(lg: League, name: str | None = None) -> DataFrame:
    """Per roster name: comments left with zero points, and the longest of them.

    Votes match submissions by round; the round must exist and both voter and
    submitter must be on the roster, each roster row multiplying the match.
    The longest comment counts code points; ties go to the smallest text.
    """
    kept = lg.votes.where((F.col("points") == 0) & F.col("comment").isNotNull())
    groups = kept.groupBy(*BY_ROUND, "voter_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("comment", F.struct(-F.length("comment"), F.col("comment"))).alias("comment"))
    existing = lg.rounds.select("season", "round_id").distinct()
    matches = (lg.submissions.select(*BY_ROUND, "submitter_id")
               .join(existing, ["season", "round_id"])
               .join(roster(lg.competitors, "submitter_id"), ["season", "submitter_id"])
               .groupBy(*BY_ROUND).agg(F.count(F.lit(1)).alias("m")))
    per_voter = (groups.join(matches, list(BY_ROUND))
                 .join(roster(lg.competitors, "voter_id"), ["season", "voter_id"]))
    hits = per_voter.groupBy("season", "name").agg(
        F.sum(F.col("n") * F.col("m")).alias("times"),
        F.min_by("comment", F.struct(-F.length("comment"), F.col("comment"))).alias("longest_comment"))
    return (_names(lg, name).join(hits, ["season", "name"], "left")
            .select("season", "name", F.coalesce("times", F.lit(0)).cast("bigint").alias("times"),
                    "longest_comment"))


def cumulative_standings(lg: League) -> DataFrame:
    """Running points total of each submitter after each round, in round time order.

    Votes match submissions by round. Every round of a season gets a row for
    every submitter of that season, 0 where nothing was received.
    """
    totals = vote_totals(lg.votes, BY_ROUND)
    gifts = (lg.submissions.select(*BY_ROUND, "submitter_id")
             .join(totals, list(BY_ROUND))
             .groupBy("season", "round_id", "submitter_id")
             .agg(F.sum("points").alias("round_points")))
    rounds = lg.rounds.select("season", "round_id", "created")
    submitters = lg.submissions.select("season", "submitter_id").distinct()
    grid = axis_pairs(submitters, rounds)
    filled = (grid.join(gifts, ["season", "round_id", "submitter_id"], "left")
              .withColumn("round_points",
                          F.coalesce("round_points", F.lit(0)).cast("bigint")))
    running = (Window.partitionBy("season", "submitter_id").orderBy("created", "round_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select("season", "round_id", "created", "submitter_id", "round_points",
                         F.sum("round_points").over(running).alias("total"))


# DuckDB statements stating what each report returns.
ROUND_SCORES_CTE = """
round_scores AS (
  SELECT r.season, r.name AS round, concat(s.artists, ' - ', s.title) AS song, s.track_uri,
         CAST(sum(v.points) AS BIGINT) AS score
  FROM rounds r
  JOIN submissions s ON s.season = r.season AND s.round_id = r.round_id
  JOIN votes v ON v.season = s.season AND v.round_id = s.round_id AND v.track_uri = s.track_uri
  GROUP BY r.season, r.name, song, s.track_uri),
winners AS (
  SELECT season, round, song, track_uri, score FROM (
    SELECT *, row_number() OVER (PARTITION BY season, round
                                 ORDER BY score DESC, track_uri, song) AS k
    FROM round_scores WHERE score IS NOT NULL) WHERE k = 1),
losers AS (
  SELECT season, round, song, track_uri, score FROM (
    SELECT *, row_number() OVER (PARTITION BY season, round
                                 ORDER BY score ASC, track_uri, song) AS k
    FROM round_scores WHERE score IS NOT NULL) WHERE k = 1),
names AS (SELECT DISTINCT season, name FROM competitors WHERE name IS NOT NULL)
"""

ROUND_SCORES_SQL = f"WITH {ROUND_SCORES_CTE} SELECT * FROM round_scores"
ROUND_WINNERS_SQL = f"WITH {ROUND_SCORES_CTE} SELECT * FROM winners"
ROUND_LOSERS_SQL = f"WITH {ROUND_SCORES_CTE} SELECT * FROM losers"

ROUND_STANDINGS_SQL = f"""
WITH {ROUND_SCORES_CTE}
SELECT season, round,
       CAST(row_number() OVER (PARTITION BY season, round
            ORDER BY score DESC NULLS LAST, track_uri, song) AS INTEGER) AS place,
       song, track_uri, score,
       CASE WHEN sum(score) OVER (PARTITION BY season, round) <> 0
            THEN score / sum(score) OVER (PARTITION BY season, round) END AS share
FROM round_scores
"""


def _votes_on_sql(picks: str, condition: str) -> str:
    return f"""
WITH {ROUND_SCORES_CTE},
hits AS (
  SELECT c.season, c.name, count(*) AS times, CAST(sum(v.points) AS BIGINT) AS votes
  FROM {picks} p
  JOIN votes v ON v.season = p.season AND v.track_uri = p.track_uri
  JOIN competitors c ON c.season = v.season AND c.competitor_id = v.voter_id
  WHERE {condition}
  GROUP BY c.season, c.name)
SELECT n.season, n.name, coalesce(h.times, 0) AS times, h.votes
FROM names n LEFT JOIN hits h ON h.season = n.season AND h.name = n.name
"""


WINNER_UPVOTES_SQL = _votes_on_sql("winners", "v.points > 0")
WINNER_DOWNVOTES_SQL = _votes_on_sql("winners", "v.points < 0")
LOSER_UPVOTES_SQL = _votes_on_sql("losers", "v.points > 0")

COMMENT_ONLY_VOTES_SQL = f"""
WITH {ROUND_SCORES_CTE},
kept AS (
  SELECT cv.season, cv.name, v.comment
  FROM votes v
  JOIN submissions s ON s.season = v.season AND s.round_id = v.round_id
                    AND s.track_uri = v.track_uri
  JOIN rounds r ON r.season = s.season AND r.round_id = s.round_id
  JOIN competitors cs ON cs.season = s.season AND cs.competitor_id = s.submitter_id
  JOIN competitors cv ON cv.season = v.season AND cv.competitor_id = v.voter_id
  WHERE v.points = 0 AND v.comment IS NOT NULL),
hits AS (
  SELECT season, name, count(*) AS times,
         arg_min(comment, (-length(comment), comment)) AS longest_comment
  FROM kept GROUP BY season, name)
SELECT n.season, n.name, coalesce(h.times, 0) AS times, h.longest_comment
FROM names n LEFT JOIN hits h ON h.season = n.season AND h.name = n.name
"""

CUMULATIVE_STANDINGS_SQL = """
WITH gifts AS (
  SELECT s.season, s.round_id, s.submitter_id, sum(v.points) AS pts
  FROM submissions s
  JOIN votes v ON v.season = s.season AND v.round_id = s.round_id AND v.track_uri = s.track_uri
  GROUP BY ALL),
submitters AS (SELECT DISTINCT season, submitter_id FROM submissions),
grid AS (
  SELECT r.season, r.round_id, r.created, m.submitter_id,
         CAST(coalesce(g.pts, 0) AS BIGINT) AS round_points
  FROM rounds r
  JOIN submitters m ON m.season = r.season
  LEFT JOIN gifts g ON g.season = r.season AND g.round_id = r.round_id
                   AND g.submitter_id = m.submitter_id)
SELECT season, round_id, timezone('UTC', created) AS created, submitter_id, round_points,
       CAST(sum(round_points) OVER (PARTITION BY season, submitter_id ORDER BY created, round_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM grid
"""
