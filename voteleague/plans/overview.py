"""League-wide summaries: season overview, daily activity, themes, tracks and lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voteleague.functions import rounded_seconds, utc_day
from voteleague.operators.votes import BY_ROUND, vote_totals
from voteleague.plans.outcomes import round_scores
from voteleague.sources.league import League

LATE_AFTER_DAYS = 7
# Size of the distinct-count sketches: 2^14 registers put 5% at about six
# standard deviations.
DISTINCT_LG_SIZE = 14
# Accuracy of the quantile sketches: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def league_overview(lg: League) -> DataFrame:
    """One summary line per season present in any of the four export tables."""
    comp = lg.competitors.groupBy("season").agg(
        F.countDistinct("competitor_id").alias("competitors"))
    rounds = lg.rounds.groupBy("season").agg(
        F.count(F.lit(1)).alias("rounds"), F.min("created").alias("first_round"),
        F.max("created").alias("last_round"))
    subs = lg.submissions.groupBy("season").agg(F.count(F.lit(1)).alias("submissions"))
    votes = lg.votes.groupBy("season").agg(
        F.count(F.lit(1)).alias("votes"), F.sum("points").alias("points"),
        F.max("created").alias("last_vote"))
    out = (comp.join(rounds, ["season"], "full").join(subs, ["season"], "full")
           .join(votes, ["season"], "full"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "season",
        *[F.coalesce(c, zero).alias(c)
          for c in ("competitors", "rounds", "submissions", "votes", "points")],
        "first_round", "last_round", "last_vote")


def daily_vote_activity(lg: League, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Votes cast per season and UTC day, late ones counted apart.

    A vote is late when created more than ``late_after_days`` days after its
    round; votes naming no known round are never late.
    """
    rounds = lg.rounds.select("round_id", F.col("created").alias("_round_created"))
    joined = lg.votes.join(rounds, ["round_id"], "left")
    late = F.col("created") > F.col("_round_created") + F.make_dt_interval(days=F.lit(late_after_days))
    return joined.groupBy("season", utc_day("created").alias("day")).agg(
        F.count(F.lit(1)).alias("votes"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points"),
        F.count(F.when(late, F.lit(1))).alias("late"))


def theme_performance(lg: League) -> DataFrame:
    """Across all leagues, how often each round name is used and what its songs score."""
    rounds = lg.rounds.select("season", "round_id", "name")
    per_round = rounds.groupBy("name").agg(F.count(F.lit(1)).alias("rounds"),
                                           F.countDistinct("season").alias("seasons"))
    totals = vote_totals(lg.votes, BY_ROUND)
    subs = (lg.submissions.select(*BY_ROUND).join(rounds, ["season", "round_id"])
            .join(totals, list(BY_ROUND), "left")
            .groupBy("name").agg(F.count(F.lit(1)).alias("submissions"),
                                 F.sum("points").alias("points")))
    out = per_round.join(subs, ["name"], "left")
    n = F.coalesce("submissions", F.lit(0)).cast("bigint")
    pts = F.coalesce("points", F.lit(0)).cast("bigint")
    return out.select("name", "rounds", "seasons", n.alias("submissions"), pts.alias("points"),
                      F.when(n > 0, pts / n).cast("double").alias("avg_points"))


def global_track_popularity(lg: League) -> DataFrame:
    """For every submitted track: submissions, seasons, and votes in its own rounds.

    A vote counts once when its (season, round, URI) matches any submission.
    """
    subs = lg.submissions.groupBy("track_uri").agg(
        F.count(F.lit(1)).alias("submissions"), F.countDistinct("season").alias("seasons"))
    keys = lg.submissions.select(*BY_ROUND).distinct()
    matched = (lg.votes.select(*BY_ROUND, "points").join(keys, list(BY_ROUND), "left_semi")
               .groupBy("track_uri").agg(F.count(F.lit(1)).alias("vote_rows"),
                                         F.sum("points").alias("points")))
    out = subs.join(matched, ["track_uri"], "left")
    return out.select("track_uri", "submissions", "seasons",
                      F.coalesce("vote_rows", F.lit(0)).cast("bigint").alias("vote_rows"),
                      "points")


def resubmitted_tracks(lg: League) -> DataFrame:
    """Tracks submitted two or more times within one season."""
    out = lg.submissions.groupBy("season", "track_uri").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.countDistinct("round_id").alias("rounds"),
        F.countDistinct("submitter_id").alias("submitters"))
    return out.where(F.col("submissions") >= 2)


def track_length_by_round(lg: League) -> DataFrame:
    """Length statistics of each round's submitted tracks, from the track lookup."""
    rounds = lg.rounds.select("season", "round_id", F.col("name").alias("round"))
    lengths = lg.tracks.select("track_uri", rounded_seconds("duration_ms").alias("seconds"))
    joined = (lg.submissions.select("season", "round_id", "track_uri")
              .join(rounds, ["season", "round_id"])
              .join(lengths, ["track_uri"], "left"))
    s = F.col("seconds")
    return joined.groupBy("season", "round_id", "round").agg(
        F.count(F.lit(1)).alias("tracks"), F.count(s).alias("known"),
        F.min(s).alias("min_seconds"), F.max(s).alias("max_seconds"),
        F.avg(s).alias("avg_seconds"),
        F.count(F.when(s > 180, F.lit(1))).alias("over_three_minutes"))


def round_turnout(lg: League) -> DataFrame:
    """Per round: how many submitted and voted, the points given, and songs left unvoted.

    Votes count for a round by their own round_id; a submission is unvoted
    when no vote row names its (round, track).
    """
    subs = lg.submissions.select("season", "round_id", "track_uri", "submitter_id")
    per_sub = subs.groupBy("season", "round_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.countDistinct("submitter_id").alias("submitters"))
    per_vote = lg.votes.groupBy("season", "round_id").agg(
        F.countDistinct("voter_id").alias("voters"), F.count(F.lit(1)).alias("vote_rows"),
        F.sum("points").alias("points"))
    voted = lg.votes.select(*BY_ROUND).distinct()
    unvoted = (subs.join(voted, list(BY_ROUND), "left_anti")
               .groupBy("season", "round_id").agg(F.count(F.lit(1)).alias("unvoted")))
    rounds = lg.rounds.select("season", "round_id", F.col("name").alias("round"), "created")
    keys = ["season", "round_id"]
    out = (rounds.join(per_sub, keys, "left").join(per_vote, keys, "left")
           .join(unvoted, keys, "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("season", "round_id", "round", "created",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ("submissions", "submitters", "voters", "vote_rows", "points", "unvoted")])


def late_submissions(lg: League) -> DataFrame:
    """Submissions created after the last vote of their round, which voters could not see.

    The last vote is the latest ``created`` among the votes naming the round;
    rounds without votes flag nothing. Repeated rows are listed each time.
    """
    last = lg.votes.groupBy("season", "round_id").agg(F.max("created").alias("last_vote"))
    subs = lg.submissions.select("season", "round_id", "track_uri", "submitter_id", "created")
    late = subs.join(last, ["season", "round_id"]).where(F.col("created") > F.col("last_vote"))
    return late.select("season", "round_id", "track_uri", "submitter_id", "created", "last_vote")


def approx_distinct_tracks(lg: League, lg_size: int = DISTINCT_LG_SIZE) -> DataFrame:
    """Estimated distinct tracks, submitters and voters per season, from sketches."""
    def distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(lg_size)))

    subs = lg.submissions.groupBy("season").agg(
        distinct("track_uri").alias("tracks"), distinct("submitter_id").alias("submitters"))
    votes = lg.votes.groupBy("season").agg(distinct("voter_id").alias("voters"))
    out = subs.join(votes, ["season"], "full")
    zero = F.lit(0).cast("bigint")
    return out.select("season", *[F.coalesce(c, zero).alias(c)
                                  for c in ("tracks", "submitters", "voters")])


def approx_points_quantiles(lg: League, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated quartiles of the round scores of each season, from sketches."""
    scores = round_scores(lg).where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    out = scores.groupBy("season").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("season", "n", *[F.col("_q")[i].cast("bigint").alias(c)
                                       for i, c in enumerate(("q1", "median", "q3"))])


# DuckDB statements stating what each report returns.
LEAGUE_OVERVIEW_SQL = """
WITH seasons AS (
  SELECT season FROM competitors UNION SELECT season FROM rounds
  UNION SELECT season FROM submissions UNION SELECT season FROM votes)
SELECT s.season,
  (SELECT count(DISTINCT competitor_id) FROM competitors c WHERE c.season = s.season) AS competitors,
  (SELECT count(*) FROM rounds r WHERE r.season = s.season) AS rounds,
  (SELECT count(*) FROM submissions x WHERE x.season = s.season) AS submissions,
  (SELECT count(*) FROM votes v WHERE v.season = s.season) AS votes,
  (SELECT CAST(coalesce(sum(points), 0) AS BIGINT) FROM votes v WHERE v.season = s.season) AS points,
  (SELECT timezone('UTC', min(created)) FROM rounds r WHERE r.season = s.season) AS first_round,
  (SELECT timezone('UTC', max(created)) FROM rounds r WHERE r.season = s.season) AS last_round,
  (SELECT timezone('UTC', max(created)) FROM votes v WHERE v.season = s.season) AS last_vote
FROM seasons s
"""

DAILY_VOTE_ACTIVITY_SQL = """
SELECT v.season, CAST(timezone('UTC', v.created) AS DATE) AS day, count(*) AS votes,
       CAST(coalesce(sum(v.points), 0) AS BIGINT) AS points,
       count(*) FILTER (WHERE v.created > r.created + INTERVAL 7 DAY) AS late
FROM votes v LEFT JOIN rounds r ON r.round_id = v.round_id
GROUP BY ALL
"""

THEME_PERFORMANCE_SQL = """
WITH subs AS (
  SELECT r.name, s.season, s.round_id, s.track_uri
  FROM submissions s JOIN rounds r ON r.season = s.season AND r.round_id = s.round_id),
pts AS (
  SELECT x.name, sum(v.points) AS points
  FROM subs x JOIN votes v ON v.season = x.season AND v.round_id = x.round_id
                          AND v.track_uri = x.track_uri
  GROUP BY x.name),
n AS (SELECT name, count(*) AS submissions FROM subs GROUP BY name),
r AS (SELECT name, count(*) AS rounds, count(DISTINCT season) AS seasons FROM rounds GROUP BY name)
SELECT r.name, r.rounds, r.seasons, coalesce(n.submissions, 0) AS submissions,
       CAST(coalesce(pts.points, 0) AS BIGINT) AS points,
       CASE WHEN coalesce(n.submissions, 0) > 0
            THEN coalesce(pts.points, 0) / n.submissions END AS avg_points
FROM r LEFT JOIN n ON n.name = r.name LEFT JOIN pts ON pts.name = r.name
"""

GLOBAL_TRACK_POPULARITY_SQL = """
WITH matched AS (
  SELECT v.track_uri, count(*) AS vote_rows, CAST(sum(v.points) AS BIGINT) AS points
  FROM votes v
  WHERE EXISTS (SELECT 1 FROM submissions s WHERE s.season = v.season
                AND s.round_id = v.round_id AND s.track_uri = v.track_uri)
  GROUP BY v.track_uri)
SELECT s.track_uri, count(*) AS submissions, count(DISTINCT s.season) AS seasons,
       coalesce(any_value(m.vote_rows), 0) AS vote_rows, any_value(m.points) AS points
FROM submissions s LEFT JOIN matched m ON m.track_uri = s.track_uri
GROUP BY s.track_uri
"""

ROUND_TURNOUT_SQL = """
SELECT r.season, r.round_id, r.name AS round, timezone('UTC', r.created) AS created,
  (SELECT count(*) FROM submissions s WHERE s.season = r.season AND s.round_id = r.round_id)
    AS submissions,
  (SELECT count(DISTINCT submitter_id) FROM submissions s
    WHERE s.season = r.season AND s.round_id = r.round_id) AS submitters,
  (SELECT count(DISTINCT voter_id) FROM votes v
    WHERE v.season = r.season AND v.round_id = r.round_id) AS voters,
  (SELECT count(*) FROM votes v WHERE v.season = r.season AND v.round_id = r.round_id)
    AS vote_rows,
  (SELECT CAST(coalesce(sum(points), 0) AS BIGINT) FROM votes v
    WHERE v.season = r.season AND v.round_id = r.round_id) AS points,
  (SELECT count(*) FROM submissions s WHERE s.season = r.season AND s.round_id = r.round_id
    AND NOT EXISTS (SELECT 1 FROM votes v WHERE v.season = s.season
                    AND v.round_id = s.round_id AND v.track_uri = s.track_uri)) AS unvoted
FROM rounds r
"""

LATE_SUBMISSIONS_SQL = """
SELECT s.season, s.round_id, s.track_uri, s.submitter_id, timezone('UTC', s.created) AS created,
       timezone('UTC', l.last_vote) AS last_vote
FROM submissions s
JOIN (SELECT season, round_id, max(created) AS last_vote FROM votes GROUP BY ALL) l
  ON l.season = s.season AND l.round_id = s.round_id
WHERE s.created > l.last_vote
"""

RESUBMITTED_TRACKS_SQL = """
SELECT season, track_uri, count(*) AS submissions, count(DISTINCT round_id) AS rounds,
       count(DISTINCT submitter_id) AS submitters
FROM submissions GROUP BY ALL HAVING count(*) >= 2
"""

TRACK_LENGTH_BY_ROUND_SQL = """
WITH j AS (
  SELECT r.season, r.round_id, r.name AS round,
         CAST(floor((t.duration_ms + 500) / 1000) AS INTEGER) AS seconds
  FROM submissions s JOIN rounds r ON r.season = s.season AND r.round_id = s.round_id
  LEFT JOIN tracks t ON t.track_uri = s.track_uri)
SELECT season, round_id, round, count(*) AS tracks, count(seconds) AS known,
       min(seconds) AS min_seconds, max(seconds) AS max_seconds, avg(seconds) AS avg_seconds,
       count(*) FILTER (WHERE seconds > 180) AS over_three_minutes
FROM j GROUP BY ALL
"""
