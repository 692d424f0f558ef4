"""What matching votes by track alone changes in each report.

A track submitted in two rounds collects the votes of both under either
submission when votes match by track. Set beside the same reports with votes
matched to their own round, the difference shows which results rest on that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.operators.votes import BY_ROUND, BY_TRACK, vote_totals
from voteleague.plans import genres, outcomes, positions, rankings
from voteleague.session import written_once
from voteleague.sources.league import League


def _values(lg: League, totals: League, picked: League, winners: DataFrame, losers: DataFrame,
            vote_scope: str) -> DataFrame:
    """(season, report, name, item, value) of every report that can match votes either way.

    ``totals`` is the league with its votes summed up per round and track, ``picked``
    the league with only the votes on tracks among the ``winners`` and ``losers``.
    """
    none = F.lit(None).cast("string")
    parts = [
        ("leaderboard", rankings.points_by_name(totals, vote_scope), "name", none, "points"),
        ("position_votes", positions.position_votes(totals, vote_scope), none, F.col("position").cast("string"), "votes"),
        ("voted_genres", genres.voted_genres(lg, min_count=1, vote_scope=vote_scope), "voter", "genre", "cnt"),
        ("genre_popularity", genres.genre_picks(totals, vote_scope), none, "genre", "picked"),
        ("winner_upvotes", outcomes.winner_upvotes(picked, vote_scope=vote_scope, winners=winners), "name", none, "votes"),
        ("winner_downvotes", outcomes.winner_downvotes(picked, vote_scope=vote_scope, winners=winners), "name", none, "votes"),
        ("loser_upvotes", outcomes.loser_upvotes(picked, vote_scope=vote_scope, losers=losers), "name", none, "votes"),
        ("unvoted_songs", rankings.unvoted_submissions(totals, vote_scope).groupBy("season", "song", "name")
         .agg(F.sum("copies").alias("copies")), "name", "song", "copies"),
    ]
    columns = [df.select("season", F.lit(report).alias("report"), (F.col(name) if isinstance(name, str) else name)
                         .alias("name"), (F.col(item) if isinstance(item, str) else item).alias("item"),
                         F.col(value).cast("bigint").alias("value"))
               for report, df, name, item, value in parts]
    return reduce(DataFrame.unionByName, columns)


def vote_scope_comparison(lg: League) -> DataFrame:
    """Each report's values with votes matched ``by_track`` alone and ``by_round``.

    One row per (season, report, name, item) on either side, NULL where that side
    has none. Reports come whole, without rank limit or minimum count. Both sides
    agree in seasons where no track is submitted twice and every vote names the
    round its track was submitted to.

    Votes are summed up once for all reports that need no voters. Winners and
    losers are the same on both sides, and so are the votes on their tracks.
    """
    totals = lg.replace(votes=written_once(vote_totals(lg.votes, BY_ROUND), "vote-totals"))
    winners = written_once(outcomes.round_winners(totals), "winners")
    losers = written_once(outcomes.round_losers(totals), "losers")
    tracks = winners.select(*BY_TRACK).union(losers.select(*BY_TRACK)).distinct()
    on_picks = lg.votes.select(*BY_ROUND, "voter_id", "points").join(tracks, list(BY_TRACK), "left_semi")
    picked = lg.replace(votes=written_once(on_picks, "votes-on-picks"))
    none = F.lit(None).cast("bigint")
    sides = (totals, picked, winners, losers)
    both = (_values(lg, *sides, "track").withColumnRenamed("value", "by_track").withColumn("by_round", none)
            .unionByName(_values(lg, *sides, "round").withColumnRenamed("value", "by_round").withColumn("by_track", none)))
    return both.groupBy("season", "report", "name", "item").agg(F.max("by_track").alias("by_track"),
                                                                F.max("by_round").alias("by_round"))


def _values_sql(column: str, votes: str, picked: str) -> str:
    """All reports' values as ``column``; ``votes`` and ``picked`` join votes v to submissions s and picks p."""
    def on_picks(report: str, picks: str, condition: str) -> str:
        return f"""
SELECT n.season, '{report}' AS report, n.name, NULL AS item, sum(h.points) AS {column}
FROM names n LEFT JOIN (
  SELECT c.season, c.name, v.points FROM {picks} p JOIN votes v ON v.season = p.season AND v.track_uri = p.track_uri
  JOIN competitors c ON c.season = v.season AND c.competitor_id = v.voter_id
  WHERE {condition} AND {picked}) h ON h.season = n.season AND h.name = n.name
GROUP BY ALL"""

    return " UNION ALL BY NAME ".join([f"""
SELECT c.season, 'leaderboard' AS report, c.name, NULL AS item, sum(v.points) AS {column}
FROM competitors c JOIN submissions s ON s.season = c.season AND s.submitter_id = c.competitor_id
JOIN votes v ON {votes} GROUP BY ALL""", f"""
SELECT season, 'position_votes' AS report, NULL AS name, CAST(position AS VARCHAR) AS item, sum(score) AS {column}
FROM (SELECT s.season, sum(v.points) AS score, row_number() OVER (
        PARTITION BY s.season, r.name ORDER BY s.track_uri, concat(s.artists, ' ', s.title)) AS position
      FROM submissions s JOIN rounds r ON r.season = s.season AND r.round_id = s.round_id JOIN votes v ON {votes}
      GROUP BY s.season, r.name, s.track_uri, concat(s.artists, ' ', s.title)) GROUP BY ALL""", f"""
SELECT c.season, 'voted_genres' AS report, c.name, s.genre AS item, count(*) AS {column}
FROM occurrences s JOIN votes v ON {votes}
JOIN competitors c ON c.season = v.season AND c.competitor_id = v.voter_id WHERE s.genre IS NOT NULL GROUP BY ALL""", f"""
SELECT s.season, 'genre_popularity' AS report, NULL AS name, s.genre AS item, count(*) AS {column}
FROM occurrences s JOIN votes v ON {votes}
JOIN competitors c ON c.season = s.season AND c.competitor_id = s.submitter_id WHERE s.genre IS NOT NULL GROUP BY ALL""",
        on_picks("winner_upvotes", "winners", "v.points > 0"),
        on_picks("winner_downvotes", "winners", "v.points < 0"),
        on_picks("loser_upvotes", "losers", "v.points > 0"), f"""
SELECT s.season, 'unvoted_songs' AS report, c.name, concat(s.artists, ' - ', s.title) AS item, count(*) AS {column}
FROM submissions s JOIN competitors c ON c.season = s.season AND c.competitor_id = s.submitter_id
JOIN rounds r ON r.season = s.season AND r.round_id = s.round_id LEFT JOIN votes v ON {votes}
WHERE v.points IS NULL GROUP BY ALL"""])


_SAME_TRACK = "v.season = s.season AND v.track_uri = s.track_uri"
_PICKED_ROUND = "(v.season, v.round_id, p.round) IN (SELECT (season, round_id, name) FROM rounds)"

VOTE_SCOPE_COMPARISON_SQL = f"""
WITH {outcomes.ROUND_SCORES_CTE}, {genres.GENRES_CTE}
SELECT season, report, name, item, CAST(max(by_track) AS BIGINT) AS by_track, CAST(max(by_round) AS BIGINT) AS by_round
FROM ({_values_sql("by_track", _SAME_TRACK, "true")}
      UNION ALL BY NAME
      {_values_sql("by_round", _SAME_TRACK + " AND v.round_id = s.round_id", _PICKED_ROUND)})
GROUP BY season, report, name, item
"""
