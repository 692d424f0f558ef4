"""Enrichment of submissions and votes from the metadata lookup tables.

Each lookup is a table with one row per key; enrichment is a left join, so
row counts never change. The lookups are far smaller than the league tables
but grow with them, so no side is forced into a broadcast: Spark broadcasts
a side only when its measured size is under the configured threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.functions import rounded_seconds
from voteleague.sources.league import League

ENRICHED_COLUMNS = ("artist_genres", "track_tags", "track_length_seconds")
TAGS_KEPT = 2


def track_facts(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Per track: the genres of its first artist and its length in whole seconds.

    ``artist_genres`` is NULL when the track has no artists or its first
    artist has no lookup row, and ``[]`` when that artist has no genres.
    """
    firsts = tracks.select("track_uri", F.get("artist_ids", 0).alias("artist_id"),
                           rounded_seconds("duration_ms").alias("track_length_seconds"))
    genres = artists.select("artist_id", F.col("genres").alias("artist_genres"))
    return (firsts.join(genres, ["artist_id"], "left")
            .select("track_uri", "artist_genres", "track_length_seconds"))


def tags_by_uri(submissions: DataFrame, tags: DataFrame, kept: int = TAGS_KEPT) -> DataFrame:
    """One tag list per (season, track_uri): its first ``kept`` tags in lower case.

    Tags are looked up by the submission's exact (artists, title) text. When
    several such pairs of one URI have tags, the greatest (artists, title)
    wins; when one pair has several tag rows, the greatest list as
    comma-joined text wins.
    """
    per_pair = tags.groupBy("artists", "title").agg(
        F.max_by("tags", F.array_join("tags", ",")).alias("tags"))
    pairs = submissions.select("season", "track_uri", "artists", "title").distinct()
    chosen = (pairs.join(per_pair, ["artists", "title"])
              .groupBy("season", "track_uri")
              .agg(F.max_by("tags", F.struct("artists", "title")).alias("tags")))
    top = F.transform(F.slice("tags", 1, kept), lambda t: F.lower(t))
    return chosen.select("season", "track_uri", top.alias("track_tags"))


def with_artist_genres(submissions: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Add the genre list of each submission's first artist (see :func:`track_facts`)."""
    facts = track_facts(tracks, artists).select("track_uri", "artist_genres")
    return submissions.join(facts, ["track_uri"], "left").select(*submissions.columns,
                                                                 "artist_genres")


def with_track_length(submissions: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add ``track_length_seconds``: the track's length rounded half up to whole seconds."""
    lengths = tracks.select("track_uri", rounded_seconds("duration_ms").alias("track_length_seconds"))
    return submissions.join(lengths, ["track_uri"], "left").select(*submissions.columns,
                                                                   "track_length_seconds")


def with_track_tags(submissions: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``track_tags``: one list per (season, track_uri), see :func:`tags_by_uri`."""
    return with_tags_by_uri(submissions, submissions, tags)


def with_tags_by_uri(df: DataFrame, submissions: DataFrame, tags: DataFrame) -> DataFrame:
    """Add to any table with (season, track_uri) the tag list its track's submissions get.

    A left join to one row per key, so the row count of ``df`` is kept.
    """
    by_uri = tags_by_uri(submissions, tags)
    return df.join(by_uri, ["season", "track_uri"], "left").select(*df.columns, "track_tags")


def enrich_submissions(lg: League) -> DataFrame:
    """Every submission with ``artist_genres``, ``track_tags`` and ``track_length_seconds``."""
    subs = lg.submissions.drop(*[c for c in ENRICHED_COLUMNS if c in lg.submissions.columns])
    facts = track_facts(lg.tracks, lg.artists)
    tags = tags_by_uri(subs, lg.tags)
    out = (subs.join(facts, ["track_uri"], "left")
           .join(tags, ["season", "track_uri"], "left"))
    return out.select(*subs.columns, "artist_genres", "track_tags", "track_length_seconds")


def enriched_submissions(lg: League) -> DataFrame:
    """The league's submissions with enrichment columns, computing them if absent."""
    if all(c in lg.submissions.columns for c in ENRICHED_COLUMNS):
        return lg.submissions
    return enrich_submissions(lg)


def enrich_votes_with_tags(lg: League) -> DataFrame:
    """Every vote with the tag list its track's submissions get in that season.

    The round is not matched; the vote row count is kept.
    """
    return with_tags_by_uri(lg.votes, lg.submissions, lg.tags)


def enrichment_coverage(lg: League) -> DataFrame:
    """Per season, how many submissions each lookup could enrich."""
    subs = enriched_submissions(lg)
    g, t = F.col("artist_genres"), F.col("track_tags")
    return subs.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(g).alias("with_genres"),
        F.count(t).alias("with_tags"),
        F.count("track_length_seconds").alias("with_length"),
        F.count(F.when(F.size(g) == 0, F.lit(1))).alias("empty_genres"),
        F.count(F.when(g.isNotNull() & t.isNotNull(), F.lit(1))).alias("both_lists"))


# DuckDB statements stating what each enrichment returns.
ENRICHED_SQL_CTE = """
per_pair AS (
  SELECT artists, title, arg_max(tags, array_to_string(tags, ',')) AS tags
  FROM tags GROUP BY artists, title),
pairs AS (SELECT DISTINCT season, track_uri, artists, title FROM submissions),
by_uri AS (
  SELECT p.season, p.track_uri,
         list_transform(arg_max(t.tags, (p.artists, p.title))[1:2], lambda x: lower(x)) AS track_tags
  FROM pairs p JOIN per_pair t ON t.artists = p.artists AND t.title = p.title
  GROUP BY p.season, p.track_uri),
facts AS (
  SELECT t.track_uri, a.genres AS artist_genres,
         CAST(floor((t.duration_ms + 500) / 1000) AS INTEGER) AS track_length_seconds
  FROM tracks t LEFT JOIN artists a ON a.artist_id = t.artist_ids[1]),
enriched AS (
  SELECT s.*, f.artist_genres, b.track_tags, f.track_length_seconds
  FROM submissions s
  LEFT JOIN facts f ON f.track_uri = s.track_uri
  LEFT JOIN by_uri b ON b.season = s.season AND b.track_uri = s.track_uri)
"""

ENRICH_SUBMISSIONS_SQL = f"""
WITH {ENRICHED_SQL_CTE}
SELECT track_uri, title, album, artists, submitter_id, timezone('UTC', created) AS created,
       comment, round_id, visible_to_voters, season, artist_genres, track_tags,
       track_length_seconds
FROM enriched
"""

ENRICH_VOTES_WITH_TAGS_SQL = f"""
WITH {ENRICHED_SQL_CTE}
SELECT v.track_uri, v.voter_id, timezone('UTC', v.created) AS created, v.points, v.comment,
       v.round_id, v.season, b.track_tags
FROM votes v
LEFT JOIN by_uri b ON b.season = v.season AND b.track_uri = v.track_uri
"""

ENRICHMENT_COVERAGE_SQL = f"""
WITH {ENRICHED_SQL_CTE}
SELECT season, count(*) AS rows, count(artist_genres) AS with_genres,
       count(track_tags) AS with_tags, count(track_length_seconds) AS with_length,
       count(*) FILTER (WHERE len(artist_genres) = 0) AS empty_genres,
       count(*) FILTER (WHERE artist_genres IS NOT NULL AND track_tags IS NOT NULL) AS both_lists
FROM enriched GROUP BY season
"""
