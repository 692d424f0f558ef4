"""One catalogue of songs over all leagues, whatever release was submitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voteleague.operators.components import connected_components
from voteleague.sources.league import League

# What follows in a title names the release: " - Remastered 2011", " (Live)".
RELEASE_NOTE = r" - | \("


def short_title(title: Column | str = "title") -> Column:
    """The title up to its release note, in lower case."""
    return F.lower(F.split(title, RELEASE_NOTE, 2)[0])


def song_catalogue(lg: League) -> DataFrame:
    """Per track URI: its song, the song's number of URIs and the rounds it was submitted to.

    Two URIs are versions of one song if they were ever submitted with the same
    artists and short title, or if a chain of such URIs links them. A song is
    named by its smallest URI. Rows without artists or short title link nothing.
    """
    keyed = (lg.submissions.select("track_uri", F.lower("artists").alias("artists"), short_title().alias("short"))
             .where("artists is not null and short <> ''").distinct())
    # Every version leads to the smallest one of its key, so a key costs one edge a version.
    first = keyed.groupBy("artists", "short").agg(F.min("track_uri").alias("b"))
    links = keyed.join(first, ["artists", "short"]).select(F.col("track_uri").alias("a"), "b")
    songs = connected_components(links).select(F.col("node").alias("track_uri"), F.col("component").alias("song_id"))
    played = (lg.submissions.select("track_uri", "season", "round_id").distinct().join(songs, "track_uri", "left")
              .withColumn("song_id", F.coalesce("song_id", "track_uri")))
    versions = played.select("song_id", "track_uri").distinct()
    facts = (versions.groupBy("song_id").agg(F.count(F.lit(1)).alias("versions"))
             .join(played.select("song_id", "season", "round_id").distinct()
                   .groupBy("song_id").agg(F.count(F.lit(1)).alias("rounds")), "song_id"))
    return versions.join(facts, "song_id").select("track_uri", "song_id", "versions", "rounds")


SONG_CATALOGUE_SQL = """
WITH RECURSIVE keyed AS (
  SELECT DISTINCT track_uri, lower(artists) AS artists,
         lower(split_part(replace(title, ' (', ' - '), ' - ', 1)) AS short
  FROM submissions WHERE artists IS NOT NULL),
starts AS (
  SELECT track_uri AS a, min(track_uri) OVER (PARTITION BY artists, short) AS b FROM keyed WHERE short <> ''),
links AS (SELECT a, b FROM starts UNION SELECT b, a FROM starts),
reach AS (
  SELECT track_uri, track_uri AS other FROM submissions
  UNION
  SELECT r.track_uri, l.b FROM reach r JOIN links l ON l.a = r.other),
songs AS (SELECT track_uri, min(other) AS song_id FROM reach GROUP BY track_uri),
facts AS (
  SELECT song_id, count(DISTINCT track_uri) AS versions, count(DISTINCT (season, round_id)) AS rounds
  FROM songs JOIN submissions USING (track_uri) GROUP BY song_id)
SELECT track_uri, song_id, versions, rounds FROM songs JOIN facts USING (song_id)
"""
