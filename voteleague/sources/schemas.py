"""Canonical schemas of the league tables and the metadata lookups.

Columns bind by name; every column is nullable. Ids are text and are never
parsed as numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMPETITORS = T.StructType([
    T.StructField("competitor_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("season", T.IntegerType()),
])

ROUNDS = T.StructType([
    T.StructField("round_id", T.StringType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("playlist_url", T.StringType()),
    T.StructField("season", T.IntegerType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("track_uri", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("album", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("submitter_id", T.StringType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("comment", T.StringType()),
    T.StructField("round_id", T.StringType()),
    T.StructField("visible_to_voters", T.BooleanType()),
    T.StructField("season", T.IntegerType()),
])

VOTES = T.StructType([
    T.StructField("track_uri", T.StringType()),
    T.StructField("voter_id", T.StringType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("round_id", T.StringType()),
    T.StructField("season", T.IntegerType()),
])

TRACKS = T.StructType([
    T.StructField("track_uri", T.StringType()),
    T.StructField("artist_ids", T.ArrayType(T.StringType())),
    T.StructField("duration_ms", T.LongType()),
])

ARTISTS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
])

TAGS = T.StructType([
    T.StructField("artists", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

ENRICHED_SUBMISSIONS = T.StructType(SUBMISSIONS.fields + [
    T.StructField("artist_genres", T.ArrayType(T.StringType())),
    T.StructField("track_tags", T.ArrayType(T.StringType())),
    T.StructField("track_length_seconds", T.IntegerType()),
])

# The four tables of a season export, then the three metadata lookups.
EXPORT_TABLES = {
    "competitors": COMPETITORS,
    "rounds": ROUNDS,
    "submissions": SUBMISSIONS,
    "votes": VOTES,
}
LOOKUP_TABLES = {
    "tracks": TRACKS,
    "artists": ARTISTS,
    "tags": TAGS,
}
ALL_TABLES = {**EXPORT_TABLES, **LOOKUP_TABLES}

# Id columns of each export table; a row with one of them NULL or empty is invalid.
ID_COLUMNS = {
    "competitors": ["competitor_id"],
    "rounds": ["round_id"],
    "submissions": ["round_id", "track_uri", "submitter_id"],
    "votes": ["round_id", "track_uri", "voter_id"],
}
