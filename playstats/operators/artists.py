"""Which artist names mean the same artist, and what artists are played after each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.operators.components import components
from playstats.operators.ordering import with_next
from playstats.sources.scratch import stored

#: Longest gap in seconds between two plays that follow each other.
LONGEST_GAP = 1800


def _node(kind: str, value: Column | str) -> Column:
    """A hash that stands for a name, a folded name or an artist id."""
    text = F.concat(F.lit(f"{kind}:"), F.col(value) if isinstance(value, str) else value)
    return F.md5(text.cast("binary"))


def resolve_artists(raw_scrobbles: DataFrame, raw_spotify: DataFrame) -> DataFrame:
    """Per artist name: ``play_count``, the artist's ``main_name``, and its number of ``spellings``.

    Two names are the same artist if they differ only in case or in blanks at the ends, or if they
    occur with the same artist id, directly or through other names. The main name is the one with
    the most plays, on ties the first by code point. Plays without a name are left out.

    Names are linked to what they share, not to each other, so an id with very many names costs one
    link for each.
    """
    named = F.col("artist_name").isNotNull()
    # Both are small next to the plays, and read several times.
    api = stored(raw_scrobbles.where(named).groupBy("artist_name", "artist_mbid").count())
    export = raw_spotify.where(named).groupBy("artist_name").count()
    counts = stored(
        api.select("artist_name", "count")
        .union(export)
        .groupBy("artist_name")
        .agg(F.sum("count").alias("play_count"))
    )
    folded = F.lower(F.trim(F.col("artist_name")))
    name = _node("name", "artist_name")
    links = counts.select(name.alias("a"), _node("folded", folded).alias("b")).union(
        api.where("artist_mbid != ''").select(name, _node("id", "artist_mbid"))
    )
    by_artist = counts.withColumn("node", name).join(components(links), "node")
    most_played = F.min(F.struct(-F.col("play_count"), "artist_name"))["artist_name"]
    artists = by_artist.groupBy("component").agg(
        most_played.alias("main_name"), F.count("*").alias("spellings")
    )
    return by_artist.join(artists, "component").select(
        "artist_name", "play_count", "main_name", "spellings"
    )


def artist_transitions(plays: DataFrame, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """How often each artist is followed by each other artist, and the share of its transitions.

    All dated plays with an artist are one sequence, ordered by time and then by name; two
    neighbours at most ``longest_gap`` seconds apart are a transition. Equal plays are counted
    first: all but the last of them are followed by the same artist.
    """
    known = F.col("artist_name").isNotNull() & F.col("played_at_ts").isNotNull()
    moments = plays.where(known).groupBy("played_at_ts", "artist_name").count()
    ordered = with_next(moments, ["played_at_ts", "artist_name"])
    follows = F.col("next_played_at_ts") - F.col("played_at_ts") <= longest_gap
    steps = F.array(
        F.struct(F.col("artist_name").alias("next_artist"), (F.col("count") - 1).alias("n")),
        F.struct(F.col("next_artist_name").alias("next_artist"), follows.cast("long").alias("n")),
    )
    pairs = (
        ordered.select("artist_name", F.explode(steps).alias("s"))
        .where("s.n > 0")
        .groupBy("artist_name", "s.next_artist")
        .agg(F.sum("s.n").alias("transitions"))
    )
    totals = pairs.groupBy("artist_name").agg(F.sum("transitions").alias("total"))
    share = F.col("transitions") / F.col("total")
    return pairs.join(totals, "artist_name").select(
        "artist_name", "next_artist", "transitions", share.alias("share")
    )
