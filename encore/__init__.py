"""encore: music-listening analytics on Spark.

Turns landed pages of a listening API (recent plays, top tracks, top artists, playlists and
their entries, plus audio-feature and artist lookups) into enriched per-account feeds, a
star schema of dimensions and facts, genre and album views, data-quality reports and
answers about each account's listening, for many accounts at once.
"""

__version__ = "0.1.0"
