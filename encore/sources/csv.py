"""CSV export and import of the flat feeds.

Export writes each feed as a new folder of UTF-8 CSV files with a header. Text keeps quotes, commas, line breaks, outer spaces and non-ASCII characters; empty
text is written as an empty field, so it reads back as NULL. Each task writes its own file:
multi-line CSV cannot be split on read, so many moderate files keep the read parallel.

Import reads either that layout or the original single-account layout (no ``user_id`` or
``fetched_at`` columns, an extra raw ``artists`` column, booleans written ``True``/``False``
and whole numbers with gaps written ``2019.0``) into the typed feed schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas

_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _NTZ_FORMAT,
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "timestampNTZFormat": _NTZ_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new CSV folder ``path`` (header row, UTF-8)."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with the given schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def _typed(text: Column, kind: T.DataType) -> Column:
    """Cast CSV text as written by either layout; unreadable values give NULL."""
    if isinstance(kind, T.StringType):
        return F.when(text != "", text)
    if isinstance(kind, T.BooleanType):
        lowered = F.lower(F.trim(text))
        return F.when(lowered == "true", True).when(lowered == "false", False)
    if isinstance(kind, (T.IntegerType, T.LongType)):
        whole = text.try_cast("double")
        return F.when(whole == F.floor(whole), whole.try_cast(kind))
    return text.try_cast(kind)


def load_feed_csv(spark: SparkSession, path: str, feed: str, user_id: str | None = None,
                  fetched_at: str | None = None) -> DataFrame:
    """Load a feed's CSV folder as a typed table with the feed's schema.

    ``feed`` is one of ``songplays``, ``top_tracks``, ``top_artists``, ``playlists`` and
    ``playlist_items``. Columns are matched by header name, so the original layout (with
    a raw ``artists`` column, which is ignored) and this library's layout both load. When
    the files carry no ``user_id`` or ``fetched_at`` the caller's values are used; a
    ``user_id=<id>`` folder level also supplies the account.
    """
    schema = schemas.FEEDS[feed]
    raw = spark.read.options(**{**READ_OPTIONS, "inferSchema": "false"}).csv(path)
    present = set(raw.columns)
    # The account of a user_id=<id> folder level, taken as written in the path (partition
    # discovery would read a digit-only id as a number).
    folder_account = F.url_decode(F.regexp_extract(F.col("_metadata.file_path"),
                                                   r"/user_id=([^/]+)/", 1))
    cols = []
    for field in schema.fields:
        if field.name == "user_id" and "user_id" in present and user_id is None:
            col = F.when(folder_account != "", folder_account).otherwise(
                F.col("user_id").cast("string"))
        elif field.name in present:
            col = _typed(F.col(field.name).cast("string"), field.dataType)
        elif field.name == "user_id":
            col = F.lit(user_id)
        elif field.name == "fetched_at":
            col = F.lit(fetched_at).try_cast("timestamp_ntz")
        else:
            col = F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return raw.select(*cols)
