"""Landed pages in JSON Lines give the same feeds as Parquet landings."""

from __future__ import annotations

from conftest import rows
from encore.plans.warehouse import Warehouse
from encore.sources.landed import read_landed


def test_json_landing_matches_parquet(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for table in ["played_pages", "audio_lookups", "artist_lookups"]:
        read_landed(spark, root, table).write.mode("overwrite").json(f"{scratch}/{table}.json")
    from_json = Warehouse(spark, scratch, fmt="json").songplays
    from_parquet = Warehouse(spark, root).songplays
    assert rows(from_json) == rows(from_parquet)
