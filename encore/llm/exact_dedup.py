"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, so that new data meets it in a sort-merge
anti-join without moving the index. Texts that it does not know are appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import new_folder, stored


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space; null is empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(plain.cast("binary"), 256)


class DigestIndex:
    """One row per known text: its digest and the ``doc_id`` that stands for it.

    ``path`` is a folder that all executors share. An index that was written there before is
    taken up again, with the number of buckets that it was made with.
    """

    def __init__(self, spark: SparkSession, path: str, table: str, buckets: int = 64):
        self.spark, self.path, self.table = spark, path, table
        spark.sql(f"""CREATE TABLE IF NOT EXISTS `{table}`
                      (text_sha256 STRING, keep_id BIGINT) USING parquet
                      CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS
                      LOCATION '{path}'""")
        self.buckets = buckets

    def add(self, digests: DataFrame) -> None:
        """Append the smallest ``doc_id`` of every digest that the index does not have."""
        new = digests.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"))
        fresh = new.join(self.spark.table(self.table), "text_sha256", "left_anti")
        (fresh.repartition(self.buckets, "text_sha256").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").saveAsTable(self.table))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add the new texts of ``docs`` and say for each row which document stays for it.

        Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row, dropped ones
        too. ``group_size`` counts the rows of ``docs`` with that text. Of equal texts the
        smallest ``doc_id`` stays, unless an earlier call has kept another. Repeating a call
        changes nothing. Rows that repeat the kept ``doc_id`` all count as kept.
        """
        digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")),
                         "digests")
        self.add(digests)
        groups = digests.groupBy("text_sha256").agg(F.count("*").alias("group_size"))
        known = stored(groups.join(self.spark.table(self.table), "text_sha256"), "kept")
        return digests.join(known, "text_sha256").select(
            "doc_id", "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that stay, with all their columns; repeated rows stay once."""
        columns = docs.columns
        kept = self.deduplicate(docs).where("kept").select(
            F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept")).distinct()
        digested = docs.withColumn("_digest", text_digest(F.col("text")))
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_kept"))
        return digested.join(kept, same, "left_semi").dropDuplicates(
            ["doc_id", "_digest"]).select(*columns)


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a folder of its own under the shared one."""
    path = new_folder(spark, "digest-index")
    return DigestIndex(spark, path, path.rpartition("/")[2].replace("-", "_"))
