"""Exact duplicates, found by a stateful stream over text digests.

The stream's state has one entry per distinct text and never expires: the
digest, the largest doc_id seen with it, where that row's text lies, and a
count. It is kept by RocksDB on the executors' disks and saved in the stream's
checkpoint, so it may outgrow memory and survives lost executors. Digests that
occur more than once are hits; the full texts behind each hit are compared, and
texts that differ under one digest are grouped by the text itself.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.functions.columns import small_side
from retainer.llm.storage import new_folder, stored
from retainer.llm.words import lower_ascii

#: State on the executors' disks; files grow as they are written, and only changes are saved per batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _disk_backed_state(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _locator(docs: DataFrame) -> Column:
    """File and row of each text; null where the rows don't come from files."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return F.lit(None).cast("string")
    return F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def _seen_digests(keyed: DataFrame) -> DataFrame:
    """The stream's state after all rows of ``keyed``: digest, keeper, group_size."""
    spark = keyed.sparkSession
    run = new_folder(spark, "exact-duplicates")
    keyed.select("digest", "doc_id", "locator").write.parquet(f"{run}/arrivals")

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{run}/state/batch={batch}")

    with _disk_backed_state(spark):
        state = (spark.readStream.schema("digest string, doc_id long, locator string")
                 .parquet(f"{run}/arrivals")
                 .groupBy("digest")
                 .agg(F.max(F.struct("doc_id", "locator")).alias("keeper"),
                      F.count(F.lit(1)).alias("group_size")))
        (state.writeStream.outputMode("update").foreachBatch(save)
         .option("checkpointLocation", f"{run}/progress").trigger(availableNow=True)
         .start().awaitTermination())
    schema = "digest string, keeper struct<doc_id: long, locator: string>, group_size long"
    # Both values only ever rise, so an entry's last version is its largest.
    return (spark.read.schema(schema + ", batch long").parquet(f"{run}/state")
            .groupBy("digest").agg(F.max("keeper").alias("keeper"),
                                   F.max("group_size").alias("group_size")))


def exact_duplicates(docs: DataFrame, digest: Column | None = None) -> DataFrame:
    """Which row of each group of equal texts stays.

    ``docs`` has doc_id and text; other columns are ignored. Texts are equal when
    identical after lower-casing A-Z; a null text counts as empty. The row with
    the largest doc_id stays; among repeated rows with that doc_id, the last one
    by file and row (all of them where rows don't come from files). A row without
    doc_id stays only if no row of its group has one.

    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256 and the locators of the row and of the row that stays.
    ``digest`` replaces the SHA-256 of the normalised text as the state's key; it must
    be the same for equal texts and never null.
    """
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string, "
                "locator string, keep_locator string")
    text = lower_ascii(F.coalesce(F.col("text"), F.lit("")))
    sha = F.sha2(text, 256)
    keyed = stored(docs.select(F.col("doc_id").cast("long"), sha.alias("text_sha256"),
                               (sha if digest is None else digest).alias("digest"),
                               _locator(docs).alias("locator")), "text-digests")
    seen = stored(_seen_digests(keyed), "seen-digests")

    hits = small_side(seen.filter("group_size > 1").select("digest"))
    texts = (docs.select((sha if digest is None else digest).alias("digest"), text.alias("text"))
             .join(hits, "digest"))
    clashes = stored(texts.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b"))
                     .filter("a < b").select("digest"), "digest-clashes")
    if not clashes.isEmpty():
        by_text = (docs.select(F.col("doc_id").cast("long"), text.alias("text"), sha.alias("text_sha256"),
                               (sha if digest is None else digest).alias("digest"),
                               _locator(docs).alias("locator")).join(clashes, "digest"))
        groups = by_text.groupBy("text").agg(F.max(F.struct("doc_id", "locator")).alias("keeper"),
                                             F.count(F.lit(1)).alias("group_size"))
        rows = (keyed.join(clashes, "digest", "left_anti").join(seen, "digest").drop("digest")
                .unionByName(by_text.join(groups, "text").drop("digest", "text")))
    else:
        rows = keyed.join(seen, "digest")
    row = F.struct("doc_id", "locator")
    return rows.select("doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size",
                       row.eqNullSafe(F.col("keeper")).alias("kept"), "text_sha256",
                       "locator", F.col("keeper.locator").alias("keep_locator"))
