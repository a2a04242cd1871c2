"""Mixing sources to target weights by weighted fair queueing.

Every source sends its shuffled documents into one queue. A document's virtual
finish time is its source's running word total divided by the source's weight,
so documents in order of finish time interleave the sources in proportion to
their weights. A source that runs out starts again, up to a number of passes;
the queue is cut where the total budget is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainer.functions.columns import small_side
from retainer.llm.storage import stored
from retainer.llm.words import word_count

#: Running totals are taken within this many slices of an order and carried across them.
SLICES = 4096


def running_total(rows: DataFrame, group: list[str], slices: str, order: list[str],
                  value: str, name: str) -> DataFrame:
    """``rows`` with the running total of ``value`` in ``order``, within each ``group``.

    ``slices`` numbers consecutive ranges of the order. Only a slice is sorted in
    one task, never a whole group.
    """
    before = Window.partitionBy(*group).orderBy(slices).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*group, slices).agg(F.sum(value).alias("_sum"))
              .select(*group, slices, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = (Window.partitionBy(*group, slices).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(starts, [*group, slices])
            .withColumn(name, F.col("_start") + F.sum(value).over(within)).drop("_start"))


def source_targets(sizes: DataFrame, passes: int, weight: Column) -> DataFrame:
    """Each source's weight and target, from (source, source_size).

    The sources share the total size by weight. None gets more than ``passes``
    times its own size; what is over goes to the others by weight. ``level`` is
    the virtual time at which all have reached their targets. ``weight`` may use
    ``source_no``, the source's place by code point from 1, null last.
    There is one row per source, so the table is small.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    sources = (sizes.withColumn("source_no", F.row_number().over(
                   Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("weight", weight.cast("double"))
               .withColumn("limit", F.col("source_size") * passes)
               .withColumn("full_at", F.col("limit") / F.col("weight")))
    # With any set of sources held at their limits, the level at which the others
    # use up the rest is at most the true one, which the right set attains.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (sources.withColumn("_level", left / sharing)
            .withColumn("level", F.max("_level").over(everything))
            .withColumn("target", F.least(F.col("weight") * F.col("level"), F.col("limit").cast("double")))
            .select("source", "source_no", "source_size", "weight", "level", "target"))


def mix_sources(docs: DataFrame, passes: int = 3, weight: Column | None = None,
                seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, text and source; other columns are ignored. Weights
    default to 1, 2, 3, repeating over the sources by code point. The shuffle
    depends on doc_id and ``seed`` alone, so reruns agree. A null or empty text
    has size 0 and adds nothing; repeated rows are documents of their own.

    Returns one row per input row: doc_id, source, size, source_size, target, taken
    (size times copies), copies, and virtual_finish, the place of the first copy
    in the mix.
    """
    weight = (F.col("source_no") - 1) % 3 + 1 if weight is None else weight
    sized = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                               word_count(F.col("text")).alias("size"),
                               F.xxhash64("doc_id", F.lit(seed)).alias("place")), "document-sizes")
    sources = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    passes, weight), "source-targets")
    per_source = small_side(sources.withColumnRenamed("source", "_source"))
    sized = (sized.join(per_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("slice", F.shiftright("place", 52)))
    in_source = ["place", "doc_id", "size"]
    served = stored(running_total(sized, ["source_no"], "slice", in_source, "size", "served")
                    .drop("slice"), "source-queues")

    def finish(copy: Column) -> Column:
        return (F.col("served") + copy * F.col("source_size")) / F.col("weight")

    def place_in_queue(copy: Column) -> Column:
        return F.struct(finish(copy).alias("finish"), "source_no", *in_source, copy.alias("copy"))

    slices = F.floor(finish(F.col("copy")) / F.col("level") * (SLICES // 2))
    copies = (served.filter("size > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
              .select("size", F.lit(0).alias("queue"), place_in_queue(F.col("copy")).alias("at"),
                      F.least(slices, F.lit(32 * SLICES)).alias("slice")))
    budget = served.agg(F.sum("size")).first()[0] or 0
    # Slices that begin beyond the budget hold no cut; they can be large, as all that the mix can't take is in the last.
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    final = (copies.groupBy("slice").agg(F.sum("size").alias("words"))
             .select("slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
             .filter(F.col("start") <= budget).agg(F.max("slice"))).first()[0]
    last = (running_total(copies.filter(F.col("slice") <= F.lit(final)), ["queue"], "slice", ["at"], "size", "total")
            .filter(F.col("total") <= budget).agg(F.max("at"))).first()[0]
    taken = F.lit(0) if last is None else F.size(F.filter(
        F.sequence(F.lit(0), F.lit(passes - 1)),
        lambda copy: place_in_queue(copy) <= F.struct(*(F.lit(v).cast(t) for v, t in zip(
            last, ("double", "int", "long", "long", "long", "int"), strict=True)))))
    return (served.withColumn("copies", F.when(F.col("size") > 0, taken).otherwise(0))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies",
                    finish(F.lit(0)).alias("virtual_finish")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` with each document repeated as often as the mix takes it.

    Rows with the same doc_id and size count as one document here.
    """
    copies = (mix_sources(docs, **options).filter("copies > 0").groupBy("doc_id", "size")
              .agg(F.max("copies").alias("copies")))
    # All of docs is one column while joined, so its names can't clash with those of the mix.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), word_count(F.col("text")).alias("words"))
    return (rows.join(copies, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("words") == F.col("size")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
