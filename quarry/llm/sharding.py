"""Sharding by balanced label propagation.

Linked documents should share a shard, and shards must hold equally many rows.
Every document starts in a shard given by a hash of its id. In each round a
document looks at the shards of the documents it is linked with and asks to move
to the most common one; a shard admits only as many as it has room for. At the
end shards above their exact share give documents to those below it, documents
without links first, so row counts differ by one at most.

Links are given as a hub that documents share, never as pairs: a group of copies
costs each member one row however large it is. Groups larger than a shard are laid
end to end over as many shards as they need and stay there; all others start in
the room that is left.

Null texts have no bytes, a checksum of 0 and no links. Repeated rows are linked
copies. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize, read_table

SHARDS = 24
ROUNDS = 4
#: How far above its equal share a shard may be between rounds.
HEADROOM = 2.0
_BUCKETS = 256


def _with_rank(rows: DataFrame, group: str, first: Column, name: str) -> DataFrame:
    """Number the rows of each group from 0, rows where ``first`` holds before others.

    Counts of hashed buckets give each bucket its first number, so that no task
    has to sort a whole group.
    """
    bucket = F.when(first, 0).otherwise(_BUCKETS) + F.pmod(F.xxhash64("doc_id", F.lit(name)), F.lit(_BUCKETS))
    rows = rows.withColumn("_bucket", bucket.cast("int"))
    counts = rows.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy("doc_id", "text_crc32"))
    # One row for each shard and bucket.
    return (rows.join(F.broadcast(starts), [group, "_bucket"]).withColumn(name, F.col("_start") + place - 1)
            .drop("_bucket", "_start"))


def _round(state: DataFrame, shards: int, room: float) -> DataFrame:
    """Let documents move to the shard where most documents of their hub are."""
    per_hub = state.where("linked AND NOT settled").groupBy("hub", "shard").agg(F.count(F.lit(1)).alias("n"))
    liked = per_hub.groupBy("hub").agg(F.max_by("shard", F.struct("n", F.xxhash64("hub", "shard"))).alias("liked"))
    wishes = state.join(liked, "hub", "left").withColumn("liked", F.coalesce("liked", "shard"))
    sizes = wishes.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))
    asked = wishes.where("liked != shard").groupBy("liked").agg(F.count(F.lit(1)).alias("asked"))
    # One row for each shard. Copies of a text have the same chance, so they move together if the shard has room.
    admitted = asked.join(sizes, asked["liked"] == sizes["shard"], "left").select(
        "liked", ((room - F.coalesce("rows", F.lit(0))) / F.col("asked")).alias("share"))
    chance = F.when(F.col("share") < 1, F.pmod(F.xxhash64("hub"), F.lit(10**6)) / 10**6).otherwise(0)
    return wishes.join(F.broadcast(admitted), "liked", "left").withColumn(
        "shard", F.when(chance < F.col("share"), F.col("liked")).otherwise(F.col("shard"))).drop("liked", "share")


def balanced_shards(rows: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add shard and slot to rows with doc_id, text_crc32 and hub (null: no links)."""
    total = rows.count()
    hubs = rows.where("hub IS NOT NULL").groupBy("hub").agg(F.count(F.lit(1)).alias("hub_rows")).where("hub_rows > 1")
    state = rows.join(hubs, "hub", "left").withColumn("linked", F.col("hub_rows").isNotNull())
    large = hubs.where(F.col("hub_rows") * shards > total).orderBy(F.desc("hub_rows"), "hub").collect()  # fewer than shards
    taken = sum(r["hub_rows"] for r in large)
    chance = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(1 << 40)) / (1 << 40)
    place, settled, start = taken + chance * (total - taken), F.lit(False), 0
    for r in large:
        own = F.coalesce(F.col("hub") == r["hub"], F.lit(False))
        place, settled, start = F.when(own, start + chance * r["hub_rows"]).otherwise(place), settled | own, start + r["hub_rows"]
    first = F.least(F.floor(place * shards / max(total, 1)), F.lit(shards - 1)).cast("int")
    state = state.withColumn("settled", settled).withColumn("shard", first)
    for number in range(rounds):
        state = materialize(_round(state, shards, HEADROOM * total / shards), f"shards-{number}")
    share, rest = divmod(total, shards)
    quota = F.lit(share) + (F.col("shard") < rest).cast("int")
    ranked = materialize(_with_rank(state, "shard", F.col("linked"), "place"), "shard_places")
    sizes = dict(ranked.groupBy("shard").count().collect())  # one row for each shard
    want = {s: share + (s < rest) for s in range(shards)}
    free = [(s, want[s] - sizes.get(s, 0)) for s in range(shards) if want[s] > sizes.get(s, 0)]
    given, start = {}, 0
    for s in range(shards):
        given[s], start = start, start + max(0, sizes.get(s, 0) - want[s])
    target, upto = F.lit(None).cast("int"), 0
    for s, n in free:
        target = F.coalesce(target, F.when(F.col("turn") < upto + n, F.lit(s)))
        upto += n
    turn = F.create_map(*(F.lit(x) for pair in given.items() for x in pair))[F.col("shard")] + F.col("place") - quota
    moved = ranked.withColumn("turn", turn).withColumn(
        "shard", F.when(F.col("place") < quota, F.col("shard")).otherwise(target)).drop("turn", "place")
    return _with_rank(materialize(moved, "balanced"), "shard", F.lit(True), "slot").drop("linked", "hub_rows", "settled")


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Put every document into one of 24 shards of equally many rows; equal texts are linked."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, input_dir, "documents").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), (F.length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("hub"))
    placed = balanced_shards(materialize(rows, "sizes"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))
