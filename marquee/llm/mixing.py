"""How often a training mix repeats each document, so that every source gets its share of the words.

A source that is to give 1.3 times its words takes each document once and three in ten of them again.  Which ones is drawn
by pairs: two documents that are taken in part pass words to one another at random, until one of them is taken whole or not
at all.  That keeps the source's total exact and each document's chance fair.  Every group of documents leaves one that is
still taken in part; groups of those are drawn in turn, so that a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Maximal runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one group draws from, on average.
GROUP = 64
#: Parts of a word that are passed on, as whole numbers: so nothing is lost to rounding.
PARTS = 1 << 16


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The words to take from each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    ``weights`` has a row of ``source`` and ``weight`` for each source; null is a source too.  Sources share ``share`` times
    all words by weight, but none gives more than ``most`` times its own (``target``).  ``taken`` is a whole multiple of the
    document's ``size``, next to the source's target by its size, but for one document a source, whose last copy is cut so
    that the source's total is the target to a few words.

    Equal rows and seeds give equal results, however the rows are stored.  A null or wordless text has size 0 and nothing is
    taken from it; neither is from a source without a weight.  An empty table gives an empty result.  Only sizes and ids are
    shuffled, so a text may be of any length.  Rows that repeat an id with its text are drawn together, as documents of
    their own: an id should not repeat without end.
    """
    sized = docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_column, text_column).alias("key")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    named = weights.select(F.col("source").alias("name"), F.col("weight").cast("double").alias("weight"))
    sources = share_by_weight(totals.join(named, F.col("source").eqNullSafe(F.col("name")), "left").drop("name"), share, most)
    sources = sources.withColumn("groups", F.ceil(F.col("n_docs") / GROUP)).withColumnRenamed("source", "name").drop("n_docs").checkpoint()

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    full = F.col("size") * PARTS
    rows = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "source", "source_size", "target", F.pmod("key", "groups").alias("group"),
        F.struct("key", "doc_id", "size", full.alias("full"), F.floor((rate - F.floor(rate)) * full).alias("part")).alias("doc"))
    groups = sources.agg(F.max("groups")).first()[0] or 1
    drawn = []
    while True:
        drawn.append(rows.groupBy("source", "source_size", "target", "group").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
                     .select("source", "source_size", "target", "group", F.explode(draw_by_pairs(F.col("docs"))).alias("doc")).checkpoint())
        if groups == 1:
            break
        open_ = (F.col("doc.part") > 0) & (F.col("doc.part") < F.col("doc.full"))
        rows = drawn[-1].where(open_).withColumn("group", F.floor(F.col("group") / GROUP))
        drawn[-1] = drawn[-1].where(~open_)
        groups = -(-groups // GROUP)
    mixed = drawn[0]
    for more in drawn[1:]:
        mixed = mixed.union(more)
    taken = F.floor(rate) * F.col("doc.size") + F.round(F.col("doc.part") / PARTS)
    return mixed.select("doc.doc_id", "source", "doc.size", "source_size", "target", taken.cast("long").alias("taken"))


def share_by_weight(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target``: ``share`` times all ``source_size`` by ``weight``, at most ``most`` times a source's own.

    What sources at their limit leave over is shared by the others, by weight, until none is above its limit.
    """
    sources = sources.checkpoint()
    limit, weight = most * F.col("source_size"), F.coalesce("weight", F.lit(0.0))
    a_weight, at_limit = 0.0, -1
    while True:  # on sums over all sources: the share of one unit of weight only grows, and with it the sources at their limit
        above = limit < a_weight * weight
        now = sources.agg(F.sum("source_size"), F.sum(F.when(above, limit)), F.sum(F.when(~above, weight)), F.count_if(above)).first()
        if now[3] == at_limit or not now[2]:
            return sources.withColumn("target", F.when(above, limit).otherwise(a_weight * weight)).drop("weight")
        a_weight, at_limit = (share * now[0] - (now[1] or 0)) / now[2], now[3]


def draw_by_pairs(docs: Column) -> Column:
    """Documents of one group, of which at most the last is still taken in part.

    Each has ``full``, its size, and ``part``, what is taken of it.  The one held so far meets each other one in turn: words
    go from one to the other until one is full or empty, in the direction that keeps each one's expected part as it was.
    """
    def meet(done: Column, new: Column) -> Column:
        held = F.element_at(done, -1)
        give = F.least(held["part"], new["full"] - new["part"])
        take = F.least(new["part"], held["full"] - held["part"])
        chance = F.pmod(F.xxhash64(held["key"], new["key"]), F.lit(1 << 30)) / (1 << 30)
        moved = F.when(chance * (give + take) < take, give).otherwise(-take)
        pair = F.array(held.withField("part", held["part"] - moved), new.withField("part", new["part"] + moved))
        # The one that is settled stands before the one that stays open.
        in_order = F.array_sort(pair, lambda a, b: _open(a) - _open(b))
        return F.concat(F.slice(done, 1, F.size(done) - 1), in_order)

    return F.aggregate(F.slice(docs, 2, F.size(docs)), F.slice(docs, 1, 1), meet)


def _open(doc: Column) -> Column:
    return ((doc["part"] > 0) & (doc["part"] < doc["full"])).cast("int")
