"""Mix documents from several sources to target weights by pivotal dependent rounding.

A source whose target is f times its size wants every document f times. The whole part of f is certain; the fraction
is rounded so that the source's words still add up. Two documents trade: probability mass, weighed by their sizes,
moves at random from one to the other until one of them is settled at 0 or 1, and the other goes on with what is left.
Chances are such that each document keeps its expected number of copies, and each trade keeps the expected words of
the pair exactly. So a source misses its target by less than its last open document.

Trades form a reduction tree: groups of about ``GROUP`` documents settle all but one of theirs, the open ones form new
groups, and so on. A source of any size is spread over its groups. Random numbers are hashes of ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm.common import materialise, read, words

#: Open documents that one group brings together, on average.
GROUP = 256
#: A source is taken at most this many times.
MOST_COPIES = 3
_SURE = 1e-9


def targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code point order, NULL last, take the weights in turn. Together the targets equal the total size. No
    target exceeds MOST_COPIES times its source; what is cut off is shared among the others by weight. The windows run
    over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    # Capped sources are those with the least size for their weight: the first ones in this order, up to where the
    # level reached by the rest lies below their cap.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - MOST_COPIES * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(rest)
    cap = F.col("source_size") * F.lit(float(MOST_COPIES))
    free = F.when(cap >= level * F.col("weight"), level)
    return (weighed.select("source", "source_size", "weight", cap.alias("cap"), free.alias("free"))
            .withColumn("level", F.max("free").over(Window.partitionBy()))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _chance(a: Column, b: Column) -> Column:
    """A number in [0, 1) fixed by two documents and their present chances."""
    return F.shiftrightunsigned(F.xxhash64(a["id"], b["id"], a["p"], b["p"]), 11) / F.lit(float(1 << 53))


def _settled(p: Column) -> Column:
    """Chances that arithmetic leaves next to 0 or 1 are 0 or 1."""
    return F.when(p < _SURE, 0.0).when(p > 1 - _SURE, 1.0).otherwise(p)


def _open(x: Column) -> Column:
    return (x["p"] > 0) & (x["p"] < 1)


def _trade(a: Column, b: Column) -> Column:
    """Both documents after their trade, at least one of them settled; mass is the chance times the size."""
    mass_a, mass_b = a["p"] * a["size"], b["p"] * b["size"]
    to_a, to_b = F.least(a["size"] - mass_a, mass_b), F.least(mass_a, b["size"] - mass_b)
    moved = F.when(_chance(a, b) * (to_a + to_b) < to_b, to_a).otherwise(-to_b)
    return F.transform(F.array(moved), lambda m: F.array(*[
        F.struct(x["id"].alias("id"), x["size"].alias("size"), x["whole"].alias("whole"),
                 _settled((mass + sign * m) / x["size"]).alias("p"))
        for x, mass, sign in ((a, mass_a, 1), (b, mass_b, -1))]))[0]


def _reduce(docs: Column) -> Column:
    """All documents of a group after trades in pairs, then pairs of pairs, until at most one is open."""
    def level(state: Column, _: Column) -> Column:
        waiting, n = state["open"], F.size(state["open"])
        traded = F.when(n > 1, F.flatten(F.transform(
            F.sequence(F.lit(0), F.greatest(n.cast("int").bitwiseAND(-2) / 2, F.lit(1)).cast("int") - 1),
            lambda i: _trade(F.get(waiting, 2 * i), F.get(waiting, 2 * i + 1))))).otherwise(F.slice(waiting, 1, 0))
        odd = F.slice(waiting, F.when(n > 1, n.bitwiseAND(-2)).otherwise(0) + 1, 1)
        return F.transform(F.array(traded), lambda t: F.struct(
            F.concat(F.filter(t, _open), odd).alias("open"),
            F.concat(state["done"], F.filter(t, lambda x: ~_open(x))).alias("done")))[0]

    levels = F.sequence(F.lit(1), F.ceil(F.log2(F.size(docs) + 1)).cast("int") + 1)
    start = F.struct(docs.alias("open"), F.slice(docs, 1, 0).alias("done"))
    return F.aggregate(levels, start, level, lambda s: F.concat(s["open"], s["done"]))


def copies(sizes: DataFrame, goal: DataFrame) -> DataFrame:
    """(id, source, size, copies): how often the mix takes each row of ``sizes`` (id, source, size).

    ``goal`` is the result of :func:`targets`. Documents without words are taken by the whole part alone.
    """
    wanted = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    planned = sizes.join(goal.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).select(
        "id", "source", "size", F.floor(wanted + _SURE).alias("whole"),
        F.when(F.col("size") > 0, _settled(F.greatest(wanted - F.floor(wanted + _SURE), F.lit(0.0))))
        .otherwise(0.0).alias("p"))
    state = materialise(planned)
    settled, waiting = state.where(~_open(state)), state.where(_open(state))
    while True:
        count = waiting.groupBy("source").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("source", "_s")
        if (count.agg(F.max("n")).first()[0] or 0) <= 1:
            break
        group = F.pmod(F.xxhash64("id", "p"), F.ceil(F.col("n") / GROUP))
        grouped = (waiting.join(count, F.col("source").eqNullSafe(F.col("_s")))
                   .groupBy("source", group.alias("g"))
                   .agg(F.sort_array(F.collect_list(F.struct("id", "size", "whole", "p"))).alias("docs")))
        state = materialise(grouped.select("source", F.inline(_reduce(F.col("docs"))))
                            .select("id", "source", "size", "whole", "p"))
        settled = settled.unionByName(state.where(~_open(state)))
        waiting = state.where(_open(state))
    # The last open document of a source has no partner: its own chance decides.
    last = waiting.withColumn("p", (F.shiftrightunsigned(F.xxhash64("id", "size"), 11) / F.lit(float(1 << 53))
                                    < F.col("p")).cast("double"))
    return settled.unionByName(last).select(
        "id", "source", "size", (F.col("whole") + F.col("p")).cast("bigint").alias("copies"))


def word_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
               text_col: str = "text") -> DataFrame:
    """(id, source, size): the number of words of each text, 0 for NULL, kept in the checkpoint folder."""
    return materialise(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                   F.size(words(F.col(text_col))).cast("bigint").alias("size")))


def mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with doc_id, source, text), each as often as the mix takes it.

    Rows that share a doc_id are all taken as often as the luckiest of them. An empty table gives an empty mix.
    """
    sizes = word_sizes(docs)
    taken = copies(sizes, targets(sizes)).groupBy("id").agg(F.max("copies").alias("n")).where(F.col("n") > 0)
    renamed = taken.select(F.col("id").alias("_taken_id"), F.col("n").cast("int").alias("_taken"))
    return (docs.join(renamed, docs["doc_id"] == F.col("_taken_id"))
            .withColumn("_taken", F.explode(F.array_repeat(F.lit(0), F.col("_taken")))).select(*docs.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken): the words that the mix of all documents takes from each."""
    sizes = word_sizes(read(spark, tables_dir, "documents"))
    goal = materialise(targets(sizes))
    taken = copies(sizes, goal).join(goal.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
