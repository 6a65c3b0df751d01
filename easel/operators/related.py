"""Products like a given one, to offer when a one-off painting is gone.

Two products are as alike as the words that both use, by weight, among all words that either uses; rare
words weigh more. Comparing all pairs would not scale, so products are sorted several times by random
orders of their words that put heavy words first. Two products begin such an order with the same word
exactly as often as their likeness says, so that like products stand together in some of them. There
each is compared with those around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from easel.functions.text import word_set
from easel.operators.sequence import broadcast_if_small
from easel.session import cut_lineage

#: Random orders; more of them find more of the products that are only a little alike.
ORDERS = 12
#: Words by which an order sorts; products that agree in all of them stand in any sequence.
SORTED_WORDS = 6
#: Products that are compared with each other and with as many before them at once.
BLOCK = 512
#: Different words whose columns are held at once while a block is compared.
WORDS_AT_ONCE = 4096
#: Words of the products that one task sorts; with more products there are more tasks, not larger ones.
TASK_WORDS = 1 << 21


def common_weight(left: list[np.ndarray], right: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """For each pair of a ``left`` and a ``right`` set of word ids, the weight of the words in both.

    ``weights`` belong to the words of ``left``.
    """
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)))
    for at in range(0, len(shared), WORDS_AT_ONCE):
        some = shared[at : at + WORDS_AT_ONCE]
        sides = []
        for sets, values in ((left, np.concatenate(weights)), (right, 1.0)):
            ids, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            column = np.minimum(np.searchsorted(some, ids), len(some) - 1)
            known = some[column] == ids
            side = np.zeros((len(sets), len(some)))
            side[rows[known], column[known]] = values if np.isscalar(values) else values[known]
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out


def _likest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores above zero of each row."""
    k = min(k, scores.shape[1])
    columns = np.argpartition(-scores, k - 1, axis=1)[:, :k].ravel()
    rows = np.repeat(np.arange(len(scores)), k)
    good = scores[rows, columns] > 0
    return rows[good], columns[good]


def _partners(sets: DataFrame, k: int) -> DataFrame:
    """The up to ``k`` likest others that stand near each word set in an order: ``set, other, score``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                cuts = np.cumsum(part.column(2).value_lengths().to_numpy())[:-1]
                words, weights = (np.split(part.column(c).flatten().to_numpy(), cuts) for c in (2, 3))
                here = part.column(0), part.column(1).to_numpy(), words
                for other in (here, before) if before else (here,):
                    common = common_weight(words, other[2], weights)
                    scores = common / (here[1][:, None] + other[1][None, :] - common)
                    # Where one order ends and the next begins, blocks may hold a set twice.
                    name = pa.concat_arrays([here[0], other[0]]).dictionary_encode().indices.to_numpy()
                    scores[name[: len(words), None] == name[None, len(words) :]] = 0
                    found = [(here[0], other[0], scores)] + ([(other[0], here[0], scores.T)] if other is before else [])
                    for names, others, values in found:
                        a, b = _likest(values, k)
                        columns = [names.take(pa.array(a)), others.take(pa.array(b)), pa.array(values[a, b])]
                        yield pa.RecordBatch.from_arrays(columns, names=["set", "other", "score"])
                before = here

    def time(word: Column) -> Column:
        # Of independent exponential times at the words' weights as rates, each is the least by its share.
        chance = (F.shiftrightunsigned(F.xxhash64(word["id"], "_order"), 11) + F.lit(1)) / F.lit(2.0**53 + 1)
        return F.struct((-F.log(chance) / word["weight"]).alias("time"), word["id"].alias("id"))

    # Names and partners take room too, so that each product counts as some words more.
    words = sets.agg(F.sum(F.size("words") + 16)).first()[0] or 0
    tasks = max(sets.sparkSession.sparkContext.defaultParallelism, ORDERS * words // TASK_WORDS + 1)
    # Products that agree in all sorted words can still be dealt to several tasks, by their names.
    place = "_order", "_first", "set"
    return (
        sets.withColumn("_order", F.explode(F.sequence(F.lit(1), F.lit(ORDERS))))
        .withColumn("_first", F.slice(F.array_sort(F.transform("words", time)), 1, SORTED_WORDS)["id"])
        .select(*place, "total", F.col("words.id").alias("ids"), F.col("words.weight").alias("weights"))
        .repartitionByRange(tasks, *place).sortWithinPartitions(*place)
        .select("set", "total", "ids", "weights")
        .mapInArrow(compare, "set string, other string, score double")
        .repartition(tasks, "set")
    )


def _weighed(sets: DataFrame, counts: DataFrame, products: int) -> DataFrame:
    """``set, total, words`` of the ``sets`` with any weight; words that no other set has only add to ``total``."""
    weight = F.log(F.lit(float(products)) / F.coalesce("_n", F.lit(1)))
    words = sets.select("set", F.explode("words").alias("word")).join(broadcast_if_small(counts), "word", "left")
    shared = F.when((F.col("_n") > 1) & (F.col("weight") > 0), F.struct(F.xxhash64("word").alias("id"), "weight"))
    return words.withColumn("weight", weight).groupBy("set").agg(F.sum("weight").alias("total"), F.collect_list(shared).alias("words")).where("total > 0")


def related_products(products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products most like each of ``products`` (``handle, title, product_type, body_html``).

    Returns ``handle, rank, related_handle, score``, rank 1 for the likest. A word that n of all N products
    have weighs ln(N / n); the score is the weight of the common words by that of all words of both. Scores
    are exact; which products are found is approximate, and surer the more alike they are. Products
    without a common word that has weight are not related, so some get fewer than ``k``. Nulls count as no
    text. Products with the same words are compared once, however many they are.
    """
    texts = cut_lineage(products.select("handle", word_set(F.concat_ws(" ", "title", "product_type", "body_html")).alias("words")))
    texts = texts.withColumn("_same", F.sha2(F.concat_ws(" ", "words"), 256))
    total = texts.count()
    counts = cut_lineage(texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    # No product needs more than k others of its own words, and it may be one of them itself.
    first = texts.withColumn("_at", F.row_number().over(Window.partitionBy("_same").orderBy("handle"))).where(F.col("_at") <= k + 1)
    sets = cut_lineage(
        first.groupBy("_same").agg(F.sort_array(F.collect_list("handle")).alias("members"), F.first("words").alias("words"))
        .withColumn("set", F.col("members")[0])
    )
    weighed = cut_lineage(_weighed(sets, counts, total))
    likest = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "other"))), 1, k)
    # The same pair's sums may differ in their last digits from order to order.
    pairs = _partners(weighed.where(F.size("words") > 0), k).groupBy("set", "other").agg(F.max("score").alias("score"))
    links = pairs.groupBy("set").agg(likest.alias("_links"))
    links = links.select("set", F.inline("_links")).unionByName(weighed.select("set", F.lit(-1.0).alias("low"), F.col("set").alias("other")))
    members = sets.select(F.col("set").alias("other"), F.explode("members").alias("related_handle"))
    offers = links.join(members, "other").groupBy("set").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("low", "related_handle"))), 1, k + 1).alias("_offers")
    )
    own = texts.join(sets.join(offers, "set").select("_same", "_offers"), "_same")
    others = F.slice(F.filter("_offers", lambda o: o["related_handle"] != F.col("handle")), 1, k)
    return own.select("handle", F.posexplode(others).alias("_at", "_offer")).select(
        "handle", (F.col("_at") + 1).alias("rank"), "_offer.related_handle", (-F.col("_offer.low")).alias("score")
    )
