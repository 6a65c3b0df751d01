"""Finding the store product of a lot that was published under another handle.

Handles come from titles and row order, so a lot that gets a new title or place would be listed a second
time, or would overwrite another lot's product. What else is known of a lot tells which product it was:
photos, words, type and price. Rare evidence weighs more than common one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.functions.text import typed_price, word_set
from easel.operators.related import BLOCK, common_weight
from easel.session import cut_lineage

#: Share of the evidence on both sides, by weight, that a lot and a product must have in common.
LEAST_LIKENESS = 0.5
#: About how many keys of each side one task compares at once where many share a token.
CELL = 1 << 14


def evidence(records: DataFrame, images: DataFrame, title: str, body: str, kind: str) -> DataFrame:
    """``key, token`` for everything known of the ``records`` with a ``handle``; ``images`` has their ``filename``."""
    words = word_set(F.concat_ws(" ", title, F.regexp_replace(body, "<[^>]*>", " ")))
    amount = typed_price("price")[0].cast("string")
    facts = [F.when(F.col(kind) != "", F.concat(F.lit("type:"), F.lower(kind))), F.concat(F.lit("price:"), amount)]
    tokens = F.concat(F.transform(words, lambda w: F.concat(F.lit("word:"), w)), F.array_compact(F.array(*facts)))
    photos = images.select(F.col("handle").alias("key"), F.concat(F.lit("photo:"), F.lower("filename")).alias("token"))
    return records.select(F.col("handle").alias("key"), F.explode(tokens).alias("token")).unionByName(photos).distinct()


def _weight(token: Column, total: int) -> Column:
    return F.log(F.lit(float(total)) / F.substring(token, 1, 12).cast("double"))


def _weigh(tokens: Column, total: int) -> Column:
    return F.aggregate(tokens, F.lit(0.0), lambda s, t: s + _weight(t, total))


def _sharing(probes: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` of the two sides of ``probes`` that share a ``token`` and agree by ``least``.

    The keys of a common token are dealt over cells, so that no task gets them all. Pairs are compared where
    they meet, and only those that agree leave the task.
    """
    sizes = probes.groupBy("token").agg(F.count_if("_left").alias("_l"), F.count_if(~F.col("_left")).alias("_r")).where("_l > 0 and _r > 0")
    rows, columns = (F.ceil(F.col(c) / CELL).cast("int") for c in ("_l", "_r"))
    own, others = F.when(F.col("_left"), rows).otherwise(columns), F.when(F.col("_left"), columns).otherwise(rows)
    dealt = probes.join(sizes, "token").withColumn("_own", F.pmod(F.xxhash64("key"), own).cast("int")).withColumn("_other", F.explode(F.sequence(F.lit(0), others - 1)))
    cell = [F.when(F.col("_left"), F.col(a)).otherwise(F.col(b)).alias(name) for a, b, name in (("_own", "_other", "_row"), ("_other", "_own", "_column"))]

    def blocks(side: pa.Table) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray], list[np.ndarray]]]:
        for at in range(0, side.num_rows, BLOCK):
            key, weight, ids, weights = (side[c].slice(at, BLOCK).combine_chunks() for c in ("key", "weight", "ids", "weights"))
            cuts = np.cumsum(ids.value_lengths().to_numpy())[:-1]
            yield key, weight.to_numpy(), *(np.split(c.flatten().to_numpy(), cuts) for c in (ids, weights))

    def compare(table: pa.Table) -> pa.Table:
        rights = list(blocks(table.filter(pc.invert(table["_left"]))))
        found = [pa.table({"a": pa.array([], pa.string()), "b": pa.array([], pa.string())})]
        for key, weight, ids, weights in blocks(table.filter(table["_left"])):
            for other, other_weight, other_ids, _ in rights:
                common = common_weight(ids, other_ids, weights)
                a, b = np.nonzero(common >= least * (weight[:, None] + other_weight[None, :] - common) - 1e-6)
                found.append(pa.table({"a": key.take(pa.array(a)), "b": other.take(pa.array(b))}))
        return pa.concat_tables(found)

    cells = dealt.select("token", *cell, "_left", "key", "weight", "ids", "weights")
    return cells.groupBy("token", "_row", "_column").applyInArrow(compare, "a string, b string").distinct()


def alike(left: DataFrame, right: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """Pairs of a ``left`` and a ``right`` key whose tokens agree by ``least`` or more: ``a, b, score``.

    ``score`` is the weight of the common tokens by that of all tokens of both. Tokens that only one side
    knows are left out, as they neither support a pair nor speak against it. Two keys that agree enough
    share one of their rarest tokens, so only keys that share one of these are compared.
    """
    sides = left.withColumn("_left", F.lit(True)).unionByName(right.withColumn("_left", F.lit(False)))
    counts = sides.groupBy("token").agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("_left").alias("_sides")).where("_sides = 2")
    # A token's count comes first in its text, so that the order of texts is that of rarity.
    ranked = F.format_string("%012d%s", F.col("_n"), F.col("token"))
    sets = cut_lineage(sides.join(counts, "token").groupBy("_left", "key").agg(F.sort_array(F.collect_list(ranked)).alias("tokens")))
    total = sides.select("_left", "key").distinct().count()
    sets = sets.withColumn("weight", _weigh(F.col("tokens"), total)).where("weight > 0")
    spare = (1 - least) * F.col("weight") + 1e-9
    rare = F.aggregate(
        "tokens", F.struct(F.lit(0.0).alias("seen"), F.lit(0).alias("n")),
        lambda s, t: F.when(s["seen"] <= spare, F.struct((s["seen"] + _weight(t, total)).alias("seen"), (s["n"] + 1).alias("n"))).otherwise(s),
    )["n"]
    weighed = F.transform("tokens", lambda t: _weight(t, total)).alias("weights")
    ids = F.transform("tokens", lambda t: F.xxhash64(t)).alias("ids")
    pairs = _sharing(sets.select("_left", "key", "weight", ids, weighed, F.explode(F.slice("tokens", F.lit(1), rare)).alias("token")), least)

    def side(name: str, is_left: bool) -> DataFrame:
        return sets.where(F.col("_left") == is_left).select(F.col("key").alias(name), F.col("tokens").alias(f"_{name}"), F.col("weight").alias(f"_w{name}"))

    common = _weigh(F.array_intersect("_a", "_b"), total)
    scored = pairs.join(side("a", True), "a").join(side("b", False), "b").withColumn("_common", common)
    return scored.select("a", "b", (F.col("_common") / (F.col("_wa") + F.col("_wb") - F.col("_common"))).alias("score")).where(F.col("score") >= least)


def one_to_one(pairs: DataFrame) -> DataFrame:
    """Of ``pairs`` (``a, b, score``), those in which each is the best that is left for the other.

    Nothing is in two of them. A key keeps its own name where another pair is only as good. Each round
    takes all pairs that are best for both ends, at least the best pair of all.
    """
    left, chosen = cut_lineage(pairs), None
    rank = F.struct("score", (F.col("a") == F.col("b")).alias("same"), "a", "b")
    while not left.isEmpty():
        firsts = left.groupBy("a").agg(F.max(rank).alias("_best")).select("_best.*")
        seconds = left.groupBy("b").agg(F.max(rank).alias("_best")).select("_best.a", "_best.b")
        best = cut_lineage(firsts.join(seconds, ["a", "b"]).select("a", "b", "score"))
        chosen = best if chosen is None else chosen.unionByName(best)
        left = cut_lineage(left.join(best.select("a"), "a", "left_anti").join(best.select("b"), "b", "left_anti").select("a", "b", "score"))
    return pairs.limit(0) if chosen is None else chosen


def relinked(products: DataFrame, photos: DataFrame, store_products: DataFrame, store_images: DataFrame) -> DataFrame:
    """Lots that the store has under another handle: ``handle, store_id, store_handle, score``.

    ``products`` and ``store_products`` have a row per handle, ``photos`` and ``store_images`` their file
    names. A lot or product is in one row at most, and lots that are where they were are in none.
    """
    lots = evidence(products, photos, "title", "body", "type")
    known = evidence(store_products, store_images.join(store_products.select("handle"), "handle", "left_semi"), "title", "body_html", "product_type")
    links = one_to_one(alike(lots, known)).where("a <> b")
    ids = store_products.select(F.col("handle").alias("b"), F.col("id").alias("store_id"))
    return links.join(ids, "b").select(F.col("a").alias("handle"), "store_id", F.col("b").alias("store_handle"), "score")
