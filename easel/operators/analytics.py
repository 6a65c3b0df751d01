"""Catalog analytics: linked listings, approximate dashboards, similar titles, genre hints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.functions.text import word_set
from easel.operators.components import connected_components
from easel.operators.sequence import broadcast_if_small
from easel.session import cut_lineage

# Relative standard deviation asked of the HyperLogLog++ sketches (estimates land well
# within 5% of the exact count).
APPROX_RSD = 0.01
# Rank accuracy of percentile sketches: rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def min_label_components(edges: DataFrame, node: str, item: str) -> DataFrame:
    """Connected components of a bipartite graph given as ``(node, item)`` edges.

    Items are only a means of linking: each node is linked with the smallest node of every item it
    has, so a group of ``k`` nodes sharing an item costs ``k`` edges, never ``k * k`` pairs, and the
    per-item minimum is a partial aggregation that tolerates one item shared by a third of all
    nodes. Returns ``node, label``, the smallest node of the component; ``node`` must be orderable.
    """
    first = edges.groupBy(item).agg(F.min(node).alias("b"))
    links = edges.join(first, item).select(F.col(node).alias("a"), "b")
    return connected_components(links).select(F.col("node").alias(node), F.col("component").alias("label"))


def double_listed_paintings(matches: DataFrame, hashes: DataFrame) -> DataFrame:
    """Products linked by byte-identical photos, directly or through chains of products.

    ``matches`` has ``sheet, handle, fileid`` (product photos); ``hashes`` has ``fileid,
    sha256`` for non-empty contents. One row per product in a group of two or more, with the
    group's smallest ``(sheet, handle)`` and its size.
    """
    edges = (
        matches.where(F.col("fileid").isNotNull())
        .join(hashes.select("fileid", "sha256"), "fileid")
        .select(F.struct("sheet", "handle").alias("product"), "sha256")
    )
    labels = min_label_components(edges, "product", "sha256")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    return labels.join(sizes, "label").select(
        F.col("product.sheet").alias("sheet"), F.col("product.handle").alias("handle"),
        F.col("label.sheet").alias("group_sheet"), F.col("label.handle").alias("group_handle"),
        "size",
    )


def approx_distinct_counts(products: DataFrame, matches: DataFrame) -> DataFrame:
    """Per sheet: estimated distinct slugs, types and matched photo files (HyperLogLog++)."""
    per_sheet = products.groupBy("sheet").agg(
        F.approx_count_distinct("slug", APPROX_RSD).cast("double").alias("titles"),
        F.approx_count_distinct("type", APPROX_RSD).cast("double").alias("genres"),
    )
    photos = matches.where(F.col("fileid").isNotNull()).groupBy("sheet").agg(
        F.approx_count_distinct("fileid", APPROX_RSD).cast("double").alias("photos")
    )
    return per_sheet.join(photos, "sheet", "left").select(
        "sheet", "titles", "genres", F.coalesce("photos", F.lit(0.0)).alias("photos")
    )


def photo_size_quantiles(listing: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per root: number of sized files and approximate median and 90th-percentile size."""
    sizes = nodes.select(F.col("id").alias("fileid"), "size_bytes").dropDuplicates(["fileid"])
    sized = listing.select("rootfolder", "fileid").join(sizes, "fileid", "left")
    q = F.percentile_approx("size_bytes", [0.5, 0.9], PERCENTILE_ACCURACY)
    return sized.groupBy("rootfolder").agg(F.count("size_bytes").alias("files"), q.alias("_q")).select(
        "rootfolder", "files", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )


def similar_lot_titles(products: DataFrame, threshold_tenths: int = 7) -> DataFrame:
    """Pairs of products in one sheet with different slugs whose title word sets have a Jaccard
    similarity of at least ``threshold_tenths / 10``.

    Exact set-similarity join by prefix filtering (Chaudhuri, Ganti, Kaushik 2006; Vernica,
    Carey, Li 2010): products with the same slug share a word set and are handled once; each
    set's words are ordered rarest first, and two sets that reach the threshold must share one
    of the first ``|A| - ceil(t|A|) + 1`` words of each. Only sets sharing such a rare word, and near
    enough in length, are paired, by name alone; an exact check of their words follows.
    """
    t = threshold_tenths
    units = cut_lineage(
        products.select("sheet", "slug", "handle", word_set(F.col("title")).alias("words")).where(F.size("words") > 0)
    )
    sets = units.select("sheet", "slug", "words").dropDuplicates(["sheet", "slug"])
    freq = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n = F.size("ordered")
    prefix_len = n - F.floor((F.lit(t) * n + F.lit(9)) / F.lit(10)) + 1
    prefixes = cut_lineage(
        sets.select("sheet", "slug", F.explode("words").alias("word")).join(broadcast_if_small(freq), "word")
        .groupBy("sheet", "slug").agg(F.sort_array(F.collect_list(F.struct("df", "word"))).alias("ordered"))
        .select("sheet", "slug", n.alias("size"), F.explode(F.slice("ordered.word", 1, prefix_len)).alias("token"))
    )
    # The longer title of a pair looks for each length that the shorter may have, which splits common words.
    shorter = F.sequence(F.floor((F.lit(t) * F.col("size") + F.lit(9)) / F.lit(10)).cast("int"), F.col("size"))
    probes = prefixes.select("sheet", "token", F.col("slug").alias("_slug"), F.col("size").alias("_size"), F.explode(shorter).alias("size"))
    pairs = (
        probes.join(prefixes, ["sheet", "token", "size"])
        .where((F.col("size") < F.col("_size")) | (F.col("slug") < F.col("_slug")))
        .select("sheet", F.least("slug", "_slug").alias("slug_a"), F.greatest("slug", "_slug").alias("slug_b")).distinct()
    )
    wa = sets.select("sheet", F.col("slug").alias("slug_a"), F.col("words").alias("wa"))
    wb = sets.select("sheet", F.col("slug").alias("slug_b"), F.col("words").alias("wb"))
    inter, union = F.size(F.array_intersect("wa", "wb")), F.size(F.array_union("wa", "wb"))
    pairs = pairs.join(wa, ["sheet", "slug_a"]).join(wb, ["sheet", "slug_b"]).where(F.lit(10) * inter >= F.lit(t) * union).select(
        "sheet", "slug_a", "slug_b", (inter / union).alias("jaccard")
    )
    members = units.select("sheet", "slug", "handle")
    ma = members.select("sheet", F.col("slug").alias("slug_a"), F.col("handle").alias("h1"))
    mb = members.select("sheet", F.col("slug").alias("slug_b"), F.col("handle").alias("h2"))
    expanded = pairs.join(ma, ["sheet", "slug_a"]).join(mb, ["sheet", "slug_b"])
    return expanded.select(
        "sheet",
        F.least("h1", "h2").alias("handle_a"),
        F.greatest("h1", "h2").alias("handle_b"),
        F.col("jaccard").cast("double").alias("jaccard"),
    )


def _doc_words(products: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.col("title"), F.col("body"))
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0))


def genre_suggestion(products: DataFrame, dictionary_genres: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Suggest a dictionary genre for products whose type is blank or not in the dictionary.

    A type that equals a dictionary genre once case and surrounding spaces are ignored is
    mapped to it (``rule = 'normalized'``). Otherwise a naive Bayes model over the words of
    title and body, trained on products whose type is a dictionary genre, picks the genre with
    the highest posterior (the first by name of equal ones) among those sharing a word with the product, or the most common genre
    when none does (``rule = 'model'``). Word statistics are aggregated per (genre, word), so a
    common word costs one row per genre, not one per product.
    """
    genres = dictionary_genres.select(F.col("genre")).where(F.col("genre") != "").distinct()
    known = products.join(genres.withColumnRenamed("genre", "type"), "type", "left_semi")
    unknown = products.join(genres.withColumnRenamed("genre", "type"), "type", "left_anti")
    norm = F.lower(F.regexp_replace(F.col("type"), r"(?U)^\s+|\s+$", ""))
    by_norm = genres.select(F.lower(F.regexp_replace("genre", r"(?U)^\s+|\s+$", "")).alias("_n"), "genre") \
        .groupBy("_n").agg(F.min("genre").alias("_g"))
    targets = unknown.withColumn("_n", norm).join(by_norm, "_n", "left")
    rule_hits = targets.where(F.col("_g").isNotNull()).select(
        "sheet", "handle", "type", F.col("_g").alias("suggested_genre"), F.lit(None).cast("double").alias("score"),
        F.lit("normalized").alias("rule"),
    )
    to_model = targets.where(F.col("_g").isNull()).drop("_n", "_g")

    train = known.select(F.col("type").alias("genre"), F.explode(_doc_words(known)).alias("word"))
    docs = known.groupBy(F.col("type").alias("genre")).agg(F.count(F.lit(1)).alias("n_g"))
    total = known.count()
    n_genres = docs.count()
    priors = docs.select(
        "genre", "n_g",
        F.log((F.col("n_g") + smoothing) / F.lit(total + smoothing * max(n_genres, 1))).alias("prior"),
    )
    word_stats = (
        train.groupBy("genre", "word").agg(F.count(F.lit(1)).alias("c"))
        .join(priors, "genre")
        .select("genre", "word", (F.log((F.col("c") + smoothing) / (F.col("n_g") + 2 * smoothing))
                                  - F.log(F.lit(smoothing) / (F.col("n_g") + 2 * smoothing))).alias("gain"))
    )
    # Every body has the same labels; where their statistics fit, these words need not gather in a few tasks.
    word_stats = broadcast_if_small(cut_lineage(word_stats))
    words = to_model.select("sheet", "handle", "type", F.explode(_doc_words(to_model)).alias("word"))
    n_words = to_model.select("sheet", "handle", F.size(_doc_words(to_model)).alias("n_words"))
    scored = (
        words.join(word_stats, "word")
        .groupBy("sheet", "handle", "type", "genre").agg(F.sum("gain").alias("gain"))
        .join(priors, "genre").join(n_words, ["sheet", "handle"])
        .withColumn("score", F.col("prior") + F.col("gain")
                    + F.col("n_words") * F.log(F.lit(smoothing) / (F.col("n_g") + 2 * smoothing)))
    )
    best = scored.groupBy("sheet", "handle", "type").agg(
        F.min(F.struct((-F.col("score")).alias("score"), "genre")).alias("_best")
    ).select("sheet", "handle", "type", F.col("_best.genre").alias("suggested_genre"), (-F.col("_best.score")).alias("score"))
    top = priors.orderBy(F.col("n_g").desc(), F.col("genre")).select("genre").first()
    majority = top[0] if top else None
    fallback = (
        to_model.join(best.select("sheet", "handle"), ["sheet", "handle"], "left_anti")
        .select("sheet", "handle", "type", F.lit(majority).cast("string").alias("suggested_genre"),
                F.lit(None).cast("double").alias("score"))
    )
    modelled = best.unionByName(fallback).withColumn("rule", F.lit("model"))
    return rule_hits.unionByName(modelled.select(*rule_hits.columns))
