"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is its set of word shingles; two are linked when their sets' Jaccard similarity reaches
the threshold. Each tree of the forest sorts all signatures by its own rotation of the hash
functions. Documents that share the first values stand in one branch. There, each is compared with
those next to it, which share the longest prefixes, so that crowded branches are searched deep and
sparse ones shallow. In a family made from one original, copies may be close to that original
only; so each is compared with the branch's hub as well, the member that most others share branches
with. Sketches drop pairs that are clearly apart; the rest are confirmed on their full sets.

Most families are whole after that. Where a crowded branch still holds several groups, links between them
are found exactly, through the rarest shingles of its members: similar sets have one of those in common.
So families whose members are each similar to a few others only are found as well, and pages that share a
template but have enough text of their own are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.textarrays import Texts, mix, rolling_hashes, text_slices, words_of
from easel.operators.components import connected_components
from easel.session import cut_lineage

TREES = 24
#: Values that two signatures share at least before a tree compares them.
LEAST_DEPTH = 5
VALUES = TREES * LEAST_DEPTH
#: Following neighbours in a tree's order that a document is compared with.
NEIGHBOURS = 6
#: Pairs whose sketches agree in fewer places than the threshold less this are clearly apart.
SKETCH_SLACK = 0.22
#: Documents that meet under one shingle are cut into parts of about so many.
PART_MEMBERS = 1024


def shingle_sets(texts: Texts, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, as in ``near_copies``."""
    found = words_of(texts, lower=True)
    grams = rolling_hashes(found.hashes, words)
    sets = []
    for a, b in zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(grams[a : b - words + 1]))
        else:
            sets.append(rolling_hashes(found.hashes[a:b], b - a) if b > a else grams[:0])
    return sets


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The low 16 bits of the smallest value of each set under each of ``VALUES`` hash functions."""
    hashes = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), VALUES), dtype="<u2")
    multipliers = mix(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    for k, m in enumerate(multipliers):
        least = np.minimum.reduceat((hashes * m) >> np.uint64(16), starts)
        out[:, k] = (mix(least) & np.uint64(0xFFFF)).astype("<u2")
    return out


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: ``doc_id, n_shingles, set_hash, signature`` (no signature without shingles)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                sets = shingle_sets(texts, words)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                signed: list = [None] * len(sets)
                if len(full):
                    rows = _signatures([sets[k] for k in full.tolist()])
                    for k, row in zip(full.tolist(), rows, strict=True):
                        signed[k] = row.tobytes()
                whole = np.array([mix(mix(s)).sum(dtype=np.uint64) if len(s) else 0 for s in sets], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(sizes), pa.array(whole.view(np.int64)),
                     pa.array(signed, pa.binary())],
                    names=["doc_id", "n_shingles", "set_hash", "signature"],
                )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash long, signature binary"
    )


def shared_branches(signed: DataFrame) -> DataFrame:
    """Per document and tree: ``branch, doc_id, rest, _n``, for branches with ``_n`` > 1 members.

    ``signed`` has distinct sets, one per ``doc_id``; ``rest`` is the document's place in the branch.
    """
    width = 2 * LEAST_DEPTH
    twice = F.concat("signature", "signature")
    trees = [
        F.struct(
            F.xxhash64(F.lit(t), F.substring("signature", t * width + 1, width)).alias("branch"),
            F.substring(twice, (t + 1) * width + 1, 2 * width).alias("rest"),
        )
        for t in range(TREES)
    ]
    places = signed.select("doc_id", F.inline(F.array(*trees)))
    crowded = places.groupBy("branch").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return cut_lineage(places.join(crowded, "branch"))


def candidate_pairs(signed: DataFrame, places: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a < b`` of documents next to each other in ``places``, or one of them a branch's hub."""
    # The low byte of each value is sketch enough to tell clearly different documents.
    sketches = (
        places.groupBy("doc_id").agg(F.sum("_n").alias("_company"))
        .join(signed.select("doc_id", "signature"), "doc_id")
    )
    placed = places.join(sketches, "doc_id")
    hubs = placed.groupBy("branch").agg(
        F.max(F.struct("_company", (-F.col("doc_id")).alias("_id"), "signature")).alias("_hub")
    ).select("branch", (-F.col("_hub._id")).alias("hub"), F.col("_hub.signature").alias("hub_signature"))
    least = threshold - SKETCH_SLACK

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            branch, ids, hub = (batch.column(k).to_numpy() for k in (0, 1, 2))
            own, of_hub = (
                np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype="<u2").reshape(-1, VALUES) for k in (3, 4)
            )
            near = (own == of_hub).mean(axis=1) >= least
            found = [(hub[near], ids[near])]
            if last:
                branch, ids, own = (np.concatenate(x) for x in zip(last, (branch, ids, own), strict=True))
            for k in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
                at = np.flatnonzero(branch[k:] == branch[:-k])
                at = at[(own[at] == own[at + k]).mean(axis=1) >= least]
                found.append((ids[at], ids[at + k]))
            last = (branch[-NEIGHBOURS:], ids[-NEIGHBOURS:], own[-NEIGHBOURS:])
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    # Only crowded branches may be cut between tasks.
    crowded = F.col("_n") > NEIGHBOURS + 1
    return (
        placed.join(hubs, "branch")
        .repartitionByRange("branch", F.when(crowded, F.col("rest")), F.when(crowded, F.col("doc_id")))
        .sortWithinPartitions("branch", "rest", "doc_id")
        .select("branch", "doc_id", "hub", "signature", "hub_signature")
        .mapInArrow(compare, "a long, b long").distinct()
    )


def _sets_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``doc_id, shingles`` of the documents in ``ids``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                sets = [s.view(np.int64) for s in shingle_sets(texts, words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(sets, pa.list_(pa.int64()))],
                    names=["doc_id", "shingles"],
                )

    return (
        docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").join(ids, "doc_id", "left_semi")
        .mapInArrow(collect, "doc_id long, shingles array<long>")
    )


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (``a, b`` and any other columns) whose full shingle sets are similar enough."""
    both = F.size(F.array_intersect("_a", "_b"))
    percent = round(100 * threshold)
    return (
        pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b")), "b")
        .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a")), "a")
        .where(100 * both >= percent * (F.size("_a") + F.size("_b") - both)).select(*pairs.columns)
    )


def confirmed_links(docs: DataFrame, pairs: DataFrame, words: int, threshold: float) -> DataFrame:
    """The ``pairs`` of documents whose full shingle sets are similar enough."""
    sets = _sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), words)
    return similar_pairs(pairs, sets, threshold)


def rarest_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles of each set, one of which any two similar sets have in common.

    Returns ``doc_id, size, shingle, rest``, where ``rest`` counts the set's shingles from this one on, in
    the order from rare to common. Shingles of one set only stand first in that order and are left out, so
    a document with enough text of its own has no rows.
    """
    each = sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = each.join(shared, "shingle").groupBy("doc_id", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("_shared")
    )
    own = F.col("size") - F.size("_shared")
    needed = F.floor(F.col("size") * (100 - round(100 * threshold)) / 100).cast("int") + 1
    rarest = F.slice("_shared", F.lit(1), F.greatest(needed - own, F.lit(0)))
    return ranked.select("doc_id", "size", F.size("_shared").alias("_n"), F.posexplode(rarest).alias("_at", "_item")).select(
        "doc_id", "size", F.col("_item.shingle").alias("shingle"), (F.col("_n") - F.col("_at")).alias("rest")
    )


def links_between_groups(
    docs: DataFrame, places: DataFrame, grouped: DataFrame, words: int, threshold: float, part_members: int
) -> DataFrame:
    """Pairs ``a < b`` of groups with similar members, for all members of crowded branches of ``places``.

    ``grouped`` has ``doc_id, group``. Members meet through their rarest shingles, and only where what
    is left of both sets from there on can still make them similar. Under each shingle, members of its
    largest group meet those of other groups only; the larger set of a pair stands in one of several parts.
    """
    members = places.where(F.col("_n") > NEIGHBOURS + 1).select("branch", "doc_id").join(
        grouped.select("doc_id", "group"), "doc_id"
    )
    unsettled = members.groupBy("branch").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    members = cut_lineage(members.join(unsettled, "branch", "left_semi").select("doc_id", "group").distinct())
    sets = cut_lineage(_sets_of(docs, members.select("doc_id"), words))
    percent = round(100 * threshold)
    # Of two similar sets, the smaller one has at least this much left.
    smaller = (100 + percent) * F.col("rest") >= 2 * percent * F.col("size")
    rows = cut_lineage(rarest_shingles(sets, threshold).join(members, "doc_id").withColumn("smaller", smaller))
    meeting = (
        rows.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n"), F.max("smaller").alias("smaller"))
        .groupBy("shingle").agg(
            F.max(F.struct("n", "group"))["group"].alias("largest"), F.count(F.lit(1)).alias("groups"),
            F.ceil(F.sum("n") / part_members).cast("int").alias("parts"), F.max("smaller").alias("_any"),
        )
        .where("groups > 1 and _any").select("shingle", "largest", "parts")
    )
    rows = rows.join(meeting, "shingle").withColumn("in_largest", F.col("group") == F.col("largest"))
    right = rows.select(
        "shingle", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"), "in_largest",
        F.col("doc_id").alias("b"), F.col("group").alias("_b"), F.col("size").alias("b_size"), F.col("rest").alias("b_rest"),
    )
    partners = F.when(F.col("in_largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    left = (
        rows.where("smaller").withColumn("in_largest", F.explode(partners))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("shingle", "part", "in_largest", F.col("doc_id").alias("a"), F.col("group").alias("_a"), "size", "rest")
    )
    in_order = F.struct("size", "a") < F.struct(F.col("b_size").alias("size"), F.col("b").alias("a"))
    enough = (100 + percent) * F.least("rest", "b_rest") >= percent * (F.col("size") + F.col("b_size"))
    pairs = (
        left.join(right, ["shingle", "part", "in_largest"]).where((F.col("_a") != F.col("_b")) & in_order & enough)
        .select("a", "b", F.least("_a", "_b").alias("least"), F.greatest("_a", "_b").alias("most")).distinct()
    )
    return similar_pairs(cut_lineage(pairs), sets, threshold).select(F.col("least").alias("a"), F.col("most").alias("b")).distinct()


def near_copies(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, part_members: int = PART_MEMBERS
) -> DataFrame:
    """Group ``docs`` (``doc_id, text``) into near copies.

    A text's set holds its distinct runs of ``words`` words, with A to Z in lower case; a shorter
    text is one shingle, and one without words has none and is linked with nothing. Texts are linked
    from a Jaccard similarity of ``threshold`` (a whole percent) on. Returns ``doc_id, n_shingles,
    component_id, kept``: the smallest ``doc_id`` reachable by links, and whether it is the row's
    own. Documents that meet under a common shingle are compared in parts of about ``part_members``. Null
    texts count as empty, rows without ``doc_id`` are linked with nothing and kept, rows that repeat an id
    and set stay as they are, and other columns are ignored.
    """
    signed = cut_lineage(signatures(docs, words))
    own = signed.where("n_shingles > 0 and doc_id is not null")
    first = F.min(F.struct("doc_id", "signature")).alias("_first")
    distinct = cut_lineage(
        own.groupBy("set_hash", "n_shingles").agg(first).select("set_hash", "n_shingles", "_first.*")
    )
    places = shared_branches(distinct)
    pairs = cut_lineage(candidate_pairs(distinct, places, threshold))
    groups = connected_components(confirmed_links(docs, pairs, words, threshold))
    grouped = cut_lineage(
        distinct.join(groups, distinct["doc_id"] == groups["node"], "left")
        .select("set_hash", "n_shingles", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    )
    merged = connected_components(links_between_groups(docs, places, grouped, words, threshold, part_members))
    classes = grouped.join(merged, grouped["group"] == merged["node"], "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "group").alias("_group")
    )
    group = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("_group")).otherwise(F.col("doc_id"))
    return (
        signed.join(classes, ["set_hash", "n_shingles"], "left")
        .select("doc_id", "n_shingles", group.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_copies(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` but for those that are near copies of one with a smaller ``doc_id``.

    Texts that are null, empty or without words stay, as do rows without ``doc_id`` and rows that repeat a
    kept one; an empty table stays empty.
    """
    gone = near_copies(docs, words, threshold).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near copies among all documents, by runs of three words and 85 percent similarity."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"), words=3, threshold=0.85)
