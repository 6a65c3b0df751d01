"""Quality selection by importance resampling.

Two generative models of hashed byte n-grams are compared: one of the target (texts labelled good)
and one of the raw corpus. The log of their ratio, summed over a text, is its importance weight.
Adding Gumbel noise and taking the k largest sums draws k documents without replacement in
proportion to their weights; k is the number of documents that pass where labelled good and bad
texts part best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.textarrays import Texts, mix, text_slices

GRAM_BYTES = 4
GRAM_BUCKETS = 1 << 16
#: Labelled texts, drawn by a hash of their id, that teach the target model and the cut.
LABELLED_SAMPLE = 20_000
#: A good document that is lost counts as much as so many bad ones that stay.
LOSS_OF_GOOD = 4.0


def gram_buckets(texts: Texts) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte; ``GRAM_BUCKETS`` where it leaves its text."""
    data = texts.data.astype(np.uint32)
    n = len(data)
    grams = np.zeros(n, dtype=np.uint32)
    for k in range(GRAM_BYTES):
        grams[: n - k] |= data[k:] << np.uint32(8 * k)
    buckets = ((grams * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)
    for k in range(1, GRAM_BYTES):
        over = texts.offsets[1:] - k
        buckets[over[over >= texts.offsets[:-1]]] = GRAM_BUCKETS
    return buckets


def fit_log_ratio(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Log ratio of each n-gram bucket's probability in the target and in all of ``docs``.

    ``target`` has the bounded set of ``doc_id`` whose texts are the target. Counts cover every
    whole text; tasks add theirs up before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(GRAM_BUCKETS + 1, dtype=np.int64), np.zeros(GRAM_BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            is_target = batch.column(1).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(0)):
                buckets = gram_buckets(texts)
                raw += np.bincount(buckets, minlength=GRAM_BUCKETS + 1)
                chosen = np.repeat(is_target[texts.first : texts.first + len(texts)], np.diff(texts.offsets))
                good += np.bincount(buckets[chosen], minlength=GRAM_BUCKETS + 1)
        found = np.flatnonzero(raw[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(raw[found]), pa.array(good[found])], names=["bucket", "raw", "good"]
        )

    marked = docs.join(F.broadcast(target.select("doc_id").distinct().withColumn("_good", F.lit(True))), "doc_id", "left")
    counts = (
        marked.select(F.col("text").cast("string"), F.coalesce("_good", F.lit(False)).alias("good"))
        .mapInArrow(count, "bucket long, raw long, good long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas()
    )
    p = np.ones((2, GRAM_BUCKETS))
    p[0, counts.bucket] += counts.good
    p[1, counts.bucket] += counts.raw
    ratio = np.log(p[0] / p[0].sum()) - np.log(p[1] / p[1].sum())
    return np.append(ratio, 0).astype(np.float32)


def _weights(texts: Texts, ratio: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(ratio[gram_buckets(texts)], dtype=np.float64)])
    return np.diff(sums[texts.offsets])


def gumbel_noise(keys: np.ndarray, seed: int) -> np.ndarray:
    """Standard Gumbel noise that depends on the key and the seed alone."""
    bits = mix(mix(keys.astype(np.uint64) + np.uint64(seed)) + np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)
    return -np.log(-np.log((bits.astype(np.float64) + 0.5) / (1 << 53)))


def document_scores(docs: DataFrame, ratio: np.ndarray, seed: int = 0) -> Column:
    """For each row of ``docs``, a struct of ``log_weight`` and of ``draw``, the weight with its Gumbel noise.

    Only ``doc_id`` and ``text`` go to Python and only the two numbers come back, so texts are not copied.
    A null or empty text weighs 0, a null ``doc_id`` draws as 0 would, and rows that repeat share one draw.
    """
    held = docs.sparkSession.sparkContext.broadcast(ratio)

    @F.arrow_udf("log_weight double, draw double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for keys, texts in batches:
            weights = np.concatenate([_weights(t, held.value) for t in text_slices(texts)] or [[]])
            draws = weights + gumbel_noise(keys.fill_null(0).to_numpy(zero_copy_only=False), seed)
            yield pa.StructArray.from_arrays([pa.array(weights, pa.float64()), pa.array(draws, pa.float64())], names=["log_weight", "draw"])

    return score(docs["doc_id"].cast("long"), docs["text"].cast("string"))


def best_cut(draws: np.ndarray, good: np.ndarray) -> float:
    """The draw from which on documents pass, with the least loss on labelled ones."""
    if not len(draws):
        return -np.inf
    order = np.argsort(draws)
    lost = np.concatenate([[0], np.cumsum(good[order])]) * LOSS_OF_GOOD
    stay = (~good).sum() - np.concatenate([[0], np.cumsum(~good[order])])
    k = int(np.argmin(lost + stay))
    ends = np.concatenate([[draws[order[0]] - 2.0], draws[order], [draws[order[-1]] + 2.0]])
    return float((ends[k] + ends[k + 1]) / 2)


def fit_selection(docs: DataFrame, labels: DataFrame, seed: int = 0) -> tuple[np.ndarray, float]:
    """The log ratios and the cut, learned from ``labels`` (``doc_id, quality`` 1 or 0)."""
    sample = (
        labels.where("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") == 1).alias("_good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_SAMPLE)
    )
    ratio = fit_log_ratio(docs, sample.where("_good"))
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    scored = known.select(document_scores(known, ratio, seed)["draw"].alias("draw"), "_good").toPandas()
    return ratio, best_cut(scored.draw.to_numpy(), scored._good.to_numpy(dtype=bool))


def select_documents(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the resampling draws, with all their columns.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good texts and 0 for bad ones; without any, all rows
    stay. Rows that repeat stay or go together, and an empty or null text is judged by its draw like any.
    """
    ratio, cut = fit_selection(docs, labels, seed)
    return docs.where(document_scores(docs, ratio, seed)["draw"] >= cut)


def quality_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's importance weight, its draw, and whether it is kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    ratio, cut = fit_selection(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = docs.select("doc_id", document_scores(docs, ratio).alias("_score"))
    return scored.select("doc_id", "_score.log_weight", "_score.draw", (F.col("_score.draw") >= cut).alias("kept"))
