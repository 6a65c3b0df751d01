"""Toxicity scores from a small recurrent network trained in NumPy.

Words are embedded by identity and by their character trigrams. A bidirectional gated recurrent unit
reads windows of a text that overlap by half, attention pools its states, and a text scores as its
worst window does. The network learns from a bounded sample of labelled texts on the driver: a toxic
text teaches by its worst window so far, a clean one by several. Executors score all windows of all
texts in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.textarrays import Texts, span_hashes, text_slices, words_of

WINDOW_WORDS = 32
STRIDE_WORDS = 16
UNITS = 8
WORD_WIDTH = CHARACTER_WIDTH = 8
TRIGRAM_BUCKETS = 4096
#: Words that have an embedding of their own: at most so many, those that tell the labels apart
#: best, and only where the signed root of their likelihood ratio reaches the least evidence.
VOCABULARY = 4096
LEAST_EVIDENCE = 4.0
#: Labelled texts of either kind to learn from, drawn by a hash of their id.
TRAINING_TEXTS = 1000
STEPS = 180
#: Steps between searches for the worst windows.
SEARCH_EVERY = 60
BATCH = 192
#: Shrinks weights at each step, so that single texts aren't learned by heart.
DECAY = 0.1
#: Trigrams are rare and many; they learn at a part of the other weights' rate.
TRIGRAM_RATE = 0.05
TOXIC_FROM = 0.7
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b".,;:!?\"'()[]{}*#$%&-_<>")] = True


class Encoded:
    """The words of some texts: distinct ones with their features, and where each occurs."""

    def __init__(self, texts: Texts):
        words = words_of(texts)
        starts, ends = words.starts.copy(), words.ends.copy()
        for _ in range(3):
            starts += (ends - starts > 1) & _PUNCTUATION[texts.data[starts]]
            ends -= (ends - starts > 1) & _PUNCTUATION[texts.data[ends - 1]]
        data = texts.data | np.where((texts.data >= 65) & (texts.data <= 90), 32, 0).astype(np.uint8)
        hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
        self.offsets = words.offsets
        self.hashes, first, self.ids = np.unique(hashes, return_index=True, return_inverse=True)
        sizes = np.maximum(ends[first] - starts[first] - 2, 0)
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(self.bounds[-1]) + np.repeat(starts[first] - self.bounds[:-1], sizes)
        code = data.astype(np.uint32)
        gram = code[at] | code[np.minimum(at + 1, len(code) - 1)] << np.uint32(8) | code[np.minimum(at + 2, len(code) - 1)] << np.uint32(16)
        self.trigrams = ((gram * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct-word numbers in each window, -1 beyond the text, and each window's row."""
        counts = np.diff(self.offsets)
        each = np.maximum(-(-(counts - WINDOW_WORDS) // STRIDE_WORDS), 0) + (counts > 0)
        rows = np.repeat(np.arange(len(counts)), each)
        start = (np.arange(len(rows)) - (np.cumsum(each) - each)[rows]) * STRIDE_WORDS + self.offsets[rows]
        at = start[:, None] + np.arange(WINDOW_WORDS)
        inside = at < self.offsets[rows + 1][:, None]
        return np.where(inside, self.ids[np.minimum(at, len(self.ids) - 1)], -1) if len(rows) else np.zeros((0, WINDOW_WORDS), dtype=np.int64), rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _sums(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows with each key below ``size``."""
    return np.stack([np.bincount(keys, rows[:, k], size) for k in range(rows.shape[1])], axis=1).astype(np.float32)


class Network:
    """Embeddings, a gated recurrent unit for each direction, attention and a logistic output."""

    def __init__(self, vocabulary: np.ndarray, odds: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        width = WORD_WIDTH + CHARACTER_WIDTH
        self.vocabulary = vocabulary
        self.p = {
            "words": rng.normal(0, 0.05, (len(vocabulary) + 1, WORD_WIDTH)),
            "trigrams": rng.normal(0, 0.01, (TRIGRAM_BUCKETS, CHARACTER_WIDTH)),
            "input": rng.normal(0, width**-0.5, (2, width, 3 * UNITS)),
            "state": rng.normal(0, UNITS**-0.5, (2, UNITS, 3 * UNITS)),
            "bias": np.zeros((2, 3 * UNITS)),
            "attention": rng.normal(0, 0.1, 2 * UNITS),
            "output": rng.normal(0, 0.3, 2 * UNITS),
            "level": np.array([-2.0]),
        }
        self.p["words"][:-1, 0] = odds
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def embed(self, text: Encoded) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct word's input vector and its number in the vocabulary."""
        at = np.minimum(np.searchsorted(self.vocabulary, text.hashes), len(self.vocabulary) - 1)
        number = np.where(self.vocabulary[at] == text.hashes, at, len(self.vocabulary))
        sums = np.concatenate([np.zeros((1, CHARACTER_WIDTH)), np.cumsum(self.p["trigrams"][text.trigrams], axis=0, dtype=np.float64)])
        size = np.maximum(np.diff(text.bounds), 1)[:, None]
        letters = (sums[text.bounds[1:]] - sums[text.bounds[:-1]]) / size
        return np.concatenate([self.p["words"][number], letters], axis=1).astype(np.float32), number

    def forward(self, vectors: np.ndarray, windows: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """The logit of each window; ``trace`` receives what ``gradients`` needs."""
        n, h = len(windows), UNITS
        states = np.empty((2, WINDOW_WORDS, n, h), dtype=np.float32)
        gates = np.empty((2, WINDOW_WORDS, n, 4 * h), dtype=np.float32) if trace is not None else None
        for d in range(2):
            # Beyond a text's end the update gate is open all the way, so that the state stays.
            beyond = np.concatenate([np.full(h, 30.0), np.zeros(2 * h)]).astype(np.float32)
            table = np.concatenate([vectors @ self.p["input"][d] + self.p["bias"][d], beyond[None]])
            state = np.zeros((n, h), dtype=np.float32)
            for t in range(WINDOW_WORDS) if d == 0 else range(WINDOW_WORDS - 1, -1, -1):
                x, g = table[windows[:, t]], state @ self.p["state"][d]
                zr = _sigmoid(x[:, : 2 * h] + g[:, : 2 * h])
                z, r = zr[:, :h], zr[:, h:]
                new = np.tanh(x[:, 2 * h :] + r * g[:, 2 * h :])
                if gates is not None:
                    gates[d, t] = np.concatenate([zr, new, g[:, 2 * h :]], axis=1)
                state = new + z * (state - new)
                states[d, t] = state
        both = np.concatenate([states[0], states[1]], axis=2)
        weight = np.where(windows.T >= 0, both @ self.p["attention"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, both)
        if trace is not None:
            trace.update(states=states, gates=gates, both=both, weight=weight, pooled=pooled)
        return pooled @ self.p["output"] + self.p["level"][0]

    def gradients(self, text: Encoded, vectors, number, windows, error, trace) -> dict[str, np.ndarray]:
        """Gradients of all parameters, given the loss's derivative ``error`` by each logit."""
        h, p = UNITS, self.p
        out = {k: np.zeros_like(v) for k, v in p.items()}
        out["output"], out["level"][0] = trace["pooled"].T @ error, error.sum()
        d_pooled = error[:, None] * p["output"]
        weight, both = trace["weight"], trace["both"]
        d_weight = np.einsum("nh,tnh->tn", d_pooled, both)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        out["attention"] = np.einsum("tn,tnh->h", d_score, both)
        d_both = weight[:, :, None] * d_pooled + d_score[:, :, None] * p["attention"]
        d_input = np.zeros((*windows.shape, vectors.shape[1]), dtype=np.float32)
        for d in range(2):
            carried = np.zeros((len(windows), h), dtype=np.float32)
            steps = list(range(WINDOW_WORDS)) if d == 0 else list(range(WINDOW_WORDS - 1, -1, -1))
            for k in range(WINDOW_WORDS - 1, -1, -1):
                t = steps[k]
                before = trace["states"][d, steps[k - 1]] if k else np.zeros_like(carried)
                z, r, new, g = np.split(trace["gates"][d, t], 4, axis=1)
                d_state = d_both[t, :, d * h : (d + 1) * h] + carried
                d_new = d_state * (1 - z) * (1 - new**2)
                d_x = np.concatenate([d_state * (before - new) * z * (1 - z), d_new * g * r * (1 - r), d_new], axis=1)
                d_x[windows[:, t] < 0] = 0
                d_g = np.concatenate([d_x[:, : 2 * h], d_x[:, 2 * h :] * r], axis=1)
                out["state"][d] += before.T @ d_g
                out["bias"][d] += d_x.sum(axis=0)
                x = np.concatenate([vectors, np.zeros_like(vectors[:1])])[windows[:, t]]
                out["input"][d] += x.T @ d_x
                d_input[:, t] += d_x @ p["input"][d].T
                carried = d_state * z + d_g @ p["state"][d].T
        # Words beyond a text's end are number -1 and have no gradient.
        d_vectors = _sums(windows.ravel() + 1, d_input.reshape(-1, vectors.shape[1]), len(vectors) + 1)[1:]
        out["words"] = _sums(number, d_vectors[:, :WORD_WIDTH], len(p["words"]))
        size = np.diff(text.bounds)
        letters = d_vectors[:, WORD_WIDTH:] / np.maximum(size, 1)[:, None]
        out["trigrams"] = _sums(text.trigrams, np.repeat(letters, size, axis=0), TRIGRAM_BUCKETS)
        return out

    def scores(self, texts: Texts) -> np.ndarray:
        """The score of each text: its worst window's, or that of no evidence without words."""
        text = Encoded(texts)
        windows, rows = text.windows()
        logits = np.full(len(texts), self.p["level"][0], dtype=np.float64)
        if len(rows):
            found = self.forward(self.embed(text)[0], windows)
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            logits[rows[first]] = np.maximum.reduceat(found, first)
        return _sigmoid(logits)


def _evidence(bad: np.ndarray, good: np.ndarray, n_bad: int, n_good: int) -> np.ndarray:
    """The signed root of the likelihood ratio for each word's share of toxic texts."""
    share = n_bad / max(n_bad + n_good, 1)
    expected = np.maximum((bad + good) * share, 1e-9), np.maximum((bad + good) * (1 - share), 1e-9)
    ratio = sum(n * np.log(np.maximum(n, 1e-9) / e) for n, e in zip((bad, good), expected, strict=True))
    return np.sqrt(np.maximum(2 * ratio, 0)) * np.sign(bad - expected[0])


def train(texts: list[str], toxic: np.ndarray, seed: int = 0) -> Network:
    """A network for the given texts and labels (1 toxic, 0 not)."""
    (joined,) = text_slices(pa.array(texts, pa.string()), slice_bytes=1 << 62)
    text, rng = Encoded(joined), np.random.default_rng(seed)
    rows = np.repeat(np.arange(len(texts)), np.diff(text.offsets))
    pairs = np.unique(rows * len(text.hashes) + text.ids)
    inside, word = toxic[pairs // len(text.hashes)] == 1, pairs % len(text.hashes)
    bad, good = (np.bincount(word[m], minlength=len(text.hashes)) for m in (inside, ~inside))
    evidence = _evidence(bad, good, toxic.sum(), (1 - toxic).sum())
    evidence = np.where(np.abs(evidence) >= LEAST_EVIDENCE, evidence, 0)
    chosen = np.sort(np.argsort(-np.abs(evidence), kind="stable")[: min(VOCABULARY, max(np.count_nonzero(evidence), 1))])
    net = Network(text.hashes[chosen], np.clip(evidence[chosen] / 4, -2, 2), seed)
    windows, owner = text.windows()
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    worst = np.append(evidence, 0)[windows].max(axis=1)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    guilty = np.zeros(0, dtype=np.int64)
    for step in range(STEPS):
        if step % SEARCH_EVERY == 0:
            if step:
                vectors = net.embed(text)[0]
                worst = np.concatenate([net.forward(vectors, windows[k : k + 8192]) for k in range(0, len(windows), 8192)])
            order = np.lexsort((-worst, owner))
            leaders = order[first]
            guilty = leaders[toxic[owner[leaders]] == 1]
            clean = np.flatnonzero(toxic[owner] == 0)
            hard = clean[np.argsort(-worst[clean])[: 4 * BATCH]]
            if not len(guilty) or not len(clean):
                break
        batch = np.concatenate([rng.choice(guilty, BATCH // 3), rng.choice(hard, BATCH // 3), rng.choice(clean, BATCH // 3)])
        used, local = np.unique(windows[batch], return_inverse=True)
        local = local.reshape(len(batch), -1) - int(used[0] < 0)
        part = _subset(text, used[used >= 0])
        vectors, number = net.embed(part)
        trace: dict = {}
        error = (_sigmoid(net.forward(vectors, local, trace)) - toxic[owner[batch]]) / len(batch)
        found = net.gradients(part, vectors, number, local, error.astype(np.float32), trace)
        for k, g in found.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            rate = 0.02 * min(1.0, 2 * (1 - step / STEPS))
            if k in ("trigrams", "input", "state"):
                net.p[k] *= np.float32(1 - rate * DECAY)
            if k == "trigrams":
                rate *= TRIGRAM_RATE
            net.p[k] -= (rate * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(v / (1 - 0.99 ** (step + 1))) + 1e-6)).astype(np.float32)
    return net


def _subset(text: Encoded, words: np.ndarray) -> Encoded:
    """The features of some distinct words alone."""
    part = object.__new__(Encoded)
    size = np.diff(text.bounds)[words]
    part.hashes, part.bounds = text.hashes[words], np.concatenate([[0], np.cumsum(size)])
    at = np.arange(part.bounds[-1]) + np.repeat(text.bounds[:-1][words] - part.bounds[:-1], size)
    part.trigrams = text.trigrams[at]
    return part


def held_out(doc_id="doc_id"):
    """Whether a document's label is kept from training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, seed: int = 0) -> Network:
    """Train on labelled rows that aren't held out (``labels``: ``doc_id, toxic``)."""
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out()).select("doc_id", "toxic")
    order = (F.xxhash64("doc_id"), "doc_id")
    kinds = [known.where(F.col("toxic") == k).orderBy(*order).limit(TRAINING_TEXTS) for k in (1, 0)]
    sample = F.broadcast(kinds[0].unionByName(kinds[1]))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").orderBy("doc_id").select("text", "toxic").toPandas()
    rows = rows.drop_duplicates("text").dropna()
    if rows.empty:
        return Network(np.zeros(1, dtype=np.uint64), np.zeros(1), seed)
    return train(rows.text.tolist(), rows.toxic.to_numpy(dtype=np.int64), seed)


def score_toxicity(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs`` (``doc_id, text``).

    Only the text is scored. A null or empty one has no evidence and gets a low score, a null
    ``doc_id`` stays null, rows that repeat score alike, and other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([held.value.scores(t) for t in text_slices(batch.column(1), 1 << 19)] or [[]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=["doc_id", "score"])

    scored = docs.selectExpr("cast(doc_id as bigint)", "cast(text as string)").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_toxicity(docs, fit(docs, spark.read.parquet(f"{tables}/labels.parquet")))
