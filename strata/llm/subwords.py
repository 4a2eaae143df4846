"""Classifiers over bags of subwords: learned vectors of hashed words and character n-grams, averaged and fed to a linear softmax.

The vectors and the softmax are trained together by stochastic gradient descent in numpy.  Words are runs without white space, with
letters in lower case; their n-grams have 3 to 5 characters and may include the blank at a word's edge, so a new or misspelt word
still shares most of its vectors with those seen.  A word equal to the one before it also gives a sign of repetition.

Once trained, a subword adds one number to the score of any bag it is in: the product of its vector and the softmax weights.  So
scoring takes one table lookup for each subword.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import _RADIX, _powers, map_batches, mix, release_memory, text_chunks

#: Texts of each label that a classifier is fitted on, at most.
TRAINING_TEXTS = 2000
#: Subwords whose scores are looked up at once in training.
LOOKED_UP = 1 << 20
#: Bytes of text scored or learned from at once.
SCORED_BYTES = 1 << 18

#: The n-gram lengths in characters; 0 stands for whole words.
LENGTHS = (0, 3, 4, 5)
BUCKETS = 1 << 20
#: Subwords in fewer training texts than this have no part in a score, so that no single text is learned by heart.
LEAST_TEXTS = 5
_SPREAD = np.uint64(0xD1B54A32D192ED03)


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, a value shared by both cases, and whether it is white space."""
    lower = np.fromiter((ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x110000)), np.uint32, 0x110000)
    blank = np.fromiter((chr(c).isspace() for c in range(0x110000)), bool, 0x110000)
    lower[blank] = 32
    return mix((lower.astype(np.uint64) + np.uint64(1)) * np.uint64(_RADIX)), blank


@dataclass
class Subwords:
    """The subwords of some texts: for each n-gram length, a table place for every character and whether an n-gram starts there."""

    ids: list[np.ndarray]
    here: list[np.ndarray]
    #: The first character of each word, and each text's first word (one more than texts).
    words: np.ndarray
    first: np.ndarray

    def sums(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the sum of its subwords' numbers in a table, and how many subwords it has."""
        if not len(self.words):
            return np.empty(0), np.empty(0)
        total, count = np.zeros(len(self.ids[0]), np.float32), np.zeros(len(self.ids[0]), np.int16)
        for ids, here in zip(self.ids, self.here, strict=True):
            total[: len(ids)] += table[ids] * here
            count[: len(ids)] += here
        return np.add.reduceat(total, self.words, dtype=np.float64), np.add.reduceat(count, self.words, dtype=np.int64)


def find_subwords(data: np.ndarray, offsets: np.ndarray, buckets: int = BUCKETS) -> Subwords:
    """Find the subwords of texts given as UTF-8 bytes and each text's offset in them (one more than texts)."""
    if not len(data):
        return Subwords([], [], np.empty(0, np.int64), np.zeros(len(offsets), np.int64))
    places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    chars = np.searchsorted(places, offsets)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    values, blanks = _letters()
    n, blank = len(codes), blanks[codes]
    up, down = _powers(1 << max(20, n.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[codes] * up[:n], out=sums[1:])
    left = np.repeat(chars[1:], np.diff(chars)) - np.arange(n)
    shift = np.uint64(64 - (buckets.bit_length() - 1))
    begins = ~blank
    begins[1:] &= blank[:-1]
    begins[chars[:-1][chars[:-1] < n]] |= ~blank[chars[:-1][chars[:-1] < n]]
    words = np.flatnonzero(begins)
    stops = np.append(np.flatnonzero(blank), n)
    ends = np.minimum(stops[np.searchsorted(stops, words)], words + left[words])
    whole = (sums[ends] - sums[words]) * down[words]
    first = np.searchsorted(words, chars)
    ids, here = [np.zeros(n, np.int32), np.full(n, buckets - 1, np.int32)], [begins, np.zeros(n, bool)]
    ids[0][words] = (whole * _SPREAD) >> shift
    again = np.flatnonzero(whole[1:] == whole[:-1]) + 1
    here[1][words[again[~np.isin(again, first)]]] = True
    seen = np.concatenate([[0], np.cumsum(blank, dtype=np.int32)])
    for k in LENGTHS[1:]:
        if n >= k:
            ids.append((((sums[k:] - sums[:-k]) * down[: n - k + 1] * (_SPREAD + np.uint64(2 * k))) >> shift).astype(np.int32))
            here.append((seen[k - 1 : n] == seen[1 : n - k + 2]) & (left[: n - k + 1] >= k))
    return Subwords(ids, here, words, first)


@dataclass
class Bags:
    """Texts as rows of subwords: their places in the table, word by word, and where each word and each text begins."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, chunks) -> Bags:
        """From the chunks that ``batches.text_chunks`` gives."""
        words, first = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        # The places take about ten times the memory of the texts.  In a file, the system loads those in use and can let them go.
        with tempfile.TemporaryFile() as file:
            for _, _, data, offsets in chunks:
                found = find_subwords(data, offsets)
                if len(found.words):
                    at = np.concatenate([np.flatnonzero(here) for here in found.here])
                    at, own = np.where(at < found.words[0], found.words[0], at), np.concatenate([i[h] for i, h in zip(found.ids, found.here, strict=True)])
                    order = np.argsort(at, kind="stable")
                    file.write(own[order])
                    words.append(words[-1][-1] + np.append(np.searchsorted(at[order], found.words[1:]), len(own)))
                first.append(first[-1][-1] + found.first[1:])
            ids = np.asarray(np.memmap(file, np.int32, "r")) if words[-1][-1] else np.empty(0, np.int32)
        return cls(ids, np.concatenate(words), np.concatenate(first))


def passage_starts(first: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into passages of equal numbers of words, the last one shorter: each one's first word, and each text's first passage."""
    counts = -(-np.diff(first) // words)
    ends = np.concatenate([[0], np.cumsum(counts)])
    return np.repeat(first[:-1] - ends[:-1] * words, counts) + np.arange(ends[-1]) * words, ends


def passage_means(table: np.ndarray, bags: Bags, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The mean of a table's numbers over the subwords of each passage, given by first and end word."""
    begin, end = bags.words[starts], bags.words[ends]
    cuts = np.append(np.flatnonzero(np.diff(begin // LOOKED_UP, prepend=-1)), len(begin))
    sums = [np.add.reduceat(table[bags.ids[begin[a] : end[b - 1]]], begin[a:b] - begin[a]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    return np.concatenate(sums) / (end - begin)


def train(bags: Bags, labels: np.ndarray, passage: int, searching: bool, epochs: int = 12, size: int = 8, rate: float = 0.3, seed: int = 7) -> tuple[np.ndarray, float]:
    """Learn subword vectors and softmax weights from labelled texts, a passage of each text at a time.

    If ``searching``, one passage is enough to give a text label 1: after the first epochs each text is then shown by its
    highest-scoring passage.  Returns each subword's part in the score and the score's constant term.
    """
    random = np.random.default_rng(seed)
    vectors = random.random((BUCKETS, size), np.float32)
    vectors -= 0.5
    vectors *= 2 / size
    weights, constant = random.uniform(-1, 1, size), 0.0
    speed, speed_w = np.full(BUCKETS, 1e-6), 1e-6
    texts_with = np.zeros(BUCKETS, np.int32)
    for a, b in zip(bags.words[bags.first[:-1]].tolist(), bags.words[bags.first[1:]].tolist(), strict=True):
        texts_with[np.unique(bags.ids[a:b])] += 1
    common = texts_with >= LEAST_TEXTS
    vectors[~common] = 0
    starts, of_text = passage_starts(bags.first, passage)
    ends = np.append(starts[1:], bags.first[-1])
    usable = np.flatnonzero(np.diff(of_text) > 0)
    if not len(usable) or len(set(labels[usable])) < 2:
        return np.zeros(BUCKETS), 0.0
    share = labels[usable].mean()
    for epoch in range(epochs):
        table = vectors @ weights.astype(np.float32)
        chosen = of_text[usable] + (random.random(len(usable)) * np.diff(of_text)[usable]).astype(np.int64)
        texts = usable
        if searching and epoch >= epochs // 3:
            means = passage_means(table, bags, starts, ends)
            best = np.array([of_text[t] + np.argmax(means[of_text[t] : of_text[t + 1]]) for t in usable])
            others = labels[usable] == 0
            chosen, texts = np.concatenate([best, chosen[others]]), np.concatenate([usable, usable[others]])
        order = random.permutation(len(chosen))
        for at in range(0, len(order), 32):
            some = order[at : at + 32]
            begin, end = bags.words[starts[chosen[some]]], bags.words[ends[chosen[some]]]
            lengths = end - begin
            ids = np.concatenate([bags.ids[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)])
            bag = np.repeat(np.arange(len(some)), lengths)
            means = np.add.reduceat(vectors[ids], np.cumsum(lengths) - lengths) / lengths[:, None]
            y = labels[texts[some]]
            error = (1 / (1 + np.exp(-np.clip(means @ weights + constant, -30, 30))) - y) * np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
            slope = (error / np.sqrt(lengths))[bag]
            unique, where = np.unique(ids, return_inverse=True)
            pull = np.bincount(where, slope) * common[unique]
            speed[unique] += pull**2
            vectors[unique] -= (rate * pull / np.sqrt(speed[unique]))[:, None] * weights[None, :] / np.linalg.norm(weights)
            speed_w += float((error @ means) @ (error @ means))
            weights -= rate * (error @ means) / np.sqrt(speed_w)
            constant -= rate * 0.1 * error.mean()
    # The product is taken in double precision, so in parts: the vectors would take three times their memory.
    return np.concatenate([part @ weights for part in np.split(vectors, 64)]), constant


@dataclass
class Classifier:
    """A trained classifier: what each subword adds, and how a text's raw score becomes a probability of label 1."""

    table: np.ndarray
    passage: int
    searching: bool
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, texts: pa.Array) -> np.ndarray:
        """The mean over a text's subwords, or over those of its highest-scoring passage; 0 for a text without words."""
        scores = []
        for start, end, data, offsets in text_chunks(texts, SCORED_BYTES):
            found = find_subwords(data, offsets)
            sums, counts = found.sums(self.table)
            own = np.zeros(end - start)
            if self.searching and len(sums):
                starts, of_text = passage_starts(found.first, self.passage)
                means = np.add.reduceat(sums, starts) / np.maximum(1, np.add.reduceat(counts, starts))
                some = np.diff(of_text) > 0
                own[some] = np.maximum.reduceat(means, of_text[:-1][some])
            elif len(sums):
                some = np.diff(found.first) > 0
                own[some] = np.add.reduceat(sums, found.first[:-1][some]) / np.maximum(1, np.add.reduceat(counts, found.first[:-1][some]))
            scores.append(own)
        return np.concatenate(scores) if scores else np.empty(0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(texts) + self.shift, -30, 30)))


def fit_classifier(texts: pa.Array, labels: np.ndarray, shares: tuple[float, float], passage: int, searching: bool) -> Classifier:
    """Train on four fifths of some labelled texts, and turn scores into probabilities on the rest.

    ``shares`` are the shares of labels 0 and 1 among all texts, which a sample may not keep.  Without texts of both labels every
    text scores the share of label 1, or 0.5 without any.
    """
    if len(set(labels.tolist())) < 2:
        chance = min(max(shares[1], 1e-6), 1 - 1e-6) if len(labels) else 0.5
        return Classifier(np.zeros(BUCKETS, np.float32), passage, searching, 0.0, float(np.log(chance / (1 - chance))))
    rest = np.arange(len(labels)) % 5 == 4
    if len(set(labels[rest].tolist())) < 2:
        rest[:] = True
    learned = ~rest if not rest.all() else rest
    table = train(Bags.of(text_chunks(texts.filter(pa.array(learned)), SCORED_BYTES)), labels[learned], passage, searching)[0]
    model = Classifier(table.astype(np.float32), passage, searching)
    raw, own = model.raw(texts.filter(pa.array(rest))), labels[rest]
    weight = np.where(own == 1, shares[1] / own.mean(), shares[0] / (1 - own.mean()))
    middle, spread = raw.mean(), raw.std() + 1e-9
    x, step = np.stack([(raw - middle) / spread, np.ones(len(raw))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ step, -30, 30)))
        slope = x.T @ (weight * (p - own)) + 0.1 * step * [1, 0]
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1e-6])
        step -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    model.slope, model.shift = float(step[0] / spread), float(step[1] - step[0] * middle / spread)
    release_memory()
    return model


def sample_labelled(docs: DataFrame, labels: DataFrame, text: str, label: str, key: str, each: int = TRAINING_TEXTS) -> tuple[pa.Array, np.ndarray, tuple[float, float]]:
    """Bring the texts of at most ``each`` keys of either label to the driver; and the shares of both labels among all labelled keys.

    The keys are those with the least hashes.  They are chosen from the labels alone, so that no other text is moved.  Of several
    texts with one key, the least one counts; keys with both labels count for either.
    """
    labels = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label")).filter("key is not null and label in (0, 1)")
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    total = max(1, sum(counts.values()))
    place = F.xxhash64(F.col("key").cast("string"))
    chosen = [labels.filter(F.col("label") == value).distinct().orderBy(place, "key").limit(each) for value in (0, 1)]
    chosen = F.broadcast(chosen[0].unionAll(chosen[1]))
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).join(chosen, "key")
    sample = texts.groupBy("key", "label").agg(F.min("text").alias("text")).orderBy(place, "key", "label").select("text", "label").toArrow()
    column = sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string())
    return column, sample["label"].to_numpy().astype(np.int64), (counts.get(0, 0) / total, counts.get(1, 0) / total)


def score_texts(docs: DataFrame, model: Classifier, text: str = "text", column: str = "score", keep: list[str] | None = None) -> DataFrame:
    """Add each text's probability of label 1 as ``column``, in place of any such column; null counts as empty."""
    keep = [c for c in (docs.columns if keep is None else keep) if c != column]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(shared.value.score(batch.column(place)))], names=[*keep, column])

    # A text that is kept travels once, as texts take most of a worker's memory.
    place = keep.index(text) if text in keep else len(keep)
    rows = docs.select(*(F.col(f"`{c}`") for c in keep), *([] if text in keep else [F.col(f"`{text}`").alias("__text")]))
    return map_batches(rows, score, rows.drop("__text").withColumn(column, F.lit(0.0)).schema)
