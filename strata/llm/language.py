"""Language identification with character language models (interpolated Kneser-Ney, up to four characters).

Each language's model comes from counts over all its training texts.  Letters are taken in lower case, and everything between them as
one blank.  Every run that occurs is in its language's model, a few sorted arrays that go to every task.  A text gets the language of
the lowest cross-entropy per character.  It is accepted unless that entropy is above what nearly all training texts of the language
have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches, text_chunks

ORDER = 4
DISCOUNT = 0.75
#: Characters of evidence that a score stands for.
SCORED_CHARACTERS = 20
#: The highest entropy that is accepted is the one that this share of a language's training texts stays within.
ACCEPTED_SHARE = 0.995
UNKNOWN = "und"
_SIXTEEN = np.uint64(16)


@cache
def _folded() -> np.ndarray:
    """For every code point: its lower-case letter in 16 bits, or a blank."""
    characters = list(map(chr, range(0x110000)))
    letters = np.fromiter(map(str.isalpha, characters), bool, len(characters))
    lower = np.fromiter((ord(low) if len(low := s.lower()) == 1 else ord(s) for s in characters), np.uint32, len(characters)).astype(np.uint16)
    # No letter may become a blank or a zero, which mean something else.
    lower[letters & (lower == 0)], lower[letters & (lower == 32)] = 1, 2
    lower[~letters] = 32
    return lower


def character_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every letter or blank of some texts with the three before it, as one number each; and each text's first (one more than texts).

    A text starts and ends with a blank, and blanks stand before its start.
    """
    places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    chars = np.searchsorted(places, offsets)
    codes = _folded()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    codes, chars = np.insert(codes, chars, 32), chars + np.arange(len(chars))
    kept = codes != 32
    kept[1:] |= codes[:-1] != 32
    kept[chars] = True
    first = np.concatenate([[0], np.cumsum(kept)])[chars]
    codes = codes[kept][:-1].astype(np.uint64)
    begin, at, runs = np.repeat(first[:-1], np.diff(first)), np.arange(len(codes)), codes.copy()
    for back in range(1, ORDER):
        runs |= codes[np.maximum(at - back, begin)] << np.uint64(16 * back)
    return runs, first


def count_runs(docs: DataFrame, text: str, language: str) -> DataFrame:
    """How often each run of four characters occurs in each language: ``language``, ``run``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(1).dictionary_encode()
            names, own, found = codes.dictionary.to_pylist(), codes.indices.to_numpy(), {}
            for start, _, data, offsets in text_chunks(batch.column(0), 1 << 22):
                runs, first = character_runs(data, offsets)
                which = np.repeat(own[start : start + len(first) - 1], np.diff(first))
                for i in np.unique(which).tolist():
                    found.setdefault(i, []).append(np.unique(runs[which == i], return_counts=True))
            for i, parts in found.items():
                runs, where = np.unique(np.concatenate([r for r, _ in parts]), return_inverse=True)
                n = np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([names[i]] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(n)], names=["language", "run", "n"])

    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(language).cast("string").alias("language")).filter("language is not null")
    return map_batches(rows, count, "language string, run bigint, n bigint").groupBy("language", "run").agg(F.sum("n").alias("n"))


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


def _last(keys: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` characters of some runs."""
    return keys & np.uint64((1 << 16 * n) - 1)


@dataclass
class LanguageModel:
    """One language.  For each order from 1: sorted runs with their probability, and sorted contexts with their weight for shorter runs."""

    runs: list[np.ndarray] = field(default_factory=list)
    chances: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    weights: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def of(cls, runs: np.ndarray, n: np.ndarray) -> LanguageModel:
        """Build from the counts of all four-character runs of a language."""
        order = np.argsort(runs)
        tables = [(runs[order], n[order])]
        for order in range(ORDER - 1, 0, -1):
            tables.insert(0, np.unique(_last(tables[0][0], order), return_counts=True))
        model = cls()
        for order, (keys, counts) in enumerate(tables, 1):
            contexts, begins, kinds = np.unique(keys >> _SIXTEEN, return_index=True, return_counts=True)
            totals = np.add.reduceat(counts, begins)
            weights = DISCOUNT * kinds / totals
            shorter = model.probability(_last(keys, order - 1), order - 1)
            model.chances.append(((counts - DISCOUNT) / np.repeat(totals, kinds) + np.repeat(weights, kinds) * shorter).astype(np.float32))
            model.runs.append(keys)
            model.contexts.append(contexts)
            model.weights.append(weights.astype(np.float32))
        return model

    def probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The probability of each run's last character after the others."""
        if not order:
            return np.full(len(keys), 1 / 0x10000)
        known, at = _look_up(self.runs[order - 1], keys)
        out = self.chances[order - 1][at].astype(np.float64)
        if not known.all():
            new = keys[~known]
            seen, at = _look_up(self.contexts[order - 1], new >> _SIXTEEN)
            out[~known] = np.where(seen, self.weights[order - 1][at], 1.0) * self.probability(_last(new, order - 1), order - 1)
        return out


@dataclass
class LanguageModels:
    """The models of all languages, and the highest entropy that is accepted in each."""

    languages: list[str]
    models: list[LanguageModel]
    limits: dict[str, float] = field(default_factory=dict)

    def probability(self, keys: np.ndarray) -> np.ndarray:
        """The probability of each run's last character after the others, in every language."""
        return np.stack([model.probability(keys) for model in self.models], axis=1)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's cross-entropy per character (in nats) in every language, and whether it has a letter."""
        out, lettered = [], []
        for _, _, data, offsets in text_chunks(texts):
            runs, first = character_runs(data, offsets)
            keys, which = np.unique(runs, return_inverse=True)
            logs = -np.log(self.probability(keys)).astype(np.float32)
            counts = np.diff(first)
            sums = np.stack([np.add.reduceat(column[which], first[:-1], dtype=np.float64) for column in logs.T], axis=1)
            out.append(sums / counts[:, None])
            lettered.append(np.maximum.reduceat((runs & np.uint64(0xFFFF)) != 32, first[:-1]))
        return (np.concatenate(out), np.concatenate(lettered)) if out else (np.empty((0, len(self.languages))), np.empty(0, bool))


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModels:
    """Learn a model for each language named in the training texts; null languages are left out."""
    counts = count_runs(docs, text, language).toArrow().combine_chunks()
    languages = sorted(pc.unique(counts["language"]).to_pylist())
    own = pc.index_in(counts["language"], pa.array(languages, pa.string())).to_numpy()
    order = np.argsort(own, kind="stable")
    cuts = np.searchsorted(own[order], np.arange(len(languages) + 1))
    runs, n = counts["run"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    models = LanguageModels(languages, [LanguageModel.of(runs[order[a:b]], n[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
    if languages:
        scored = identify_languages(docs.filter(F.col(language).isNotNull()), models, text, keep=[language])
        own = scored.filter(F.col(language) == F.col("lang_pred")).groupBy(language).agg(F.percentile_approx("entropy", ACCEPTED_SHARE).alias("limit"))
        models.limits = {r[language]: r["limit"] for r in own.collect()}
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add each text's language, in place of any columns of the same names.

    ``lang_pred`` is a learned language, or ``und`` for a text that is null or has no letter (and for every text if none was
    learned); ``score`` is its probability among the learned languages after 20 such characters; ``entropy`` is per character; and
    ``accepted`` tells whether the text looks like that language at all.
    """
    new = ["lang_pred", "score", "entropy", "accepted"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new]
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        limits = np.array([models.limits.get(name, np.inf) for name in models.languages])
        for batch in batches:
            n = batch.num_rows
            if models.languages and n:
                entropy, known = models.entropies(batch.column(0))
                best, lowest = entropy.argmin(axis=1), entropy.min(axis=1)
                score = np.where(known, 1 / np.exp(SCORED_CHARACTERS * (lowest[:, None] - entropy)).sum(axis=1), 0.0)
                names, accepted = [models.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)], known & (lowest <= limits[best])
            else:
                names, score, lowest, accepted = [UNKNOWN] * n, np.zeros(n), np.zeros(n), np.zeros(n, bool)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(names, pa.string()), pa.array(score), pa.array(lowest), pa.array(accepted)], names=[*keep, *new])

    rows = docs.select(F.col(f"`{text}`").alias("__text"), *(F.col(f"`{c}`") for c in keep))
    schema = rows.drop("__text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "entropy": F.lit(0.0), "accepted": F.lit(True)}).schema
    return map_batches(rows, identify, schema)
