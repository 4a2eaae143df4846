"""Benchmark decontamination by winnowing: find the passages of test items that occur in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z.  A test item's windows are its runs of ten
words; an item of fewer words, but not none, is one window.  A document word inside an occurrence of any window is hit.

Of each six neighbouring five-word runs only the one of least hash is kept as a fingerprint, in documents as in items.  Ten shared
words hold six such runs, so their least one is a fingerprint on both sides and no shared window is missed.  Where fingerprints
meet, the windows around them are compared.  Windows under ten words are few and compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import PLAIN_WORDS, hash_runs, hash_runs_at, hash_words, map_batches, text_chunks

WINDOW = 10
GRAM = 5
#: Bytes of test items whose windows are sent to all tasks at once; more items take more passes over the documents.
ITEMS_AT_ONCE = 16 << 20


def fingerprints_of(words: np.ndarray, first: np.ndarray, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The hashes, and first words, of the runs that are least among ``window - gram + 1`` neighbours in some place."""
    grams, at, _ = hash_runs(words, first, gram, whole_if_short=False)
    near = window - gram + 1
    if len(grams) < near:
        return grams[:0], at[:0]
    n = len(grams) - near + 1
    least = grams[:n].copy()
    for j in range(1, near):
        np.minimum(least, grams[j : j + n], out=least)
    text = np.searchsorted(first, at, "right")
    whole = text[:n] == text[near - 1 :]
    kept = np.zeros(len(grams), bool)
    for j in range(near):
        kept[j : j + n] |= whole & (grams[j : j + n] == least)
    return grams[kept], at[kept]


def _found(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in the sorted table, and where."""
    if not len(table):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[at] == values, at


@dataclass
class Windows:
    """The windows of some test items, by length: sorted hashes, and the items of each."""

    names: list[str]
    fingerprints: np.ndarray
    hashes: dict[int, np.ndarray]
    owners: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, names: list[str], texts: pa.Array, window: int = WINDOW) -> Windows:
        kept, found = [np.empty(0, np.uint64)], {}
        for start, _, data, offsets in text_chunks(texts):
            words, _, _, first = hash_words(data, offsets, PLAIN_WORDS)
            kept.append(fingerprints_of(words, first, window=window)[0])
            hashes, at, _ = hash_runs(words, first, window)
            item = np.searchsorted(first, at, "right") - 1
            length = np.minimum(np.diff(first)[item], window)
            for k in np.unique(length).tolist():
                found.setdefault(k, []).append(np.stack([hashes[length == k], (item[length == k] + start).astype(np.uint64)]))
        tables, owners = {}, {}
        for k, parts in found.items():
            hashes, items = np.unique(np.concatenate(parts, axis=1), axis=1)
            tables[k], begins = np.unique(hashes, return_index=True)
            owners[k] = np.append(begins, len(hashes)), items.astype(np.int64)
        return cls(names, np.unique(np.concatenate(kept)), tables, owners)

    def occurrences(self, words: np.ndarray, first: np.ndarray, window: int = WINDOW) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window length: the first words of all occurrences, and which window each is."""
        for k, table in self.hashes.items():
            if k == window:
                grams, near = fingerprints_of(words, first, window=window)
                near = near[_found(self.fingerprints, grams)[0]]
                text = np.searchsorted(first, near, "right")[:, None]
                around = near[:, None] - np.arange(window - GRAM + 1)
                at = np.unique(around[(around >= first[text - 1]) & (around + k <= first[text])])
                hashes = hash_runs_at(words, at, k)
            else:
                hashes, at, _ = hash_runs(words, first, k, whole_if_short=False)
            hit, which = _found(table, hashes)
            yield k, at[hit], which[hit]


def _runs(marks: np.ndarray) -> np.ndarray:
    """First and end index of each run of true values, one row each."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return edges.reshape(-1, 2)


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add to each document what it shares with the test items.

    New columns, which replace any of the same name: ``n_words``, ``hits`` (first and end word index of each run of hit words),
    ``spans`` (the same as character positions), ``n_hit`` and ``items`` (the ids, as text and sorted, of the items with an
    occurring window; a null id counts as an empty one).  Null texts have no words, on either side.  ``keep`` names the document
    columns to return, all by default.
    """
    spark = docs.sparkSession
    new = {"n_words": "bigint", "hits": "array<array<int>>", "spans": "array<array<int>>", "n_hit": "bigint", "items": "array<string>"}
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new]
    source = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"), F.coalesce(F.col(item_text), F.lit("")).alias("words"))
    size = source.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = 1 + size // ITEMS_AT_ONCE
    found = docs.select(F.col(f"`{text}`").alias("__text"), *(F.col(f"`{c}`") for c in keep)).withColumns({c: F.lit(None).cast(kind) for c, kind in new.items()})
    for block in range(blocks):
        part = source.filter(F.pmod(F.xxhash64("name", "words"), F.lit(blocks)) == block).toArrow()
        windows = spark.sparkContext.broadcast(Windows.of(part["name"].to_pylist(), part["words"].combine_chunks() if part.num_rows else pa.array([], pa.string())))
        outputs = found.columns if block < blocks - 1 else found.columns[1:]

        def search(batches: Iterator[pa.RecordBatch], windows=windows, outputs=outputs) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _search(windows.value, batch.column(0), batch.column("hits").to_pylist(), batch.column("items").to_pylist())
                made = dict(zip(new, zip(*rows, strict=True), strict=True)) if rows else dict.fromkeys(new, [])
                columns = [pa.array(made[c], batch.schema.field(c).type) if c in new else batch.column(c) for c in outputs]
                yield pa.RecordBatch.from_arrays(columns, names=outputs)

        found = map_batches(found, search, found.select(*(F.col(f"`{c}`") for c in outputs)).schema)
    return found


def _search(windows: Windows, texts: pa.Array, hits: list, items: list) -> list[tuple]:
    """The new columns' values for each text, with what earlier passes found."""
    rows = []
    for start, end, data, offsets in text_chunks(texts):
        words, begins, ends, first = hash_words(data, offsets, PLAIN_WORDS)
        steps, found = np.zeros(len(words) + 1, np.int64), []
        for k, at, which in windows.occurrences(words, first):
            np.add.at(steps, at, 1)
            np.add.at(steps, at + k, -1)
            found.append((k, at, which))
        marks = np.cumsum(steps[:-1]) > 0
        touched = {int(d) for _, at, _ in found for d in np.unique(np.searchsorted(first, at, "right") - 1)}
        for d in range(end - start):
            a, b = int(first[d]), int(first[d + 1])
            old = hits[start + d] or []
            if d not in touched and not old:
                rows.append((b - a, [], [], 0, []))
                continue
            own = marks[a:b].copy()
            for x, y in old:
                own[x:y] = True
            names = set(items[start + d] or [])
            for k, at, which in found:
                begin, owner = windows.owners[k]
                for w in np.unique(which[np.searchsorted(at, a) : np.searchsorted(at, b)]).tolist():
                    names.update(windows.names[i] for i in owner[begin[w] : begin[w + 1]].tolist())
            runs = _runs(own)
            chars = np.concatenate([[0], np.cumsum((data[offsets[d] : offsets[d + 1]] & 0xC0) != 0x80)])
            spans = np.stack([chars[begins[runs[:, 0] + a] - offsets[d]], chars[ends[runs[:, 1] - 1 + a] - offsets[d]]], axis=1)
            rows.append((b - a, runs.tolist(), spans.tolist(), int(own.sum()), sorted(names)))
    return rows
