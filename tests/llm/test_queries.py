"""The corpus queries against plain Python versions, over whole small tables."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import queries
from strata.llm.tokens import default_tokenizer


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def texts_of(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_of_fingerprints_follows_that_of_shingle_sets(spark, folder):
    texts = texts_of(spark, folder)
    ids = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}
    assert sorted(found, reverse=True) == ids
    for doc_id, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, row = texts[doc_id], found[doc_id]
        third = len(text) // 3
        edited = text[: len(text) - third] + texts[after][:third]
        assert (row.n_chars, row.edited_sha256) == (len(text), digest(edited))
        for other, near in ((edited, row.near_edited), (texts[after], row.near_next)):
            a, b = shingles(text), shingles(other)
            exact = len(a & b) / len(a | b) if a | b else 1.0
            assert abs(near - exact) < (1e-9 if len(a | b) <= 128 else 0.22)


class PlainModel:
    """An interpolated Kneser-Ney model of four characters, in dictionaries."""

    def __init__(self, texts):
        self.counts = {4: Counter(run for text in texts for run in self.runs(text))}
        for n in (3, 2, 1):
            self.counts[n] = Counter(run[1:] for run in self.counts[n + 1])
        self.after = defaultdict(lambda: [0, 0])
        for n, counts in self.counts.items():
            for run, count in counts.items():
                self.after[n, run[:-1]][0] += count
                self.after[n, run[:-1]][1] += 1
        self.chance = cache(self._chance)

    @staticmethod
    def runs(text):
        letters = "".join((c.lower() if len(c.lower()) == 1 else c) if c.isalpha() else " " for c in text)
        padded = "   " + re.sub(" +", " ", " " + letters)
        return [padded[i : i + 4] for i in range(len(padded) - 3)]

    def _chance(self, run):
        if not run:
            return 1 / 65536
        shorter = self.chance(run[1:])
        if (len(run), run[:-1]) not in self.after:
            return shorter
        total, kinds = self.after[len(run), run[:-1]]
        return (max(self.counts[len(run)][run] - 0.75, 0) + 0.75 * kinds * shorter) / total


def test_languages_and_scores_are_those_of_plain_models(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()
    own = defaultdict(list)
    for r in rows:
        if r.lang is not None and fold(r.doc_id, 5):
            own[r.lang].append(r.text or "")
    models = {lang: PlainModel(texts) for lang, texts in own.items()}
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert len(found) == len(rows)
    for r in rows:
        row = found[r.doc_id]
        assert row.held_out == (fold(r.doc_id, 5) == 0)
        if not any(map(str.isalpha, r.text or "")):
            assert (row.lang_pred, row.score) == ("und", 0)
            continue
        runs = Counter(PlainModel.runs(r.text))
        entropy = {lang: -sum(n * math.log(model.chance(run)) for run, n in runs.items()) / runs.total() for lang, model in models.items()}
        least = min(entropy.values())
        assert entropy[row.lang_pred] < least + 1e-5
        assert row.score == pytest.approx(1 / sum(math.exp(20 * (least - e)) for e in entropy.values()), abs=1e-3)


def test_known_secrets_are_those_of_a_plain_search(spark, folder):
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = {r.doc_id: r for r in queries.document_secrets(spark, folder).collect()}
    texts = texts_of(spark, folder)
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        known = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans)]
        row, kinds = found[doc_id], Counter(kind for _, kind, _ in spans)
        assert (row.n_assign, row.n_access, row.n_hex, row.base_sha256) == (kinds[0], kinds[1], kinds[2], digest(",".join(known)))
        assert set(known) <= set(row.spans.split(","))


def test_passages_of_benchmark_items_are_those_of_a_plain_search(spark, folder):
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = words_of(item.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(item.item_id)
    lengths = {len(w) for w in windows}
    found = {r.doc_id: r for r in queries.benchmark_overlap(spark, folder).collect()}
    texts = texts_of(spark, folder)
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words, hit, items = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= own
        items = sorted(str(i) for i in items if i is not None)
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (len(words), len(hit), len(items), digest(",".join(items)), bool(hit))


def test_sequences_hold_every_token_once_and_are_few(spark, folder):
    tokenizer, texts = Tokenizer.from_file(default_tokenizer()), texts_of(spark, folder)
    rows = queries.packed_documents(spark, folder).orderBy("sequence_id", "offset").collect()
    pieces, filled = defaultdict(list), Counter()
    for r in rows:
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    assert pieces.keys() == texts.keys() and max(filled.values()) <= 1024
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        starts = sorted({0, *range(len(ids) % 1024, len(ids), 1024)})
        want = [(i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
        assert sorted(pieces[doc_id]) == want
    # No packing can do with fewer than the tokens fill, or than there are pieces of over half a sequence.
    fewest = max(math.ceil(filled.total() / 1024), sum(2 * r.length > 1024 for r in rows))
    assert len(filled) <= 1.05 * fewest + 1


@pytest.mark.parametrize(("query", "label", "folds", "held", "least"), [(queries.quality_scores, "quality", 3, 1, 0.95), (queries.toxicity_scores, "toxic", 5, 0, 0.8)])
def test_scores_rank_held_out_documents_without_their_labels(spark, tmp_path, query, label, folds, held, least):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels"))
    found = {r.doc_id: r for r in query(spark, source).collect()}
    assert found.keys() == texts_of(spark, source).keys()
    assert all(r.held_out == (fold(i, folds) == held) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for i, r in found.items())
    truth = {r.doc_id: r[label] for r in labels.collect() if r.doc_id in found and found[r.doc_id].held_out}
    good, bad = ([found[i].score for i, value in truth.items() if value == wanted] for wanted in (1, 0))
    assert good and bad and np.mean([(a > b) + (a == b) / 2 for a in good for b in bad]) >= least
    # The same tables with held-out labels turned round, and nothing but ids and texts to go by.
    turned = F.when(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == held, 1 - F.col(label)).otherwise(F.col(label))
    labels.withColumn(label, turned).write.parquet(f"{tmp_path}/labels.parquet")
    docs.withColumns({"lang": F.lit("xx"), "source": F.lit("y")}).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r.score for r in query(spark, str(tmp_path)).collect()} == pytest.approx({i: r.score for i, r in found.items()}, abs=1e-9)
