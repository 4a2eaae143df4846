"""Quality rules for documents: length, repetition, and how well public vocabularies fit a text.

Running text costs a tokeniser about the same number of characters for each token throughout a language, repeats its tokens about as
often, and hardly holds a character that a vocabulary must spell out in bytes.  Damaged encodings, keyboard noise, lists and loops don't.
So three measures are taken of every text, and a text is kept if each lies in a band around those of its language:

* ``chars_per_token``: characters for each token of a byte-level tokeniser;
* ``fallback_share``: the share of characters that a second vocabulary has no piece for and writes as bytes;
* ``entropy``: how evenly the tokens of a passage are spread, from 0 (one token only) to 1 (all different).

Before that, two fixed rules reject texts of few words and texts that repeat whole passages.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import EXACT, SPACED_WORDS, byte_class, hash_runs, hash_words, map_batches, mix, text_chunks
from strata.llm.tables import saved
from strata.llm.tokens import default_tokenizer, encoder

LEAST_WORDS = 20
#: Words in repeated windows of ``WINDOW`` words that a text may have for each hundred words.
MOST_REPEATED = 30
WINDOW = 8
#: Tokens of a passage whose entropy is taken; longer texts are cut evenly and averaged.
PASSAGE = 256
#: A band reaches from the lower quartile to the upper one, and beyond both by so many times their distance.
REACH = 3.0
#: The least distance of the quartiles that bands assume, so that a uniform language doesn't reject every other text.
LEAST_SPREAD = {"chars_per_token": 0.1, "fallback_share": 0.01, "entropy": 0.02}
#: Documents that a language needs for bands of its own; those of rarer languages are judged by the bands of all documents.
OWN_BANDS = 50

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LINES = byte_class(lambda b: b == 10)
#: The first letter of each script's main block; letters go with the last script that begins before them.
_SCRIPTS = {"Latin": 0x41, "Greek": 0x370, "Cyrillic": 0x400, "Hebrew": 0x590, "Arabic": 0x600, "Indic": 0x900, "Thai": 0xE00, "Hangul": 0x1100, "other": 0x1200, "Kana": 0x3040, "Han": 0x3400}
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_COLUMNS = dict.fromkeys(_COUNTS, "bigint") | dict.fromkeys(LEAST_SPREAD, "double") | {"script": "string", "base_failed": "boolean", "kept": "boolean"}


def default_vocabulary() -> str:
    """The vocabulary with byte fallback in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@cache
def _characters(vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether the vocabulary lacks it, and its script's number (-1 if it is no letter)."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=vocabulary)
    lacking = np.ones(0x110000, bool)
    lacking[[ord(p) for p in map(pieces.id_to_piece, range(pieces.get_piece_size())) if len(p) == 1]] = False
    lacking[[9, 10, 11, 12, 13, 32]] = False
    scripts = np.searchsorted(list(_SCRIPTS.values()), np.arange(0x110000), "right") - 1
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return lacking, np.where(letters, scripts, -1).astype(np.int8)


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.append(0, np.cumsum(flags))[offsets])


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: whether its text holds it more than once, and whether this is its first place there."""
    _, first, which, counts = np.unique(mix(hashes + mix(text.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
    leads = np.zeros(len(hashes), bool)
    leads[first] = True
    return counts[which] > 1, leads


def _count(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The five counts of some texts."""
    words, _, _, first = hash_words(data, offsets, SPACED_WORDS, EXACT)
    lines, begins, ends, first_line = hash_words(data, offsets, _LINES, EXACT)
    inside = SPACED_WORDS[data]
    filled = np.append(0, np.cumsum(inside))
    filled = filled[ends] > filled[begins]
    again = ~_repeats(lines, np.repeat(np.arange(len(offsets) - 1), np.diff(first_line)))[1]
    windows, at, runs = hash_runs(words, first, WINDOW, whole_if_short=False)
    repeated = at[_repeats(windows, np.repeat(np.arange(len(offsets) - 1), np.diff(runs)))[0]]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + WINDOW, -1)
    covered = np.cumsum(covered[:-1]) > 0
    return [np.diff(first), _sums(inside & ((data & 0xC0) != 0x80), offsets), _sums(_SYMBOLS[data], offsets), _sums(filled & again, first_line), _sums(covered, first)]


def _spread(ids: list[np.ndarray]) -> np.ndarray:
    """The relative entropy of each text's tokens: 1 for texts of one token or none."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    passages = np.maximum(1, -(-sizes // PASSAGE))
    text = np.repeat(np.arange(len(ids)), sizes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = (np.cumsum(passages) - passages)[text] + place * passages[text] // np.maximum(sizes[text], 1)
    keys, counts = np.unique(passage << 32 | np.concatenate([*ids, np.empty(0, np.uint32)]).astype(np.int64), return_counts=True)
    total = passages.sum()
    length = np.bincount(passage, minlength=total)
    bits = np.bincount(keys >> 32, counts * np.log2(counts), total)
    most = np.log2(np.maximum(length, 2))
    relative = np.where(length > 1, (np.log2(np.maximum(length, 1)) - bits / np.maximum(length, 1)) / most, 1.0)
    owner = np.repeat(np.arange(len(ids)), passages)
    return np.where(sizes > 0, np.bincount(owner, relative * length, len(ids)) / np.maximum(sizes, 1), 1.0)


def _measure(texts: pa.Array, tokenizer: str, vocabulary: str) -> Iterator[list[np.ndarray]]:
    """The counts, measures and script of some texts, a run of rows at a time."""
    lacking, scripts = _characters(vocabulary)
    for start, end, data, offsets in text_chunks(texts):
        n = end - start
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        sizes = np.maximum(np.diff(chars), 1)
        found = scripts[codes]
        owner = np.repeat(np.arange(n), np.diff(chars))[found >= 0]
        letters = np.bincount(owner * len(_SCRIPTS) + found[found >= 0], minlength=n * len(_SCRIPTS)).reshape(n, -1)
        ids = list(encoder(tokenizer).encode(texts.slice(start, n)))
        tokens = np.fromiter(map(len, ids), np.int64, n)
        yield [*_count(data, offsets), np.diff(chars) / np.maximum(tokens, 1), _sums(lacking[codes], chars) / sizes, _spread(ids), np.array(list(_SCRIPTS))[letters.argmax(axis=1)]]


def measure_documents(docs: DataFrame, text: str = "text", keep: list[str] | None = None, tokenizer: str | None = None, vocabulary: str | None = None) -> DataFrame:
    """Add to each document its counts, measures and script.

    ``keep`` names the columns to return, all by default; those named like a new column are replaced.  Words are runs without ASCII
    white space.  ``n_dup_lines`` counts lines with a word that equal an earlier line, ``n_repeat_words`` the words in windows of eight
    that the text holds twice or more.  Null texts count as empty.
    """
    tokenizer, vocabulary = tokenizer or default_tokenizer(), vocabulary or default_vocabulary()
    made = [*_COUNTS, *LEAST_SPREAD, "script"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in _COLUMNS]
    rows = docs.select(F.col(f"`{text}`").alias("__text"), *(F.col(f"`{c}`") for c in keep))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(_measure(batch.column(0), tokenizer, vocabulary))
            new = [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]
            if new:
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new], names=[*keep, *made])

    schema = rows.select(*(F.col(f"`{c}`") for c in keep), *(F.lit(None).cast(_COLUMNS[c]).alias(c) for c in made)).schema
    return map_batches(rows, measure, schema)


def judge_documents(docs: DataFrame, text: str = "text", language: str | None = "lang", keep: list[str] | None = None, tokenizer: str | None = None, vocabulary: str | None = None) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the measures of ``measure_documents`` to each document.

    The bands are taken from all documents that pass the fixed rules, for each value of ``language``; documents without one go by
    their script.  Empty and null texts fail for want of words.  Repeated rows are judged alike, and each counts in the bands.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in _COLUMNS]
    group = F.col(f"`{language}`").cast("string") if language else F.lit(None).cast("string")
    rows = docs.withColumn("__group", group)
    measured = measure_documents(rows, text, [*keep, "__group"], tokenizer, vocabulary)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = saved(measured.withColumn("__group", F.coalesce("__group", "script")).withColumn("base_failed", failed), "measured")
    quartiles = [F.percentile_approx(c, [0.25, 0.75], 1000).alias(f"__{c}") for c in LEAST_SPREAD]
    sound = measured.filter(~F.col("base_failed"))
    own = sound.groupBy("__group").agg(F.count("*").alias("__n"), *quartiles).filter(F.col("__n") >= OWN_BANDS)
    own = saved(own, "bands")
    overall = sound.agg(*quartiles).first()
    inside = []
    for measure, least in LEAST_SPREAD.items():
        common = F.lit(overall[f"__{measure}"] or [0.0, 0.0])
        band = F.coalesce(F.col(f"__{measure}"), common)
        reach = REACH * F.greatest(band[1] - band[0], F.lit(least))
        inside.append(F.col(measure).between(band[0] - reach, band[1] + reach))
    judged = measured.join(own, "__group", "left").withColumn("kept", ~F.col("base_failed") & reduce(lambda a, b: a & b, inside))
    return judged.select(*(F.col(f"`{c}`") for c in keep), *_COLUMNS)
