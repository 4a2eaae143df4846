import math
import os
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import quality_rules
from strata.llm.quality_rules import judge_documents, measure_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_of(text):
    words = WORD.findall(text)
    lines = text.split("\n")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(8)}
    copies = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copies, len(repeated)


def entropy_of(ids):
    """By passages of nearly equal length."""
    n = -(-len(ids) // quality_rules.PASSAGE)
    total = 0
    for k in range(n):
        part = [t for i, t in enumerate(ids) if i * n // len(ids) == k]
        bits = -sum(c / len(part) * math.log2(c / len(part)) for c in Counter(part).values())
        total += len(part) * (bits / math.log2(len(part)) if len(part) > 1 else 1)
    return total / len(ids) if ids else 1


def test_measures_are_those_of_plain_counting(spark):
    rng = random.Random(5)
    words = ["a", "A", "b", "ü", "x*", "<p>", "日本語", "😀", "c", "ᚠ"]
    texts = [None, "", " \n \n", "\n\n\n", "a\r\na\r\n", "a a a a a a a a a", "#" * 50]
    texts += ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t "]) for _ in range(rng.choice([5, 30, 200, 900]))) for _ in range(60)]
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows = measure_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), keep=["doc_id"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts_of(text)
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert r.chars_per_token == pytest.approx(len(text) / max(len(ids), 1))
        assert r.entropy == pytest.approx(entropy_of(ids))
        in_bytes = sum(any(map(pieces.is_byte, pieces.encode(c))) for c in text if not c.isspace())
        assert r.fallback_share == pytest.approx(in_bytes / max(len(text), 1))


def test_bands_reject_noise_in_each_language(spark):
    rng = random.Random(6)
    words = {"en": "the of and to in that it was for on are with as his they at be this from have".split(), None: "и в не на что он как это все так она но его же".split()}
    docs = [(lang, " ".join(rng.choices(own, k=rng.randint(40, 90)))) for lang, own in words.items() for _ in range(60)]
    # Made-up noise: a text in a script that the vocabulary spells out in bytes, and random signs.
    noise = [("en", " ".join("ᚠᚢᚦᚨᚱᚲ" for _ in range(40))), (None, " ".join("".join(rng.choices("щъфэ%", k=12)) for _ in range(60)))]
    table = spark.createDataFrame([(i, *doc) for i, doc in enumerate(docs + noise)], "doc_id int, lang string, text string")
    kept = {r.doc_id: r.kept for r in judge_documents(table).collect()}
    assert [i for i, ok in kept.items() if not ok] == [len(docs), len(docs) + 1]


def test_odd_rows(spark, odd_docs, no_docs):
    judged = judge_documents(odd_docs.withColumnRenamed("known", "kept"), language="score")
    assert judged.columns[:7] == ["doc_id", "text", "score", "hits", "part", "key", "start"]
    rows = judged.collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id for r in rows if not r.base_failed} == set()
    assert judge_documents(no_docs, language=None).count() == 0
