import random

import numpy as np

from strata.llm import language
from strata.llm.language import character_runs, fit_languages, identify_languages

#: Made-up languages of a few syllables each.
SYLLABLES = {"aa": "ka to mi ru sen", "bb": "blo grun fesh tark ouv", "cc": "ça été jour lai"}


def sentence(lang: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(8))


def test_held_out_texts_are_told_apart(spark, odd_docs, no_docs):
    train = [(sentence(lang, i), lang) for i in range(60) for lang in SYLLABLES] + [("no label", None), (None, "aa"), ("", "bb")]
    models = fit_languages(spark.createDataFrame(train, "text string, lang string"))
    assert models.languages == ["aa", "bb", "cc"]
    test = spark.createDataFrame([(sentence(lang, i).upper(), lang) for i in range(1000, 1020) for lang in SYLLABLES], "text string, truth string")
    assert all(r.truth == r.lang_pred and 0.9 < r.score <= 1 for r in identify_languages(test, models).collect())
    rows = {r.doc_id: r for r in identify_languages(odd_docs, models).collect()}
    assert [i for i, r in rows.items() if r.lang_pred == "und"] == [2, 3, 4, 6]
    assert all(0 <= r.score <= 1 for r in rows.values()) and not rows[7].accepted
    assert identify_languages(no_docs, models).count() == 0


def test_nothing_to_learn_from_leaves_every_text_unknown(odd_docs, no_docs):
    models = fit_languages(no_docs.withColumnRenamed("part", "lang"))
    assert {r.lang_pred for r in identify_languages(odd_docs, models).collect()} == {"und"}


def test_probabilities_of_all_next_characters_sum_to_one(spark):
    models = fit_languages(spark.createDataFrame([("abab abba baba", "x")], "text string, lang string"))
    context = np.uint64((ord("a") << 32) | (ord("b") << 16) | ord("a"))
    every = (context << np.uint64(16)) | np.arange(1 << 16, dtype=np.uint64)
    assert abs(models.probability(every).sum() - 1) < 1e-6


def test_rare_characters_of_a_language_with_many_runs_are_learned(spark):
    rng = random.Random(4)
    common = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(120_000))
    rare = "".join(map(chr, range(0x9000, 0x9020)))
    models = fit_languages(spark.createDataFrame([(common, "x"), (common, "x"), (rare, "x")], "text string, lang string"))
    data = np.frombuffer(rare.encode(), np.uint8)
    assert models.probability(character_runs(data, np.array([0, len(data)]))[0][3:-1]).min() > 0.2


def test_every_language_is_learned_and_has_a_limit(spark):
    """Made-up languages of four letters each, all rare but one."""
    rare = [(" ".join(chr(0x4E00 + 4 * i + j) * 3 for j in range(4)), f"r{i:03d}") for i in range(220)]
    often = spark.range(40_000).selectExpr("concat('kato miru ', id) AS text", "'often' AS lang")
    models = fit_languages(often.unionAll(spark.createDataFrame(rare, "text string, lang string")))
    assert models.languages == ["often", *(lang for _, lang in rare)] == list(sorted(models.limits))
    found = identify_languages(spark.createDataFrame(rare, "text string, truth string"), models).collect()
    assert len(found) == 220 and all(r.lang_pred == r.truth and r.accepted for r in found)


def test_every_letter_is_told_from_a_blank():
    kinds = language._folded()
    letters = [c for c in range(0x110000) if chr(c).isalpha()]
    assert not set(kinds[letters].tolist()) & {0, 32} and kinds[ord("A")] == ord("a") and kinds[ord("1")] == 32
