"""Toxicity scores from subword vectors, so that unseen spellings and endings of an insult count through the n-grams they share.

A few words make a text toxic, however long it is.  So the averaged bag is a pair of words, and a text scores as its worst pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.llm.subwords import Classifier, fit_classifier, sample_labelled, score_texts

PAIR = 2


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id") -> Classifier:
    """Learn from the texts whose keys are labelled 1 (toxic) or 0; other labels are left out."""
    return fit_classifier(*sample_labelled(docs, labels, text, label, key), PAIR, searching=True)


def score_toxicity(docs: DataFrame, model: Classifier, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic; texts without words get that of texts without any sign of it."""
    return score_texts(docs, model, text, keep=keep)
