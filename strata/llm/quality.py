"""Quality scores from learned subword vectors, averaged over a whole document."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.llm.subwords import Classifier, fit_classifier, sample_labelled, score_texts

#: Words of a training text shown at a time.
PASSAGE_WORDS = 50


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id") -> Classifier:
    """Learn from the texts whose keys are labelled 1 (good) or 0; other labels are left out."""
    return fit_classifier(*sample_labelled(docs, labels, text, label, key), PASSAGE_WORDS, searching=False)


def score_quality(docs: DataFrame, model: Classifier, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is good; null and empty texts get that of texts without any sign of either."""
    return score_texts(docs, model, text, keep=keep)
