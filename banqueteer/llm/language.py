"""The language of each document, by the dictionary that compresses it best."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banqueteer.llm.compression import compressed_sizes, dictionary, training_sample

UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")
_FAST, _THOROUGH = 3, 19
#: Where the two best sizes differ by less than this share, the thorough level decides.
_CLOSE = 0.02


def letters(text: str | None) -> bytes:
    """The lower-cased words of a text; empty if it has no letter."""
    text = text or ""
    return _NO_LETTERS.sub(" ", text.lower()).encode() if any(map(str.isalpha, text)) else b""


def _margin(sizes: np.ndarray) -> tuple[int, float]:
    best, second = np.argsort(sizes, kind="stable")[:2] if len(sizes) > 1 else (0, 0)
    return int(best), 1.0 if best == second else float(1 - sizes[best] / sizes[second])


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 600,
                    excerpt: int = 2_000, dictionary_bytes: int = 512 << 10) -> dict[str, bytes]:
    """A raw-content dictionary for each language of ``labelled``, the most frequent language first.

    It is fitted on a bounded sample: about ``per_language`` excerpts of
    ``excerpt`` characters, cut to ``dictionary_bytes``. Rows without language or
    text teach nothing.
    """
    sample = training_sample(labelled, lang_col, text_col, per_language, excerpt)
    ranked = sorted(sample.items(), key=lambda x: (-x[1][0], x[0]))
    return {lang: dictionary([letters(t) for t in texts], dictionary_bytes) for lang, (_, texts) in ranked}


def language_column(languages: dict[str, bytes], text_col: str = "text", least_margin: float = 0.005,
                    short: int = 100) -> Column:
    """The prediction for a text as a struct of ``lang_pred``, ``score`` and ``accepted``; see ``identify_language``."""
    names, contents = list(languages), tuple(languages.values())

    def one(text: str | None) -> tuple[str, float, bool]:
        data = letters(text)
        if not data or not names:
            return UNKNOWN, 0.0, False
        best, margin = _margin(compressed_sizes(data, contents, _FAST))
        if margin < _CLOSE:
            best, margin = _margin(compressed_sizes(data, contents, _THOROUGH))
        return names[best], margin, margin >= least_margin or len(data) < short

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    return predict(text_col)


def identify_language(docs: DataFrame, languages: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text",
                      least_margin: float = 0.005, short: int = 100) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1: by what share the best
    dictionary beats the second) and ``accepted``, false where the score is under
    ``least_margin`` although the text has ``short`` bytes of words or more: a few
    words may be too few to tell languages apart. Equal sizes go to the more
    frequent language. A text that is null or has no letter is ``und``, with score
    0, and not accepted; so is every text if no language was learned. Null and
    repeated doc_ids keep their rows.
    """
    found = language_column(languages, text_col, least_margin, short)
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("p")).select("doc_id", "p.*")
