"""Count the tokens of a unigram tokenizer without making them."""

from __future__ import annotations

import os
from functools import lru_cache
from math import log

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banqueteer.llm.shared import text_batches

_CACHED = 300_000
#: What an unknown character scores below the worst piece, as in the tokenizers library.
_UNKNOWN_PENALTY = 10.0


def ranked_vocabulary(path: str | None = None) -> tuple[tuple[str, float], ...]:
    """Pieces of a sentencepiece file, by default the 32k vocabulary in ``TOKENIZER_DIR``, with log-probabilities.

    The file ranks its pieces by merge order, which follows frequency; by Zipf's
    law the piece of rank r has a probability in proportion to 1/r.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return tuple((model.id_to_piece(i), -log(i + 1)) for i in range(model.vocab_size()))


class PieceCounter(dict):
    """How many pieces the best segmentation of each word has; remembers the words it has met."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - _UNKNOWN_PENALTY
        self.in_bytes = {f"<0x{b:02X}>" for b in range(256)} <= {piece for piece, _ in vocabulary}

    def __missing__(self, word: str) -> int:
        """One pass over the word: per position the best score and its piece count.

        Pieces ending at a position come longest first and only a better score
        replaces an earlier one, so ties go to the longest last piece. A
        character that is no piece itself may also be unknown: it counts its
        UTF-8 bytes where the vocabulary has byte pieces, and otherwise one for a
        run of unknown characters.
        """
        line = "▁" + word
        n = len(line)
        scores, counts, tails = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        found = self.matches.iter(line)
        end, piece = next(found, (n, None))
        for at in range(n):
            best, count, tail, single = None, 0, False, False
            while end == at:
                size, score = piece
                total = scores[at + 1 - size] + score
                if best is None or total > best:
                    best, count = total, counts[at + 1 - size] + 1
                single = size == 1
                end, piece = next(found, (n, None))
            if not single and (best is None or scores[at] + self.unknown > best):
                best, tail = scores[at] + self.unknown, True
                count = counts[at] + (len(line[at].encode()) if self.in_bytes else not tails[at])
            scores[at + 1], counts[at + 1], tails[at + 1] = best, count, tail
        if len(word) < 40 and len(self) < _CACHED:  # frequent words come early
            self[word] = counts[n]
        return counts[n]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; white space other than spaces belongs to the words around it."""
        text = (text or "").replace("▁", " ")
        return sum(map(self.__getitem__, text.removeprefix(" ").split(" "))) if text else 0


@lru_cache(maxsize=2)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: tuple[tuple[str, float], ...], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """How many tokens each whole text has under a unigram vocabulary of (piece, log-probability).

    Words are cut at spaces, which become a leading mark, so no piece crosses a
    word and each word's best segmentation counts by itself. Returns ``doc_id``
    and ``n_tokens``; null and empty texts have none. Null and repeated doc_ids
    keep their rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    counts = F.pandas_udf(lambda texts: pd.Series(map(_counter(shared.value).count, texts), dtype="int64"), "long")
    return text_batches(docs).select(F.col(id_col).alias("doc_id"), counts(text_col).alias("n_tokens"))
