"""Token counts under a unigram vocabulary, without the tokens.

Only the number of pieces of the best segmentation is computed. An Aho-Corasick
automaton lists every vocabulary piece that ends at each place of a word, and a
dynamic program carries the best score and its piece count. Ties go the way of
the tokenizer: a segmentation whose last piece starts earlier stays. A character
without a piece of its own costs ten more than the worst piece and counts as one
piece per byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Counts of words that a worker keeps for its next batches.
CACHED_WORDS = 200_000
_UNKNOWN_COST = 10.0


def vocabulary(path: str) -> dict[str, float]:
    """Ordinary pieces of a SentencePiece model file with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class PieceCounter:
    """Counts the pieces of texts; spaces are written as the vocabulary writes them, with one put before the text."""

    def __init__(self, pieces: dict[str, float]):
        self._pieces = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(pieces.values()) - _UNKNOWN_COST
        # Words can be counted one by one unless a piece goes on after a space that ends a word.
        self._whole = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self._known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Piece count of one run of text."""
        size = len(word)
        best, count = [0.0] * (size + 1), [0] * (size + 1)
        filled, alone = 0, False  # places settled so far, and whether a one-character piece ends at the next one
        found: float | None = None

        def settle(upto: int) -> None:
            nonlocal filled, alone, found
            while filled < upto:
                if not alone:
                    unknown = best[filled] + self._unknown
                    if found is None or unknown > found:
                        best[filled + 1], count[filled + 1] = unknown, count[filled] + len(word[filled].encode())
                filled, alone, found = filled + 1, False, None

        for last, (length, score) in self._pieces.iter(word):
            settle(last)
            score += best[last + 1 - length]
            if found is None or score > found:
                best[last + 1] = found = score
                count[last + 1] = count[last + 1 - length] + 1
            alone |= length == 1
        settle(size)
        return count[size]

    def text(self, text: str) -> int:
        """Piece count of a whole text."""
        if not text:
            return 0
        known = self._known
        if self._whole:
            words = [SPACE + text.replace(" ", SPACE)]
        elif "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            words = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE))
        else:
            words = text.split(" ")
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            for w in set(words).difference(known):
                known[w] = self.word(w if w[0] == SPACE else SPACE + w)
            return sum(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(vocabulary(path))


def token_count(text: Column, model: str) -> Column:
    """Column of piece counts of whole texts; a null or empty text has none.

    ``model`` is the path of a SentencePiece model file that every worker can open.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(model)
        for batch in batches:
            yield pa.array(np.fromiter((counter.text(t.as_py() or "") for t in batch), np.int64, len(batch)))

    return count(text)
