"""Counting the tokens that a unigram vocabulary gives, without making them."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What stands for a space; every word of a text begins with it.
SPACE = "▁"
#: Words after a space, with the further spaces before them.
WORDS = re.compile(" ( *[^ ]*)")
#: An unknown character costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts a task remembers, and the longest word that it keeps.
REMEMBERED, LONGEST_KEPT = 500_000, 64


def ranked_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model with Zipf's log-probability of their rank.

    A vocabulary made by merges stores only the order of the pieces.  By Zipf's law the
    piece of rank r has probability 1 / (r * (1 + 1/2 + ... + 1/n)).  Control, unknown and
    byte pieces never match text and are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    usable.sort(key=lambda i: (-model.get_score(i), i))
    norm = math.log(sum(1 / r for r in range(1, len(usable) + 1)))
    return [(model.id_to_piece(i), -math.log(r) - norm) for r, i in enumerate(usable, 1)]


class PieceCounter(dict):
    """Number of tokens of a word in the best segmentation, remembered by word."""

    def __init__(self, pieces: Sequence[tuple[str, float]]):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        n = self.tokens(SPACE + word.replace(" ", SPACE))
        if len(word) <= LONGEST_KEPT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = n
        return n

    def tokens(self, word: str) -> int:
        """Viterbi over end positions: the best score so far and its number of tokens.

        Of equal scores the longest last piece wins, as matches at one end come longest first
        and only a better score replaces them.  A character without a piece of its own may be
        unknown; it becomes one token per UTF-8 byte.
        """
        best, count = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        done = 0

        def close(end: int, single: bool) -> None:
            if not single and best[end - 1] + self.unknown > best[end]:
                best[end] = best[end - 1] + self.unknown
                count[end] = count[end - 1] + len(word[end - 1].encode("utf-8", "replace"))

        single = False
        for last, (size, score) in self.matches.iter(word) if len(self.matches) else ():
            end = last + 1
            while done < end - 1:
                done += 1
                close(done, single)
                single = False
            start = end - size
            if best[start] + score > best[end]:
                best[end], count[end] = best[start] + score, count[start] + 1
            single |= size == 1
        while done < len(word):
            done += 1
            close(done, single)
            single = False
        return count[-1]

    def text_tokens(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if "  " in text:  # a run of spaces stays with the word after it
            words = WORDS.findall(text if text[0] == " " else " " + text)
        else:
            words = text[text[0] == " ":].split(" ")
        return sum(map(self.__getitem__, words))


def token_count(text: Column, pieces: Sequence[tuple[str, float]]) -> Column:
    """Number of tokens of a text as a long; a null or empty text has none.

    A run of spaces begins a word, a text without a leading space gets one, and pieces don't
    reach over words.  Pieces made of several spaces match within such runs.
    """
    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(pieces)
        for texts in batches:
            yield pd.Series([counter.text_tokens(t or "") for t in texts], dtype="int64")

    return counted(text)
