"""Token counts under a unigram vocabulary, without producing tokens.

The tokens of a text are the pieces of the vocabulary that spell it with the largest sum of
scores.  An Aho-Corasick automaton lists every piece that ends at each character; a table
over the characters carries the best sum and its number of pieces (Viterbi).  Of equally good
ways the one with the longest last piece wins, as in the tokenizers library, whose counts
these are.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 400_000


def ranked_vocabulary(model_path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with their scores as log-probabilities.

    A merge model only ranks its pieces, by scores of 0, -1, -2 and so on; by Zipf's law
    the piece of rank r then has a probability in proportion to 1 / (r + 1).
    """
    model = SentencePieceProcessor(model_file=model_path)
    pieces = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    return {piece: -math.log(1 - score) for piece, score in pieces.items()}


class TokenCounter:
    """Counts the tokens of texts; characters outside the vocabulary count one token a byte."""

    def __init__(self, vocabulary: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.characters = {piece for piece in vocabulary if len(piece) == 1}
        self.unknown = min(vocabulary.values(), default=0.0) - UNKNOWN_PENALTY
        self.lines_apart = not any("\n" in piece for piece in vocabulary)
        self.known: dict[str, int] = {}

    def pieces(self, text: str) -> int:
        """Tokens of a text in which spaces are already written as ``SPACE``."""
        if self.characters.issuperset(text):
            best, counts = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
            for last, (length, score) in self.automaton.iter(text):  # of one end the longest first, so it wins ties
                start = last + 1 - length
                if (total := best[start] + score) > best[last + 1]:
                    best[last + 1], counts[last + 1] = total, counts[start] + 1
            return counts[-1]
        # Characters without a piece of their own can also be spelled in bytes.
        best, counts = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        matches: list[list[tuple[int, float]]] = [[] for _ in text]
        for last, match in self.automaton.iter(text) if len(self.automaton) else ():
            matches[last].append(match)
        for end, found in enumerate(matches, 1):
            for length, score in found:
                if (total := best[end - length] + score) > best[end]:
                    best[end], counts[end] = total, counts[end - length] + 1
            if text[end - 1] not in self.characters and (total := best[end - 1] + self.unknown) > best[end]:
                best[end], counts[end] = total, counts[end - 1] + len(text[end - 1].encode("utf-8", "replace"))
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Tokens of one text.  Tokens never span a space, so each word is counted once and
        remembered; nor do they span a line break unless the vocabulary has one."""
        if not text:
            return 0
        text = text.removeprefix(" ")  # the first word has one in any case
        lines = text.split("\n") if self.lines_apart else [text]
        words = [SPACE + w for w in lines[0].split(" ")]
        for line in lines[1:]:
            first, *rest = line.split(" ")
            words.append(first)
            words += [SPACE + w for w in rest]
        known = self.known
        if new := set(words).difference(known):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                new = set(words)
            known.update((w, self.pieces(w)) for w in new)
        return sum(map(known.__getitem__, words)) + len(lines) - 1


def token_count(text: Column, vocabulary: dict[str, float]) -> Column:
    """Number of tokens of a text column; 0 for NULL and empty texts."""

    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return of_batches(text)


def token_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary in TOKENIZER_DIR."""
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", token_count(F.col("text"), vocabulary).alias("n_tokens"))
