"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, which
a forward pass computes without listing them.  The piece probabilities come from
labelled texts by expectation maximisation, where each piece counts as often as
the segmentations are expected to use it.

Words repeat, so each task keeps the scores of the words it has seen and only
new ones take a forward pass.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detframe.session import checkpoint

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}+")
WORD_START = "▁"
# Longer words are scored in parts of this many characters, so that no probability underflows.
PART_CHARS = 40
UNKNOWN = 1e-7
# A task forgets its word scores when it has this many, which bounds its memory.
REMEMBERED_WORDS = 400_000
WORDS_AT_ONCE = 10_000
TEXTS_AT_ONCE = 500
SMOOTHING = 0.1
LEAST_COUNT = 1.0


def vocabulary(tokenizer_dir: str | None = None, file_name: str = "piece_bpe_32k.model") -> list[str]:
    """The lower-cased letter pieces of a public sentence-piece vocabulary, in order.

    ``tokenizer_dir`` defaults to the folder in the environment variable TOKENIZER_DIR.
    """
    import sentencepiece

    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return list(dict.fromkeys(piece for piece in pieces if LETTERS.fullmatch(piece.lstrip(WORD_START))))


class Pieces:
    """A vocabulary as a letter tree, which finds the pieces inside many words at once."""

    def __init__(self, pieces: list[str]):
        self.pieces = pieces
        letters = sorted({letter for piece in pieces for letter in piece})
        codes = {letter: code for code, letter in enumerate(letters, 1)}
        self.letters = np.array([*map(ord, letters), 0x110000], np.int64)
        self.width = len(letters) + 1
        edges: dict[int, int] = {}
        ends = [-1]
        for number, piece in enumerate(pieces):
            node = 0
            for letter in piece:
                node = edges.setdefault(node * self.width + codes[letter], len(ends))
                if node == len(ends):
                    ends.append(-1)
            ends[node] = number
        self.steps = np.array(sorted(edges), np.int64)
        self.targets = np.array([edges[step] for step in self.steps.tolist()], np.int64)
        self.ends = np.array(ends)

    def cuts(self, words: list[str]) -> list[tuple[np.ndarray, int, int, np.ndarray]]:
        """``(rows, start, end, numbers)``: the words that have a piece from start to end, and which.

        Cuts are ordered by start.  A character that is no piece by itself is
        cut out with the number after the last piece.
        """
        width = max(map(len, words), default=0)
        padded = "".join(word.ljust(width, "\0") for word in words).encode("utf-32-le", "surrogatepass")
        points = np.frombuffer(padded, np.uint32).reshape(len(words), width).astype(np.int64)
        place = np.searchsorted(self.letters, points)
        code = np.where(self.letters[place] == points, place + 1, 0)
        found = []
        for start in range(width):
            rows = np.flatnonzero(points[:, start])
            lone = np.ones(len(words), bool)
            node = np.zeros(len(rows), np.int64)
            inside = rows
            for end in range(start + 1, width + 1):
                step = node * self.width + code[inside, end - 1]
                at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                known = self.steps[at] == step
                inside, node = inside[known], self.targets[at[known]]
                if not len(inside):
                    break
                whole = self.ends[node] >= 0
                found.append((inside[whole], start, end, self.ends[node[whole]]))
                if end == start + 1:
                    lone[inside[whole]] = False
            unknown = rows[lone[rows]]
            found.append((unknown, start, start + 1, np.full(len(unknown), len(self.pieces))))
        return found


@dataclass
class PieceModel:
    """``probabilities[n, l]`` is that of piece ``n`` in language ``l``; the last row is for unknown characters."""

    languages: list[str]
    pieces: Pieces
    probabilities: np.ndarray

    def _forward(self, parts: list[str], cuts: list) -> np.ndarray:
        """Probability of every beginning of each part, summed over its segmentations."""
        reached = np.zeros((len(parts), max(map(len, parts), default=0) + 1, len(self.languages)))
        reached[:, 0] = 1
        for rows, start, end, numbers in cuts:
            reached[rows, end] += reached[rows, start] * self.probabilities[numbers]
        return reached

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """The log probability of each word in each language, over all its segmentations."""
        parts, owner = _parts(words)
        last = self._forward(parts, self.pieces.cuts(parts))[np.arange(len(parts)), list(map(len, parts))]
        total = np.zeros((len(words), len(self.languages)))
        np.add.at(total, owner, np.log(last))
        return total

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``counts[w, l]`` times in each language."""
        parts, owner = _parts(words)
        cuts = self.pieces.cuts(parts)
        forward = self._forward(parts, cuts)
        lengths = np.array(list(map(len, parts)), np.int64)
        backward = np.zeros_like(forward)
        backward[np.arange(len(parts)), lengths] = counts[owner] / forward[np.arange(len(parts)), lengths]
        expected = np.zeros_like(self.probabilities)
        for rows, start, end, numbers in reversed(cuts):
            through = backward[rows, end] * self.probabilities[numbers]
            backward[rows, start] += through
            np.add.at(expected, numbers, through * forward[rows, start])
        return expected


def _parts(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Words with their start marked, cut into parts of bounded length, and the word of each part."""
    if max(map(len, words), default=0) < PART_CHARS:
        return [WORD_START + word for word in words], np.arange(len(words))
    marked = enumerate(WORD_START + word for word in words)
    cut = [(n, word[at : at + PART_CHARS]) for n, word in marked for at in range(0, len(word), PART_CHARS)]
    return [part for _, part in cut], np.array([n for n, _ in cut], np.int64)


class WordScores(dict):
    """Word -> row of ``table``, which has its log probability in each language."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((0, len(model.languages)))

    def learn(self, texts: list[list[str]]) -> None:
        """Score the words of several texts that are new."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.table = self.table[:0]
        new = sorted((word for word in set().union(*texts) if word not in self), key=len)
        tables = [self.table]
        for at in range(0, len(new), WORDS_AT_ONCE):
            block = new[at : at + WORDS_AT_ONCE]
            self.update(zip(block, range(len(self), len(self) + len(block)), strict=True))
            tables.append(self.model.log_probabilities(block))
        self.table = np.concatenate(tables)

    def predict(self, words: list[str]) -> tuple[str, float]:
        """The likeliest language of learnt words and its probability, given that it is one of the model's."""
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        total = self.table[np.fromiter(map(self.__getitem__, words), np.int64, len(words))].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def predict_texts(texts: list[str | None], scores: WordScores) -> list[tuple[str, float]]:
    """The language and its probability for each text; ``und`` for one without letters."""
    found = []
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        words = [LETTERS.findall((text or "").lower()) for text in texts[at : at + TEXTS_AT_ONCE]]
        scores.learn(words)
        found += map(scores.predict, words)
    return found


def _sample(docs: DataFrame, text_col: str, language_col: str, per_language: int) -> DataFrame:
    """About ``per_language`` different labelled texts of each language, the same ones on every run."""
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(language_col).isNotNull()).select(
        F.col(language_col).alias("language"), F.col(text_col).alias("body")
    )
    # Written down, so that Spark knows how small it is and does not shuffle the texts to join it.
    rates = checkpoint(
        labelled.groupBy("language")
        .agg(F.approx_count_distinct("body").alias("texts"))
        .select("language", F.least(F.lit(1.0), F.lit(float(per_language)) / F.greatest("texts", F.lit(1))).alias("rate"))
    )
    drawn = F.pmod(F.xxhash64("body"), F.lit(1_000_000)) < F.col("rate") * 1_000_000
    return labelled.join(rates, "language").where(drawn).select("language", "body").distinct()


def train(
    docs: DataFrame,
    pieces: list[str],
    text_col: str = "text",
    language_col: str = "lang",
    per_language: int = 1000,
    rounds: int = 2,
) -> PieceModel:
    """Learn piece probabilities from the labelled rows of ``docs``.

    About ``per_language`` different texts of each language are used at most.  Only sums
    by language and piece reach the driver, as many as the vocabulary has
    pieces.  Rows without text or language are ignored.
    """
    letters = F.regexp_replace(F.lower("body"), r"[^\p{L}]+", " ")
    counted = checkpoint(
        _sample(docs, text_col, language_col, per_language)
        .select("language", F.explode(F.split(letters, " ")).alias("word"))
        .where("word != ''")
        .groupBy("language", "word")
        .count()
    )
    languages = sorted(row["language"] for row in counted.select("language").distinct().collect())
    tree = Pieces(pieces)
    model = PieceModel(languages, tree, _shares(np.ones((len(pieces) + 1, len(languages)))))
    for _ in range(rounds if languages else 0):
        expected = counted.mapInPandas(_expectation(model), "language int, piece int, n double")
        counts = np.zeros_like(model.probabilities)
        for row in expected.groupBy("language", "piece").agg(F.sum("n").alias("n")).toLocalIterator():
            counts[row["piece"], row["language"]] = row["n"]
        # Pieces that no language uses only slow the search; their letters are covered by other pieces.
        used = (counts >= LEAST_COUNT).any(axis=1)
        used[-1] = True
        tree = Pieces([piece for piece, kept in zip(tree.pieces, used, strict=False) if kept])
        model = PieceModel(languages, tree, _shares(counts[used] + SMOOTHING))
    return model


def _shares(counts: np.ndarray) -> np.ndarray:
    """Piece probabilities in proportion to their counts, with a fixed one for unknown characters."""
    shares = counts / counts[:-1].sum(axis=0)
    shares[-1] = UNKNOWN
    return shares


def _expectation(model: PieceModel):
    places = {language: place for place, language in enumerate(model.languages)}

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(model.probabilities)
        for batch in batches:
            counts = np.zeros((len(batch), len(places)))
            counts[np.arange(len(batch)), batch["language"].map(places)] = batch["count"]
            for at in range(0, len(batch), WORDS_AT_ONCE):
                block = slice(at, at + WORDS_AT_ONCE)
                total += model.expected_counts(batch["word"].iloc[block].tolist(), counts[block])
        piece, language = np.nonzero(total[:-1])
        yield pd.DataFrame({"language": language, "piece": piece, "n": total[piece, language]})

    return expect


def identify(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score)`` for every row: the likeliest language and its probability.

    A text that is null or has no letter is ``und`` with score 0.  Repeated rows
    each get a row, null ids are kept, other columns are ignored, and an empty
    table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model)
        for batch in batches:
            found = predict_texts(batch["_text"].tolist(), scores)
            yield pd.DataFrame(
                {id_col: batch[id_col], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
            )

    return docs.select(id_col, F.col(text_col).alias("_text")).mapInPandas(
        score, f"`{id_col}` {id_type}, lang_pred string, score double"
    )
