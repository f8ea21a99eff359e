"""Toxicity scores from a subsequence kernel, Nyström landmarks and a support vector machine.

The kernel compares strings by the three-letter subsequences they share.  A
subsequence with gaps counts less with each character it skips, so an insult
with inserted characters stays close to its plain form.

Landmarks are the word beginnings, and whole words of two and three letters, that
set toxic texts apart from clean ones in the labelled sample.  A document is described by how densely its words resemble
each landmark, mapped through the landmarks' own kernel matrix (the Nyström
approximation).  A linear support vector machine separates the two classes, and
a logistic curve turns its margin into a probability.

Tasks keep the similarities of the words they have seen, so each distinct word
is compared once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detframe.session import checkpoint

DECAY = 0.8
# A three-letter subsequence spans at most this many characters.
SPAN = 6
# Words less similar to a landmark than this do not count for it.
LEAST_SIMILAR = 0.55
# Longer words are compared in overlapping pieces; each beginning of a word with up to half as many letters is whole in one.
PIECE_CHARS = 16
REMEMBERED_WORDS = 500_000
WORDS_AT_ONCE = 10_000
TEXTS_AT_ONCE = 500
NOT_LETTERS = re.compile(r"[\W\d_]+")
SPELLED_OUT = re.compile(r"(?<!\S)(?:[^\W\d_] ){2,}[^\W\d_](?!\S)")
STEM_CHARS = (4, 5, 6, 7, 8)
# Shorter landmarks are whole words, since many other words begin like them or differ by a letter.
SHORTEST_WORD = 2


def split_words(text: str | None) -> list[str]:
    """Lower-case words between white space; letters spelled out one by one are one word."""
    return SPELLED_OUT.sub(lambda found: found.group().replace(" ", ""), (text or "").lower()).split()


def subsequences(word: str) -> dict[str, float]:
    """Weight of every three-letter subsequence of a word, whose start is marked by ``^``."""
    marked = "^" + word
    weights: dict[str, float] = defaultdict(float)
    for i, first in enumerate(marked):
        for j in range(i + 1, min(i + SPAN - 1, len(marked))):
            for k in range(j + 1, min(i + SPAN, len(marked))):
                weights[first + marked[j] + marked[k]] += DECAY ** (k - i + 1)
    return weights


class Landmarks:
    """Similarity of words to landmark strings, for many words at once."""

    def __init__(self, strings: list[str]):
        self.strings = strings
        self.whole_words = {string: place for place, string in enumerate(strings) if len(string) < STEM_CHARS[0]}
        maps = [{} if string in self.whole_words else subsequences(string) for string in self.strings]
        letters = sorted({letter for found in maps for triple in found for letter in triple})
        codes = {letter: code for code, letter in enumerate(letters, 1)}
        # The last entry is for all characters beyond those of the landmarks.
        self.code_of = np.zeros(max(map(ord, letters), default=0) + 2, np.int64)
        self.code_of[[*map(ord, letters)]] = [*codes.values()]
        size = len(letters) + 1
        triples = sorted({triple for found in maps for triple in found})
        self.row_of = np.zeros(size**3, np.int32)
        self.weights = np.zeros((len(triples) + 1, len(self.strings)), np.float32)
        for row, triple in enumerate(triples, 1):
            a, b, c = (codes[letter] for letter in triple)
            self.row_of[(a * size + b) * size + c] = row
            for column, found in enumerate(maps):
                if triple in found:
                    self.weights[row, column] = found[triple] / sum(w * w for w in found.values())
        self.largest = self.weights.max(axis=1, initial=0.0)
        self.size = size

    def similarities(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words with any landmark above the least similarity, and their activations from 0 to 1.

        Marks and digits inside words are ignored.  A long word is as similar as its
        most similar piece, so that its length alone makes it resemble nothing.
        """
        words = [word if word.isalpha() else NOT_LETTERS.sub("", word) for word in words]
        active = np.zeros((len(words), len(self.strings)), np.float32)
        pieces: dict[str, list[int]] = defaultdict(list)
        for place, word in enumerate(words):
            marked = "^" + word
            for at in range(0, max(1, len(word) - PIECE_CHARS // 2), PIECE_CHARS // 2):
                pieces[marked[at : at + PIECE_CHARS + 1]].append(place)
        distinct = list(pieces)
        for at in range(0, len(distinct), WORDS_AT_ONCE):
            near, found = self._compare(distinct[at : at + WORDS_AT_ONCE])
            for i, row in zip(near, found, strict=True):
                places = list(set(pieces[distinct[at + i]]))
                active[places] = np.maximum(active[places], row)
        for place, word in enumerate(words):
            if word in self.whole_words:
                active[place, self.whole_words[word]] = 1
        some = np.flatnonzero(active.any(axis=1))
        return some, active[some]

    def _compare(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``similarities`` of short strings, which have their ``^`` where a word starts."""
        padded = ("\0" * SPAN).join(words) + "\0" * SPAN
        points = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32)
        code = self.code_of[np.minimum(points, len(self.code_of) - 1)]
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + SPAN
        word_of = np.repeat(np.arange(len(words)), lengths)
        starts = np.flatnonzero(code)
        starts = starts[starts < len(code) - SPAN]
        parts = []
        bound = np.zeros(len(words))
        for j in range(1, SPAN - 1):
            pairs = starts[code[starts + j] > 0]
            first_two = (code[pairs] * self.size + code[pairs + j]) * self.size
            for k in range(j + 1, SPAN):
                third = code[pairs + k]
                row = self.row_of[first_two + third]
                hit = np.flatnonzero((row > 0) & (third > 0))
                word, row, weight = word_of[pairs[hit]], row[hit], DECAY ** (k + 1)
                parts.append((word, row, weight))
                bound += np.bincount(word, self.largest[row] * weight, len(words))
        # No landmark can be closer than the bound, so most words are settled here.
        near = np.flatnonzero(bound > LEAST_SIMILAR)
        place = np.full(len(words), -1)
        place[near] = np.arange(len(near))
        cells, worth = [], []
        for word, row, weight in parts:
            kept = place[word] >= 0
            cells.append(place[word[kept]] * len(self.weights) + row[kept])
            worth.append(np.full(len(cells[-1]), weight))
        shared = np.bincount(np.concatenate(cells), np.concatenate(worth), len(near) * len(self.weights))
        total = shared.reshape(len(near), len(self.weights)).astype(np.float32) @ self.weights
        active = (np.minimum(total, 1.0) - LEAST_SIMILAR).clip(0) / (1 - LEAST_SIMILAR)
        some = active.any(axis=1)
        return near[some], active[some]


class WordActivations(dict):
    """Word -> row of ``table``; row 0 is for words that resemble no landmark."""

    def __init__(self, landmarks: Landmarks):
        super().__init__()
        self.landmarks = landmarks
        self._start()

    def _start(self) -> None:
        self.clear()
        self.table = np.zeros((1, len(self.landmarks.strings)), np.float32)

    def learn(self, texts: list[list[str]]) -> None:
        """Compare the new words of several texts with the landmarks."""
        if len(self) > REMEMBERED_WORDS:
            self._start()
        new = [word for word in set().union(*texts) if word not in self]
        for at in range(0, len(new), WORDS_AT_ONCE):
            block = new[at : at + WORDS_AT_ONCE]
            near, active = self.landmarks.similarities(block)
            self.update(dict.fromkeys(block, 0))
            self.update(zip((block[i] for i in near), range(len(self.table), len(self.table) + len(near)), strict=True))
            self.table = np.concatenate([self.table, active])

    def densities(self, words: list[str]) -> np.ndarray:
        """How many words in a hundred resemble each landmark, on a logarithmic scale."""
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return np.log1p(100 * self.table[rows[rows > 0]].sum(axis=0) / (len(words) + 10))


def _features(batches: Iterator[pd.DataFrame], landmarks: Landmarks, finish) -> Iterator[pd.DataFrame]:
    known = WordActivations(landmarks)
    for batch in batches:
        found = []
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            texts = [split_words(text) for text in batch["_text"].iloc[at : at + TEXTS_AT_ONCE]]
            known.learn(texts)
            found += [known.densities(words) for words in texts]
        yield finish(batch, np.array(found).reshape(len(batch), len(landmarks.strings)))


@dataclass
class ToxicityModel:
    """Landmarks, their Nyström map, the separating direction and the logistic curve of its margin."""

    landmarks: Landmarks
    nystroem: np.ndarray
    direction: np.ndarray
    slope: float
    offset: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        margin = (features @ self.nystroem) @ self.direction[:-1] + self.direction[-1]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500)))


def nystroem_map(strings: list[str], landmarks: Landmarks) -> np.ndarray:
    """The inverse square root of the landmarks' kernel matrix."""
    kernel = np.eye(len(strings))
    near, active = landmarks.similarities(strings)
    kernel[near] = np.maximum(kernel[near], active)
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    return vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.1))) @ vectors.T


def fit_margin(
    features: np.ndarray, label: np.ndarray, stands_for: np.ndarray, cost: float = 1.0, rounds: int = 30
) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss, by Newton steps.

    Each row counts as often as the number of texts that it stands for.
    """
    x = np.column_stack([features, np.ones(len(features))])
    y = np.where(label > 0, 1.0, -1.0)
    weight = np.zeros(x.shape[1])
    penalty = np.eye(x.shape[1])
    penalty[-1, -1] = 1e-6
    for _ in range(rounds):
        inside = y * (x @ weight) < 1
        counted = cost * x[inside].T * stands_for[inside]
        step = np.linalg.solve(penalty + counted @ x[inside], counted @ y[inside])
        if np.allclose(step, weight, atol=1e-8):
            break
        weight = step
    return weight


def fit_curve(margin: np.ndarray, label: np.ndarray, stands_for: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best turns margins into probabilities."""
    x = np.column_stack([margin, np.ones(len(margin))])
    toxic, clean = stands_for @ label, stands_for @ (1 - label)
    target = np.where(label > 0, (toxic + 1) / (toxic + 2), 1 / (clean + 2))
    weight = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        curvature = (x * (stands_for * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, x.T @ (stands_for * (p - target)) + 1e-3 * (weight - [1.0, 0.0]))
        weight = weight - step
    return float(weight[0]), float(weight[1])


def choose_landmarks(sample: DataFrame, most: int) -> list[str]:
    """Word beginnings and short words that far more toxic than clean texts of the sample have, the most telling first."""
    letters = F.split(F.regexp_replace(F.lower("body"), r"[^\p{L}]+", " "), " ")
    words = sample.select("id", "label", F.explode(F.array_distinct(letters)).alias("word")).where(
        F.char_length("word") >= SHORTEST_WORD
    )
    short = F.when(F.char_length("word") < STEM_CHARS[0], F.col("word"))
    stems = F.explode(F.array(short, *(F.when(F.char_length("word") >= n, F.substring("word", 1, n)) for n in STEM_CHARS)))
    counts = (
        words.select("id", "label", stems.alias("stem"))
        .where("stem is not null")
        .distinct()
        .groupBy("stem")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    totals = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    if not totals["toxic"] or not totals["clean"]:
        return []
    share = F.col("toxic") / totals["toxic"]
    clean_share = F.col("clean") / totals["clean"]
    contrast = (share - clean_share) / F.sqrt(share + clean_share)
    best = counts.where("toxic >= 3").select("stem", contrast.alias("contrast")).where("contrast > 0")
    chosen: list[str] = []
    for row in best.orderBy(F.desc("contrast"), F.desc(F.char_length("stem")), "stem").limit(20 * most).collect():
        stems_only = [kept for kept in chosen if min(len(kept), len(row["stem"])) >= STEM_CHARS[0]]
        if not any(row["stem"].startswith(kept) or kept.startswith(row["stem"]) for kept in stems_only):
            chosen.append(row["stem"])
    return chosen[:most]


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_class: int = 4000,
    most_landmarks: int = 64,
) -> ToxicityModel:
    """Fit the model on about ``per_class`` labelled texts of either class, or all if there are fewer.

    ``labels`` has ``(id_col, label_col)`` with 1 for toxic and 0 for clean.
    Sampled texts are weighted by their class's sampling rate, so that a probability
    means the same at every table size.
    Texts without a label and labels without a text are ignored.  The driver
    gets the landmarks and one short row of features per sampled text.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    clean_rate, toxic_rate = (min(1.0, per_class / max(1, sizes.get(label, 0))) for label in (0, 1))
    rate = F.when(F.col("label") == 1, toxic_rate).otherwise(clean_rate)
    drawn = known.where(F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1_000_000)) < rate * 1_000_000)
    drawn = checkpoint(drawn.dropDuplicates(["id"]))
    sample = checkpoint(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).where("body is not null").join(drawn, "id")
    )
    landmarks = Landmarks(choose_landmarks(sample, most_landmarks))

    def with_label(batch: pd.DataFrame, features: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"label": batch["label"], "features": list(features.astype(float))})

    rows = (
        sample.select("label", F.col("body").alias("_text"))
        .mapInPandas(partial(_features, landmarks=landmarks, finish=with_label), "label int, features array<double>")
        .toPandas()
    )
    label = rows["label"].to_numpy(dtype=float)
    features = np.array(rows["features"].tolist()).reshape(len(rows), len(landmarks.strings))
    mapping = nystroem_map(landmarks.strings, landmarks)
    if label.min(initial=1) == label.max(initial=0):  # one class only, so its share is all there is to learn
        share = float(np.clip(label.mean() if len(label) else 0.5, 0.01, 0.99))
        return ToxicityModel(landmarks, mapping, np.zeros(len(mapping) + 1), 0.0, float(np.log(share / (1 - share))))
    stands_for = 1 / np.where(label > 0, toxic_rate, clean_rate)
    direction = fit_margin(features @ mapping, label, stands_for)
    slope, offset = fit_curve((features @ mapping) @ direction[:-1] + direction[-1], label, stands_for)
    return ToxicityModel(landmarks, mapping, direction, slope, offset)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row: the probability, from its text alone, that it is toxic.

    Null and empty texts get the score of a text that resembles no landmark.
    Repeated rows each get a row, null ids are kept, other columns are ignored,
    and an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def with_score(batch: pd.DataFrame, features: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({id_col: batch[id_col], "score": model.probabilities(features)})

    return docs.select(id_col, F.col(text_col).alias("_text")).mapInPandas(
        partial(_features, landmarks=model.landmarks, finish=with_score), f"`{id_col}` {id_type}, score double"
    )
