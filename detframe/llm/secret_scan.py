"""Secret scan with a random forest that removes false positives.

Candidates are long strings that mix letters and digits, values assigned to names
such as ``password``, quoted or not, passwords in connection strings and whole blocks of
private keys.  Most such strings are no secrets: digests, ids, file names,
placeholders, plain words.  A random forest tells them apart by length, character
transitions, how much of the string dictionary words cover, the path of the file, the
neighbouring words and the marks that issuers put on their tokens.  It is trained on
labelled findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detframe.session import checkpoint, fresh_dir

# Names whose values are candidates whatever they look like.
SECRET_NAMES = r"(?:passw(?:or)?d|pwd|secret|token|api[_-]?key)"
ASSIGNED = rf"""{SECRET_NAMES} ["']? [ \t]{{0,20}} (?:=>|:=|[=:]) [ \t]{{0,20}}"""
CANDIDATE = re.compile(
    rf"""(?P<block>-----BEGIN[ ](?:[A-Z0-9]{{1,20}}[ ]){{0,3}}PRIVATE[ ]KEY(?:[ ]BLOCK)?----- (?:[^-]|-(?!----))+
                   (?:-----END[ ][A-Z0-9 ]{{1,80}}-----)?)
      | (?: :// [^\s:/@"']{{0,100}} | (?<![\w.+/:-]) [\w.+-]{{1,100}}+ ) : (?P<login>[^\s"'/@][^\s"'/]{{0,200}}) @ (?=[\w\[])
      | {ASSIGNED} (?: "(?P<double>[^"\n]{{4,}})" | '(?P<single>[^'\n]{{4,}})'
                     | ["']? (?P<plain>(?:(?![;&,][ ]?\w{{1,30}}[ ]?= | [.,;)}}\]]{{0,4}}(?:\s|\Z)) [^\s"']){{4,}}) )
      | (?<![A-Za-z0-9+/_.-]) (?=[A-Za-z+/_.-]*\d) (?=[\d+/_.-]*[A-Za-z]) (?![\w.-]{{0,100}}?{ASSIGNED})
        (?P<mixed>[A-Za-z0-9+/_.-]{{16,}}={{0,2}})""",
    re.VERBOSE | re.IGNORECASE,
)
MAY_HOLD_SOME = re.compile(rf"[\d@]|{SECRET_NAMES}", re.IGNORECASE)
CLASSES = (("lower", str.islower), ("upper", str.isupper), ("digit", str.isdigit))
# Words beside a candidate or in its path that speak for or against a secret.
SECRET_WORDS = re.compile(r"token|secret|passw|key|auth|credential|bearer|private", re.IGNORECASE)
DIGEST_WORDS = re.compile(r"sha|md5|commit|digest|hash|checksum|etag|integrity|uuid|revision|version|file|url", re.IGNORECASE)
PLACEHOLDER_WORDS = re.compile(r"example|your|sample|dummy|placeholder|xxxx|changeme", re.IGNORECASE)
HARMLESS_PATHS = re.compile(r"test|doc|example|readme|\.lock|fixture|vendor", re.IGNORECASE)
# How keys and tokens of well-known issuers begin.
ISSUER_MARKS = re.compile(r"-----BEGIN|gh[opsur]_|github_pat_|glpat-|sk[-_]|xox[abprs]-|AKIA|AIza|eyJ")
NEIGHBOUR_CHARS = 40
FEATURES = (
    "length",
    "transitions",
    "digits",
    "uppers",
    "symbols",
    "distinct",
    "dictionary",
    "hexadecimal",
    "harmless_path",
    "secret_word",
    "digest_word",
    "placeholder",
    "assigned",
    "login",
    "issuer_mark",
)


def dictionary_coverage(candidate: str, dictionary: frozenset[str], shortest: int = 4, longest: int = 12) -> float:
    """Share of the characters inside dictionary words, taking the longest word at each place."""
    lowered, at, covered = candidate.lower(), 0, 0
    while at < len(lowered):
        for size in range(min(longest, len(lowered) - at), shortest - 1, -1):
            if lowered[at : at + size] in dictionary:
                covered, at = covered + size, at + size
                break
        else:
            at += 1
    return covered / max(1, len(lowered))


def describe(candidate: str, before: str, after: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """The numbers named in ``FEATURES``."""
    size = max(1, len(candidate))
    kinds = [next((name for name, fits in CLASSES if fits(c)), "symbol") for c in candidate]
    return [
        float(len(candidate)),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / size,
        kinds.count("digit") / size,
        kinds.count("upper") / size,
        kinds.count("symbol") / size,
        len(set(candidate)) / min(size, 64),
        dictionary_coverage(candidate, dictionary),
        float(re.fullmatch(r"[0-9a-fA-F]+", candidate) is not None),
        float(HARMLESS_PATHS.search(path) is not None),
        float(SECRET_WORDS.search(before) is not None),
        float(DIGEST_WORDS.search(before) is not None or DIGEST_WORDS.search(after) is not None),
        float(PLACEHOLDER_WORDS.search(candidate) is not None),
        float(re.search(r"[=:]\s*[\"']?$", before) is not None),
        float(after.startswith("@") and re.search(r"://[^\s/@]*$", before) is not None),
        float(ISSUER_MARKS.match(candidate) is not None),
    ]


def candidates(
    docs: DataFrame, dictionary: frozenset[str], id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None
) -> DataFrame:
    """``(id_col, start, end, candidate, features)``: every string that could be a secret."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, path in zip(batch[id_col], batch["_text"], batch["_path"], strict=True):
                if not text or not MAY_HOLD_SOME.search(text):
                    continue
                for found in CANDIDATE.finditer(text):
                    start, end = found.span(found.lastgroup)
                    before = text[max(0, start - NEIGHBOUR_CHARS) : start]
                    after = text[end : end + NEIGHBOUR_CHARS]
                    features = describe(text[start:end], before, after, path or "", dictionary)
                    rows.append((key, start, end, text[start:end], features))
            yield pd.DataFrame(rows, columns=[id_col, "start", "end", "candidate", "features"])

    path = F.col(path_col).cast("string") if path_col else F.lit("")
    return docs.select(id_col, F.col(text_col).alias("_text"), path.alias("_path")).mapInPandas(
        find, f"`{id_col}` {id_type}, start int, end int, candidate string, features array<double>"
    )


def train(
    findings: DataFrame,
    dictionary: frozenset[str],
    text_col: str = "text",
    path_col: str | None = "path",
    label_col: str = "is_secret",
    trees: int = 40,
    depth: int = 8,
) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings: texts around one candidate each, with 1 for a real secret, else 0.

    The forest is saved and read back.  As fitted it holds its training summary and
    with it the session, which cannot be sent to tasks once a job has observed metrics.
    """
    labelled = candidates(findings.where(F.col(label_col).isNotNull()), dictionary, label_col, text_col, path_col)
    # Written down, since the forest reads its rows once for every level.
    rows = checkpoint(
        labelled.select(F.col(label_col).cast("double").alias("label"), array_to_vector("features").alias("vector"))
    )
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=trees, maxDepth=depth, seed=7)
    path = f"{fresh_dir(findings.sparkSession, 'secret_forest')}/model"
    forest.fit(rows).write().save(path)
    return RandomForestClassificationModel.load(path)


def find_secrets(
    docs: DataFrame,
    forest: RandomForestClassificationModel,
    dictionary: frozenset[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
    least_score: float = 0.5,
) -> DataFrame:
    """``(id_col, start, end, secret, score)``: the candidates that the forest takes for secrets.

    ``start`` and ``end`` are character positions in the text.  Null and empty
    texts have none; repeated rows each list theirs; other columns are ignored;
    an empty table gives an empty result.
    """
    found = candidates(docs, dictionary, id_col, text_col, path_col).withColumn("vector", array_to_vector("features"))
    scored = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= least_score).select(
        id_col, "start", "end", F.col("candidate").alias("secret"), "score"
    )
