"""Allow or block URLs by glob rules on host and path, all rules in one pass.

A rule is a text such as ``example.org/es/``: it fits that host and its subdomains
if the URL's path starts with the rule's path.  ``*`` stands for any characters
but a slash, ``**`` for any characters.  Of the rules that fit, the longest decides;
of equally long ones a blocking rule, then the first by code points.

All rules are packed into one bit-parallel automaton (Shift-And with gaps).  Each
rule owns a run of bits in a row of 64-bit words, one bit per matched prefix of the
rule.  One shift and two table look-ups move every rule over the next byte of a URL,
and numpy does so for a block of URLs at once.  Rules lie in order of precedence, so
the lowest accepting bit names the rule that decides.

Odd rows: a null URL or one without ``://`` has an empty host and path, and no rule
fits it.  Very long URLs are read as far as a rule can still change its mind, which
for rules without ``**`` in their text is the length of the longest rule.  Repeated
rows are judged each.  An empty table gives an empty result.  Columns of the input
named ``host``, ``path``, ``rule`` or ``verdict`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detframe.llm.text import ascii_lower

ALLOW, BLOCK = "allow", "block"
WORD_BITS = 64
# Words of automaton state held at once; it bounds a task's memory whatever the number of rules.
STATE_WORDS = 1 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host behind the first ``://``, and the path up to a query or fragment."""
    scheme_end = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(scheme_end > 0, F.substring(url, scheme_end + 3, F.length(url))).otherwise("")
    return ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def by_precedence(rules: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """Rules ``(verdict, text)`` with those that decide over others first."""
    unknown = {verdict for verdict, _ in rules} - {ALLOW, BLOCK}
    if unknown:
        raise ValueError(f"verdicts are {ALLOW} or {BLOCK}, not {sorted(unknown)}")
    return sorted(set(rules), key=lambda rule: (-len(rule[1]), rule[0] != BLOCK, rule[1]))


def site_glob(rule: str) -> str:
    """The glob over ``.host/path`` that a rule stands for."""
    return f"*.{rule}**"


class GlobAutomaton:
    """Finds for each text the first of several globs that matches it as a whole."""

    def __init__(self, globs: Sequence[str]):
        steps, stays, owners, first, last = [], [], [], [], []
        for number, glob in enumerate(globs):
            first.append(len(steps))
            steps.append(None)
            stays.append("")
            for part in glob.replace("**", "\0").encode():
                if part == 0 or stays[-1] == "any" and part == ord("*"):
                    stays[-1] = "any"
                elif part == ord("*"):
                    stays[-1] = "segment"
                else:
                    steps.append(part)
                    stays.append("")
            last.append(len(steps) - 1)
            owners += [number] * (len(steps) - len(owners))
        self.words = -(-len(steps) // WORD_BITS) or 1
        bits = self.words * WORD_BITS
        step, stay = np.zeros((256, bits), bool), np.zeros((256, bits), bool)
        for bit, (byte, gap) in enumerate(zip(steps, stays, strict=True)):
            if byte is not None:
                step[byte, bit] = True
            if gap:
                stay[:, bit] = True
                stay[ord("/"), bit] = gap == "any"
        self.step, self.stay = self._packed(step), self._packed(stay)
        self.start, self.accept = self._marked(bits, first), self._marked(bits, last)
        # States that accept and never leave: once no other is active, the rest of a text changes nothing.
        self.settled = self.accept & np.bitwise_and.reduce(self.stay, axis=0)
        self.owner = np.array(owners + [-1] * (bits - len(owners)), np.int32)

    @staticmethod
    def _packed(flags: np.ndarray) -> np.ndarray:
        return np.packbits(flags, axis=-1, bitorder="little").view("<u8")

    def _marked(self, bits: int, positions: list[int]) -> np.ndarray:
        flags = np.zeros(bits, bool)
        flags[positions] = True
        return self._packed(flags)

    def first_matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Per text the number of the first glob that matches, or -1."""
        block = max(1, STATE_WORDS // self.words)
        found = [self._match_block(texts[at:at + block]) for at in range(0, len(texts), block)]
        return np.concatenate(found) if found else np.empty(0, np.int32)

    def _match_block(self, texts: Sequence[bytes]) -> np.ndarray:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(texts), np.uint8)
        active = np.tile(self.start, (len(texts), 1))
        running, position = np.arange(len(texts)), 0
        while True:
            undecided = (active[running] & ~self.settled).any(axis=1)
            running = running[undecided & (lengths[running] > position)]
            if not len(running):
                break
            now, letter = active[running], letters[starts[running] + position]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(WORD_BITS - 1)
            active[running] = (moved & self.step[letter]) | (now & self.stay[letter])
            position += 1
        accepted = active & self.accept
        word = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), word]
        lowest = np.log2(np.maximum(bits & (~bits + np.uint64(1)), 1)).astype(np.int64)
        return np.where(bits != 0, self.owner[word * WORD_BITS + lowest], -1)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url",
               default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that decides (or null) and the ``verdict`` to every row.

    ``rules`` are pairs of ``allow`` or ``block`` and a rule text.  A URL that no
    rule fits gets the ``default`` verdict.
    """
    ordered = by_precedence(rules)

    @F.pandas_udf("int")
    def deciding(sites: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = GlobAutomaton([site_glob(text) for _, text in ordered])
        for batch in sites:
            yield pd.Series(automaton.first_matches([site.encode("utf-8", "replace") for site in batch]))

    host, path = host_and_path(F.col(url_col))
    judged = pages.withColumns({"host": host, "path": path})
    number = deciding(F.concat(F.lit("."), "host", "path"))
    # A rule before the first stands for none.
    names = F.array(F.lit(None).cast("string"), *(F.lit(text) for _, text in ordered))
    verdicts = F.array(F.lit(default), *(F.lit(verdict) for verdict, _ in ordered))
    return judged.withColumn("rule", number + 1).withColumns(
        {"verdict": F.get(verdicts, F.col("rule")), "rule": F.get(names, F.col("rule"))})
