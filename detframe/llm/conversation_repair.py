"""Find faults in conversations and repair their structure with the cheapest edits.

A conversation is sound if it is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  A turn can be blank, repeat an earlier one, or break
off before its last sentence ends.  Turns are kept, given another role or deleted, and
empty turns are inserted, at the least total cost.

Each turn becomes one letter for its role and fault.  In these letter rows, the most
frequent neighbours are replaced by a new symbol again and again (Re-Pair), so that
stretches which many conversations share become one symbol.  Each symbol has a matrix
with the cheapest edits from every state of the structure to every other.  A matrix is
made once, from those of its two parts by min-plus multiplication, and serves all
conversations of a batch.  The edits are ropes that share their parts, so a matrix
takes the same space however long its stretch is.

Order: by turn, nulls first; within a turn by role, then text (of texts alike in their
first 64 characters, by digest).  Turns are handled in parts of at most 512, so a
conversation that holds much of a table is spread over many tasks.  Only its letters,
one a turn, and its edits come together in one row.

Odd rows: a null role or text counts as one space, a null conversation id as an id of
its own.  Equal rows of a turn are repeats of the first.  Very long texts never enter
Python.  A table without rows has no conversations.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detframe.llm.text import WHITE_SPACE
from detframe.session import checkpoint

CHANGE_COST, DELETE_COST = 3, 4
PART_TURNS_BITS = 9
# Letters of turns by role initial: sound, broken off, to be deleted.
ROLES, SOUND, BROKEN, DELETED = "suax", "suax", "SUAX", "1234"
# Edits in the order in which ties are decided: delete, insert a user or an assistant turn, keep,
# make it a user's or an assistant's.
DELETE, INSERT, KEEP, CHANGE = "D", "IJ", "K", "RS"
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# The state that a role leads to from each state, if it may follow there.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}
# Symbols that stand for pairs are made while they are used so often, up to a number; neither changes the result.
MIN_USES, MAX_PAIRS = 4, 256


def _letters(rope) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            yield from node
        else:
            waiting += (node[1], node[0])


def _better(one, other) -> bool:
    """Whether a pair of cost and edits is cheaper than another, or as cheap and first in order."""
    if other is None or one[0] != other[0]:
        return other is None or one[0] < other[0]
    return next((a < b for a, b in zip(_letters(one[1]), _letters(other[1])) if a != b), False)


def _insertions(state: int) -> dict[int, tuple[int, str]]:
    """The states reached from one by inserting as few turns as possible."""
    reached, cost, edits = {state: (0, "")}, 0, ""
    while True:
        role = "a" if state == USER else "u"
        state, cost, edits = FOLLOWS[role][state], cost + CHANGE_COST, edits + INSERT["ua".index(role)]
        if state in reached:
            return reached
        reached[state] = (cost, edits)


def _turn_matrix(letter: str) -> list[list]:
    """For each pair of states the cheapest edits that lead over one turn: insertions, then an edit of the turn."""
    matrix = [[None] * len(STATES) for _ in STATES]
    role, extra = letter.lower(), CHANGE_COST if letter in BROKEN else 0
    for before in STATES:
        for state, (cost, edits) in _insertions(before).items():
            options = [(state, DELETE_COST, DELETE)]
            if letter not in DELETED:
                options += [(FOLLOWS["ua"[n]][state], CHANGE_COST + extra, CHANGE[n]) for n in (0, 1) if state in FOLLOWS["ua"[n]]]
                options += [(FOLLOWS[role][state], extra, KEEP)] if state in FOLLOWS[role] else []
            for after, price, edit in options:
                found = (cost + price, edits + edit)
                if _better(found, matrix[before][after]):
                    matrix[before][after] = found
    return matrix


def _product(row: Sequence, matrix: Sequence[Sequence]) -> list:
    """Min-plus product of a row of pairs of cost and edits with a matrix of them."""
    result = [None] * len(STATES)
    for first, steps in zip(row, matrix, strict=True):
        for after, second in enumerate(steps):
            if first is not None and second is not None:
                found = (first[0] + second[0], (first[1], second[1]))
                if _better(found, result[after]):
                    result[after] = found
    return result


def share_pairs(symbols: np.ndarray, alphabet: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace the most frequent neighbours by new symbols, numbered from ``alphabet`` on; -1 separates rows."""
    pairs = []
    while len(pairs) < MAX_PAIRS and len(symbols) > 1:
        known = alphabet + len(pairs)
        left, right = symbols[:-1], symbols[1:]
        inside = (left >= 0) & (right >= 0)
        uses = np.bincount(left[inside] * known + right[inside], minlength=1)
        best = int(uses.argmax())
        if uses[best] < MIN_USES:
            break
        pair = divmod(best, known)
        places = np.flatnonzero((left == pair[0]) & (right == pair[1]))
        if pair[0] == pair[1]:
            # In a run of one symbol, every other place begins a pair.
            run_start = np.diff(places, prepend=-2) != 1
            places = places[(places - np.maximum.accumulate(np.where(run_start, places, 0))) % 2 == 0]
        symbols = symbols.copy()
        symbols[places] = known
        symbols = np.delete(symbols, places + 1)
        pairs.append(pair)
    return symbols, pairs


def cheapest_edits(rows: Sequence[str]) -> list[tuple[int, str]]:
    """For each row of turn letters the least cost and its edits."""
    alphabet = SOUND + BROKEN + DELETED
    number = np.full(128, -1)
    number[np.frombuffer(alphabet.encode(), np.uint8)] = np.arange(len(alphabet))
    # All turns to be deleted are alike.
    number[np.frombuffer(DELETED.encode(), np.uint8)] = alphabet.index(DELETED[0])
    symbols, pairs = share_pairs(number[np.frombuffer("\n".join(rows).encode(), np.uint8)], len(alphabet))
    matrices = [_turn_matrix(letter) for letter in alphabet]
    for left, right in pairs:
        matrices.append([_product(row, matrices[right]) for row in matrices[left]])
    solved = []
    for row in np.split(symbols, np.flatnonzero(symbols < 0)):
        states = [(0, ""), None, None, None]
        for symbol in row[row >= 0].tolist():
            states = _product(states, matrices[symbol])
        best = None
        for state, found in enumerate(states):
            cost, edits = {START: (0, ""), ASSISTANT: (0, "")}.get(state) or _insertions(state)[ASSISTANT]
            if found is not None and _better(whole := (found[0] + cost, (found[1], edits)), best):
                best = whole
        solved.append((best[0], "".join(_letters(best[1]))))
    return solved


def _cut(edits: str, sizes: Sequence[int]) -> list[str]:
    """Edits in parts that cover so many turns each; insertions at the end go to the last."""
    turns = np.flatnonzero(~np.isin(list(edits), list(INSERT)))
    ends = [0, *(turns[np.cumsum(sizes)[:-1] - 1] + 1).tolist(), len(edits)]
    return [edits[start:end] for start, end in zip(ends, ends[1:])]


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = ["".join(parts) for parts in batch["letters"]]
        different = list(dict.fromkeys(rows))
        solved = dict(zip(different, cheapest_edits(different), strict=True)) if different else {}
        batch["cost"] = [solved[row][0] for row in rows]
        batch["edits"] = [_cut(solved[row][1], [len(part) for part in parts])
                          for row, parts in zip(rows, batch["letters"], strict=True)]
        yield batch


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their place in the order of the whole table, their part and their first fault."""
    # A struct as key also matches null ids.
    rows = turns.select(
        F.struct("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumns({
        "start": F.substring("text", 1, 64), "digest": F.sha2(F.concat_ws("\n", "role", "text"), 256),
        "copy": F.monotonically_increasing_id()})
    order = ["conv", F.asc_nulls_first("turn"), "role", "start", "digest", "copy"]
    placed = checkpoint(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("start", "copy").withColumn(
        "place", F.monotonically_increasing_id()))
    repeated = placed.groupBy("conv", "digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~end.isin(*".!?"), "truncated"))
    return placed.join(repeated.drop("n"), ["conv", "digest"], "left").withColumns({
        "fault": fault, "part": F.shiftright("place", PART_TURNS_BITS)}).drop("digest", "first")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report per conversation and the repaired turns, from rows of conv_id, turn, role and text.

    The report counts ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns and ``illegal`` successions of roles, and gives the ``cost`` and
    the ``audit``, a letter per edit: Keep, Rerole, Delete, Insert.  The repaired turns
    come as ``turns``, arrays of role and text, in the order of ``part``.
    """
    ordered = _ordered_turns(turns)
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin(*"sua"), initial).otherwise("x")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), F.translate(role, ROLES, DELETED))
              .when(F.col("fault") == "truncated", F.translate(role, ROLES, BROKEN)).otherwise(role))
    row = F.struct("place", letter.alias("letter"))
    parts = ordered.groupBy("conv", "part").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(row)), lambda t: t["letter"]), "").alias("letters"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")))
    listed = parts.groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("part", "letters"))).alias("parts"),
        *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated"))).withColumns(
        {"letters": F.col("parts.letters"), "parts": F.col("parts.part")})
    solved = checkpoint(listed.mapInPandas(
        _solve, f"{', '.join(f'{name} {kind}' for name, kind in listed.dtypes)}, cost long, edits array<string>"))

    roles = F.translate(F.array_join("letters", ""), BROKEN + DELETED, ROLES + ROLES)
    legal = F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    spans = ordered.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = solved.join(spans, "conv").select(
        "conv.conv_id", "gaps", "blank", "duplicate", "truncated",
        (F.length(roles) - 1 - legal).cast("long").alias("illegal"), "cost",
        F.translate(F.array_join("edits", ""), INSERT[1] + CHANGE[1], INSERT[0] + CHANGE[0]).alias("audit"))

    edits = solved.select("conv", F.explode(F.arrays_zip("parts", "edits")).alias("e")).select(
        "conv", F.col("e.parts").alias("part"), F.col("e.edits").alias("edits"))
    texts = ordered.groupBy("conv", "part").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    steps = F.regexp_extract_all("edits", F.lit(f"[{INSERT}]*[^{INSERT}]|[{INSERT}]+$"), F.lit(0))
    repaired = F.flatten(F.zip_with("turns", steps, _edited))
    return report, texts.join(edits, ["conv", "part"]).select("conv.conv_id", "part", repaired.alias("turns"))


def _edited(turn, step):
    """The turns that a turn and the insertions before it become."""
    def said(role, text):
        return F.struct(role.alias("role"), text.alias("text"))

    user, assistant, empty = F.lit("user"), F.lit("assistant"), F.lit("")
    results = F.transform(F.split(step, ""), lambda edit: (
        F.when(edit == INSERT[0], said(user, empty)).when(edit == INSERT[1], said(assistant, empty))
        .when(edit == KEEP, said(turn["role"], turn["text"]))
        .when(edit == CHANGE[0], said(user, turn["text"])).when(edit == CHANGE[1], said(assistant, turn["text"]))))
    return F.filter(results, lambda result: result.isNotNull())
