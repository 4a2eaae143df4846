"""Repair of chat transcripts: the cheapest edits that leave an optional system turn and then user and assistant in turn.

A row's role and its first fault make one of nine symbols.  Each symbol has a min-plus matrix: what it costs at least to get from one
state of the transcript (nothing yet, after the system, after the user, after the assistant) to another by inserting turns and then
keeping, re-roling or deleting the row.  Re-Pair joins frequent neighbours of all transcripts into rules, until every transcript is
one symbol.  A rule's matrix is the product of its two parts, computed once and shared by all transcripts; beside each cost it notes
the state between the parts.  Those notes form a rope, which spells the edits when read from the top.

Edits are spelled D (delete), I (insert), K (keep) and R (re-role).  Among equally cheap repairs the one spelled first in ASCII order is
taken.  No comparison needs the spelled texts: spellings of the same rows never begin one another, so the order of two joined
spellings is that of their first parts, or else of their second ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import map_batches

NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
SYSTEM, USER, ASSISTANT, OTHER = range(4)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Rules that a worker keeps before it starts a new grammar.
REMEMBERED_RULES = 200_000

_SPACE = " \t\n\x0b\x0c\r"
_MUST_GO = 8
_SYMBOLS = 9
_NEVER = 1 << 28
#: The states: 0 before the first turn, then after a turn of the system, the user or the assistant; where each role leads.
_STATES = range(4)
_NEXT = {SYSTEM: {0: 1}, USER: {0: 2, 1: 2, 3: 2}, ASSISTANT: {2: 3}}
#: The turns that complete a transcript from each state.
_ENDINGS = ["", "II", "I", ""]


def _row_edits(symbol: int, state: int) -> Iterator[tuple[int, str, int]]:
    """Cost, spelling and new state of everything that can be done at one row: up to two inserted turns, then its own edit."""
    role, truncated = divmod(symbol, 2)
    for inserted in range(3):
        cost, spelled = inserted * INSERT_COST, "I" * inserted
        yield cost + DELETE_COST, spelled + "D", state
        if symbol != _MUST_GO:
            cost += truncated * TRUNCATED_COST
            if state in _NEXT.get(role, {}):
                yield cost, spelled + "K", _NEXT[role][state]
            yield cost + REROLE_COST, spelled + "R", 3 if state == 2 else 2
        state = 3 if state == 2 else 2


def _ranks(order: np.ndarray) -> np.ndarray:
    return np.argsort(np.argsort(order, axis=-1, kind="stable"), axis=-1).astype(np.int8)


class Grammar:
    """Re-Pair rules over row symbols, with the transfer matrix and rope of each."""

    def __init__(self):
        best = {}
        for symbol, state in product(range(_SYMBOLS), _STATES):
            for cost, spelled, end in _row_edits(symbol, state):
                key = symbol, state, end
                best[key] = min(best.get(key, (cost, spelled)), (cost, spelled))
        self.spelled = {key: spelled for key, (_, spelled) in best.items()}
        shape = _SYMBOLS, len(_STATES), len(_STATES)
        self.cost = np.full(shape, _NEVER, np.int64)
        for key, (cost, _) in best.items():
            self.cost[key] = cost
        self.order = np.zeros(shape, np.int8)
        for symbol, state in product(range(_SYMBOLS), _STATES):
            names = [self.spelled.get((symbol, state, end), "~") for end in _STATES]
            self.order[symbol, state] = [sorted(names).index(name) for name in names]
        self.between = np.zeros(shape, np.int8)
        self.parts = np.zeros((_SYMBOLS, 2), np.int64)
        self.rules: dict[int, int] = {}
        self.repairs: dict[bytes, tuple[int, str]] = {}

    def _join(self, pairs: np.ndarray) -> np.ndarray:
        """The symbols of some pairs (left << 32 | right), adding rules for new ones."""
        new = [pair for pair in pairs.tolist() if pair not in self.rules]
        if new:
            self.rules.update(zip(new, range(len(self.parts), len(self.parts) + len(new)), strict=True))
            left, right = np.array(new) >> 32, np.array(new) & 0xFFFFFFFF
            costs = self.cost[left][:, :, :, None] + self.cost[right][:, None, :, :]
            between = np.argmin(costs * 4 + self.order[left][:, :, :, None], axis=2)
            rule, start, end = np.ogrid[: len(new), :4, :4]
            self.cost = np.concatenate([self.cost, np.minimum(costs[rule, start, between, end], _NEVER)])
            first, second = self.order[left[:, None, None], start, between], self.order[right[:, None, None], between, end]
            self.order = np.concatenate([self.order, _ranks(first * 4 + second)])
            self.between = np.concatenate([self.between, between.astype(np.int8)])
            self.parts = np.concatenate([self.parts, np.stack([left, right], axis=1)])
        return np.array([self.rules[pair] for pair in pairs.tolist()], np.int64)

    def compress(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Join neighbours of the same owner until each owner, in order, has one symbol: pairs found twice or more first, and the
        most frequent of overlapping ones."""
        while True:
            same = np.flatnonzero(owner[1:] == owner[:-1])
            if not len(same):
                return symbols
            pairs, which, counts = np.unique(symbols[same] << 32 | symbols[same + 1], return_inverse=True, return_counts=True)
            rank = np.empty(len(pairs), np.int64)
            rank[np.argsort(-counts, kind="stable")] = np.arange(len(pairs))
            if counts.max() > 1:
                rank[counts == 1] = len(pairs)
            place = np.full(len(symbols) + 1, len(pairs))
            place[same + 1] = rank[which]
            here = place[1:-1]
            at = np.arange(len(here))
            run = np.maximum.accumulate(np.where(here != place[:-2], at, 0))
            taken = np.flatnonzero((here < len(pairs)) & (here <= place[:-2]) & (here <= place[2:]) & ((at - run) % 2 == 0))
            chosen, which = np.unique(symbols[taken] << 32 | symbols[taken + 1], return_inverse=True)
            symbols = symbols.copy()
            symbols[taken] = self._join(chosen)[which]
            kept = np.ones(len(symbols), bool)
            kept[taken + 1] = False
            symbols, owner = symbols[kept], owner[kept]

    def repair(self, transcripts: list[bytes]) -> list[tuple[int, str]]:
        """The least cost and the edits of each transcript, given as one byte for each row's symbol; none may be empty."""
        if len(self.parts) > REMEMBERED_RULES:
            self.__init__()
        new = [t for t in dict.fromkeys(transcripts) if t not in self.repairs]
        if new:
            owner = np.repeat(np.arange(len(new)), [len(t) for t in new])
            tops = self.compress(np.frombuffer(b"".join(new), np.uint8).astype(np.int64), owner)
            totals = (self.cost[tops, 0] + [INSERT_COST * len(e) for e in _ENDINGS]) * 4 + self.order[tops, 0]
            for transcript, top, end, total in zip(new, tops.tolist(), totals.argmin(axis=1).tolist(), totals.min(axis=1).tolist(), strict=True):
                self.repairs[transcript] = total // 4, self._read(top, end) + _ENDINGS[end]
        return [self.repairs[t] for t in transcripts]

    def _read(self, top: int, end: int) -> str:
        spelled, open_parts = [], [(top, 0, end)]
        while open_parts:
            symbol, start, end = open_parts.pop()
            if symbol < _SYMBOLS:
                spelled.append(self.spelled[symbol, start, end])
            else:
                middle = int(self.between[symbol, start, end])
                left, right = self.parts[symbol].tolist()
                open_parts += [(right, middle, end), (left, start, middle)]
        return "".join(spelled)


def _starts(ids: pa.Array) -> np.ndarray:
    """The first row of each run of equal values."""
    codes = ids.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    return np.append(0, np.flatnonzero(codes[1:] != codes[:-1]) + 1)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by their first column anew, so that all rows of one value are in one batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and held[-1].column(0)[-1].as_py() != batch.column(0)[0].as_py():
            yield pa.concat_batches(held)
            held = []
        last = int(_starts(batch.column(0))[-1])
        if last:
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report for each conversation from its sorted rows: conversation, turn, role class and fault."""
    grammar = Grammar()
    for batch in whole_groups(batches):
        starts = _starts(batch.column(0))
        ends = np.append(starts[1:], batch.num_rows)
        turn, role, fault = batch.column(1), *(batch.column(i).to_numpy().astype(np.int64) for i in (2, 3))
        known = turn.is_valid().to_numpy(zero_copy_only=False)
        turn = turn.fill_null(0).to_numpy()
        same = np.ones(batch.num_rows, bool)
        same[starts] = False
        new_turn = known.copy()
        new_turn[1:] &= ~(same[1:] & known[:-1] & (turn[1:] == turn[:-1]))
        distinct = np.add.reduceat(new_turn.astype(np.int64), starts)
        first = ends - np.add.reduceat(known.astype(np.int64), starts)
        gaps = np.where(first < ends, turn[ends - 1] - turn[np.minimum(first, ends - 1)] + 1 - distinct, 0)
        legal = np.isin(np.append(OTHER, role[:-1]) * 4 + role, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
        counts = [np.add.reduceat(flags.astype(np.int64), starts) for flags in (fault == BLANK, fault == DUPLICATE, fault == TRUNCATED, same & ~legal)]
        symbols = np.where((fault == BLANK) | (fault == DUPLICATE), _MUST_GO, role * 2 + (fault == TRUNCATED)).astype(np.uint8).tobytes()
        repairs = grammar.repair([symbols[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        cost, audit = zip(*repairs, strict=True)
        columns = [batch.column(0).take(pa.array(starts)), *map(pa.array, (gaps, *counts)), pa.array(cost, pa.int64()), pa.array(audit)]
        yield pa.RecordBatch.from_arrays(columns, names=["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _ordered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The rows under fixed names, with a digest of the text that orders rows of one turn and role."""
    chosen = turns.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.col(f"`{turn}`").cast("bigint").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    return chosen.withColumn("digest", F.unhex(F.md5("text")))


_ROW_ORDER = ["turn", "role", "digest"]


def _role_class(role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    return F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)


def plan_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Find each conversation's faults and its cheapest repair: a row with ``conversation``, ``gaps``, ``blank``, ``duplicate``,
    ``truncated``, ``illegal``, ``cost`` and ``audit``.

    Rows go by turn, unnumbered ones first, then by role and a digest of the text.  A row has one fault at most: no text but white space, role and text of
    an earlier row, or no full stop, question or exclamation mark at its end.  ``gaps`` counts the numbers that turns skip, and
    ``illegal`` the neighbours whose roles don't follow one another.  Blank and repeated rows are always deleted.  Null roles and
    texts count as empty; rows without a conversation form one of their own; an empty table gives no rows; other columns are not read.

    Repeated texts are found by conversation and text, so that a very long conversation is spread over many tasks for it.  Its rows
    then meet in one task as four small numbers each; the texts don't.
    """
    rows = _ordered(turns, conversation, turn, role, text)
    end = F.expr(f"trim(TRAILING '{_SPACE}' FROM text)")
    looks = F.when(end == "", BLANK).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(NO_FAULT)
    keys = rows.select("conversation", *_ROW_ORDER, _role_class(F.col("role")).alias("class"), looks.alias("looks"))
    earlier = F.row_number().over(Window.partitionBy("conversation", "role", "digest").orderBy("turn")) - 1
    keys = keys.withColumn("fault", F.when((F.col("looks") != BLANK) & (earlier > 0), DUPLICATE).otherwise(F.col("looks")))
    keys = keys.repartition("conversation").sortWithinPartitions("conversation", *_ROW_ORDER, F.col("fault") == DUPLICATE)
    kind = keys.schema["conversation"].dataType.simpleString()
    schema = f"conversation {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    return map_batches(keys.select("conversation", "turn", "class", "fault"), _reports, schema)


def repair_conversations(turns: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Carry out the edits of ``plan_repairs``: the repaired rows with ``conversation``, ``place`` (from 0), ``role``, ``text`` and ``edit``.

    Inserted turns have an empty text.  A conversation's rows come one after another in one partition, led there by its edits, and are
    rewritten as they pass; none is held in memory as a whole.
    """
    rows = _ordered(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select("conversation", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "digest")), "audit")
    led = rows.unionByName(edits).repartition("conversation").sortWithinPartitions("conversation", F.col("audit").isNull(), *_ROW_ORDER)
    kind = rows.schema["conversation"].dataType.simpleString()
    schema = f"conversation {kind}, place bigint, role string, text string, edit string"
    return map_batches(led.select("conversation", "role", "text", "audit"), _rewrite, schema)


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits, at, end, place, last = "", 0, 0, 0, ""
    for batch in batches:
        source, out = [], []
        for i, (role, text, audit) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)), strict=True)):
            if audit is not None:
                edits, at, end, place, last = audit, 0, len(audit.rstrip("I")), 0, ""
                continue
            stop = at + 1
            while edits[stop - 1] == "I":
                stop += 1
            for edit in edits[at:] if stop == end else edits[at:stop]:
                if edit != "D":
                    new_role = role if edit == "K" else "assistant" if last == "u" else "user"
                    source.append(i)
                    out.append((place, new_role, "" if edit == "I" else text, edit))
                    place, last = place + 1, new_role[:1]
            at = stop
        columns = zip(*out, strict=True) if out else ([], [], [], [])
        kinds = pa.int64(), pa.string(), pa.string(), pa.string()
        arrays = [batch.column(0).take(pa.array(source, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
        yield pa.RecordBatch.from_arrays(arrays, names=["conversation", "place", "role", "text", "edit"])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """A SHA-256 of each repaired conversation as lines ``role:text``, taken as the rows of ``repair_conversations`` pass by."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, state = None, None
        for batch in batches:
            owners, digests = [], []
            for i, (place, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)), strict=True)):
                if place == 0:
                    if state:
                        owners.append(owner)
                        digests.append(state.hexdigest())
                    owner, state = batch.column(0)[i].as_py(), hashlib.sha256()
                state.update(f"{'' if place == 0 else chr(10)}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(owners, batch.schema.field(0).type), pa.array(digests, pa.string())], names=["conversation", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([owner], batch.schema.field(0).type), pa.array([state.hexdigest()])], names=["conversation", "sha256"])

    kind = repaired.schema["conversation"].dataType.simpleString()
    return map_batches(repaired, digest, f"conversation {kind}, sha256 string")
