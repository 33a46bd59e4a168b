"""Conversations brought back to alternating turns with the fewest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn. Turns
can be kept, deleted or given another role, and empty turns inserted, each at a price. The cheapest
edits are found by divide and conquer: costs from the start and costs to the end, one per
role state, meet in the middle; the state where their sum is least splits the task in two. Where
several states are equally cheap, the one whose edits read alphabetically first is taken, which the
forward costs carry along as an order of the four states. No table of all turns and states is kept.

Long conversations are cut into blocks of turns that different tasks work on. A block is summed up by
its costs between any two states; conversations are then split at their blocks first, and blocks at
their turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.llm.tables import written

SPACE = " \t\n\x0b\f\r"
BLOCK_BITS = 10  # a block has up to 1,024 turns
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_LETTER = {USER: "u", ASSISTANT: "a"}
# Turns to insert behind the last state, so that the conversation ends soundly.
_ENDING = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}
_NEVER = 1 << 50
_LAST = (1 << 63) - 1  # the place of turns behind the last one


class Span(NamedTuple):
    """One turn or a run of turns: ``cost[a][b]`` from state a to state b, and ``order[a][b]``, the place
    of the cheapest edits to b among those from a, read as text. ``edits[a][b]`` is given for single turns."""

    cost: Sequence[Sequence[int]]
    order: Sequence[Sequence[int]]
    edits: Sequence[Sequence[str]] = ()


def _ranked(keys: list) -> list[int]:
    known = sorted({k for k in keys if k is not None})
    return [known.index(k) if k is not None else 0 for k in keys]


# What edits of one turn are written as: an inserted role or "-", then the turn kept (K), deleted (D), or made
# a user (U) or assistant (A) turn. An audit has I for an insertion and R for a new role.
_AUDIT = ("uaUA-", "IIRR")


@lru_cache(maxsize=None)
def turn_span(code: str) -> Span:
    """Costs of one turn. ``code`` has its role's initial (s, u, a or o for others) and its state:
    0 sound, 1 truncated, 2 to be deleted."""
    role, state = code
    rows = []
    for a in range(4):
        found = {a: (DELETE, "D", "-D")}
        for inserted in (False, True) if state != "2" else ():
            now = _NEXT[a] if inserted else a
            to = _NEXT[now]
            price = inserted * INSERT + (state == "1") * TRUNCATED
            sign, text = (_LETTER[now], "I") if inserted else ("-", "")
            ways = [(to, price + REROLE, text + "R", sign + _LETTER[to].upper())]
            if role == _LETTER[to]:
                ways.append((to, price, text + "K", sign + "K"))
            if role == "s" and now == START:
                ways.append((SYSTEM, price, text + "K", sign + "K"))
            for b, *way in ways:
                found[b] = min(found.get(b, (_NEVER,)), tuple(way))
        rows.append([found.get(b) for b in range(4)])
    return Span([[w[0] if w else _NEVER for w in r] for r in rows], [_ranked([w and w[1] for w in r]) for r in rows],
                [[w[2] if w else "" for w in r] for r in rows])


def _forward(spans: Sequence[Span], start: int) -> tuple[list[int], list[int]]:
    """Least cost of every state behind ``spans``, and the order of the edits that lead there."""
    cost, order = [_NEVER] * 4, [0] * 4
    cost[start] = 0
    for span in spans:
        best = [min((cost[a] + span.cost[a][b], order[a], span.order[a][b]) for a in range(4)) for b in range(4)]
        cost = [min(b[0], _NEVER) for b in best]
        order = _ranked([b[1:] if b[0] < _NEVER else None for b in best])
    return cost, order


def _backward(spans: Sequence[Span], end: int) -> list[int]:
    """Least cost from every state through ``spans`` to ``end``."""
    cost = [_NEVER] * 4
    cost[end] = 0
    for span in reversed(spans):
        cost = [min(span.cost[a][b] + cost[b] for b in range(4)) for a in range(4)]
    return cost


def crossings(spans: Sequence[Span], start: int, end: int) -> list[int]:
    """The states between ``spans`` on the cheapest way from ``start`` to ``end``, both included."""
    if len(spans) < 2:
        return [start, end][:len(spans) + 1]
    middle = len(spans) // 2
    cost, order = _forward(spans[:middle], start)
    rest = _backward(spans[middle:], end)
    state = min(range(4), key=lambda s: (cost[s] + rest[s], order[s]))
    return crossings(spans[:middle], start, state)[:-1] + crossings(spans[middle:], state, end)


def _turns(codes: str) -> list[Span]:
    return [turn_span(codes[i:i + 2]) for i in range(0, len(codes), 2)]


@lru_cache(maxsize=1 << 12)
def block_span(codes: str) -> list[int]:
    """Costs and order between any two states over a block's turns, as 32 numbers."""
    sides = [_forward(_turns(codes), a) for a in range(4)]
    return [x for side in (0, 1) for a in range(4) for x in sides[a][side]]


@lru_cache(maxsize=1 << 12)
def block_edits(codes: str, start: int, end: int) -> str:
    """The edits of a block's turns, two characters each."""
    spans = _turns(codes)
    states = crossings(spans, start, end)
    return "".join(s.edits[a][b] for s, a, b in zip(spans, states, states[1:]))


def conversation_states(blocks: Sequence[Sequence[int]]) -> tuple[int, list[int]]:
    """Cost of the cheapest repair, and the states before the first, between, and behind the blocks."""
    spans = [Span([list(b[i:i + 4]) for i in range(0, 16, 4)], [list(b[i:i + 4]) for i in range(16, 32, 4)]) for b in blocks]
    cost, order = _forward(spans, START)
    total = [cost[s] + INSERT * len(_ENDING[s]) for s in range(4)]
    end = min(range(4), key=lambda s: (total[s], order[s]))
    return total[end], crossings(spans, START, end)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _summed(codes: pd.Series) -> pd.Series:
    return codes.map(block_span)


@F.pandas_udf(T.StructType([T.StructField("cost", T.LongType()), T.StructField("states", T.StringType())]))
def _split(blocks: pd.Series) -> pd.DataFrame:
    found = [conversation_states(b) for b in blocks]
    return pd.DataFrame({"cost": [c for c, _ in found], "states": ["".join(map(str, s)) for _, s in found]})


@F.pandas_udf(T.StringType())
def _edited(codes: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([block_edits(c, int(a), int(b)) for c, a, b in zip(codes, start, end)], dtype=object)


class Repair(NamedTuple):
    """``turns``: the repaired conversations, one row per turn (conv, place, part, role, text, edit).
    ``report``: one row per conversation; see `repaired`."""

    turns: DataFrame
    report: DataFrame


def _in_order(turns: DataFrame, *columns: Column) -> DataFrame:
    """All turns written in order of conversation and turn, with their place ``at`` in that order.

    Ranges of the order go to different tasks, so a long conversation is shared among them.
    """
    rows = turns.select(*columns, F.monotonically_increasing_id().alias("row"))
    keys = ["conv", F.asc_nulls_first("turn"), "role", "text", "row"]
    return written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("row")
                   .withColumn("at", F.monotonically_increasing_id()), "turns")


def repaired(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
             text_col: str = "text") -> Repair:
    """Repairs every conversation of ``turns`` at the least cost.

    Turns are taken by number, those without one first, and equal numbers by role and text. A null role
    or text counts as one space. The first fault that fits a turn counts: blank (nothing but ASCII white space),
    duplicate (an earlier turn has the same role and text) or truncated (the last character that isn't
    white space isn't a full stop, question or exclamation mark). Blank and duplicate turns are deleted; a
    truncated turn that stays costs extra. Roles are told by their first letter.

    The report has conv, gaps (turn numbers missing between the first and last), blank, duplicate,
    truncated, illegal (neighbouring turns, before the repair, whose roles can't follow each other), cost
    and audit: a letter for each edit in order, K for keep, R for a new role, D for delete and I for insert.
    """
    blank = F.lit(" ")
    rows = _in_order(turns, F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                     F.coalesce(role_col, blank).alias("role"), F.coalesce(text_col, blank).alias("text"))
    block = F.shiftright("at", BLOCK_BITS).alias("block")
    end = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    initial = F.substring("role", 1, 1)
    slim = rows.select("conv", "turn", "at", block, "role", (end == "").alias("blank"), (~end.isin("", ".", "!", "?")).alias("cut"),
                       F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"), F.xxhash64("text").alias("key"))
    first = slim.where(~F.col("blank")).groupBy("conv", "role", "key").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    judged = slim.join(first, "at", "left").withColumn("again", F.col("first").isNull() & ~F.col("blank"))
    state = F.when(F.col("blank") | F.col("again"), "2").when(F.col("cut"), "1").otherwise("0")
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", F.concat("initial", state).alias("code")))),
                                     lambda r: r["code"]), "")
    blocks = written(judged.groupBy("conv", "block").agg(
        F.min("at").alias("begin"), codes.alias("codes"), F.count_if("blank").alias("blank"), F.count_if("again").alias("again"),
        F.count_if(F.col("cut") & ~F.col("again")).alias("cut")).withColumn("span", _summed("codes")), "blocks")

    ordered = F.array_sort(F.collect_list(F.struct("begin", "span", _roles(F.col("codes")).alias("roles"))))
    whole = (blocks.groupBy("conv").agg(ordered.alias("b"), *[F.sum(c).alias(c) for c in ("blank", "again", "cut")])
             .withColumn("illegal", _illegal(F.col("b.roles")))
             .withColumn("way", _split(F.col("b.span")))
             .select("conv", "blank", "again", "cut", "illegal", "way.*", F.col("b.begin").alias("begin")))
    whole = written(whole, "conversations")
    ways = whole.select(F.posexplode("begin").alias("i", "begin"), "states").select(
        "begin", F.substring("states", F.col("i") + 1, F.lit(1)).alias("from"), F.substring("states", F.col("i") + 2, F.lit(1)).alias("to"))
    edits = written(blocks.join(ways, "begin").select("conv", "block", "begin", _edited("codes", "from", "to").alias("edits")), "edits")

    endings = F.array(*[F.lit(_ENDING[s]) for s in range(4)])
    ending = whole.select("conv", F.get(endings, F.substring("states", -1, 1).cast("int")).alias("edits"))
    pieces = F.array_sort(F.collect_list(F.struct("begin", F.translate("edits", *_AUDIT).alias("audit"))))
    audits = edits.select("conv", "begin", "edits").unionByName(ending.select("conv", F.lit(_LAST).alias("begin"), "edits")).groupBy(
        "conv").agg(F.array_join(F.transform(pieces, lambda r: r["audit"]), "").alias("audit"))
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = rows.groupBy("conv").agg(F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"))
    report = _joined(_joined(whole, audits), gaps).select(
        "conv", "gaps", "blank", F.col("again").alias("duplicate"), F.col("cut").alias("truncated"), "illegal", "cost", "audit")
    return Repair(_rewritten(rows.withColumn("block", block), edits, ending), report)


def _joined(left: DataFrame, right: DataFrame) -> DataFrame:
    """Joined by conversation, one without an id included."""
    right = right.withColumnRenamed("conv", "_conv")
    return left.join(right, F.col("conv").eqNullSafe(F.col("_conv"))).drop("_conv")


def _roles(codes: Column) -> Column:
    """The initials of a block's roles."""
    return F.regexp_replace(codes, "[0-9]", "")


def _illegal(blocks: Column) -> Column:
    """Neighbours that can't follow each other: all pairs less those that can."""
    roles = F.array_join(blocks, "")
    legal = sum((F.length(roles) - F.length(F.replace(roles, F.lit(pair), F.lit(pair[0]))) for pair in ("su", "ua", "au")), F.lit(0))
    return (F.greatest(F.length(roles) - 1, F.lit(0)) - legal).cast("long")


def _rewritten(rows: DataFrame, edits: DataFrame, ending: DataFrame) -> DataFrame:
    """The turns after the repair, in order of (place, part)."""
    edits = edits.select(F.col("conv").alias("_conv"), F.col("block").alias("_block"), "begin", "edits")
    edit = F.substring("edits", (2 * (F.col("at") - F.col("begin")) + 1).cast("int"), F.lit(2))
    names = F.create_map(*[F.lit(x) for x in ("u", "user", "a", "assistant", "U", "user", "A", "assistant")])
    inserted, own = F.substring("edit", 1, 1), F.substring("edit", 2, 1)
    both = F.array(
        F.struct(F.lit(0).alias("part"), F.try_element_at(names, inserted).alias("role"), F.lit("").alias("text"), F.lit("I").alias("edit")),
        F.struct(F.lit(1).alias("part"), F.coalesce(F.try_element_at(names, own), F.col("role")).alias("role"), F.col("text"),
                 F.translate(own, *_AUDIT).alias("edit")))
    kept = (rows.join(edits, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")))
            .select("conv", F.col("at").alias("place"), "role", "text", edit.alias("edit"))
            .select("conv", "place", F.inline(F.filter(both, lambda t: t["role"].isNotNull() & (t["edit"] != "D")))))
    last = ending.select("conv", F.lit(_LAST).alias("place"), F.posexplode(F.regexp_extract_all("edits", F.lit("."), 0)).alias("part", "role"))
    return kept.unionByName(last.select("conv", "place", "part", F.try_element_at(names, F.col("role")).alias("role"),
                                        F.lit("").alias("text"), F.lit("I").alias("edit")))


def digests(turns: DataFrame) -> DataFrame:
    """(conv, sha256): one digest of each repaired conversation, its turns as ``role:text`` lines.

    A task reads a conversation's turns one after another and keeps only the running digest.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = digest = kind = None
        for batch in batches:
            kind, done = batch.column(0).type, []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conv != now:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield _pairs(done, kind)
        if digest is not None:
            yield _pairs([(now, digest.hexdigest())], kind)

    lines = (turns.repartition("conv").sortWithinPartitions("conv", "place", "part")
             .select("conv", F.concat("role", F.lit(":"), "text").alias("line")))
    return lines.mapInArrow(run, f"conv {turns.schema['conv'].dataType.simpleString()}, sha256 string")


def _pairs(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                                      ["conv", "sha256"])
