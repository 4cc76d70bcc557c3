"""Repairs conversations whose turns are out of shape, with the fewest and mildest edits.

A conversation should be an optional system turn, then pairs of user and
assistant turns, or nothing at all. Turns can be kept, given another role,
deleted or inserted, each at a price. The cheapest repair is a lightest
derivation: an item says "the first i turns are repaired and the next role may
be ...", and a deduction joins it with a repair of what comes next. Prices only
grow along deductions, so an agenda that always takes the cheapest open item
(of equal price, the one with the least edits in alphabetical order) has the
final repair as soon as it takes the goal.

Long conversations are cut into stretches that are repaired apart, for each
state they may start and end in. The same agenda then joins the stretches.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.llm.text import saved

#: Turns repaired in one stretch.
STRETCH = 4096
#: What may follow: each state with the roles it allows and the states they lead to.
NEXT = {"begin": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}
COMPLETE = ("begin", "assistant")
#: The goal: the conversation ends in a complete state.
END = "end"
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
SPACES = " \t\n\x0b\x0c\r"

Step = tuple[int, str, int, str]


def lightest(start: str, steps: Callable[[int, str], Iterable[Step]], goals: set[tuple[int, str]]) -> dict[tuple[int, str], tuple[int, str]]:
    """Cost and edits of each goal that can be derived from ``(0, start)``.

    ``steps(i, state)`` gives what an item leads to: cost, edits, and the place
    and state after them. Items are final when they leave the agenda.
    """
    agenda, final, open_goals = [(0, "", 0, start)], {}, set(goals)
    while agenda and open_goals:
        cost, edits, i, state = heapq.heappop(agenda)
        if (i, state) in final:
            continue
        final[i, state] = cost, edits
        open_goals.discard((i, state))
        for price, more, j, after in steps(i, state):
            if (j, after) not in final:
                heapq.heappush(agenda, (cost + price, edits + more, j, after))
    return {g: final[g] for g in goals if g in final}


def turn_steps(initials: list[str], faults: list[str | None], ends: bool) -> Callable[[int, str], Iterator[Step]]:
    """The edits of a run of turns, given by the initials of their roles and their faults."""
    n = len(initials)

    def steps(i: int, state: str) -> Iterator[Step]:
        if state == END:
            return
        if i == n and ends and state in COMPLETE:
            yield 0, "", n, END
        for role, after in NEXT[state].items():
            if role in ROLES:
                yield INSERT, "I", i, after
        if i == n:
            return
        yield DELETE, "D", i + 1, state
        if faults[i] in ("blank", "duplicate"):
            return
        extra = UNFINISHED if faults[i] == "truncated" else 0
        for role, after in NEXT[state].items():
            if role == initials[i]:
                yield extra, "K", i + 1, after
            elif role in ROLES:
                yield extra + REROLE, "R", i + 1, after

    return steps


def _break(a: str, b: str) -> int:
    return int(a + b not in ("su", "ua", "au"))


def repair_stretch(rows: pd.DataFrame) -> pd.DataFrame:
    """The lightest repairs of each conversation's part of a stretch.

    Only the first and last conversation can go on outside, so only they need
    all states at that end.
    """
    rows = rows.sort_values("place")
    conversation = rows["conversation"].tolist()
    initials, faults = rows["initial"].tolist(), [f or None for f in rows["fault"].tolist()]
    edges = [i for i in range(1, len(rows)) if conversation[i] != conversation[i - 1]]
    out = []
    for a, b in zip([0, *edges], [*edges, len(rows)], strict=True):
        n = b - a
        breaks = sum(map(_break, initials[a : b - 1], initials[a + 1 : b]))
        goals = {(n, END)} | ({(n, s) for s in NEXT} if b == len(rows) else set())
        for start in NEXT if a == 0 else ["begin"]:
            found = lightest(start, turn_steps(initials[a:b], faults[a:b], ends=True), goals)
            for (_, after), (cost, edits) in found.items():
                out.append((conversation[a], int(rows["place"].iloc[a]), start, after, cost, edits, initials[a], initials[b - 1], breaks))
    return pd.DataFrame(out, columns=["conversation", "place", "start", "after", "cost", "edits", "first", "last", "breaks"])


def join_stretches(stretches: list[dict]) -> tuple[int, int, str]:
    """Breaks, cost and edits of a whole conversation from the repairs of its stretches."""
    places = sorted({s["place"] for s in stretches})
    at = {p: i for i, p in enumerate(places)}
    known: dict[tuple[int, str], list[Step]] = {}
    ends = {}
    for s in stretches:
        i = at[s["place"]]
        ends[i] = (s["first"], s["last"], s["breaks"])
        if (s["after"] == END) == (i == len(places) - 1):
            known.setdefault((i, s["start"]), []).append((s["cost"], s["edits"], i + 1, s["after"]))
    goal = len(places), END
    cost, edits = lightest("begin", lambda i, state: known.get((i, state), []), {goal})[goal]
    breaks = sum(e[2] for e in ends.values()) + sum(_break(ends[i][1], ends[i + 1][0]) for i in range(len(places) - 1))
    return breaks, cost, edits


def _ordered(turns: DataFrame) -> DataFrame:
    """``conversation, turn, role, text, digest`` with nulls replaced; the last three order the turns of equal number."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select(
        F.col("conv_id").cast("string").alias("conversation"), "turn", role.alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("digest")
    )


def judge_conversations(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``. Turns are taken by number,
    nulls first; those of equal number by role, then by a digest of the text. A
    null role or text counts as one space. Returns one row for each ``conv_id``
    (null is one), none for an empty table:

    * ``gaps``: numbers missing between the least and the greatest;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault (no
      text, role and text seen before, last character not one of ``.!?``);
    * ``illegal``: neighbours whose roles can't follow each other;
    * ``cost`` and ``audit``: the price and the initials of the repair's edits,
      which are Keep, Rerole, Delete and Insert.
    """
    end = F.rtrim(F.col("text"), F.lit(SPACES))
    local = F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    narrow = _ordered(turns).select("conversation", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), local.alias("fault"))
    order = ["conversation", "turn", "role", "digest"]
    # Ranges over the whole order: a very long conversation spreads over many tasks.
    placed = narrow.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = saved(placed, "placed-turns")
    first = placed.groupBy("conversation", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("fault") == "blank", "blank").when(F.col("first").isNull(), "duplicate").otherwise(F.col("fault"))
    judged = saved(placed.join(first, "place", "left").select("conversation", "turn", "place", "initial", fault.alias("fault")), "judged-turns")

    schema = "conversation string, place bigint, start string, after string, cost bigint, edits string, first string, last string, breaks bigint"
    stretches = judged.drop("turn").groupBy(F.floor(F.col("place") / STRETCH).alias("stretch")).applyInPandas(lambda r: repair_stretch(r), schema)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            illegal, cost, audit = zip(*map(join_stretches, batch.column("stretches").to_pylist()), strict=True) if len(batch) else ((), (), ())
            columns = [batch.column("conversation"), pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audit, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["conversation", "illegal", "cost", "audit"])

    parts = F.collect_list(F.struct("place", "start", "after", "cost", "edits", "first", "last", "breaks")).alias("stretches")
    repairs = stretches.groupBy("conversation").agg(parts).mapInArrow(joined, "conversation string, illegal bigint, cost bigint, audit string")

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    counts = judged.groupBy("conversation").agg(gaps.alias("gaps"), *faults)
    both = counts.join(repairs.withColumnRenamed("conversation", "same"), F.col("conversation").eqNullSafe(F.col("same")))
    conv_id = F.col("conversation").cast(turns.schema["conv_id"].dataType).alias("conv_id")
    return both.select(conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_turns(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns after the repairs that ``judge_conversations`` chose.

    ``place`` counts from 0. A conversation's rows stand in order in one
    partition. Its texts pass through one task as a stream, led by a row with
    the edits; no task holds a conversation whole.
    """
    none = F.lit(None).cast("string")
    rows = _ordered(turns).withColumn("audit", none)
    leads = judged.select(F.col("conv_id").cast("string").alias("conversation"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                          none.alias("role"), none.alias("text"), F.lit(None).cast("binary").alias("digest"), "audit")
    order = [F.col("conversation"), F.col("audit").isNull(), F.col("turn"), F.col("role"), F.col("digest")]
    stream = rows.unionByName(leads).repartition("conversation").sortWithinPartitions(*order)

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state = "", 0, 0, "begin"
        for batch in batches:
            out = []

            def insert(conversation: str | None) -> None:
                nonlocal at, place, state
                while at < len(audit) and audit[at] == "I":
                    role = next(r for r in NEXT[state] if r in ROLES)
                    out.append((conversation, place, ROLES[role], ""))
                    at, place, state = at + 1, place + 1, NEXT[state][role]

            for conversation, lead, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "audit", "role", "text")), strict=True):
                if lead is not None:
                    audit, at, place, state = lead, 0, 0, "begin"
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        initial = role[:1] if edit == "K" else next(r for r in NEXT[state] if r in ROLES)
                        out.append((conversation, place, role if edit == "K" else ROLES[initial], text))
                        place, state = place + 1, NEXT[state][initial]
                insert(conversation)
            columns = zip(*out, strict=True) if out else ([], [], [], [])
            types = pa.string(), pa.int64(), pa.string(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conversation", "place", "role", "text"])

    done = stream.select("conversation", "audit", "role", "text").mapInArrow(edited, "conversation string, place bigint, role string, text string")
    return done.select(F.col("conversation").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "place", "role", "text")
