"""Cheapest repair of conversations whose turns were lost, repeated, emptied or given a wrong role.

A repaired conversation is empty, or pairs of a user and an assistant turn after at most one
system turn. The cheapest edits follow from a Viterbi recursion over the rows, from the last
to the first. It runs in parallel over chunks of a conversation: each chunk starts from a
guessed vector of costs, one for each state of the dialogue. Fix-up passes then start every
chunk from what the chunk after it found, until all vectors equal the guesses but for a
constant, which changes no decision. That happens within a few rows, whatever the length of
the conversation. The constants add up to the true cost, and the costs within each chunk lead
the way through the edits, first edit first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.llm.common import stored

CHUNK_BITS = 12
"""A chunk has at most two to the power of this many rows."""
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WHITE_SPACE = " \t\n\x0b\x0c\r"

START, SYSTEM, USER, ASSISTANT = range(4)
"""States of a dialogue: what its last turn was."""
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
TURN = ["user", "user", "assistant", "user"]
"""By state, the role of the only turn that may be made up next."""
AFTER = [USER, USER, ASSISTANT, USER]
"""By state, the state after that turn."""
END = (0, 2 * INSERT, INSERT, 0)
"""By state, the cost of ending the dialogue there."""


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs by state, once made-up turns may come first; two of them reach every state."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[AFTER[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def before(code: str, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs by state before a row, given those after it.

    ``code`` is the initial of the row's role, in upper case if the row is truncated, or
    ``-`` if it has to go.
    """
    if code == "-":
        return with_inserts([DELETE + cost for cost in costs])
    extra = TRUNCATED if code.isupper() else 0
    moves = NEXT.get(code.lower(), {})
    return with_inserts(
        [
            min(
                DELETE + costs[state],
                REROLE + extra + costs[AFTER[state]],
                extra + costs[moves[state]] if state in moves else DELETE + costs[state],
            )
            for state in range(4)
        ]
    )


def run_back(codes: str, costs: tuple[int, ...]) -> tuple[int, ...]:
    for code in reversed(codes):
        costs = before(code, costs)
    return costs


def constant_between(a, b) -> int | None:
    """What has to be added to all of ``a`` to give ``b``, if anything does."""
    apart = {y - x for x, y in zip(a, b)}
    return apart.pop() if len(apart) == 1 else None


def fix_up(codes: str, old: tuple[int, ...], new: tuple[int, ...], old_result: tuple[int, ...]) -> tuple[int, ...]:
    """``run_back(codes, new)``, given the result for ``old``: both run on until they differ by a constant only."""
    for code in reversed(codes):
        if (apart := constant_between(old, new)) is not None:
            return tuple(cost + apart for cost in old_result)
        old, new = before(code, old), before(code, new)
    return new


def trace(codes: str, costs: tuple[int, ...], state: int, last: bool) -> tuple[str, int]:
    """The cheapest edits of a chunk from ``state`` on, and the state after them; of equally cheap ones the least text.

    ``costs`` are those after the chunk, up to a constant. Edits are D(elete), I(nsert), K(eep)
    and R(erole). After the last chunk, made-up turns complete the dialogue.
    """
    ahead = [costs]
    for code in reversed(codes):
        ahead.append(before(code, ahead[-1]))
    edits = []
    for code in codes:
        here, then = ahead.pop(), ahead[-1]
        moves = NEXT.get(code.lower(), {})
        extra = TRUNCATED if code.isupper() else 0
        while True:
            left = here[state]
            if left == DELETE + then[state]:
                edits.append("D")
                break
            if left == INSERT + here[AFTER[state]]:
                edits.append("I")
                state = AFTER[state]
            elif state in moves and left == extra + then[moves[state]]:
                edits.append("K")
                state = moves[state]
                break
            else:
                edits.append("R")
                state = AFTER[state]
                break
    while last and END[state]:
        edits.append("I")
        state = AFTER[state]
    return "".join(edits), state


ORDER = ["conv", "turn", "digest"]
"""Ascending, which puts null turns first."""


def ordered_rows(turns: DataFrame) -> DataFrame:
    """The rows without their texts, with their place in the order of all conversations, and what is wrong with them."""
    solid = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    rows = turns.select(
        "conv",
        "turn",
        "digest",
        F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o").alias("initial"),
        F.when(solid == "", "blank").when(~solid.isin(".", "!", "?"), "truncated").alias("fault"),
    )
    rows = rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    # These ids grow with the partition and within it, as the order does.
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "conversation-rows")
    firsts = rows.groupBy("conv", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    repeated = F.col("first").isNull() & F.coalesce(F.col("fault") != "blank", F.lit(True))
    return rows.join(firsts, "place", "left").withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault")))


def chunks_of(rows: DataFrame, bits: int) -> DataFrame:
    """One row per chunk of a conversation: the codes and initials of its rows in order, its first row, and counts."""
    gone, cut = F.col("fault").isin("blank", "duplicate"), F.col("fault") == "truncated"
    code = F.when(gone, "-").when(cut, F.upper("initial")).otherwise(F.col("initial"))
    ordered = F.array_sort(F.collect_list(F.struct("place", code.alias("code"), "initial")))
    chunks = rows.groupBy("conv", F.shiftright("place", bits).alias("chunk")).agg(
        F.min_by(F.struct("turn", "digest"), "place").alias("start"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        ordered.alias("rows"),
    )
    joined = [F.array_join("rows.code", "").alias("codes"), F.array_join("rows.initial", "").alias("initials")]
    return stored(chunks.select("*", *joined).drop("rows"), "conversation-chunks")


VECTORS = "conv string, chunk long, codes string, last boolean, given array<long>, result array<long>"


def solve(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the vectors they were ``given`` and their ``result``, which agree but for constants."""
    by_chunk = Window.partitionBy("conv").orderBy("chunk")

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [run_back(codes, END) for codes in batch.column("codes").to_pylist()]
            given = pa.array([END] * len(results), pa.list_(pa.int64()))
            columns = [*batch.columns, given, pa.array(results, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "given", "result"])

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                new = row.pop("following")
                if new is not None and constant_between(row["given"], new) is None:
                    row["result"] = fix_up(row["codes"], row["given"], new, row["result"])
                    row["given"] = new
            yield pa.RecordBatch.from_pylist(rows, pa.schema([f for f in batch.schema if f.name != "following"]))

    last = F.lead("chunk").over(by_chunk).isNull()
    solved = chunks.select("conv", "chunk", "codes", last.alias("last")).mapInArrow(guess, VECTORS)
    solved = stored(solved, "conversation-costs")
    apart = F.transform(F.arrays_zip("given", "following"), lambda v: v["following"] - v["given"])
    while True:
        following = solved.withColumn("following", F.lead("result").over(by_chunk))
        if following.filter(F.size(F.array_distinct(apart)) > 1).isEmpty():
            return solved
        solved = stored(following.mapInArrow(correct, VECTORS), "conversation-costs")


def edits_of(solved: DataFrame) -> DataFrame:
    """Columns conv, chunk and edits.

    Each chunk is traced from all states that its conversation could be in, and the results
    are chained from the first chunk on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                states = range(1) if row["last"] and row["first"] else range(4)
                found.append([dict(zip(("edits", "state"), trace(row["codes"], row["given"], s, row["last"]))) for s in states])
            traced = pa.array(found, pa.list_(pa.struct([("edits", pa.string()), ("state", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("chunk"), traced], names=["conv", "chunk", "traced"])

    by_chunk = Window.partitionBy("conv").orderBy("chunk")
    marked = solved.withColumn("first", F.lag("chunk").over(by_chunk).isNull())
    traced = stored(marked.mapInArrow(run, "conv string, chunk long, traced array<struct<edits:string,state:int>>"), "conversation-edits")
    steps = F.array_sort(F.collect_list(F.struct("chunk", F.col("traced.state").alias("to"))))

    def step(done: Column, chunk: Column) -> Column:
        state = F.element_at(done, -1)["to"]
        return F.concat(done, F.array(F.struct(chunk["chunk"].alias("chunk"), F.get(chunk["to"], state).alias("to"))))

    start = F.array(F.struct(F.lit(-1).cast("long").alias("chunk"), F.lit(START).alias("to")))
    chained = traced.groupBy("conv").agg(steps.alias("steps")).withColumn("done", F.aggregate("steps", start, step))
    entered = chained.select(
        "conv",
        F.inline(F.zip_with("steps", F.slice("done", F.lit(1), F.size("steps")), lambda s, d: F.struct(s["chunk"].alias("chunk"), d["to"].alias("state")))),
    )
    return traced.join(entered, ["conv", "chunk"]).select("conv", "chunk", F.get("traced", F.col("state"))["edits"].alias("edits"))


def replay(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns, columns conv, position, role and text; those of a conversation follow one another in order.

    Edits are merged into the sorted stream of turns, so a conversation of any length passes
    through its task row by row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, ahead, at, state, position, out = None, "", 0, START, 0, []

        def put(role: str, text: str) -> None:
            nonlocal position
            out.append((conv, position, role, text))
            position += 1

        def insert() -> None:
            nonlocal at, state
            while ahead[at : at + 1] == "I":
                put(TURN[state], "")
                at, state = at + 1, AFTER[state]

        for batch in batches:
            for row in batch.to_pylist():
                if row["conv"] != conv:
                    insert()
                    conv, ahead, at, state, position = row["conv"], "", 0, START, 0
                if row["edits"] is not None:
                    ahead, at = ahead[at:] + row["edits"], 0
                    continue
                insert()
                if ahead[at] == "K":
                    put(row["role"], row["text"])
                    state = NEXT[row["role"][0]][state]
                elif ahead[at] == "R":
                    put(TURN[state], row["text"])
                    state = AFTER[state]
                at += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["conv", "position", "role", "text"])
                out.clear()
        insert()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["conv", "position", "role", "text"])

    rows = turns.select("conv", "turn", "digest", F.lit(None).cast("long").alias("chunk"), "role", "text", F.lit(None).cast("string").alias("edits"))
    none = F.lit(None).cast("string")
    marks = edits.select("conv", "start.turn", "start.digest", "chunk", none.alias("role"), none.alias("text"), "edits")
    merged = rows.union(marks).repartition("conv").sortWithinPartitions(*ORDER, F.asc_nulls_last("chunk"))
    return merged.mapInArrow(run, "conv string, position long, role string, text string")


def text_digests(repaired: DataFrame) -> DataFrame:
    """Columns conv and sha256, over the lines ``role:text`` of each conversation of ``replay``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, sha = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["conv"] != conv:
                    if sha:
                        done.append((conv, sha.hexdigest()))
                    conv, sha = row["conv"], hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{row['role']}:{row['text']}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["conv", "sha256"])
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([sha.hexdigest()])], names=["conv", "sha256"])

    return repaired.mapInArrow(run, "conv string, sha256 string")


@dataclass
class Repair:
    """``report`` has a row per conversation, ``turns`` the repaired turns."""

    report: DataFrame
    turns: DataFrame


def repair(turns: DataFrame, id_col: str = "conv_id", chunk_bits: int = CHUNK_BITS) -> Repair:
    """Find faults and the cheapest repair of every conversation.

    ``turns`` has columns ``id_col``, turn (a whole number), role and text; others are ignored.
    Rows are taken by turn, null first; rows of one turn in an order that only depends on role
    and text. Null texts and roles count as empty, and null ids as one conversation. No rows
    give no conversations.

    The first fault of a row counts: blank, duplicate (role and text came before) or truncated
    (no final ``.``, ``!`` or ``?``). Blank and duplicate rows are deleted. Of equally cheap
    edits, the first in alphabetical order are made.

    The report has ``id_col``, gaps (turn numbers missing between the first and the last), counts
    of the faults and of illegal neighbours, the cost and the edits, as letters. ``turns`` has
    ``id_col``, position, role and text, and conv, by which ``text_digests`` goes.
    """
    kind = turns.schema[id_col].dataType
    conv = F.when(F.col(id_col).isNull(), "").otherwise(F.concat(F.lit("="), F.col(id_col).cast("string")))
    known = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    turns = turns.select(conv.alias("conv"), F.col("turn").cast("long").alias("turn"), *known)
    named = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    turns = turns.withColumn("digest", F.sha2(named, 256))
    back = F.when(F.col("conv") != "", F.substring("conv", 2, 1 << 30)).cast(kind).alias(id_col)

    rows = ordered_rows(turns)
    chunks = chunks_of(rows, chunk_bits)
    solved = solve(chunks)
    edits = stored(edits_of(solved).join(chunks.select("conv", "chunk", "start"), ["conv", "chunk"]), "conversation-edits")

    numbers = rows.groupBy("conv", "turn").agg(F.lit(1)).groupBy("conv")
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    by_chunk = Window.partitionBy("conv").orderBy("chunk")
    line = F.concat(F.coalesce(F.right(F.lag("initials").over(by_chunk), F.lit(1)), F.lit("")), "initials")
    illegal = F.length("line") - 1 - F.regexp_count("line", F.lit("(?=su|ua|au)"))
    faults = chunks.withColumn("line", line).groupBy("conv").agg(
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")], F.sum(illegal).alias("illegal")
    )
    cost = solved.groupBy("conv").agg(F.sum(F.get("result", F.lit(START)) - F.get("given", F.lit(START))).alias("cost"))
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "edits")))
    audit = edits.groupBy("conv").agg(F.array_join(in_order["edits"], "").alias("audit"))
    report = gaps.join(faults, "conv").join(cost, "conv").join(audit, "conv")
    return Repair(
        report.select("conv", back, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"),
        replay(turns, edits).select("conv", back, "position", "role", "text"),
    )
