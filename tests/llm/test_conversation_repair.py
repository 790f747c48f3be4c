"""Conversation repair against an exhaustive search, on made-up chat turns that are damaged on purpose."""

import hashlib
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from quayline.llm import conversation_repair as cr

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
"""By the last initial, the initials that may come next."""
ROLES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Least cost and, of the edits that have it, the least text; also the repaired lines."""

    @cache
    def best(i, last, inserted=0):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def add(cost, edit, line, rest):
            options.append((cost + rest[0], edit + rest[1], line + rest[2]))

        role, text, fault = rows[i] if i < len(rows) else ("", "", "end")
        extra = 3 if fault == "truncated" else 0
        if i < len(rows):
            add(4, "D", (), best(i + 1, last))
        for new in FOLLOWS[last]:
            if new in ROLES and inserted < 3:
                add(3, "I", (f"{ROLES[new]}:",), best(i, new, inserted + 1))
            if fault in ("", "truncated"):
                if new in ROLES:
                    add(3 + extra, "R", (f"{ROLES[new]}:{text}",), best(i + 1, new))
                if role[:1] == new:
                    add(extra, "K", (f"{role}:{text}",), best(i + 1, new))
        return min(options, default=(10**6, "", ()))

    return best(0, "")


def faults(rows):
    out, seen = [], set()
    for role, text in rows:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def conversations(rng):
    for conv in range(120):
        rows = []
        for turn in range(rng.randint(1, 14)):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ["user", "assistant"][turn % 2]
            if turn == 0 and rng.random() < 0.4 or rng.random() < 0.05:
                role = "system"
            role = role if rng.random() > 0.04 else rng.choice(["tool", ""])
            text = rng.choice(["Hello.", "So?", "No", " \t", "", "It ends. \n", f"Number {rng.randint(0, 9)}!", f"And {turn}"])
            rows.append((turn + 2 * (turn > 5), role, text))
        yield conv, rows


@pytest.mark.parametrize("bits", [0, 1, 2, 12])
def test_repair_equals_an_exhaustive_search(spark, bits):
    want, table = {}, []
    for conv, rows in conversations(random.Random(7)):
        judged = faults([r[1:] for r in rows])
        cost, edits, lines = cheapest(judged)
        turns = {t for t, _, _ in rows}
        initials = [r[1][:1] for r in rows]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        counts = [sum(f == kind for _, _, f in judged) for kind in ("blank", "duplicate", "truncated")]
        want[conv] = (max(turns) - min(turns) + 1 - len(turns), *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        table += [(conv, *row, "own") for row in rows]
    random.Random(1).shuffle(table)
    found = cr.repair(spark.createDataFrame(table, "conv_id long, turn long, role string, text string, cost string"), chunk_bits=bits)
    empty = F.sha2(F.lit("").cast("binary"), 256)
    report = found.report.join(cr.text_digests(found.turns), "conv", "left").withColumn("sha256", F.coalesce("sha256", empty))
    assert {r.conv_id: tuple(r)[2:] for r in report.collect()} == want


def test_nulls_repeats_and_no_rows(spark):
    rows = [(None, None, None, None), (None, None, "user", "Hi."), (None, None, "user", "Hi."), (None, 3, "assistant", "Yes.")]
    schema = "conv_id long, turn long, role string, text string"
    found = cr.repair(spark.createDataFrame(rows, schema))
    row = found.report.first()
    assert (row.conv_id, row.gaps, row.blank, row.duplicate, row.truncated, row.cost) == (None, 0, 1, 1, 0, 8)
    assert sorted(row.audit) == ["D", "D", "K", "K"]
    assert [(r.position, r.role, r.text) for r in found.turns.collect()] == [(0, "user", "Hi."), (1, "assistant", "Yes.")]
    none = cr.repair(spark.createDataFrame([], schema))
    assert none.report.count() == 0 and cr.text_digests(none.turns).count() == 0


def test_a_long_conversation_is_solved_in_chunks(spark):
    rows = spark.range(20_000).select(
        F.lit("x").alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Turn "), F.col("id").cast("string"), F.when(F.col("id") % 7 == 3, "").otherwise(".")).alias("text"),
    ).filter("id % 1000 <> 501")
    one = cr.repair(rows, chunk_bits=30).report.drop("conv").first()
    many = cr.repair(rows.repartition(5), chunk_bits=6).report.drop("conv").first()
    assert one == many and one.gaps == 20 and one.truncated > 2800
