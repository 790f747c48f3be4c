"""Scanning texts for secrets: known formats and high-entropy strings.

Known formats are regular expressions. Other secrets look random: over every candidate
string of a character class a window slides one character at a time, its Shannon entropy
is kept current from the counts of the character that enters and the one that leaves, and
the string counts as a secret if any window reaches the class's threshold. An allow-list
suppresses random-looking strings that are no secrets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (
    r"(?i)(password|passwd|secret|token|api_?key)"
    r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "entropy"]

ALLOWED = [
    r"^[A-Za-z]+$",
    r"^[0-9+/_=-]+$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[a-z0-9]{1,12}([/_-][a-z0-9]{1,12})++/?$",  # possessive, as each repetition would take stack otherwise
]
"""Strings that are no secrets: plain words, numbers, UUIDs, slugs and paths of short words."""
PLACEHOLDER = (
    r"(?i)(?<![a-z0-9])[a-z0-9]*?"
    r"(?:example|placeholder|changeme|xxxx|0123456|1234567|abcdef)[a-z0-9]*+"
)
"""A part of a string, between separators, that stands for a secret; the other parts are judged without it."""


@dataclass(frozen=True)
class CharacterClass:
    pattern: str
    alphabet: str
    window: int
    bits: float


CLASSES = [
    CharacterClass(
        r"[A-Za-z0-9+/_=-]{24,}",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-",
        24,
        4.0,
    ),
    CharacterClass(r"\b[0-9A-F]{24,}\b", "0123456789ABCDEF", 24, 3.0),
    CharacterClass(
        r"(?<![A-Za-z0-9])[a-z0-9]{16,}+(?![A-Z])",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        16,
        3.2,
    ),
    CharacterClass(
        r"(?<![A-Za-z0-9])[A-Z0-9]{16,}+(?![a-z])",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        16,
        3.2,
    ),
    CharacterClass(
        r"(?<![A-Za-z0-9])[A-Za-z0-9]{16,}+",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        16,
        3.5,
    ),
]
"""Candidate strings with the window's length and the entropy, in bits a character, that a secret reaches.

A random string's entropy grows with its alphabet and its window, so each has its own
threshold: at most about one in twenty random strings of the window's length stays below it.
"""

SPAN = "array<struct<start:int,kind:int,end:int>>"


def find_spans(text: Column, pattern: str, kind: int, accept=None) -> Column:
    """Leftmost non-overlapping matches as structs of start, kind and end, in characters, end exclusive.

    Positions follow from the lengths of the matches and of the text between them.
    ``accept`` drops matches without changing where the search goes on.
    """
    none = F.array().cast(SPAN)

    def locate(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        steps = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("match"))

        def step(state: Column, x: Column) -> Column:
            start = state["at"] + x["gap"]
            end = start + F.length(x["match"])
            span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
            kept = F.concat(state["spans"], span)
            if accept is not None:
                kept = F.when(accept(x["match"]), kept).otherwise(state["spans"])
            return F.struct(end.alias("at"), kept.alias("spans"))

        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.aggregate(steps, start, step, lambda state: state["spans"])

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # A one-element transform binds the matches to a name, so that they are searched for once.
    return F.element_at(F.transform(F.array(found), lambda m: F.when(F.size(m) > 0, locate(m)).otherwise(none)), 1)


def peak_entropy(value: Column, kind: CharacterClass) -> Column:
    """Largest Shannon entropy, in bits a character, of any window of ``kind.window`` characters of ``value``.

    The state holds the sum of n log2 n over the counts n of the window's characters. A step
    counts only the characters that enter and leave, among those that stay.
    """
    size = kind.window
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(size + 1)])

    def growth(stay: Column, char: Column) -> Column:
        """What one more ``char`` adds to the sum."""
        n = F.size(F.filter(stay, lambda c: c == char))
        return F.element_at(terms, n + 2) - F.element_at(terms, n + 1)

    def peak(chars: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            stay = F.slice(chars, F.greatest(i - size + 1, F.lit(1)), F.least(i - 1, F.lit(size - 1)))

            def moved(stay: Column) -> Column:
                left = F.when(i > size, growth(stay, F.get(chars, i - size - 1))).otherwise(0.0)
                return state["sum"] + growth(stay, F.get(chars, i - 1)) - left

            # One-element transforms bind a value to a name, so that it is computed once.
            total = F.element_at(F.transform(F.array(stay), moved), 1)
            return F.element_at(
                F.transform(
                    F.array(total),
                    lambda t: F.struct(
                        t.alias("sum"),
                        F.when(i >= size, F.greatest(state["peak"], F.lit(math.log2(size)) - t / size))
                        .otherwise(state["peak"])
                        .alias("peak"),
                    ),
                ),
                1,
            )

        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak"))
        return F.aggregate(F.sequence(F.lit(1), F.size(chars)), start, step, lambda state: state["peak"])

    return F.element_at(F.transform(F.array(F.split(value, "")), peak), 1)


def _looks_random(kind: CharacterClass):
    def judge(value: Column) -> Column:
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | F.rlike(value, F.lit(pattern))
        return F.when(allowed, False).otherwise(peak_entropy(value, kind) >= kind.bits)

    def accept(value: Column) -> Column:
        return F.exists(F.array(F.regexp_replace(value, F.lit(PLACEHOLDER), F.lit(""))), judge)

    return accept


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with _spans: every secret's start, kind (an index into ``KINDS``) and end, in order.

    Null texts have no spans. Known formats are always reported, and may overlap each other;
    a high-entropy string is left out if a known format overlaps it or a longer one holds it.
    """
    text = F.coalesce(text_col, F.lit(""))
    known = F.concat(
        find_spans(text, ASSIGNMENT, 0, lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= 6),
        find_spans(text, ACCESS_KEY, 1),
        find_spans(text, HEX_KEY, 2),
    )
    random = F.concat(*[find_spans(text, c.pattern, 3, _looks_random(c)) for c in CLASSES])
    fresh = F.filter(
        "_random",
        lambda r: ~F.exists("_known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])),
    )
    longest = F.filter(
        "_fresh",
        lambda r: ~F.exists(
            "_fresh",
            lambda o: (o["start"] <= r["start"]) & (r["end"] <= o["end"]) & (o["end"] - o["start"] > r["end"] - r["start"]),
        ),
    )
    return (
        docs.withColumns({"_known": known, "_random": random})
        .withColumn("_fresh", fresh)
        .withColumn("_spans", F.array_sort(F.array_distinct(F.concat("_known", longest))))
        .drop("_known", "_random", "_fresh")
    )


def redact(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; overlapping secrets by one mask."""
    text = F.col(text_col)

    def step(state: Column, s: Column) -> Column:
        apart = s["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(apart, F.concat(state["parts"], F.array(gap, F.lit(mask)))).otherwise(state["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(
        "_spans",
        start,
        step,
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))),
    )
    return scan(docs, text_col).withColumn(text_col, F.when(F.size("_spans") > 0, clean).otherwise(text)).drop("_spans")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])
        ),
        ",",
    )
