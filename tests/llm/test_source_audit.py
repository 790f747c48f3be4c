"""The audit of sources against a plain computation over small made-up documents."""

import random
import re
from collections import Counter, defaultdict

from quayline.llm import common, source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(rows, least, top):
    groups, langs, documents = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = TERM.findall(lowered(text or ""))
        lang, source = lang or "", source or ""
        groups[lang, source].update(found)
        langs[lang].update(found)
        documents[lang].update(set(found))
    out = []
    for (lang, source), counts in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // (size + 5 * len(kept)) for t in kept}

        own, whole = shares(counts), shares(langs[lang])
        pairs = []
        for (other_lang, other), other_counts in groups.items():
            if other_lang == lang and other != source:
                theirs = shares(other_counts)
                pairs.append((-sum(abs(own[t] - theirs[t]) for t in kept), other.encode(), other))
        terms = [(whole[t] - own[t], t.encode(), t) for t in kept if counts[t] and own[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item, -value, k) for k, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


def test_audit_equals_a_plain_computation(spark):
    rng = random.Random(5)
    words = ["Sea", "sea", "port", "é", "É", "ﬁ", "😀", "quay2dock", "a-b", *[a + b for a in "bdfgk" for b in "aeiou"]]
    rows = [
        (" ".join(rng.choices(words[rng.randint(0, 9) :], k=rng.randint(0, 40))), rng.choice("xyz"), f"s{rng.randint(0, 5)}")
        for _ in range(300)
    ]
    rows += rows[:20] + [(None, None, None), ("sea " * 50, None, "s1"), ("", "w", "s1"), ("port", "w", "s2"), (None, "x", "bare")]
    docs = spark.createDataFrame([(*r, 1, "own") for r in rows], "text string, lang string, source string, n int, term string")
    for least, top in ((3, 4), (30, 50), (1, 7)):
        found = source_audit.audit(docs.repartition(5), least, top).collect()
        assert sorted(map(tuple, found)) == expected(rows, least, top)


def test_audit_of_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_audit.audit(docs).collect() == []


def test_long_texts_are_split_between_terms(monkeypatch):
    text = " ".join(f"Wort{chr(97 + i % 26)}é" for i in range(500)).encode()
    whole = [t for part in source_audit.terms(text) for t in part]
    monkeypatch.setattr(source_audit, "SLICE", 7)
    assert [t for part in source_audit.terms(text) for t in part] == whole == lowered(text.decode()).encode().split()


def test_counts_are_not_gathered_in_the_driver(spark, monkeypatch):
    plans = {}

    def recorded(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return common.stored(df, name)

    monkeypatch.setattr(source_audit, "stored", recorded)
    monkeypatch.setattr(common, "BROADCAST_ROWS", 0)
    rows = [(f"sea port {'quay ' * i}", "x", f"s{i % 3}") for i in range(9)]
    found = recorded(source_audit.audit(spark.createDataFrame(rows, "text string, lang string, source string"), 1), "found")
    assert sorted(map(tuple, found.collect())) == expected(rows, 1, 50)
    # Only tables with a row per source or pair of sources may be sent to every executor.
    assert {name for name, plan in plans.items() if "BroadcastHashJoin" in plan} <= {"term-groups", "source-pairs"}
