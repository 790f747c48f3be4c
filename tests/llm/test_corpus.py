"""The corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayline.llm import byte_bpe, common, exact_dedup, packing, quality, queries, repeated_text
from quayline.llm import secret_scan, simhash_dedup, toxicity, url_filter, vector_search
from quayline.llm.components import components

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "ir", "ol", "um")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(words))


TEXTS = [
    None,
    "",
    "",
    " \n\t ",
    "one",
    "Two  spaces\n\nand 'lines' l'été ½ 名前 \x1c end ",
    "a" * 3000,
    prose(1, 300),
    prose(1, 300),
    prose(1, 300) + " changed",
    "start " + prose(2, 200),
    prose(3, 50) + " " + prose(2, 200) + " " + prose(4, 60),
    prose(5, 20_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(12, TEXTS[12], "y"), (None, "one", "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_exact_copies(docs):
    found = exact_dedup.copies(docs).collect()
    assert len(found) == len(TEXTS) + 2
    kept = {r._id: (r.keep_id, r.group_size) for r in found}
    assert kept[0] == (2, 3) and kept[7] == (8, 2) and kept[9] == (9, 1)
    assert kept[None] == (4, 2) and kept[12] == (12, 2)
    assert sum(r.kept for r in found) == len({t or "" for t in TEXTS})


def test_texts_that_share_a_digest_are_told_apart(docs):
    weak = exact_dedup.copies(docs, digest=lambda text: F.length(text).cast("string").cast("binary")).collect()
    strong = exact_dedup.copies(docs).collect()
    assert {(r._id, r.keep_id, r.group_size) for r in weak} == {(r._id, r.keep_id, r.group_size) for r in strong}


def test_distinct_texts_keep_their_columns(docs, no_docs):
    kept = exact_dedup.distinct_texts(docs)
    assert kept.columns == docs.columns and kept.count() == len({t or "" for t in TEXTS})
    assert exact_dedup.distinct_texts(no_docs).count() == 0


def test_later_documents_meet_earlier_ones(spark, tmp_path):
    def arrive(*rows, **options):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = exact_dedup.copies(docs, folder=str(tmp_path / "state"), **options).collect()
        return {(r._id, r.keep_id, r.group_size, r.kept) for r in found}

    weak = {"digest": lambda text: F.length(text).cast("string").cast("binary")}
    assert arrive((1, "one"), (2, "two"), (3, "one"), **weak) == {(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)}
    assert arrive((0, "one"), (9, "two"), (5, "new"), (6, None), **weak) == {
        (0, 3, 3, False), (9, 9, 2, True), (5, 5, 1, True), (6, 6, 1, True)
    }


def test_many_copies_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COPIES", 10)
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    found = exact_dedup.copies(docs).collect()
    assert len(found) == 300 and {(r.keep_id, r.group_size) for r in found if r._id % 3} == {(299, 200)}
    assert all(r.kept for r in found if r._id % 3 == 0) and sum(r.kept for r in found) == 101


def test_one_row_of_each_near_group_stays(spark, no_docs):
    near = prose(1, 300)
    rows = [(1, near, "a"), (2, near + " changed", "b"), (2, prose(8, 300), "clean"), (None, near, "c"), (None, prose(9, 300), "clean"), (4, prose(9, 300), "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _file string")
    kept = simhash_dedup.one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r._file for r in kept.collect()) == ["a", "clean", "d"]
    assert simhash_dedup.one_of_each_group(no_docs).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 120)}


def test_near_duplicates_equal_all_pairs(spark, no_docs):
    rng = random.Random(6)
    texts = [prose(i, rng.randint(0, 400)) for i in range(60)]
    texts += [t + " " + prose(i, 2) for i, t in enumerate(texts)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    fps = [simhash_dedup.fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(fps):
        for j, b in enumerate(fps[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r._id: r.component_id for r in simhash_dedup.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == group
    assert simhash_dedup.near_duplicates(no_docs).count() == 0


def test_large_bucket_links_connect_what_pairs_connect():
    rng = np.random.default_rng(3)
    fps = np.array([sum(1 << int(b) for b in rng.integers(0, 63, 3)) for _ in range(300)], np.int64)
    linked = [set([int(a), *map(int, b)]) for a, b in simhash_dedup.link_bucket(fps, np.ones(300, bool), 4)]
    assert all(min((a ^ b).bit_count() for b in s - {a}) <= 4 for s in linked for a in s if len(s) > 1)
    assert sum(len(s) - 1 for s in linked) < len(fps)


@pytest.mark.parametrize(
    "url, expected",
    [
        ("https://A.Example.ORG/es/x?q#f", ("a.example.org", "/es/x", "example.org/es/", "block")),
        ("http://example.org/en/17", ("example.org", "/en/17", "example.org/en/1", "block")),
        ("http://myexample.org/es/1", ("myexample.org", "/es/1", "org/", "allow")),
        ("http://a.com/de/", ("a.com", "/de/", "com/de/", "block")),
        ("http://a.com/DE/", ("a.com", "/DE/", None, "allow")),
        ("http://a.net/login", ("a.net", "/login", None, "block")),
        ("http://a.org", ("a.org", "", None, "allow")),
        ("no address", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ],
)
def test_url_verdict(spark, url, expected):
    pages = spark.createDataFrame([(1, url, "own")], "page_id long, url string, rule string")
    row = url_filter.judge(pages).first()
    assert (row.host, row.path, row.rule, row.verdict) == expected


def test_every_rule_meets_every_url(spark):
    prefixes = {"例え/": "block", "ü/é": "allow", "org/": "allow", "a.org/x": "block", "名.org/": "block", "/": "block"}
    hosts = ["例え", "b.例え", "ü", "a.org", "A.ORG", "名.org", "x.名.org", "com", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/é1", "/x", "/X?x")] + [None, "", "例え/", "http://a.org/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "_url long, url string")
    found = url_filter.judge(pages, url_filter.rule_table(spark, prefixes, [])).collect()
    assert sorted(r._url for r in found) == list(range(len(urls)))
    for r in found:
        fits = [
            rule for rule in prefixes for host, path in [rule.split("/", 1)]
            if (r.host == host or r.host.endswith("." + host)) and r.path.startswith("/" + path)
        ]
        best = max(fits, key=len, default=None)
        assert (r.rule, r.verdict) == (best, prefixes.get(best, "allow")), r
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_filter_list_rules(spark):
    lines = [  # made up for the test
        "! comment", "", None, "[Adblock Plus 2.0]", "shop.com##.banner", "||loads.com^$script,third-party",
        "||tracker.net^", "/adserver/*/pixel.", "|https://start.org/x", "@@||good.tracker.net^ok|", "end.gif|", "/^[a-z]\\.io/[0-9]+$/",
        "-promo_",
    ]
    expected = {
        "http://tracker.net": "||tracker.net^",
        "https://a.TRACKER.net/x": "||tracker.net^",
        "http://mytracker.net/": None,
        "http://tracker.network/": None,
        "http://good.tracker.net/ok": "@@||good.tracker.net^ok|",
        "http://good.tracker.net/okay": "||tracker.net^",
        "http://a.b/AdServer/1/2/pixel.png": "/adserver/*/pixel.",
        "http://a.b/adserver/pixel.png": None,
        "http://start.org/xy": "|https://start.org/x",
        "http://www.start.org/xy": None,
        "http://a.b/friend.gif": "end.gif|",
        "http://a.b/end.gift": None,
        "http://q.io/17": "/^[a-z]\\.io/[0-9]+$/",
        "http://a.b/x-promo_1": "-promo_",
        "http://loads.com/": None,
        "http://shop.com/": None,
    }
    rules = url_filter.filter_list(spark.createDataFrame([(x,) for x in lines], "value string"))
    pages = spark.createDataFrame([(u,) for u in expected], "url string")
    found = url_filter.judge(pages, rules).collect()
    assert {r.url: r.rule for r in found} == expected
    assert {r.url for r in found if r.verdict == "block"} == {u for u, r in expected.items() if r and r[0] != "@"}


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials.
    random_key = "q7Zp2LxV9bTn4KdW8sRm3HyC6fJg"
    texts = [f"é password = hunter22, x AKIA{'Q1' * 9} {'0af3' * 7} {random_key}!", "secret=abc token: abcdef", None, prose(1, 99)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = [r.s for r in secret_scan.scan(docs).select(secret_scan.span_list(F.col("_spans")).alias("s")).collect()]
    assert spans == ["assign:2:21,access:25:47,hex:48:76,entropy:77:105", "assign:11:24", "", ""]
    clean = [r.text for r in secret_scan.redact(docs).collect()]
    assert clean == ["é [SECRET], x [SECRET] [SECRET] [SECRET]!", "secret=abc [SECRET]", None, texts[3]]


def test_secrets_are_counted_by_format(spark, tmp_path):
    # Made-up credentials.
    access, key = "AKIA" + "Q1" * 9, "0af3" * 7
    texts = [f"x {access} y", f"{key} {key} {access}", f"token: abcdef {key}", "secret=abcdef secret=abcdef", "none", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    counts = [(found[i].n_assign, found[i].n_access, found[i].n_hex) for i in range(len(texts))]
    assert counts == [(0, 1, 0), (0, 1, 2), (1, 0, 1), (2, 0, 0), (0, 0, 0), (0, 0, 0)]
    assert found[0].base_sha256 == hashlib.sha256(b"access:2:24").hexdigest()


def test_random_secrets_of_small_alphabets_are_found(spark):
    # Made-up credentials.
    rng = random.Random(8)
    lower, base32 = string.ascii_lowercase + string.digits, string.ascii_uppercase + "234567"
    mixed = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(a, k=n)) for a in (lower, base32, mixed) for n in (16, 20, 24, 32) for _ in range(50)]
    docs = spark.createDataFrame([(f"the key {k} is new",) for k in keys], "text string")
    found = [r.text for r in secret_scan.redact(docs).collect()]
    assert found.count("the key [SECRET] is new") > 0.93 * len(keys)


def test_allowed_parts_do_not_hide_a_secret_beside_them(spark):
    # Made-up credentials.
    long = "k3v9x0q7m2z8w1t6r4y5p0b7n3c8d2f6g1h9j4l5"
    texts = [
        f"{long}-prod",
        f"/example/{long}",
        "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
        "a-guide-to-the-ports-of-2019/part-2",
        "5f0c2a77-9d1e-4b36-8a4f-0e6b7c21d953",
        f"{long}+{long[::-1]}",
    ]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    clean = [r.text for r in secret_scan.redact(docs).collect()]
    assert clean == ["[SECRET]", "[SECRET]", *texts[2:5], "[SECRET]"]
    spans = secret_scan.scan(docs).select(F.size("_spans").alias("n")).collect()
    assert [r.n for r in spans] == [1, 1, 0, 0, 0, 1]


def test_very_long_strings_are_scanned(spark):
    # Made-up text: a slug of a megabyte, and a random string of 50,000 characters.
    slug, noise = "ab1-" * 250_000 + "x", "".join(random.Random(2).choices(string.ascii_letters + string.digits, k=50_000))
    docs = spark.createDataFrame([(slug,), (noise,)], "text string")
    assert [r.text for r in secret_scan.redact(docs).collect()] == [slug, "[SECRET]"]


def test_peak_entropy_equals_a_count_of_every_window(spark):
    rng = random.Random(3)
    kind = secret_scan.CLASSES[2]
    texts = ["".join(rng.choices("abc123xyz"[: rng.randint(1, 9)], k=rng.randint(16, 60))) for _ in range(60)]

    def bits(window):
        return -sum(n / len(window) * np.log2(n / len(window)) for n in Counter(window).values())

    found = spark.createDataFrame([(t,) for t in texts], "t string").select(secret_scan.peak_entropy(F.col("t"), kind).alias("e"))
    want = [max(bits(t[i : i + kind.window]) for i in range(len(t) - kind.window + 1)) for t in texts]
    assert np.allclose([r.e for r in found.collect()], want)


def test_token_ids_equal_the_library_and_decode_to_the_text(docs, no_docs):
    import tiktoken

    tokens = byte_bpe.read_ranks(byte_bpe.default_ranks())
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    for row in byte_bpe.decode(byte_bpe.encode(docs)).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert byte_bpe.encode(no_docs).count() == 0


def test_packed_pieces_hold_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    unique = docs.filter("doc_id is not null and score = 'x'")
    pieces = packing.pack(unique).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own])
        assert [p.offset for p in own] == [0, *ends[:-1]] and ends[-1] <= 1024 and int(ends[-1]).bit_count() == 1


def test_all_tokens_of_a_seed_count():
    topic, rare = np.arange(100, 160), np.arange(1000, 1012)
    docs = [np.r_[topic, rare], *[np.r_[t, 5000 + i] for i, t in enumerate(rare)], topic, *[topic[:9]] * 3]
    index = packing.Index(docs)
    assert next(index.neighbours(index.take(0))) == 13
    scores = index.relatedness(0)
    n, size = len(docs), np.array([len(d) for d in docs])
    for i, d in enumerate(docs):
        df = [sum(t in other for other in docs) for t in np.intersect1d(d, docs[0])]
        norm = 1 + packing.K1 * (1 - packing.B + packing.B * size[i] / size.mean())
        want = sum(np.log1p((n - f + 0.5) / (f + 0.5)) * (packing.K1 + 1) / norm for f in df if f > 1)
        assert np.isclose(scores[i], want, rtol=1e-5)


def test_related_documents_come_before_any_other():
    docs = [np.array([7 + i % 2, 100 + i]) for i in range(60)]
    order = packing.Index(docs).order()
    taken = [next(order), *[order.send(False) for _ in docs[1:]]]
    assert sorted(taken) == list(range(60)) and {i % 2 for i in taken[:30]} == {0}


def test_related_documents_meet_from_all_partitions(spark):
    words = [WORDS[k : k + 6] for k in range(0, 60, 6)]
    texts = [" ".join(random.Random(i).choices(words[i % 10], k=60)) for i in range(640)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), 80), "doc_id long, text string")
    topics = {}
    for p in packing.pack(docs).collect():
        topics.setdefault(p.sequence_id, set()).add(p.doc_id % 10)
    assert np.mean([len(t) for t in topics.values()]) < 2


def test_packing_no_documents(no_docs):
    assert packing.pack(no_docs).count() == 0


def test_repeated_bytes_equal_brute_force(docs, no_docs):
    length = repeated_text.LENGTH
    rows = docs.collect()
    data = [(r.text or "").encode() for r in rows]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    want = Counter()
    for r, d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        want[r.doc_id, len(d), int(gone.sum()), hashlib.md5(kept).hexdigest()] += 1
    found = repeated_text.remove_repeats(docs).collect()
    assert Counter((r._id, r.n_bytes, r.n_removed, hashlib.md5(bytes(r.kept)).hexdigest()) for r in found) == want
    assert repeated_text.remove_repeats(no_docs).count() == 0


def test_only_blocks_with_repeated_anchors_are_stored(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefgh ", k=3000)) for _ in range(40)]
    texts[7] = texts[3]
    rows = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "_file long, _row long, _text string")
    assert {r._row for r in repeated_text.find_blocks(rows).select("_row").distinct().collect()} == {3, 7}


def test_repeats_between_unique_texts_with_shuffled_joins(spark, monkeypatch):
    monkeypatch.setattr(common, "BROADCAST_ROWS", -1)
    rng = random.Random(5)
    rows, kept = [], {}
    for i in range(60):
        a, b, c, again = ("".join(rng.choices("abcdefgh ", k=rng.randint(400, 900))) for _ in range(4))
        again = again if i % 3 == 0 else ""
        rows.append((i, f"{a}<{again}>{b}({again}){c}"))
        kept[i] = f"{a}<>{b}(){c}".encode()
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 60 and {r._id: bytes(r.kept) for r in found} == kept


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 16)).tolist()
    vectors[10:30] = [vectors[9]] * 20
    rows = [*enumerate(vectors), (900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("vec_id") % 10 == 0).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 400, 10):
        order = np.lexsort((np.arange(400), -np.round(unit @ unit[q], 12)))
        hits += len({r.vec_id for r in found if r.query_id == q} & set([i for i in order if i != q][:5]))
    assert len(found) == 200 and hits >= 0.9 * 200
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_every_row_is_searched_with_shared_ids_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES", 3)
    rng = np.random.default_rng(5)
    vectors = [v[: 3 + i % 2].tolist() for i, v in enumerate(rng.normal(size=(40, 4)))]
    vectors[7] = vectors[20] = vectors[21] = vectors[8]
    ids = [i // 2 for i in range(40)]
    table = spark.createDataFrame(list(zip(ids, vectors)), "vec_id long, embedding array<double>")
    found = Counter((r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in vector_search.nearest(table, F.lit(True)).collect())
    filled = np.array([v + [0.0] * (4 - len(v)) for v in vectors])
    filled /= np.linalg.norm(filled, axis=1)[:, None]
    want = Counter()
    for q in range(40):
        near = sorted((-round(float(filled[i] @ filled[q]), 9), ids[i]) for i in range(40) if i != q)[:5]
        want.update((ids[q], n + 1, i, -s) for n, (s, i) in enumerate(near))
    assert found == want


def test_classifiers_on_held_out_documents(spark, no_docs):
    rows = []
    for i in range(240):
        text = prose(i, 80)
        if i % 3 == 0:
            text = text.upper().replace(" ", "!! ")
        if i % 2 == 0:
            text = text.replace(" ", " vexatious ", 3)  # stands for a toxic word
        rows.append((i, text, int(i % 3 != 0), int(i % 2 == 0)))
    rows += [(1000, None, None, None), (1001, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int, toxic int")
    learned = docs.filter("doc_id < 160")
    for module, column in ((quality, "good"), (toxicity, "toxic")):
        labels = learned.select(F.col("doc_id").alias("_id"), F.col(column).alias("label"))
        scored = module.score(docs, module.fit(docs, labels)).collect()
        held_out = [r for r in scored if 160 <= r.doc_id < 1000]
        assert np.mean([(r.score >= 0.5) == (r[column] == 1) for r in held_out]) > 0.9
        assert all(0 <= r.score <= 1 for r in scored)
        assert module.score(no_docs, module.fit(no_docs, labels)).count() == 0


def test_quality_is_learned_from_junk_anywhere_in_a_text(spark):
    rows = []
    for i in range(400):
        text = prose(i, 1500)[:5500]
        if i % 2:
            text = text[:350] + "$#@! " * 120 + text[950:]  # made-up junk
        rows.append((i, text, 1 - i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    labels = docs.filter("doc_id < 300").select(F.col("doc_id").alias("_id"), F.col("good").alias("label"))
    network = quality.fit(docs, labels)
    assert np.mean([(network.score(text) >= 0.5) == (good == 1) for _, text, good in rows[300:]]) > 0.9


def test_toxicity_is_the_same_whether_models_are_whole_or_in_parts(spark, monkeypatch):
    # Made-up words stand for toxic ones.
    rows = [(i, prose(i, 60) + (" vexatious grudgel" if i % 2 else ""), i % 2) for i in range(120)] + [(900, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.filter("doc_id < 90").select(F.col("doc_id").alias("_id"), F.col("toxic").alias("label"))
    whole = toxicity.fit(docs, labels)
    monkeypatch.setattr(toxicity, "PART_GRAMS", 700)
    parts = toxicity.fit(docs, labels)
    assert whole.parts == 1 and parts.parts > 2
    found = [{r.doc_id: r.score for r in toxicity.score(docs, m).collect()} for m in (whole, parts)]
    assert found[0].keys() == found[1].keys() and all(np.isclose(found[0][i], found[1][i], atol=1e-5) for i in found[0])
