"""Text operators against brute force on small made-up rows: nulls, empty and repeated texts, ties and clashing column names."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mkopo.llm.components import connected_components
from mkopo.llm.decontaminate import find_items
from mkopo.llm.line_dedup import drop_repeated_lines
from mkopo.llm.ngram_join import similar_documents
from mkopo.llm.packing import WordEncoder, pack, pack_documents
from mkopo.llm.passage_dedup import remove_repeated_passages
from mkopo.llm.perfect_hash import KeyedArrays
from mkopo.llm.personal_data import find_personal_data
from mkopo.llm.quality import judge, quality_weights
from mkopo.llm.secret_scan import RULES, find_secrets
from mkopo.llm.sharding import shard_documents
from mkopo.llm.texts import Texts
from mkopo.llm.url_filter import UrlModel, filter_urls, labelled_by_words

SPACES = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return [w for w in re.split(f"[{SPACES}]+", text or "") if w]


@pytest.fixture(scope="module")
def tokenizer():
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_automaton_finds_what_expressions_find(spark):
    random.seed(1)
    # made-up fragments of credentials
    pool = ["password", "token", "APIKEY", "api_key", " ", "=", ":", '"', "AKIA", "ABCDEF", "0123456789abcdef", "f", "ghp_", "xoxb-", "eyJ", ".", "é", "\n", "-----BEGIN ", "PRIVATE KEY", "-----"]
    texts = ["".join(random.choices(pool, k=random.choice([0, 3, 30, 900]))) for _ in range(600)]
    texts += ["token=" * 3000 + "x", "0f" * 5000, "-----BEGIN RSA PRIVATE KEY-----", "eyJa.eyJb.eyJc.eyJd.e", "token=secret:abcdefgh", "gho_" + "a1" * 18, None]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    counts = defaultdict(int)
    for row in found:
        expected = []
        for k, r in enumerate(RULES):
            for m in re.finditer(f"(?P<ahead>{r.ahead})(?P<secret>{r.secret})", row.text or "", re.A | (re.I if r.fold_case else 0)):
                if len(m["secret"]) >= r.least:
                    expected.append((m.start(), k, m.end()))
                    counts[r.kind] += 1
        assert [(s.kind, s.start, s.end) for s in row.secrets] == [(RULES[k].kind, a, b) for a, k, b in sorted(expected)]
    assert len(found) == len(texts) and set(counts) == {r.kind for r in RULES}


def test_secret_spans(spark):
    # made-up credentials
    rows = [(1, 'é password = "abcdefgh1" token: short'), (2, None), (3, ""), (4, "AKIA" + "B" * 12 + " " + "0f" * 16), (4, "ſecret=abcdefghi")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("secrets", F.lit(0))
    found = sorted((r.doc_id, [tuple(s) for s in r.secrets]) for r in find_secrets(docs).collect())
    assert found == [(1, [("assign", 2, 23)]), (2, []), (3, []), (4, []), (4, [("access", 0, 16), ("hex", 17, 49)])]


def test_personal_data_spans(spark):
    def luhn(digits):
        return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    random.seed(4)
    # made-up addresses and numbers
    pool = ["a", "b.c", "@", "x@y.com", "_", "-", ".", "1", "255", "4111111111111111", "4111 1111 1111 1111", "+49", "(0)", " ", "é", "😀", "000", "10.0.0.1"]
    rows = [(i, "".join(random.choices(pool, k=random.choice([0, 2, 8, 40])))) for i in range(500)] + [(500, None), (501, "1" * 20000 + "a." * 9000 + "@" + "b." * 9000)]
    for row in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect():
        expected = [(k, m.start(), m.end()) for k, (p, valid) in kinds.items() for m in re.finditer(p, row.text or "") if valid(m[0])]
        assert [(s.kind, s.start, s.end) for s in row.personal_data if s.kind in kinds] == expected


def test_personal_data_in_a_text_with_a_million_numbers(spark):
    import time

    # made-up numbers, with an address among every ten thousand
    text = " ".join("10.0.0.1" if i % 10_000 == 9_999 else str(i % 9000) + "x" for i in range(1_000_000))
    docs = spark.createDataFrame([(1, text)], SCHEMA)
    began = time.monotonic()
    spans = find_personal_data(docs).first().personal_data
    assert time.monotonic() - began < 60
    assert [(s.kind, s.start, s.end) for s in spans] == [("ip", m.start(), m.end()) for m in re.finditer(r"10\.0\.0\.1", text)]


def test_account_numbers_need_their_checksum(spark):
    # made-up account numbers: a valid one, and one with a digit changed
    rows = [(1, "DE89 3704 0044 0532 0130 00"), (2, "DE88 3704 0044 0532 0130 00")]
    found = {r.doc_id: [s.kind for s in r.personal_data] for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: ["iban"], 2: []}


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_windows(spark, monkeypatch, block_bytes):
    monkeypatch.setattr("mkopo.llm.decontaminate.BLOCK_BYTES", block_bytes)
    random.seed(3)
    signs = ["a", "b", "Ab", "é", ".", "  ", "c1", "\n"]
    make = lambda n: "".join(random.choice(signs) + random.choice([" ", ""]) for _ in range(n))
    docs = [(i, make(random.choice([1, 5, 60]))) for i in range(40)] + [(40, None), (41, "")]
    items = [(i, make(n)) for i, n in enumerate([0, 1, 4, 6, 9])] + [(None, "a"), (9, None)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    found = find_items(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), window=3).collect()
    for row in found:
        text, hit, names = split(row.text), set(), set()
        for name, item in items:
            item = split(item) if name is not None else []
            for i in range(max(len(item) - 3, 0) + 1 if item else 0):
                for j in range(len(text)):
                    if text[j : j + len(item[i : i + 3])] == item[i : i + 3]:
                        hit |= set(range(j, j + len(item[i : i + 3])))
                        names.add(str(name))
        assert (row.n_words, {k for r in row.hits for k in range(r.start, r.end)}, row["items"]) == (len(text), hit, sorted(names))


@pytest.mark.parametrize("common_lines", [4096, 5])
def test_line_dedup(spark, monkeypatch, common_lines):
    monkeypatch.setattr("mkopo.llm.line_dedup.COMMON_LINES", common_lines)
    random.seed(2)
    pool = ["aé bc", " aé bC\t", "", "x" * 5, "hello world", "Hello world ", "short", "zzzzz q\r", *(f"u{i:04}" for i in range(30))]
    rows = [(i, None if i == 3 else "\n".join(random.choices(pool, k=random.choice([0, 1, 4, 9])))) for i in range(120)]
    key = lambda line: lower(line.strip(SPACES))
    holders = defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(i)
    expected = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 5 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), min_chars=5, min_docs=3)
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in found.collect()) == expected


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64))
    arrays = KeyedArrays(keys[::2], value=keys[::2])
    assert sorted(arrays.number(keys[::2])) == list(range(len(keys[::2])))
    there, values = arrays.probe(keys)
    assert there.tolist() == [i % 2 == 0 for i in range(len(keys))] and (values["value"] == keys[there]).all()


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 199), (200, 199)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 199: 199, 200: 199}


@pytest.mark.parametrize("width, percent, block", [(3, 90, 1 << 15), (5, 80, 4)])
def test_similarity_join(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr("mkopo.llm.ngram_join.BLOCK_SETS", block)
    random.seed(5)
    rows = [(0, None), (1, ""), (2, "a b"), (3, "A  b"), (4, "a")]
    for _ in range(25):
        base = [f"w{random.randrange(40)}" for _ in range(random.choice([3, 8, 25, 60, 150]))]
        for _ in range(random.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(random.choice([0, 1, 2, 4])):
                copy[random.randrange(len(copy))] = "x"
            rows.append((len(rows), "\n".join(copy)))
    sets = []
    for i, text in rows:
        w = words(lower(text))
        sets.append({tuple(w[k : k + width]) for k in range(max(len(w) - width, 0) + 1)} if w else set())
    group, n_links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                n_links[i] += 1
                n_links[j] += 1
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), width=width, percent=percent).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), g, n) for i, (s, g, n) in enumerate(zip(sets, group, n_links))]


def test_similarity_join_with_repeated_ids(spark):
    near = [" ".join(f"w{i}" for i in range(k, k + 60)) for k in range(3)]
    rows = [(1, near[0]), (1, ""), (1, None), (2, near[1]), (2, near[1]), (3, near[2]), (3, "other"), (4, "alone"), (None, near[0])]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), width=3, percent=90).collect()
    expected = [(1, 58, 1, 3), (1, 0, 1, 0), (1, 0, 1, 0), (2, 58, 1, 3), (2, 58, 1, 3), (3, 58, 1, 3), (3, 1, 1, 0), (4, 1, 4, 0), (None, 58, None, 0)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


@pytest.mark.parametrize("hot_bytes", [1 << 18, 100, 0])
def test_repeated_passages(spark, monkeypatch, hot_bytes):
    monkeypatch.setattr("mkopo.llm.passage_dedup.HOT_BYTES", hot_bytes)
    random.seed(6)
    make = lambda n: "".join(random.choices("abcdé fg\n", k=n))
    shared = [make(random.choice([20, 40, 90])) for _ in range(20)]
    rows = [(0, None), (1, ""), (2, "a" * 99), (3, "ab" * 50)]
    rows += [(i, "".join(random.choice([make(30), random.choice(shared)[random.randrange(5) :]]) for _ in range(6))) for i in range(4, 90)]
    rows += [(300, rows[9][1]), (10, rows[10][1])]
    count = defaultdict(int)
    texts = [(i, (t or "").encode()) for i, t in rows]
    for _, t in texts:
        for k in range(len(t) - 29):
            count[t[k : k + 30]] += 1
    expected = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - 29):
            if count[t[k : k + 30]] > 1:
                gone[k : k + 30] = b"\1" * 30
        expected.append((i, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(t, gone) if not g)))
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length=30).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)


def test_edges_of_a_common_passage_are_not_compared_in_one_task(spark, monkeypatch):
    from mkopo.llm import passage_dedup

    random.seed(7)
    make = lambda n: "".join(random.choices("abcdefgh", k=n))
    licence = make(400)
    rows = [(i, make(250) + licence + make(250)) for i in range(300)]

    def limited(length):
        def find(rows):
            assert sum(map(len, rows.column("passage").to_pylist())) < 20_000
            return repeats(length)(rows)

        return find

    repeats = passage_dedup._repeats
    monkeypatch.setattr(passage_dedup, "_repeats", limited)
    monkeypatch.setattr(passage_dedup, "HOT_BYTES", 10_000, raising=False)
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(400 <= r.n_removed < 410 and r.n_spans == 1 for r in found) and len(found) == 300


def test_shards_are_even_and_hold_copies_together(spark):
    rows = [(i, "same" if i % 3 == 0 else f"pair {i // 2}" if i % 3 == 1 else None if i < 9 else str(i)) for i in range(600)]
    found = shard_documents(spark.createDataFrame(rows, SCHEMA), shards=4).toPandas()
    by_shard = found.groupby("shard").slot.apply(sorted)
    assert len(found) == 600 and all(slots == list(range(150)) for slots in by_shard)


def test_word_encoder_gives_the_ids_of_whole_texts(tokenizer):
    random.seed(1)
    signs = ["a", "b'", "'s", "don't", " ", "  ", "\n", "\t", "é", "\u00a0", "\u3000", "\x85", "\x1c", "à", "1", "!", "<|endoftext|>", "中文"]
    texts = ["", *("".join(random.choices(signs, k=random.choice([1, 3, 10, 60]))) for _ in range(3000))]
    encoder = WordEncoder(tokenizer)
    whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        ids, n = encoder(Texts.of(pa.array(texts)))
        assert [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])] == whole


def test_packing_places_every_token_once(spark, tokenizer):
    lengths = np.random.default_rng(2).integers(1, 5000, 300)
    pieces = sorted(pack(lengths, 1024))
    assert [sum(p[2] for p in pieces if p[0] == i) for i in range(300)] == lengths.tolist()
    assert 1 + max(p[3] for p in pieces) <= lengths.sum() / 1024 + 1
    rows = [(i, None if i == 0 else "word " * i * 40) for i in range(60)]
    found = pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(1), tokenizer).toPandas()
    for _, doc in found.sort_values("start").groupby("doc_id"):
        assert doc.start.tolist() == [0, *doc.length.cumsum()[:-1]] and doc.length.sum() == doc.doc_tokens.iloc[0]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 1024


def test_quality_counts_and_verdicts(spark):
    random.seed(8)
    good = lambda: " ".join(random.choice(["the", "river", "runs", "down", "to", "sea", "and", "hills", "stand", "over", "green", "fields"]) for _ in range(60))
    junk = lambda: " ".join(random.choice(["$$$", "win!!", "###", "<b>", "%%"]) + str(random.randrange(999)) for _ in range(60))
    rows = [(i, good() if i % 2 else junk()) for i in range(200)] + [(200, None), (201, "a b c d e a b c d e\nx\nx\n\n\n"), (202, "")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("kept", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in judge(docs, quality_weights(docs, labels)).collect()}
    # documents from 100 on are held out
    assert np.mean([found[i].kept == bool(i % 2) for i in range(100, 200) if not found[i].base_failed]) > 0.95
    odd = found[201]
    assert (odd.n_words, odd.word_chars, odd.n_dup_lines, odd.n_repeat_words, odd.base_failed) == (12, 12, 1, 10, True)
    assert found[200].n_words == found[202].n_words == 0 and not found[200].kept


def test_url_rules_and_model(spark):
    # made-up hosts; half of them train the model, the others test it
    rows = [(i, f"http://{'free-cheap-win' if i % 3 == 0 else 'garden'}{i}.example.org/a/{i}") for i in range(300)]
    rows += [(900, "x://WWW.Example.com/en/1?q#f"), (901, "http://a.net/es/"), (902, "http://anet/es/"), (903, None), (904, "no host")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    model = UrlModel(pages.where("page_id < 150").withColumn("label", (F.col("page_id") % 3 == 0).cast("int")))
    found = {r.page_id: r for r in filter_urls(pages, model).collect()}
    assert np.mean([(found[i].verdict == "block") == (i % 3 == 0) for i in range(150, 300)]) > 0.95
    assert found[900][2:] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[901][4:] == ("net/es/", "block") and found[902].rule is None
    assert found[903][2:5] == found[904][2:5] == ("", "", None)


def test_unwanted_hosts_without_a_rule_are_blocked(spark):
    # made-up hosts, of which no rule names any
    kinds = ["adult-x", "porn-tube", "casino-win", "payday-loans", "spam-farm"]
    rows = [(i, f"http://{'blog.' + kinds[i // 2 % 5] if i % 2 else 'www.gardens'}.example.org/a/{i}") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = filter_urls(pages, UrlModel(labelled_by_words(pages))).collect()
    assert all(r.rule is None and (r.verdict == "block") == (r.page_id % 2 == 1) for r in found)


def test_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([], SCHEMA)
    for run in (find_secrets, find_personal_data, drop_repeated_lines, similar_documents, remove_repeated_passages, shard_documents):
        assert run(docs).count() == 0
    assert pack_documents(docs, tokenizer).count() == 0


def test_most_copies_share_a_shard(spark):
    rows = [(i, f"text {i // 5}") for i in range(8000)]
    found = shard_documents(spark.createDataFrame(rows, SCHEMA), shards=4).toPandas()
    spread = found.groupby(found.doc_id // 5).shard.nunique()
    assert (spread == 1).mean() > 0.9 and set(found.shard.value_counts()) == {2000}


def test_quality_counts_against_brute_force(spark):
    random.seed(9)
    signs = ["a", "bé", "#", "<x>", "中", " ", "  ", "\n", "\t", " ", "c d", "a b a b a"]
    rows = [(i, "".join(random.choices(signs, k=random.choice([0, 1, 8, 60])))) for i in range(300)] + [(300, None)]
    for row in judge(spark.createDataFrame(rows, SCHEMA), np.zeros(1 << 20)).collect():
        text, found = row.text or "", words(row.text)
        places = defaultdict(list)
        for k in range(len(found) - 4):
            places[tuple(found[k : k + 5])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        counts = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        failed = len(found) < 10 or 100 * len(repeated) > 20 * len(found)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (*counts, failed)


def test_url_rules_against_brute_force(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    random.seed(10)
    pool = ["http://", "://", "www.", "Example.com", "a.net", "xnet", "net", "com", "/", "/en/", "/es/x", "/fr/", "?q", "#f", ".", "/EN/"]
    rows = [(i, "".join([random.choice(["http://", ""]), *random.choices(pool, k=random.choice([1, 2, 3, 5]))])) for i in range(1000)] + [(1000, None), (1001, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    for row in filter_urls(pages, UrlModel(labelled_by_words(pages))).collect():
        rest = (row.url or "").partition("://")[2]
        host = lower(re.match("[^/?#]*", rest)[0])
        path = re.match("[^?#]*", rest[len(host) :])[0]
        fits = [r for r in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == rules[rule] if rule else row.verdict in ("allow", "block")


def test_job_columns_digest_what_the_operators_find(spark, tmp_path):
    from hashlib import sha256

    from mkopo.llm import jobs

    digest = lambda text: sha256(text.encode()).hexdigest()
    # made-up credentials and test items
    item = " ".join(f"w{i}" for i in range(12))
    rows = [(1, 'é token = "abcdefgh1" AKIA' + "B" * 16), (2, None), (3, f"so: {item.upper()}, w0"), (4, "gho_" + "Zq" * 20)]
    rows += [(i, f"{i}\n  A line that stands in each of these documents \nend") for i in range(5, 11)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", item), ("a", item), ("c", "not there")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    secrets = {r.doc_id: r for r in jobs.secrets_in_documents(spark, str(tmp_path)).collect()}
    spans = "assign:2:20,access:22:42"
    assert secrets[1][1:] == (1, 1, 0, digest(spans), spans)
    assert secrets[2][1:] == (0, 0, 0, digest(""), "") and secrets[4][1:] == (0, 0, 0, digest(""), "code_host_token:0:44")
    hits = {r.doc_id: r for r in jobs.benchmark_hits(spark, str(tmp_path)).collect()}
    assert hits[3][1:] == (14, 12, 2, digest("a,b"), True) and hits[2][1:] == (0, 0, 0, digest(""), False)
    kept = {r.doc_id: r for r in jobs.repeated_line_removal(spark, str(tmp_path)).collect()}
    assert kept[5][1:] == (3, 1, digest("5\nend")) and kept[10][1:] == (3, 0, digest(rows[-1][1])) and kept[2][1:] == (1, 0, digest(""))


def test_empty_tables_of_judged_and_searched_texts(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge(docs, quality_weights(docs, labels)).count() == 0
    assert filter_urls(pages, UrlModel(labelled_by_words(pages))).count() == 0
    some = spark.createDataFrame([(1, "a b"), (2, None)], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_items(docs, items).count() == 0 and [r["items"] for r in find_items(some, items).collect()] == [[], []]
