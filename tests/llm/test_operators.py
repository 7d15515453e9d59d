"""Corpus operators against plain Python versions, on rows that the tests make up.

The rows hold null and empty texts, null sources, repeated rows, ties and
columns whose names the operators use themselves.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm import plain
from tokenizers import Tokenizer

from ticklake.llm import boilerplate, components, credentials, decontaminate, mixing, quality, repeats, sharding, simhash, staging, token_files, urls

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    staging.prepare(spark)
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = [prose(rng.randint(15, 120)) for _ in range(60)]
    passage = prose(40)
    texts = base + base[:6] + [b + " end" for b in base[6:12]] + [f"{prose(20)}\n{passage} {prose(9)}" for _ in range(8)]
    texts += [None, "", " \n\t ", "one", "Same Line\nSame Line\n\nother", prose(9000), "x" * 5000, "a  b\r\n c\0d 漢字 😀"]
    rng.shuffle(texts)
    return [(i, t, rng.choice(["s1", "s2", "s10", None])) for i, t in enumerate(texts)]


def table(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def test_mix_meets_targets(spark, docs):
    df = table(spark, docs)
    rows = mixing.mix(df, staging.word_count(F.col("text")), mixing.cycling_weights(df)).collect()
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(plain.words(text))
    want = plain.targets(sizes, {"s1": 1, "s10": 2, "s2": 3, None: 1})
    taken, largest = Counter(), Counter()
    for r in rows:
        assert r["mix_size"] == len(plain.words(r["text"])) and r["mix_copies"] <= 3
        assert r["mix_target"] == pytest.approx(want[r["source"]])
        taken[r["source"]] += r["mix_size"] * r["mix_copies"]
        largest[r["source"]] = max(largest[r["source"]], r["mix_size"])
    assert all(abs(taken[s] - want[s]) <= largest[s] for s in want)
    assert mixing.mix(df.limit(0), F.lit(1), mixing.cycling_weights(df)).count() == 0


def test_token_store_round_trip(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    token_files.write_tokens(table(spark, docs), str(tmp_path / "store"), path, 2)
    for r in token_files.read_tokens(spark, str(tmp_path / "store")).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(docs[r["doc_id"]][1] or "", add_special_tokens=False).ids, 2]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_files.write_tokens(table(spark, []), str(tmp_path / "none"), path, 2)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_words_next_to_odd_white_space():
    rng = random.Random(11)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    tokenizer = Tokenizer.from_file(path)
    batches = [["a b \xa0", "\xa0\xa0c d"], ["b \xa0 c", "x \xa0\xa0c \xa0"], ["\x1cb c\x1f d\u3000", "a b\x85 \0 c"]]
    batches += [["".join(rng.choices("ab é \xa0\u3000\x85\x1c\t\n", k=rng.randint(0, 40))) for _ in range(60)] for _ in range(40)]
    for texts in batches:
        want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [ids.tolist() for ids in encoder.encode(texts)] == want


def test_tokens_of_rows_that_share_an_id(spark, tmp_path):
    rows = [(i % 3 or None, f"text {i}", None) for i in range(90)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(table(spark, rows), str(tmp_path / "store"), path, 2)
    got = [(r["doc_id"], r["start"], len(r["ids"]) // 4) for r in token_files.read_tokens(spark, str(tmp_path / "store")).orderBy("start").collect()]
    assert [d or 0 for d, _, _ in got] == sorted(d or 0 for d, _, _ in rows)
    assert [s for _, s, _ in got] == [sum(n for _, _, n in got[:i]) for i in range(len(got))]


def test_coder_starts_at_marks():
    rng = np.random.default_rng(1)
    ids = np.minimum(rng.geometric(0.01, 1_300_000), 3000)
    coder = token_files.Coder(token_files.shares(np.bincount(ids)))
    coded = coder.encode(ids)
    assert (coder.decode(len(ids), *coded) == ids).all()
    assert (coder.decode(len(ids), *coded, first=1_200_001) == ids[1_200_001:]).all()
    assert sum(map(len, coded[:2])) < 1.2 * len(ids)


def test_shards_are_even_and_gapless(spark, docs):
    rows = table(spark, [*docs, *docs[:5], (None, None, None)], SCHEMA)
    rows = rows.withColumns({name: F.lit("own") for name in ("slot", "part", "ends", "of", "block", "start")})
    slots = {}
    for r in sharding.shard(rows, 7).collect():
        assert r["part"] == r["start"] == "own"
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard(rows.limit(0), 3).count() == 0


@pytest.mark.parametrize("block", [sharding.ROWS_PER_BLOCK, 150])
def test_copies_of_a_row_spread_over_shards(spark, monkeypatch, block):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", block)
    rows = [(1, "copied", "s")] * 400 + [(1, f"same id {i}", "s") for i in range(398)] + [(1, None, "s"), (1, "s", None)]
    dealt = sharding.shard(table(spark, rows), 4).collect()
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in dealt) == Counter(rows)
    assert Counter(r["shard"] for r in dealt) == dict.fromkeys(range(4), 200)
    copies = {(r["shard"], r["slot"]) for r in dealt if r["text"] == "copied"}
    assert all(60 < n < 140 for n in Counter(s for s, _ in copies).values())
    assert sum((s, i + 1) in copies for s, i in copies) < 280


def test_hypergeometric_counts_follow_the_law():
    rng = random.Random(3)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert sum(draws) / len(draws) == pytest.approx(6, abs=0.05)
    assert np.var(draws) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.05)
    matrix = sharding.communication_matrix([5, 0, 17, 9], 4, seed=1)
    assert [sum(r) for r in matrix] == [5, 0, 17, 9] and sorted(map(sum, zip(*matrix, strict=True))) == [7, 8, 8, 8]


def test_shared_lines_go(spark):
    rows = [(i, f"own {i}\nshared\n\nrare", f"s{i}" if i else None) for i in range(12)] + [(12, None, "s1"), (13, "shared", "s1")]
    rows += [(14 + i, f"rare twice\nown {i}", "s1") for i in range(20)]
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in boilerplate.remove_boilerplate(table(spark, rows), 12).collect()}
    assert got[3] == ("own 3\n", 2) and got[12] == (None, 0) and got[13] == ("", 1) and got[20] == ("rare twice\nown 6", 0)
    few = {r["doc_id"]: r["lines_removed"] for r in boilerplate.remove_boilerplate(table(spark, rows), 13).collect()}
    assert not any(few.values())


def test_near_copies_form_groups(spark, docs):
    marks = {d: plain.fingerprint(t) for d, t, _ in docs}
    want = plain.groups(marks)
    for r in simhash.near_duplicates(table(spark, docs)).collect():
        assert (r["bits"] % (1 << 64), r["component_id"]) == (marks[r["doc_id"]], want[r["doc_id"]])
    more = [docs[want[5]], (None, "one", None), (None, "no other text has these words", "s"), (0, "nor these few words", "s")]
    kept = simhash.keep_one(table(spark, [*docs, *more]).withColumn("row", F.lit("own"))).collect()
    own = [r["doc_id"] for r in kept if (r["doc_id"], r["text"], r["source"]) not in more[2:]]
    assert sorted(own) == sorted(set(want.values())) and len(kept) == len(own) + 2
    assert simhash.keep_one(table(spark, [])).count() == 0


def test_large_buckets_lose_no_link():
    rng = random.Random(5)
    bits = [rng.getrandbits(64) for _ in range(40)]
    bits += [b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(1, 5))) for b in bits for _ in range(4)]
    links = simhash.link_bucket(np.array(bits, dtype=np.uint64), 4)
    root = list(range(len(bits)))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    assert {i: find(i) for i in range(len(bits))} == plain.groups(dict(enumerate(bits)))


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in components.connected_components(table(spark, links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {100 + i: 100 for i in range(20)}


def test_url_rules(spark):
    rules = [urls.Rule("allow", "com", "/"), urls.Rule("block", "a.com", "/en/"), urls.Rule("allow", "www.a.com", "/en/"), urls.Rule("block", "net", "/")]
    pages = [(200, "http://X.A.COM/en/1?q=/"), (201, "http://www.a.com/en/1"), (202, None), (203, "no scheme"), (204, "https://acom")]
    got = {r["page_id"]: r for r in urls.judge(table(spark, pages, "page_id long, url string"), rules).collect()}
    assert (got[200]["host"], got[200]["path"], got[200]["rule"]) == ("x.a.com", "/en/1", "a.com/en/")
    assert got[201]["rule"] == "www.a.com/en/" and got[202]["host"] == got[203]["path"] == "" and got[204]["rule"] is None
    assert got[200]["verdict"] == "block" and got[202]["verdict"] == "allow"


def test_url_model_judges_what_no_rule_covers(spark):
    pages = [(i, f"https://good{i}.com/story/{i}") for i in range(60)] + [(100 + i, f"http://pills{i}.net/buy/{i}") for i in range(60)]
    pages += [(200, "http://good7.org/story/7"), (201, "http://pills7.org/buy/7"), (201, "http://pills7.org/buy/7")]
    rows = urls.judge(table(spark, pages, "page_id long, url string"), [urls.Rule("allow", "com", "/"), urls.Rule("block", "net", "/")])
    assert sorted((r["page_id"], r["verdict"]) for r in rows.where("rule is null").collect()) == [(200, "allow"), (201, "block"), (201, "block")]


def test_repeats_are_cut(spark, docs):
    want = plain.without_repeats({d: t for d, t, _ in docs})
    got = repeats.remove_repeats(table(spark, docs).withColumn("n_words", F.lit("own"))).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want
    assert sum(w[1] for w in want.values()) > 500


def test_rows_that_share_an_id_get_their_own_repeats(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(20)) for name in "abcd")
    rows = [(0, f"{a} {b}"), (1, f"one {a}"), (5, f"{a} five"), (5, f"{c} five"), (None, f"{b} x"), (None, f"{c} y"), (None, f"{d} z"), (None, f"{d} {a}")]
    df = table(spark, [(*r, "s") for r in [*rows, rows[4]]])
    got = Counter((r["doc_id"], r["text"]) for r in repeats.remove_repeats(df).collect())
    assert got == Counter([(0, rows[0][1]), (1, "one"), (5, "five"), (5, rows[3][1]), (None, "x"), (None, "x"), (None, "y"), (None, rows[6][1]), (None, d)])
    _, found = repeats.repeated_windows(df, 13)
    assert {len(r["codes"]) for r in found.collect()} == {8}


def test_credentials_link_their_parts(spark):
    # All keys here are made up for the test.
    identifier, secret = "AKIA" + "Q7" * 8, "wJalr/XUtn+FEMI" * 2 + "K7MDENGbPx"
    texts = [None, "", f"id {identifier} key {secret} at https://store.test/x", f"only {secret}", f"{identifier} " + "z " * 500 + secret,
             'é Password: "abc" API_key=abcdef1 token=secret=abcdefg', "0123456789abcdef" * 2 + " 😀 " + "a" * 24, f"https://a.test {identifier}",
             " ".join(f"{i:030x} é" for i in range(1500)), f"{identifier} secret={secret} https://store.test",
             f"{identifier} {'0123456789abcdef0123' * 2} https://store.test", f"{identifier + 'Q7' * 10} https://store.test"]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(2, texts[2], None)]
    for r in credentials.scan(table(spark, rows)).select("doc_id", credentials.as_text(F.col("plain")).alias("p"), credentials.as_text(F.col("found")).alias("f")).collect():
        want = plain.plain_spans(texts[r["doc_id"]])
        assert r["p"] == ",".join(want)
        extra = [s.split(":")[0] for s in r["f"].split(",") if s and s not in want]
        assert extra == {2: ["secret", "endpoint"], 9: ["endpoint"], 10: ["endpoint"]}.get(r["doc_id"], [])


def test_leaks_survive_small_edits(spark):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    items = [(i, prose(40)) for i in range(5)] + [(5, None), (6, "short"), (7, "")]
    edited = items[1][1].replace("a", "A").replace(" ", "\n", 3)
    edited = edited[:50] + "#" + edited[52:90] + edited[91:]
    texts = [prose(300), f"{prose(50)} {items[0][1]} {prose(9)}", f"{edited} {prose(30)}", None, "", "short", items[2][1], prose(20_000) + items[3][1]]
    got = decontaminate.leaks(table(spark, [(i, t, None) for i, t in enumerate(texts)]), table(spark, items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 0), (2, 1), (6, 2), (7, 3)}
    for r in got:
        region = decontaminate.normalized(texts[r["doc_id"]])[max(0, r["start"] - 12) : r["end"] + 12].decode()
        probes = decontaminate.Probes([(0, items[r["item_id"]][1])]).text
        assert min(plain.edits_within(p.decode(), region) for p in probes) <= r["edits"]


@pytest.mark.parametrize("block", [decontaminate.BYTES_PER_BLOCK, 500])
def test_parts_of_items_and_short_items_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BYTES_PER_BLOCK", block)
    rng = random.Random(13)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    items = [(i, prose(80)) for i in range(4)] + [(4, "nine little words in a row"), (5, "tiny")]
    part = 3 * decontaminate.PROBE // 2
    texts = [f"{prose(30)} {items[i][1][at : at + part]} {prose(30)}" for i in range(4) for at in range(0, len(items[i][1]) - part, 23)]
    texts += [f"{prose(9)} Nine little  words in a row", "nine little words on a row tiny", prose(500)]
    want = {(k, i) for k, t in enumerate(texts) for i, item in items[:4] if any(item[a : a + decontaminate.PROBE] in t for a in range(len(item) - decontaminate.PROBE + 1))}
    got = decontaminate.leaks(table(spark, [(i, t, None) for i, t in enumerate(texts)]), table(spark, items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want | {(len(texts) - 3, 4)}


def test_only_rows_that_hold_a_passage_go(spark):
    item = " ".join(f"word{i}" for i in range(30))
    rows = [(None, f"so {item}", "s"), (None, "clean", "s"), (4, item, "s"), (4, "clean too", "s"), (4, None, "s"), (None, None, None)]
    kept = decontaminate.remove_leaked(table(spark, rows).withColumn("held", F.lit("own")), table(spark, [(0, item)], "item_id long, text string"))
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(None, "clean"), (4, "clean too"), (4, None), (None, None)}


def test_quality_measures_and_rules(spark, docs):
    labels = table(spark, [(0, 1), (1, 0), (None, 0), (2, None), (999, 0)], "doc_id long, quality int")
    rows = quality.judge(table(spark, docs), labels).collect()
    for r in rows:
        n = plain.measures(docs[r["doc_id"]][1])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == n
        assert r["base_failed"] == (n[0] < 10 or 100 * n[4] > 20 * n[0]) and r["kept"] == (not r["base_failed"])


def test_pipeline_keeps_columns_of_any_name(spark, docs, tmp_path):
    names = ("kept", "n_words", "mix_copies", "full", "row", "shard", "_doc", "threshold", "component_id")
    rows = table(spark, [*docs, *docs[:3], (None, None, None)]).withColumns({name: F.lit("own") for name in names})
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(0, 1), (None, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, [(0, docs[0][1]), (1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, rows, str(tmp_path))
        assert result.columns == rows.columns
        assert {r["n_words"] for r in result.collect()} == {"own"}
        assert stage(spark, rows.limit(0), str(tmp_path)).count() == 0
    dealt = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert dealt and {r["kept"] for r in dealt} == {"own"} and {type(r["shard"]) for r in dealt} == {int}


def test_repeated_ids_teach_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "learn", lambda values, bad: seen.append(len(bad)) or [])
    rows, labels = table(spark, [(i % 3, f"text {i}", None) for i in range(300)]), table(spark, [(i % 3, 1) for i in range(30)], "doc_id long, quality int")
    quality.learned_rules(rows, labels)
    many = spark.range(40_000).selectExpr("id doc_id", "1 quality")
    quality.learned_rules(many.selectExpr("doc_id", "'a' text"), many, sample=400)
    assert seen[0] == 3 and 300 < seen[1] < 500


def test_learned_rules_hold_on_unseen_rows():
    rng = np.random.default_rng(2)
    values = {"symbols": rng.random(4000), "length": rng.random(4000)}
    bad = (values["symbols"] > 0.8) | ((values["length"] < 0.2) & (values["symbols"] < 0.3))
    half = np.arange(4000) < 2000
    rules = quality.learn({k: v[half] for k, v in values.items()}, bad[half])
    found = np.any([np.all([c.holds(values) for c in rule], axis=0) for rule in rules], axis=0)
    assert (found == bad)[~half].mean() > 0.95
    assert quality.learn(values, np.zeros(4000, dtype=bool)) == []


def test_checksum_of_a_shard_row(spark):
    assert spark.range(1).select(F.crc32(F.lit("é").cast("binary"))).first()[0] == zlib.crc32("é".encode())
