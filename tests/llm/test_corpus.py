"""Corpus operators against brute force and round trips on small, odd rows made up for the tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from budgetlens.llm import (chunked_encoding, classifier, packing, quality_rules, shards, simhash, token_counts,
                            url_filter, vector_search, warc)
from budgetlens.session import checkpoint_root, new_work_dir, ship_package

LONG = "the quick brown fox met 3 dogs, didn't it? Grüße aus Köln! " * 300
RANDOM = np.random.default_rng(3)
WORDS = ["the", "of", "and", "naïve", "don't", "x1", "###", "Straße", "日本", "a<|endoftext|>b", "tail,", "́mark"]
TEXTS = [None, "", "   \n\t ", "one", LONG, LONG, LONG + "more", "no" * 3000, "a\x1cb\x85c d"] + [
    " ".join(RANDOM.choice(WORDS, 80)) for _ in range(12)]
DOCS = "doc_id long, text string, score string, offset string"


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    rows = [(i, text, "kept", None) for i, text in enumerate(TEXTS)] + [(None, "no id here", None, None), (3, "one", None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_file(tokenizer)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def empty(docs):
    return docs.limit(0)


def test_encoding_equals_the_library_and_decodes(docs, tokenizer, library):
    found = chunked_encoding.encode_texts(docs, tokenizer, average=64).collect()
    assert len(found) == docs.count()
    for row in found:
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids_of(library, row["text"])
    assert chunked_encoding.encode_texts(empty(docs), tokenizer).count() == 0


def test_crowded_chunks_are_spread_and_meet_again(spark, docs, tokenizer, library, monkeypatch):
    monkeypatch.setattr(chunked_encoding, "CROWDED", 1)
    copies = docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(40)))).repartition(7)
    found = chunked_encoding.encode_texts(copies, tokenizer, average=64)
    ids = {row.text: row.token_ids for row in found.select("text", "token_ids").distinct().collect()}
    assert found.count() == 40 * docs.count() and len(ids) == docs.select("text").distinct().count()
    for text, own in ids.items():
        assert np.frombuffer(own, "<u4").tolist() == ids_of(library, text)


def test_encoding_with_a_tokenizer_that_keeps_white_space(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in chunked_encoding.encode_texts(docs, path).collect():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids_of(library, row["text"])


def test_token_counts_are_cached_by_content(spark, docs, tokenizer, library):
    cache = new_work_dir(spark, "counts")
    for _ in range(2):
        found = token_counts.count_tokens(docs, tokenizer, cache).collect()
        assert len(found) == docs.count()
        assert all(row["n_tokens"] == len(ids_of(library, row["text"])) for row in found)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count()
    assert token_counts.count_tokens(empty(docs), tokenizer, cache).count() == 0


def test_blanks_count_where_the_tokenizer_keeps_them(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ["  padded  ", "padded", "padded  ", None]
    rows = token_counts.count_tokens(spark.createDataFrame([(t,) for t in texts], "text string"), path, new_work_dir(spark, "counts")).collect()
    assert len(rows) == 4 and all(row["n_tokens"] == len(ids_of(library, row["text"])) for row in rows)


def test_packing_keeps_every_token_in_few_sequences(docs, tokenizer, library):
    pieces = packing.token_pieces(docs, tokenizer, capacity=128)
    packed = packing.pack(pieces, lanes=1, capacity=128)
    rows = packed.collect()
    wanted = [np.array([*ids_of(library, r["text"]), 1]) for r in docs.collect()]
    assert sum(r["length"] for r in rows) == sum(map(len, wanted))
    assert len({r["sequence_id"] for r in rows}) <= 1 + sum(map(len, wanted)) / 128 * 1.05
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 128
    joined = {r["sequence_id"]: r["token_ids"] for r in packing.sequences(packed).collect()}
    assert {k: len(v) // 4 for k, v in joined.items()} == ends
    assert packing.pack(packing.token_pieces(empty(docs), tokenizer), lanes=2).count() == 0


def test_packing_fills_sequences_from_all_rows(spark):
    # Each length fits only one partner, so the least number of sequences needs the whole table at once.
    lengths = [length for pair in ((60, 40), (75, 25), (51, 49)) for length in pair for _ in range(50)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long").repartition(5)
    rows = packing.pack(pieces, lanes=8, capacity=100).collect()
    filled = Counter()
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled[row["sequence_id"]]
        filled[row["sequence_id"]] += row["length"]
    assert sorted(row["doc_id"] for row in rows) == list(range(300)) and set(filled.values()) == {100}


def test_simhash_groups_equal_brute_force(spark, docs):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(rows).collect()}
    prints = {}
    for row in rows.collect():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (row["text"] or "").encode().lower())
        size = min(4, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
        prints[row["doc_id"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {doc: doc for doc in prints}
    for _ in prints:  # smallest reachable id by repeated relaxation
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {doc: (p % 2**64, c) for doc, (p, c) in found.items()} == {doc: (prints[doc], root[doc]) for doc in prints}
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted({*root.values()})
    assert kept.where("doc_id is null").count() == 1
    assert simhash.near_duplicates(empty(docs)).count() == 0


def test_links_in_crowded_blocks_lose_no_group(spark):
    base = int(RANDOM.integers(0, 2**62))
    values = sorted({base ^ sum(1 << int(b) for b in RANDOM.choice(62, RANDOM.integers(0, 4), replace=False)) for _ in range(300)}
                    | {int(v) for v in RANDOM.integers(0, 2**62, 100)})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r["node"]: r["root"] for r in simhash.connect(simhash.links(prints, 4, crowd=50)).collect()}
    flat, group, left = np.array(values), {}, set(values)
    while left:
        reached = [start := min(left)]
        left.discard(start)
        while reached:
            group[at := reached.pop()] = start
            near = {int(v) for v in flat[np.bitwise_count((flat ^ at).view(np.uint64)) <= 4]} & left
            left -= near
            reached.extend(near)
    sets = lambda by: {frozenset(v for v in values if by.get(v, v) == root) for root in {by.get(v, v) for v in values}}
    assert sets(roots) == sets(group)


def test_quality_rules_equal_brute_force(docs):
    words = re.compile(r"[^\x20\x09-\x0D]+")
    for row in quality_rules.judge(docs).collect():
        text = row["text"] or ""
        found = words.findall(text)
        windows = Counter(tuple(found[i:i + 3]) for i in range(len(found) - 2))
        repeated = {j for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if words.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(found), sum(map(len, found)), len(repeated))
        assert (row["n_dup_lines"], row["n_symbols"]) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert row["base_failed"] == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))
        assert not (row["base_failed"] and row["kept"])


def test_classifier_learns_on_held_out_rows(spark):
    ship_package(spark)
    def text(good):  # made-up words; poor texts are decorated or repeat one word
        words = ["".join(RANDOM.choice(list("aeioustrnl"), 5)) for _ in range(60)]
        return " ".join(words) if good else " ".join(w + "###" for w in words) if RANDOM.random() < 0.5 else f"{words[0]} " * 60
    rows = [(text(i % 3 > 0), float(i % 3 > 0)) for i in range(400)]
    weights = classifier.fit(spark.createDataFrame(rows[:300] + [(None, 1.0), ("x", None)], "text string, label double"))
    scored = classifier.score(spark.createDataFrame(rows[300:], "text string, label double"), weights).collect()
    assert np.mean([(r["score"] >= 0.5) == r["label"] for r in scored]) > 0.95
    odd = classifier.score(spark.createDataFrame([(None, "s"), ("", "s")], "text string, score string"), weights).collect()
    assert len(odd) == 2 and odd[0]["score"] == odd[1]["score"]


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(20)]
    before, after = shards.lookup_table(names, 4099), shards.lookup_table(names[:-1], 4099)
    assert np.ptp(np.bincount(before)) <= 1
    assert np.mean(before[before < 19] != after[before < 19]) < 0.1
    placed = shards.place(spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "doc_id long, shard string"), names)
    assert placed.count() == 3 and placed.where("doc_id = 1").select("shard").distinct().count() == 1


def test_url_rules_equal_a_plain_scan(spark):
    ship_package(spark)
    hosts = ["net", "example.net", "a.example.net", "Example.NET", "badexample.net", "org", "x.org", "example.com", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1?x=/de/", "/en", "/de/2#a", "/fr/")] + [None, "", "no scheme"]
    rows = [(i, url) for i, url in enumerate(urls + [urls[7]] * 50)]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/", "block"), ("org", "/fr/", "allow")]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string").repartition(3),
                                  spark.createDataFrame(rules, "host string, path string, verdict string"), ranges=5)
    found = {r["page_id"]: r for r in found.collect()}
    assert len(found) == len(rows)
    for page, url in rows:
        host, path = url_filter.host_and_path(url)
        fit = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fit, key=lambda r: len(r[0] + r[1]), default=None)
        assert (found[page]["rule"], found[page]["verdict"]) == ((best[0] + best[1], best[2]) if best else (None, "allow"))


def test_archives_round_trip(spark):
    ship_package(spark)
    big = "WARC/1.1\r\n\r\n" + "äöü" * 900_000  # longer than a block, and looks like a record
    pages = [(1, "http://a/\r\nb", big), (2, None, big), (3, "http://c", None), (4, "http://d", "short"), (5, "u", "short")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    folder = new_work_dir(spark, "warc")
    written = warc.write_archives(warc.with_revisits(rows, warc.shared_payloads(rows)).coalesce(2), folder)
    found = {r["record_id"]: r for r in warc.read_archives(warc.normalise(written, folder), folder).collect()}
    assert len(found) == 5 and checkpoint_root(spark) in folder
    for page, _, html in pages:
        data, record = (html or "").encode(), found[f"urn:page:{page}"]
        assert (record["payload_bytes"], record["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (record["payload"], record["refers_to"]) == ((None, "urn:page:2") if page == 1 else (data, None))


def test_nearest_vectors_recall(spark):
    ship_package(spark)
    vectors = RANDOM.normal(size=(1500, 32)).astype(np.float32)
    vectors[100:400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2050, [0.0] * 32), (2100, [float("nan")] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest(table, F.col("vec_id") % 50 == 0).collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        closeness = np.round(units @ units[query], 9)
        closeness[query] = -2
        wanted = np.lexsort((np.arange(1500), -closeness))[:5]
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        hits += len({*wanted.tolist()} & {v for _, v in own})
    assert hits >= 0.9 * 150
    assert vector_search.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_few_distinct_vectors_fill_all_answers(spark):
    table = spark.range(60_000).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), (F.col("id") % 3).cast("double")).alias("embedding"))
    table = table.union(spark.createDataFrame([(None, [1.0, 1.0])], "vec_id long, embedding array<double>"))
    found = vector_search.nearest(table, F.col("vec_id") % 5000 == 0)
    assert found.count() == 60 and found.where("score < 0.999999").isEmpty()
