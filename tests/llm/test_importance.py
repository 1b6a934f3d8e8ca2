"""Importance resampling against a plain computation, on texts made up for the tests."""

import hashlib
import math
import re
import zlib

import numpy as np

from budgetlens.llm.importance import crc_of_spans, resample
from budgetlens.session import ship_package

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(docs, target):
    raw, wanted = ([bucket for text in texts for bucket in features(text)[1]] for texts in ([d[1] for d in docs], target))
    s, t = (np.bincount(np.array(found, int), minlength=10_000).tolist() for found in (raw, wanted))
    gain = [math.floor(1000 * math.log((b + 1) * (len(raw) + 10_000) / ((a + 1) * (len(wanted) + 10_000)))) for a, b in zip(s, t)]
    rows = []
    for doc, text, *_ in docs:
        words, found = features(text)
        weight = sum(gain[f] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words) >= 20])
    order = sorted((row for row in rows if row[4]), key=lambda row: (-row[3], row[0]))
    rank = {row[0]: place for place, row in enumerate(order[:25 * len(order) // 100], 1)}
    return sorted((*row[:4], rank.get(row[0])) for row in rows)


def test_draw_equals_a_plain_one(spark):
    ship_package(spark)
    random = np.random.default_rng(8)
    words = ["The", "of", "NAÏVE", "naïve", "x1", "--", "日本", "w" * 200, "É", "a_b", "tail,"]
    docs = [(i, " ".join(random.choice(words, random.integers(0, 60))), "s", -1) for i in range(200)]
    docs += [(500, None, None, 0), (501, "", None, 0), (502, "\x00 ,,", None, 0), (503, "long " * 30_000, None, 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string, rank long").repartition(5)
    target = spark.createDataFrame([("the naïve tail of the tail",), (None,)], "text string")
    assert sorted(map(tuple, resample(table, target).collect()), key=lambda r: r[0]) == plain(docs, ["the naïve tail of the tail"])
    assert resample(table.limit(0), target).count() == 0
    assert resample(table, target.limit(0)).where("rank is not null").count() > 0
    odd = spark.createDataFrame([(None, "word " * 30), (1, "word " * 30), (1, "word " * 30), (2, "word " * 30)], "doc_id long, text string")
    assert [r["rank"] for r in resample(odd, target).where("rank is not null").collect()] == [1]


def test_checksums_of_spans_of_any_length():
    data = np.random.default_rng(1).integers(0, 256, 2000, np.uint8)
    starts = np.array([0, 5, 5, 100, 100, 700, 0])
    ends = np.array([1, 69, 70, 228, 229, 1999, 2000])
    assert crc_of_spans(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
