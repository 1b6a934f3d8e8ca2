"""The conversation trie against a plain one, on chat turns made up for the tests."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np

from budgetlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows):
    """Every node as the operator returns it, by its sequence of turns."""
    turns = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns[conv].append((role or "", text or ""))
    paths = {}
    for conv, own in turns.items():
        cut = zlib.crc32(str(conv).encode()) % 4
        paths[conv] = tuple(turns.get(conv - conv % 20, [])[:cut] + own[cut:])
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals(child) for child in children[node]]
        return (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))

    return sorted((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
                   *totals(node), hashlib.sha256(",".join(str(c) for c in members[node] if paths[c] == node).encode()).hexdigest())
                  for node in members)


def check(spark, rows):
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, found)) == plain_trie(rows)


def test_trie_equals_a_plain_one(spark):
    random = np.random.default_rng(4)
    say = ["hello there", "hi", None, "", "a b\x0bc  d", "hello there, how are you?"]
    rows = [(int(conv), turn or None, [None, "user", "assistant"][random.integers(3)], say[random.integers(len(say))], "x")
            for conv in [*range(5, 45), *range(60, 70), 10**12] for turn in range(random.integers(1, 6))]
    rows += [(100, turn, "user", f"turn {turn % 7}", None) for turn in range(70)]  # a long one, and some that begin so
    rows += [(conv, turn, "user", f"turn {turn % 7}", None) for conv in (101, 102, 110) for turn in range(conv - 70)]
    check(spark, rows)


def test_copies_repeated_rows_and_empty_tables(spark):
    copies = [(conv, turn, "user", "same", None) for conv in range(300) for turn in range(2)]
    check(spark, copies + [(7, 1, "user", "same", None)] * 2)
    table = spark.createDataFrame([(None, 1, "user", "no id", None)], SCHEMA)
    assert prefix_trie(table).count() == prefix_trie(table.limit(0)).count() == 0
