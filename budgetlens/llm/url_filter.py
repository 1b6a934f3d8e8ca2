"""Judge page addresses by host and path rules with a sorted sweep over reversed hosts.

A host's labels are reversed, so a rule's host and all its subdomains form one interval of
keys.  Pages and rules are range-partitioned together; one pass over the sorted keys keeps
the rules whose intervals are open on a stack, innermost last.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = re.compile(r".*?://([^/?#]*)([^?#]*)", re.DOTALL)
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
END = "\x01"  # follows every label, so that no label is a prefix of another
SAMPLED = 64  # page keys looked at for each range


def host_and_path(url: str | None) -> tuple[str, str]:
    """Lower-case host and path of an address; both empty if it is null or has no ``://``."""
    found = SPLIT.match(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


def reversed_host(host: str) -> str:
    """``blog.example.net`` as ``net, example, blog,`` with ``END`` for the commas."""
    return "".join(label + END for label in reversed(host.split("."))) if host else ""


def sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Verdicts for rows ``(slot, key, kind, id, host, path, verdict)`` sorted by the first three.

    Rules have kind 0 and come before the pages of their interval; pages have kind 1.
    """
    slot, stack = None, []  # of (key, {path: (rule, verdict)}, lengths of the paths)
    for at, key, kind, row_id, host, path, verdict in rows:
        if at != slot:
            slot, stack = at, []
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        if kind == 0:
            if not stack or stack[-1][0] != key:
                stack.append((key, {}, set()))
            stack[-1][1][path] = (host + path, verdict)
            stack[-1][2].add(len(path))
            continue
        fitting = [rules[path[:n]] for _, rules, lengths in reversed(stack) for n in lengths
                   if n <= len(path) and path[:n] in rules]
        rule, found = max(fitting, key=lambda rule: len(rule[0]), default=(None, None))
        yield row_id, host, path, rule, found


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", ranges: int = 200) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``; only id and url are read.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all subdomains if the
    page's path starts with the rule's path; the longest fitting rule wins, and of equally
    long ones that of the longer host.  Without a fitting rule the verdict is ``default``.
    Ranges are cut at sampled page keys.  A key that fills several ranges, as one very common
    address does, is dealt over all of them, and every range gets the rules that reach it.
    """
    schema = "slot int, key string, kind int, page_id long, host string, path string, verdict string"
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"))
    order = F.xxhash64("page_id", "url")
    share = SAMPLED * ranges / max(1, pages.count())
    sample = pages.where(F.pmod(order, F.lit(1 << 40)) <= int(min(1.0, share) * (1 << 40))).select("url").toPandas()["url"]
    keys = sorted(reversed_host(host) + path for host, path in map(host_and_path, sample))
    cuts = keys[SAMPLED // 2::SAMPLED]  # about ``ranges`` of them, however many pages and tasks there are

    def key_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, numbers = batch.column("page_id"), batch.column("number").to_pylist()
            parts = [host_and_path(url) for url in batch.column("url").to_pylist()]
            keys = [reversed_host(host) + path for host, path in parts]
            slots = [(low := bisect_left(cuts, key)) + number % (bisect_right(cuts, key) - low + 1)
                     for key, number in zip(keys, numbers)]
            n = len(keys)
            yield pa.RecordBatch.from_arrays([
                pa.array(slots, pa.int32()), pa.array(keys, pa.string()), pa.array([1] * n, pa.int32()), ids,
                pa.array([p[0] for p in parts], pa.string()), pa.array([p[1] for p in parts], pa.string()),
                pa.nulls(n, pa.string())], names=["slot", "key", "kind", "page_id", "host", "path", "verdict"])

    def spread_rules(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(slot, key, 0, None, host, path, verdict)
                    for host, path, verdict in batch.itertuples(index=False)
                    for key in [reversed_host(host)]
                    for slot in range(bisect_left(cuts, key), bisect_right(cuts, key[:-1] + "\x02") + 1)]
            yield pd.DataFrame(rows, columns=["slot", "key", "kind", "page_id", "host", "path", "verdict"]).astype(
                {"page_id": "Int64"})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done = []
        for row in sweep(rows):
            done.append(row)
            if len(done) == 10_000:
                yield batch_of(done)
                done = []
        yield batch_of(done)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), *[pa.string()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["page_id", "host", "path", "rule", "verdict"])

    keyed = pages.withColumn("number", F.shiftrightunsigned(order, 1)).mapInArrow(key_pages, schema)
    spread = rules.select("host", "path", "verdict").mapInPandas(spread_rules, schema)
    met = keyed.union(spread).repartition("slot").sortWithinPartitions("slot", "key", "kind")
    judged = met.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
