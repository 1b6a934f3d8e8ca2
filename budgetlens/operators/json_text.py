"""Names in nested JSON documents, replaced in string values at any depth."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.operators.anonymize import replacements, text_id
from budgetlens.session import cut_lineage, ship_package

# Only these characters are escaped; control characters without a short form by their code.
ESCAPES = {code: f"\\u{code:04X}" for code in range(32)} | {
    8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r", 34: '\\"', 92: "\\\\"}


class Number(str):
    """A number, as it is written in the document."""


class Members(list):
    """An object as its (name, value) pairs, so that order and repeated names stay."""


def parse(document: str):
    return json.loads(document, parse_int=Number, parse_float=Number, parse_constant=Number, object_pairs_hook=Members)


def strings(node) -> Iterator[str]:
    """All string values below ``node``; member names are none."""
    if type(node) is str:
        yield node
    elif isinstance(node, list):
        for child in node:
            yield from strings(child[1] if isinstance(node, Members) else child)


def spelled(node, replaced: Callable[[str], str]) -> str:
    """``node`` as compact JSON, with every string value passed through ``replaced``."""
    quoted = lambda text: f'"{text.translate(ESCAPES)}"'
    if isinstance(node, Number):
        return str(node)
    if isinstance(node, str):
        return quoted(replaced(node))
    if isinstance(node, Members):
        return "{" + ",".join(f"{quoted(name)}:{spelled(value, replaced)}" for name, value in node) + "}"
    if isinstance(node, list):
        return "[" + ",".join(spelled(value, replaced) for value in node) + "]"
    return json.dumps(node)


def scrub_json(docs: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Replace every name (Value -> Pseudonym) in the string values of the JSON texts in ``column``.

    Documents may have any shape.  Member names, numbers, nulls and all order stay, and the text
    comes back as compact JSON.  Adds ``Replacements``, the number of names replaced; a null
    document stays null and has none.  Each distinct document and each distinct value is searched once.
    """
    ship_package(docs.sparkSession)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, value) for key, text in zip(*(c.to_pylist() for c in batch.columns)) for value in {*strings(parse(text))}]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], names=["_document", "_value"])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, changes in zip(batch.column("_text").to_pylist(), batch.column("_changes").to_pylist()):
                new = {change["old"]: (change["new"], change["n"]) for change in changes or []}
                count = 0

                def replaced(value: str) -> str:
                    nonlocal count
                    value, n = new.get(value, (value, 0))
                    count += n
                    return value

                texts.append(spelled(parse(text), replaced))
                counts.append(count)
            yield pa.RecordBatch.from_arrays([batch.column("_document"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                             names=["_document", "_new", "_count"])

    distinct = docs.select(text_id(column).alias("_document"), F.col(column).alias("_text")).where("_text is not null").dropDuplicates(["_document"])
    found = cut_lineage(distinct.mapInArrow(values, "_document string, _value string"), "json-values")
    new = replacements(found, ["_value"], names)
    # A document's changes are bounded by its own length.
    changes = (found.join(new, text_id("_value") == F.col("_text_id")).groupBy("_document").agg(F.collect_list(F.struct(
        F.col("_value").alias("old"), F.col("_scrubbed").alias("new"), F.col("_count").cast("long").alias("n"))).alias("_changes")))
    done = distinct.join(changes, "_document", "left").mapInArrow(rewrite, "_document string, _new string, _count long")
    return (docs.withColumn("_document", text_id(column)).join(done, "_document", "left")
            .withColumn(column, F.col("_new")).withColumn("Replacements", F.coalesce("_count", F.lit(0)).cast("long"))
            .drop("_document", "_new", "_count"))
