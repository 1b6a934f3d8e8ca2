"""Pseudonymisation of published outputs and checks that no original name leaks.

Finding which campaign names occur inside free text is a substring search of many
texts against many names.  Neither side is broadcast (both grow with the data), and each
distinct text is searched once.  A table of fixed size tells for nearly every position that no
name begins there, so only the few others are shuffled.  A first join on short beginnings of
names tells how long a name at a position may be; a second one compares exactly that piece of
text with the names.  So a position meets at most one candidate per name length, however many
names begin alike.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.columns import strip_ws
from budgetlens.operators.ordering import ranked_within
from budgetlens.session import cut_lineage

KIND_PREFIX = {"Campaign": "Demo Campaign", "Category": "Demo Category", "Channel": "Demo Channel",
               "Product": "Demo Product"}
KEY_CHARS = 8
SLOTS = 1 << 20  # bytes of the table of name beginnings, whatever the number of names


def pseudonym_map(fact: DataFrame, web: DataFrame) -> DataFrame:
    """(Kind, Value, Pseudonym): the n-th distinct trimmed value of a kind in binary order
    becomes '<prefix> nnn' (at least three digits)."""
    # An ad group bears the same names on most of its days.
    names = fact.select("Campaign", "Category", "Channel", "ProductGroup").distinct()
    values = (names.select(F.explode(F.array(
        F.struct(F.lit("Campaign").alias("Kind"), F.col("Campaign").alias("Value")),
        F.struct(F.lit("Category").alias("Kind"), F.col("Category").alias("Value")),
        F.struct(F.lit("Channel").alias("Kind"), F.col("Channel").alias("Value")),
        F.struct(F.lit("Product").alias("Kind"), F.col("ProductGroup").alias("Value")))).alias("x"))
              .select("x.*")
              .unionByName(web.select(F.lit("Campaign").alias("Kind"), F.col("Campaign").alias("Value"))))
    values = (values.distinct().select("Kind", strip_ws("Value").alias("Value"))  # few of the many cells differ
              .filter(F.col("Value").isNotNull() & (F.col("Value") != "")).distinct())
    prefix = F.create_map(*[x for k, p in KIND_PREFIX.items() for x in (F.lit(k), F.lit(p))])
    numbered = ranked_within(values, "Kind", "Value", "_n")
    return numbered.select("Kind", "Value", F.format_string("%s %03d", prefix[F.col("Kind")], F.col("_n"))
                           .alias("Pseudonym"))


def apply_pseudonyms(df: DataFrame, mapping: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace whole cells of ``columns`` (column -> Kind) by their pseudonym.

    A cell matches when its trimmed text equals a mapped value; null and blank cells
    and unmapped values stay as they are.  One keyed left join per column.
    """
    out = df
    for column, kind in columns.items():
        m = mapping.filter(F.col("Kind") == kind).select(F.col("Value").alias(f"_v_{column}"),
                                                         F.col("Pseudonym").alias(f"_p_{column}"))
        out = (out.join(m, strip_ws(out[column]) == F.col(f"_v_{column}"), "left")
               .withColumn(column, F.coalesce(F.col(f"_p_{column}"), F.col(column)))
               .drop(f"_v_{column}", f"_p_{column}"))
    return out


def text_id(column: str) -> Column:
    return F.sha2(F.col(column), 256)


def distinct_texts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``_text_id, _text``: every text in ``columns`` once; nulls are left out.

    ``df`` is read once per column: listing the cells of every row would cost several times more.
    """
    cells = reduce(DataFrame.union, (df.select(F.col(c).alias("_text")) for c in columns))
    texts = cells.filter(F.col("_text").isNotNull()).distinct()
    return texts.select(text_id("_text").alias("_text_id"), "_text")


def slot(start: Column) -> Column:
    """The place of a name's beginning in the table of beginnings, from 1 on."""
    return F.pmod(F.xxhash64(start), F.lit(SLOTS)) + 1


def beginnings_table(starts: DataFrame) -> bytes:
    """A byte per slot: 1 where at least one ``_start`` falls, else 0.  The driver gets ``SLOTS`` bits at most."""
    place = slot(F.col("_start"))
    bitmaps = (starts.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    table = np.zeros(SLOTS, np.uint8)
    for bucket, bits in bitmaps:
        found = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        table[(bucket - 1) * len(found):bucket * len(found)] = found
    return table.tobytes()


def find_occurrences(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``_text_id``, ``_pos`` (from 1) and the columns of ``names`` wherever a name occurs in ``texts``.

    Rows per position carry no text but the few characters of their key.
    """
    names = names.filter(F.length("Value") > 0)
    lengths = (names.groupBy(F.substring("Value", 1, KEY_CHARS).alias("_start"))
               .agg(F.collect_set(F.length("Value")).alias("_lengths")))
    # At most KEY_CHARS integers: how long the beginnings are.
    sizes = [r[0] for r in names.select(F.least(F.length("Value"), F.lit(KEY_CHARS))).distinct().collect()]
    sized = (texts.withColumn("_size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
             .filter(F.length("_text") >= F.col("_size")))
    starts = F.transform(F.sequence(F.lit(1), F.length("_text") - F.col("_size") + 1), lambda p: F.struct(
        p.alias("_pos"), F.substring(F.col("_text"), p, F.col("_size")).alias("_start")))
    table = F.lit(beginnings_table(lengths))
    begins = lambda at: F.substr(table, slot(at["_start"]).cast("int"), F.lit(1)) == F.lit(b"\x01")
    places = sized.select("_text_id", F.inline(F.filter(starts, begins)))
    sought = places.join(lengths, "_start").select("_text_id", "_pos", F.explode("_lengths").alias("_length"))
    pieces = (sought.join(texts, "_text_id").filter(F.col("_pos") + F.col("_length") - 1 <= F.length("_text"))
              .select("_text_id", "_pos", F.substring(F.col("_text"), F.col("_pos"), F.col("_length")).alias("Value")))
    return pieces.join(names, "Value")


def replacements(df: DataFrame, columns: list[str], names: DataFrame) -> DataFrame:
    """``_text_id, _text, _scrubbed, _count`` of the texts in ``columns`` that hold a name (Value -> Pseudonym).

    Left to right, the longest name starting at a position wins and scanning resumes
    after it.  The greedy scan is a SQL ``aggregate`` over the text's matches sorted
    by (position, length desc), so it runs in the JVM; a text's matches are bounded
    by its length.
    """
    texts = distinct_texts(df, columns)
    matches = find_occurrences(texts, names.select("Value", "Pseudonym")).groupBy("_text_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_pos").alias("p"), (-F.length("Value")).alias("nl"),
                                             F.col("Pseudonym").alias("s")))).alias("_m"))
    scan = F.expr("""
      aggregate(_m, named_struct('at', 1, 'out', '', 'n', 0),
        (acc, m) -> IF(m.p >= acc.at,
            named_struct('at', m.p - m.nl,
                         'out', concat(acc.out, substring(_text, acc.at, m.p - acc.at), m.s),
                         'n', acc.n + 1),
            acc),
        acc -> named_struct('_scrubbed', concat(acc.out, substring(_text, acc.at)), '_count', acc.n))""")
    return texts.join(matches, "_text_id").select("_text_id", "_text", scan.alias("_r")).select("_text_id", "_text", "_r.*")


def scrub_texts(texts: DataFrame, text_col: str, names: DataFrame) -> DataFrame:
    """Replace every name in ``text_col`` by its pseudonym: ``ScrubbedText`` and ``Replacements``."""
    found = texts.withColumn("_text_id", text_id(text_col)).join(replacements(texts, [text_col], names), "_text_id", "left")
    return found.select(*[c for c in texts.columns if c != text_col],
                        F.coalesce("_scrubbed", text_col).alias("ScrubbedText"),
                        F.coalesce("_count", F.lit(0)).cast("int").alias("Replacements"))


def question_scrub(questions: DataFrame, mapping: DataFrame) -> DataFrame:
    names = mapping.filter(F.col("Kind") == "Campaign").select("Value", "Pseudonym")
    return scrub_texts(questions.select("question_id", "question_text"), "question_text", names)


def leaking_rows(df: DataFrame, names: DataFrame, min_chars: int = 4) -> DataFrame:
    """One row with the count of rows of ``df`` in which any string column contains a name.

    Rows are written out with an id first, so that ids are stable.  So are the leaking texts: they
    are few or none, and once their size is known the cells of all rows need no shuffle.
    """
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    rows = cut_lineage(df.select(F.monotonically_increasing_id().alias("_rid"), *text_cols))
    if not text_cols:
        return rows.agg(F.lit(0).cast("long").alias("LeakingRows"))
    known = names.filter(F.length("Value") >= min_chars).select("Value")
    leaking = cut_lineage(find_occurrences(distinct_texts(rows, text_cols), known).select("_text_id").distinct(), "leaks")
    cells = rows.select("_rid", F.explode(F.array(*map(text_id, text_cols))).alias("_text_id"))
    return cells.join(leaking, "_text_id", "left_semi").agg(F.countDistinct("_rid").alias("LeakingRows"))


def anonymize_table(df: DataFrame, mapping: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Anonymised copy of a published table.

    Cells of ``columns`` (column -> Kind) are replaced whole by their pseudonym; every
    other string column is scrubbed of campaign-name occurrences, so names embedded in
    free text (a source label, a note) do not survive either.
    """
    mapped = apply_pseudonyms(df, mapping, columns)
    others = [f.name for f in mapped.schema.fields
              if f.dataType.simpleString() == "string" and f.name not in columns]
    if not others:
        return mapped
    names = mapping.filter(F.col("Kind") == "Campaign").select("Value", "Pseudonym")
    out = cut_lineage(mapped, "pseudonyms")
    found = cut_lineage(replacements(out, others, names), "scrubbed")
    if found.isEmpty():
        return out
    for c in others:  # by the text itself: cells are short and many, so a digest of each would cost more
        own = found.select(F.col("_text").alias("_old"), F.col("_scrubbed").alias("_new"))
        out = (out.join(own, out[c] == F.col("_old"), "left").withColumn(c, F.coalesce("_new", c))
               .drop("_old", "_new"))
    return out.select(*df.columns)
