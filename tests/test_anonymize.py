"""Pseudonyms, text scrubbing and leak counting."""

from budgetlens.functions.columns import strip_ws
from budgetlens.operators import anonymize


def test_pseudonym_numbering_and_sharing(spark):
    fact = spark.createDataFrame([(" Alpha ", "Cat", "SEARCH", "P"), ("Beta", "Cat", "2", "")],
                                 "Campaign string, Category string, Channel string, ProductGroup string")
    web = spark.createDataFrame([("Alpha",), ("Gamma",), ("",)], "Campaign string")
    got = {(r.Kind, r.Value): r.Pseudonym for r in anonymize.pseudonym_map(fact, web).collect()}
    assert got[("Campaign", "Alpha")] == "Demo Campaign 001"
    assert got[("Campaign", "Gamma")] == "Demo Campaign 003"
    assert got[("Channel", "2")] == "Demo Channel 001"
    assert ("Product", "") not in got and len([k for k in got if k[0] == "Campaign"]) == 3


def test_scrub_is_leftmost_longest_and_counts(spark):
    names = spark.createDataFrame([("Brand", "N1"), ("Brand Max", "N2"), ("Max", "N3"), ("ax", "N4")],
                                  "Value string, Pseudonym string")
    texts = spark.createDataFrame([(1, "Brand Max and Brand, Max!"), (2, None), (3, "nothing"), (4, "aax")],
                                  "id long, t string")
    got = {r.id: (r.ScrubbedText, r.Replacements) for r in anonymize.scrub_texts(texts, "t", names).collect()}
    assert got[1] == ("N2 and N1, N3!", 3)
    assert got[2] == (None, 0)
    assert got[3] == ("nothing", 0)
    assert got[4] == ("aN4", 1)


def test_names_with_a_long_common_beginning(spark):
    values = [f"Performance Max - Brand {n}" for n in range(3000)]
    names = spark.createDataFrame([(v, f"<{v[24:]}>") for v in values], "Value string, Pseudonym string")
    texts = spark.createDataFrame([(f"see {values[7]}, {values[2999]} and Performance Max",)] * 2, "t string")
    got = [tuple(r) for r in anonymize.scrub_texts(texts, "t", names).collect()]
    assert got == [("see <7>, <2999> and Performance Max", 2)] * 2


def test_leaking_rows_ignores_short_names(spark):
    names = spark.createDataFrame([("Alpha",), ("Abc",)], "Value string")
    df = spark.createDataFrame([("x Alpha y", "z"), ("Abc", "q"), ("none", "Alpha")], "a string, b string")
    assert anonymize.leaking_rows(df, names).first()[0] == 2


def test_white_space_is_trimmed_at_the_ends_only(spark):
    """Any white space of Unicode counts, and no regular expression runs over every cell."""
    found = spark.createDataFrame([("　\t a  b  \r\n",), ("  ",), (None,)], "t string").select(strip_ws("t").alias("t"))
    assert [row.t for row in found.collect()] == ["a  b", "", None]
    assert "regexp" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_cells_are_replaced_by_their_text(spark):
    """Tables have far more cells than texts with a name in them, so cells get no digest each."""
    mapping = spark.createDataFrame([("Campaign", "Alpha", "Demo Campaign 001")], "Kind string, Value string, Pseudonym string")
    rows = [(1, "Alpha", "from Alpha"), (2, " Alpha ", None), (3, "", "from Alpha"), (4, None, "none")]
    table = spark.createDataFrame(rows, "id int, Campaign string, Source string")
    hidden = anonymize.anonymize_table(table, mapping, {"Campaign": "Campaign"})
    new = "Demo Campaign 001"
    assert sorted(map(tuple, hidden.collect())) == [(1, new, f"from {new}"), (2, new, None), (3, "", f"from {new}"), (4, None, "none")]
    assert "sha2" not in hidden._jdf.queryExecution().optimizedPlan().toString()
    clean = table.where("id = 4")
    assert [tuple(row) for row in anonymize.anonymize_table(clean, mapping, {"Campaign": "Campaign"}).collect()] == [rows[3]]


def test_texts_of_all_columns_are_listed_once(spark):
    table = spark.createDataFrame([("a", "b"), ("b", None), ("a", "")], "x string, y string")
    texts = anonymize.distinct_texts(table, ["x", "y"])
    assert sorted(row._text for row in texts.collect()) == ["", "a", "b"]
    assert "Generate" not in texts._jdf.queryExecution().optimizedPlan().toString()
