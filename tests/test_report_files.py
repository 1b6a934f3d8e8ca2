"""CSV files of unknown encoding and nested JSON documents, made up for the tests."""

import json

from pyarrow import fs
from pyspark.sql import functions as F

from budgetlens.operators.json_text import scrub_json
from budgetlens.session import new_work_dir
from budgetlens.sources.report_files import read_report_files


def test_names_survive_every_encoding(spark):
    folder = new_work_dir(spark, "files")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    name = '"  Ürün ""İğne"", büyük\r\nboy "'
    for number, (encoding, text) in enumerate([("utf-8-sig", name), ("utf-8", name), ("windows-1254", name), ("latin-1", "\x81é"), ("utf-8", "plain")]):
        with store.open_output_stream(f"{root}/{number}.csv") as file:
            file.write(f"Spend,Extra,Name,Clicks\n1.5,x,{text},{number}\n,,,\n".encode(encoding))
    store.open_output_stream(f"{root}/empty.csv").close()
    rows = read_report_files(spark, folder, "Clicks int, Name string, Spend double")
    assert rows.columns == ["Clicks", "Name", "Spend", "Encoding"] and rows.count() == 10
    found = {r["Clicks"]: tuple(r)[1:] for r in rows.where("Clicks is not null").collect()}
    wanted = '  Ürün "İğne", büyük\r\nboy '
    assert found == {0: (wanted, 1.5, "utf-8"), 1: (wanted, 1.5, "utf-8"), 2: (wanted, 1.5, "windows-1254"),
                     3: ("\x81é", 1.5, "iso-8859-1"), 4: ("plain", 1.5, "utf-8")}
    assert rows.where("Clicks is null and Name = '' and Spend is null").count() == 5


def test_names_go_from_json_at_any_depth(spark):
    names = spark.createDataFrame([('Say "hi"\n', "N1"), ("Brand", "N2"), ("Brand Max", "N3")], "Value string, Pseudonym string")
    deep = "[" * 50 + '"Brand Max, Brand"' + "]" * 50
    documents = [
        ('{"Brand": "Brand", "n": 1.50e3, "list": ["Brand", "", null, "Brand"], "Brand": {"x": true}}',
         '{"Brand":"N2","n":1.50e3,"list":["N2","",null,"N2"],"Brand":{"x":true}}', 3),
        (json.dumps({"t": 'x Say "hi"\n\x01\u007f\\ y'}), '{"t":"x N1\\u0001\u007f\\\\ y"}', 1),
        (deep, deep.replace("Brand Max, Brand", "N3, N2"), 2), ('["Bra", "nd"]', '["Bra","nd"]', 0), ('"Brand"', '"N2"', 1), ("12", "12", 0), (None, None, 0)]
    table = spark.createDataFrame([(i, d[0]) for i, d in enumerate(documents * 2)], "id int, doc string")
    found = {r["id"]: (r["doc"], r["Replacements"]) for r in scrub_json(table, "doc", names).collect()}
    assert found == {i: d[1:] for i, d in enumerate(documents * 2)}
    assert scrub_json(table.limit(0), "doc", names).count() == 0


def test_largest_planned_budgets_equal_the_plan(spark):
    from budgetlens.operators.planning import budget_plan, request_top_budgets

    allocation = spark.createDataFrame([(i, f"c{i % 7}", float(i % 4), float(-i if i == 3 else i % 5), float(i * 37 % 11)) for i in range(15)],
                                       "CampaignId long, Campaign string, CurrentSpend double, RecommendedBudget double, OptimizedPortfolioBudget double")
    names = [f"c{i}" for i in range(7)]
    requests = spark.createDataFrame([(i, mode, total, chosen) for i, (mode, total, chosen) in enumerate(
        (mode, total, chosen) for mode in ("model", "portfolio", "own") for total in (100.0, None) for chosen in ([], names, ["c1", "c1", "none"], ["none"]))],
        "request_id long, plan_mode string, total_budget double, campaign_filter array<string>")
    found = request_top_budgets(requests, allocation, 10)
    own = {}
    for r in found.orderBy("request_id", "Rank").collect():
        own.setdefault(r["request_id"], []).append((r["Rank"], r["CampaignId"], round(r["PlannedBudget"], 9)))
    plan = {}
    for r in budget_plan(requests, allocation).collect():
        plan.setdefault(r["request_id"], {})[r["CampaignId"]] = round(r["PlannedBudget"], 9)
    for first in range(0, 24, 4):  # no filter, all names, one name, no match
        assert own[first] == own[first + 1] and len(own[first]) == 10 and first + 3 not in own
        assert all(plan[r][c] == b for r in (first + 1, first + 2) for _, c, b in own[r])
        if first != 20:  # an own plan without money ranks by weight alone
            assert [c for _, c, _ in own[first + 2]] == sorted(plan[first + 2], key=lambda c: (-plan[first + 2][c], c))
    assert found.where(F.col("Rank") > 10).isEmpty()
