"""Spellings of one company are grouped, different companies are not. All names are made up for the test."""

from snaptrail.operators.quality import lead_companies, near_duplicate_names


def test_spellings_of_one_company(spark):
    groups = [
        ["Acme Widgets", "ACME  Widgetts Ltd.", "Acmé Widgets, Inc", "Acme\u0301 Widgets", "Acme Wigdets", "Acme Wdgets plc", "Acme Widgetz", "Acme Widgets S.A.", "Acme Widgets L.L.C."],
        ["Kesuja S.A."], ["Nesuja S.A."], ["Kesuja Trading"], ["Nesuja Trading"], ["Store 1234567"], ["Store 1234568"], ["Company Ltd"], ["Private Limited"], ["--"], ["..."],
    ]
    rows = [(f"u{k}", name, k == 0) for k, name in enumerate(n for g in groups for n in g)] + [("x", None, True)]
    found = near_duplicate_names(spark.createDataFrame(rows, "uuid string, name string, in_main boolean"), "name").collect()
    assert {r["name"] for r in found} == set(groups[0])
    assert len({r["group_key"] for r in found}) == 1


def test_leads_meet_their_company_and_account(spark):
    leads = spark.createDataFrame([(5, "Borealis Freight"), (3, "BOREALIS  FRIEGHT, Inc."), (4, "Northwind"), (6, None), (7, "-"), (8, "Northwind"), (9, "Kesuja")],
                                  "lead_id bigint, company_name string")
    accounts = spark.createDataFrame([("b", "Borealis Freight plc"), ("a", "Boréalis Freight"), ("c", "Nesuja"), ("d", None)], "uuid string, name string")
    found = {r["lead_id"]: (r["first_lead_id"], r["account_uuid"]) for r in lead_companies(leads, accounts).collect()}
    assert found == {5: (3, "a"), 3: (3, "a"), 4: (4, None), 8: (4, None), 6: (None, None), 7: (None, None), 9: (9, None)}
