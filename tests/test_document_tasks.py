"""Documents are parsed by all cores, even if they come in one small file. The documents are made up."""

from hrledger.plans import jobs
from hrledger.plans.feeds import all_clean_hr_rows


def made_documents(spark):
    document = """'{"Report_Entry": [{"Employee_ID": "' || id || '", "First_Name": "A"}, {"Employee_ID": "7", "Last_Name": "B"}]}'"""
    return spark.range(40).selectExpr("'hr_' || id || '.json' AS file_name", "timestamp_seconds(1700000000 + id) AS delivered_at", f"{document} AS document").coalesce(1)


def test_documents_of_one_file_are_parsed_after_they_are_dealt_out(spark):
    lake = jobs.new_lake(spark, "test-documents")
    lake.write(made_documents(spark), "deliveries")
    rows = all_clean_hr_rows(lake.read("deliveries"))
    assert rows.count() == 80
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan
    assert "from_json" not in plan.split("RepartitionByExpression")[1]
