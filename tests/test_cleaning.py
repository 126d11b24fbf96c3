"""Posting text, date, salary and duplicate-key rules on hand-made values."""

import datetime as dt
import json



from jobsift.functions import text as T
from jobsift.operators import postings as P


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr.alias("r")).first().r


def test_clean_description_keeps_entities(spark):
    assert one(spark, T.clean_description("v"), "<p>A&amp;B</p>  <b>C</b>") == "A&amp;B C"
    assert one(spark, T.clean_description("v"), None) == ""
    assert one(spark, T.clean_description("v"), "a  b\n<br/>c ") == "a b c"
    assert one(spark, T.clean_description("v"), "a<>b") == "a b"


def test_posted_dates(spark):
    f = T.parse_posted_date("v")
    assert one(spark, f, "2026-03-28T23:30:00-05:00") == dt.date(2026, 3, 28)
    assert one(spark, f, "1/3/2026") == dt.date(2026, 3, 1)
    assert one(spark, f, "31/02/2026") is None
    assert one(spark, f, "2024-01-05") == dt.date(2024, 1, 5)
    assert one(spark, f, "") is None
    assert one(spark, f, "not a date") is None


def test_salaries(spark):
    assert one(spark, T.salary_int("v", zero_is_null=True), "45000.9") == 45000
    assert one(spark, T.salary_int("v", zero_is_null=True), "n/a") is None
    assert one(spark, T.salary_int("v", zero_is_null=True), "0") is None
    assert one(spark, T.salary_int("v", zero_is_null=False), "0") == 0


def test_dedup_key_example(spark):
    df = spark.createDataFrame([("Data Engineer (Contract)", "Acme Ltd.")], "title string, company string")
    r = P.with_dedup_keys(df).first()
    assert r.dedup_hash == "ebc64ace12aab4d02f4c194a2de2c12f3ddee3a50652842349730ace298e9f4a"
    r2 = P.with_dedup_keys(spark.createDataFrame([("x", "Acme Incorporated")], "title string, company string")).first()
    assert r2.company_key == "acmeorporated"


def test_dedup_key_ignores_case_and_punctuation(spark):
    rows = [("Data Engineer!", "ACME, Ltd."), ("data engineer", "acme ltd")]
    df = P.with_dedup_keys(spark.createDataFrame(rows, "title string, company string"))
    assert len({r.dedup_hash for r in df.collect()}) == 1


def test_normalize_both_shapes(spark):
    # Made-up feed items in the two shapes.
    nested = {"id": "1001", "title": "Senior Data Engineer", "company": {"display_name": "Acme Ltd"},
              "location": {"display_name": "Leeds"}, "description": "<p>Build ETL.</p>",
              "salary_min": 50000.0, "salary_max": "n/a", "created": "2024-01-30T10:00:00Z"}
    flat = {"jobId": 2002.0, "jobTitle": "Engineer", "employerName": None, "locationName": "York",
            "jobDescription": None, "minimumSalary": 0, "maximumSalary": "45000.9", "date": "29/01/2024"}
    bronze = spark.createDataFrame(
        [(1, "adzuna", "1001", "h", json.dumps(nested), None), (2, "reed", "2002", "h", json.dumps(flat), None),
         (3, "reed", "x", "h", "[1,2]", None)],
        "id bigint, source string, source_job_id string, content_hash string, raw_json string, ingested_at timestamp_ntz")
    rows = {r.bronze_id: r for r in P.normalize_postings(bronze).collect()}
    assert rows[1].company == "Acme Ltd" and rows[1].salary_min == 50000 and rows[1].salary_max is None
    assert rows[1].posted_date == dt.date(2024, 1, 30) and rows[1].description_clean == "Build ETL."
    assert rows[2].company == "Unknown" and rows[2].salary_min is None and rows[2].salary_max == 45000
    assert rows[2].description_clean == "" and rows[2].posted_date == dt.date(2024, 1, 29)
    assert rows[3].title == "" and rows[3].company == "Unknown"
    staged = {r.id: r for r in P.stage_raw_postings(bronze).collect()}
    assert staged[1].title_raw == "Senior Data Engineer" and staged[1].salary_max_raw is None
    assert staged[2].title_raw is None and staged[2].company_raw is None
    parsed = P.parse_items(bronze.select("raw_json")).select("source_job_id_item").collect()
    assert [r.source_job_id_item for r in parsed][:2] == ["1001", "2002"]


def test_staged_numbers_stay_as_written(spark):
    long_text = "x\\\"1.50 -2, " * 50_000
    payloads = [
        '{"title": 1.50, "company": {"display_name": 1e3}, "description": "costs: 1.50, more", "salary_min": 1.50}',
        '{"description": "%s", "title": -0.10}' % long_text,
        '{"title": "7.0", "redirect_url": {"a": 1.50}, "location": {"display_name": true}}',
        '{"title": 1.50, "desc',
        None,
    ]
    rows = [(n, "s", str(n), "h", p, None) for n, p in enumerate(payloads)]
    bronze = spark.createDataFrame(rows, "id long, source string, source_job_id string, content_hash string, raw_json string, ingested_at timestamp_ntz")
    got = P.stage_raw_postings(bronze).orderBy("id").collect()
    assert (got[0].title_raw, got[0].company_raw, got[0].description_raw) == ("1.50", "1e3", "costs: 1.50, more")
    assert str(got[0].salary_min_raw) == "1.50"
    assert got[1].title_raw == "-0.10" and got[1].description_raw == long_text.replace('\\"', '"')
    assert (got[2].title_raw, got[2].url_raw, got[2].location_raw) == ("7.0", '{"a":1.5}', "true")
    assert got[4].title_raw is None
