import datetime as dt
import json

from fieldledger.operators import surveys
from fieldledger.plans import surveys as plans
from fieldledger.schemas import SURVEY_PAGE
from fieldledger.sources.survey_fetch import fetch_since
from sql_compare import data_dir


def test_fetched_pages_parse_like_landed_pages(spark):
    def fake_fetch(form, since, until):
        # Made-up survey service: one response per window, an error for one window.
        if since.day == 17:
            return [(502, "<html>bad gateway</html>")]
        item = {"landing_id": "l", "token": f"t{since:%m%d}", "submitted_at": f"{since:%Y-%m-%d}T10:00:00Z",
                "hidden": {"patientphone": "000", "patient": "made up", "code": "a",
                           "visitdate": f"{since:%Y-%m-%d}"},
                "answers": [{"field": {"id": "qC4re9xL"}, "boolean": True}]}
        return [(200, json.dumps({"items": [item]}))]

    start, end = dt.datetime(2025, 2, 3), dt.datetime(2025, 3, 3)
    pages = fetch_since(spark, fake_fetch, start, end)
    assert pages.count() == 4
    failed = surveys.failed_pages(pages, as_of=end).collect()
    assert [(r.status, r.reason) for r in failed] == [(502, "status")]
    responses = surveys.ingest_pages(pages, as_of=end)
    assert sorted(r.token for r in responses.collect()) == ["t0203", "t0210", "t0224"]
    assert surveys.clean_survey(responses).count() == 3


def test_pages_before_a_failure_stay_and_ids_are_unique(spark):
    def failing_fetch(form, since, until):
        # Made-up survey service: 1,200 pages, then the connection breaks.
        for i in range(1200):
            yield 200, json.dumps({"items": [], "page": i})
        raise OSError("connection reset")

    pages = fetch_since(spark, failing_fetch, dt.datetime(2025, 2, 3), dt.datetime(2025, 2, 17)).collect()
    assert len(pages) == 2 * 1201 == len({p.page_id for p in pages})
    assert sorted({p.status for p in pages}) == [0, 200]


def test_only_whole_json_objects_count_as_usable(spark):
    # Made-up bodies: cut short, followed by other text, two objects, no object.
    bodies = ['{"items":[]}', ' {"items":[]}\n', '{"items":[', '{"items":[]} trailing', '{"items":[]},{"items":[]}', "[]", "", '{"page":1}']
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "page_id int, status int, body string")
    got = [r.reason for r in surveys.parse_pages(rows).orderBy("page_id").collect()]
    assert got == [None, None, *["not_json"] * 5, "no_items"]


def test_fetch_job_lands_pages_and_failures(spark, scratch):
    def broken_fetch(form, since, until):
        # Made-up survey service: the second week breaks off after one page.
        yield 200, '{"items":[]}'
        if since.day == 10:
            raise OSError("connection reset")
        yield 200, "not json"

    rows = plans.survey_fetch_job(spark, data_dir("sf0.001"), as_of="2025-02-17", fetch=broken_fetch, landing=scratch)
    got = sorted((r.since.day, r.page, r.status, r.usable, r["items"]) for r in rows.collect())
    assert got == [(3, 1, 200, True, 0), (3, 2, 200, False, None), (10, 1, 200, True, 0), (10, 2, None, False, None)]
    plans.survey_fetch_job(spark, data_dir("sf0.001"), landing=scratch)
    landed = spark.read.schema(SURVEY_PAGE).parquet(scratch)
    assert landed.where("status = 0").first().body.endswith("connection reset")
    assert landed.select("page_id").distinct().count() == landed.count() > 4
