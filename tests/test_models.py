"""Models checked by held-out accuracy on rows built here."""

import datetime as dt

from fieldledger.operators import surveys


def test_only_reports_with_an_answer_are_matched(spark):
    keys = [("w1", "p1", "ANN", "A"), ("w1", "p1", "ANN", "B"), (None, "p2", "BEA", "A"), ("w2", "p2", "BEA", "A")]
    reports = spark.createDataFrame(keys, ", ".join(f"{k} string" for k in surveys.REPORT_KEYS))
    answers = spark.createDataFrame([keys[0], keys[0], keys[3], ("w9", "p9", "EVE", "C")], ", ".join(f"{k} string" for k in surveys.SURVEY_KEYS))
    assert sorted(tuple(r) for r in surveys.reports_with_answers(reports, answers).collect()) == [keys[0], keys[3]]
