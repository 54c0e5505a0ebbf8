"""The most requests in flight, for hand-made answers."""

import datetime as dt

from tessera.operators.results import peak_in_flight


def test_peaks_of_known_answers(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2026-05-{text}")
    rows = [("a", "01 10:00", "01 10:10"), ("a", "01 10:05", "01 10:10"), ("a", "01 10:10", "01 12:00"),
            ("a", "01 23:00", "04 00:00"), ("a", "02 08:00", "02 08:00"), ("b", "01 09:00", None),
            ("c", "01 23:59", "02 01:00"), ("c", "02 00:00", "02 02:00"), ("c", "02 01:00", "02 03:00")]
    answers = spark.createDataFrame([(m, at(s), e and at(e)) for m, s, e in rows],
                                    "model_id string, asked_at timestamp, answered_at timestamp")
    got = {(r.model_id, r.day.day): (r.peak, r.peak_at, r.consumers) for r in peak_in_flight(answers, 1).collect()}
    assert got == {("a", 1): (2, at("01 10:05"), 2), ("a", 2): (1, at("02 00:00"), 1), ("a", 3): (1, at("03 00:00"), 1),
                   ("c", 1): (1, at("01 23:59"), 1), ("c", 2): (2, at("02 00:00"), 2)}
