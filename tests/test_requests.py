"""Check validation and scoring of JSON requests, forms and uploads against a row-by-row reference implementation."""

import csv
import datetime as dt
import math
from collections import defaultdict
from statistics import fmean

import pytest

from tests.support import brute_force
from tests.support.tables import append_rows, assert_rows_equal, read_rows
from wardline.sources.store import Store
from wardline.streaming.scoring import stream_request_log, stream_score_requests

# Synthetic JSON payloads covering edge cases and deliberately malformed input.
JSON_OBJECTS = [
    "{}",
    ' {\n"gender"\t: "Female" ,\r"num_medications":12 } ',
    '{"gender": "Male", "gender": "Female", "num_procedures": "many", "num_procedures": 2}',
    '{"num_procedures": 2, "num_procedures": null, "race": null}',
    '{"zeta": 1, "Age": null, "age ": 2, "zeta": 3, "": 4, "😀": 5, "～": 6, "time_in_hospital": [1]}',
    r'{"age": "é\n\"x\"\\", "race": "back\\slash", "weight": "~", "diag_2": "😀"}',
    '{"diag_1": 428, "diag_2": 250.8, "diag_3": true, "age": ["~a", 1, {"b": null}], "race": "?", "weight": ""}',
    '{"race": "null", "age": "{\\"a\\": 1}", "weight": "it\'s ${x}", "gender": "a\\", \\"b\\": \\"c"}',
    '{"num_medications": 1e2, "num_procedures": -0.5E+1, "number_inpatient": "-007.50", "number_emergency": 1e30}',
    *(
        f'{{"num_medications": {value}}}'
        for value in ('"1e2"', '" 1"', '"1."', '""', '"NaN"', "true", "{}", "1e999")
    ),
    *(
        f'{{"num_medications": {value}}}'
        for value in ("NaN", "Infinity", "01", "+1", ".5", "1.", "nul", "1,", "1 2")
    ),
    *(
        '{"age": "a\nb"}',
        r'{"age": "\x"}',
        "{'age': 'a'}",
        '{age: "a"}',
        '{"age": "a" /* b */}',
        '{"age": "a',
        "{,}",
    ),
    *(
        "[]",
        "[{}]",
        "null",
        "3",
        '"{}"',
        "{} {}",
        "{},{}",
        "{}]",
        '{}, {"end": 0}]',
        "{} x",
        "",
        " \n\t",
    ),
]
REQUEST_BODIES = [
    None,
    *JSON_OBJECTS,
    *(f'{{"features": {payload}}}' for payload in JSON_OBJECTS),
    '{"id": {"features": {"x": 1}}, "features": {"age": "a"}, "more": [1, "}"]}',
    '{"features": {"x": 1}, "features": {"age": "b"}}',
    '{"features": {"age": "b"}, "features": null}',
    r'{"fe\u0061tures": {"\u0061ge": "\ud83d\ude00"}}',
    *(
        f'{{"features": {{}}}}{suffix}'
        for suffix in (" \n", "}", " x", ",", "]", ',{"end":0}]', '{"features": {}}')
    ),
    '[{"features": {}}]',
    '\ufeff{"features": {}}',
    '{"Features": {}}',
    '{"features": {"age": "' + 'long \\" ' * 20_000 + '"}}',
]


@pytest.fixture(scope="module")
def tricky(tmp_path_factory, awkward):
    data_dir = tmp_path_factory.mktemp("requests")
    start = dt.datetime(2025, 3, 1, 22)
    requests = [
        (n, start + dt.timedelta(minutes=2 * n), body)
        for n, body in enumerate(REQUEST_BODIES)
    ]
    forms = [
        (n, 3.0, 40.5, 0.0, 12.0, 90.0 * n, 0.0, 0.0, payload)
        for n, payload in enumerate([*JSON_OBJECTS, "\u00a0"])
    ]
    non_finite_forms = [
        (-1, math.nan, *[0.0] * 6, ""),
        (-2, math.inf, *[0.0] * 6, '{"time_in_hospital": 1}'),
    ]
    append_rows(data_dir, "scoring_requests", requests + requests[::3])
    append_rows(data_dir, "form_entries", forms + non_finite_forms)
    append_rows(data_dir, "model_weights", read_rows(awkward, "model_weights"))
    return data_dir


@pytest.fixture(params=["sample", "tricky", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def expected_validation_results(data_dir):
    requests = read_rows(data_dir, "scoring_requests")
    return {
        row["request_id"]: brute_force.validate_request(row["body"]) for row in requests
    }


def prediction(weights, validation_result):
    if validation_result.status != "ok":
        return None, None
    probability = brute_force.probability(weights, validation_result.values)
    return probability, int(probability >= 0.45)


def test_streaming_predictions_match_reference(spark, folder):
    weights = brute_force.read_weights(folder)
    expected = [
        (request_id, result.status, *prediction(weights, result))
        for request_id, result in expected_validation_results(folder).items()
    ]
    assert_rows_equal(stream_score_requests(spark, folder), expected)


def test_request_log_aggregates_requests_by_hour(spark, folder):
    received_at = {
        row["request_id"]: row["received_at"]
        for row in read_rows(folder, "scoring_requests")
    }
    hourly_counts = defaultdict(list)
    for key, result in expected_validation_results(folder).items():
        hourly_counts[
            received_at[key].date(), received_at[key].hour, result.status
        ].append((result.provided, result.missing))
    expected = [
        (
            *key,
            len(counts),
            *(map(fmean, zip(*counts)) if key[2] == "ok" else (None, None)),
        )
        for key, counts in hourly_counts.items()
    ]
    assert_rows_equal(stream_request_log(spark, folder), expected)
