"""Fuzz tests comparing the JSON and CSV parsers and pagination with plain Python references.

All inputs are synthetic, and most are deliberately corrupted.
"""

import csv
import io
import json
import random

from atalaya.schemas import TEXT_COLUMNS
from atalaya.sources.csv_exports import parse_deliveries
from atalaya.sources.json_pages import validate_responses
from atalaya.sources.portal import find_reachable_pages
from tests.compare import collect_sorted_rows
from tests.made_up import CSV_HEADER, make_df, make_response

VALID_BODIES = [
    '[{"zona":"a\\"b: 1.5","cantidad":2.50},{"cantidad":-1e2,"x":[1,{"y":null}]}]',
    '[ {"cantidad" : 3} ,\n{} ]',
    '{"error":true,"code":1.5}',
    "[]",
]


def _corrupted_bodies(rng: random.Random) -> str:
    text = rng.choice(VALID_BODIES)
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *"[]{}\",:.-+0e\\ \n\t\x00ñ'/"])
        text = text[:position] + inserted + text[position + rng.randrange(2) :]
    return text


def _parse_with_reference(body: str) -> tuple[str, list | None]:
    try:
        value = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return "bad_json", None
    if not isinstance(value, list):
        return "not_array", None
    if not all(isinstance(record, dict) for record in value):
        return "bad_record", None
    return "ok", [record.get("cantidad") for record in value]


def test_validation_of_corrupted_bodies_matches_stdlib_json(spark):
    rng = random.Random(1)
    bodies = sorted({_corrupted_bodies(rng) for _ in range(30_000)})
    responses_df = make_df(
        spark, "api_pages", [make_response(i, body) for i, body in enumerate(bodies)]
    )
    actual = collect_sorted_rows(
        validate_responses(responses_df), "response_id", "verdict", "records.cantidad"
    )
    assert [
        (bodies[i], *rest)
        for i, *rest in actual
        if tuple(rest) != _parse_with_reference(bodies[i])
    ] == []


def test_csv_round_trip_preserves_arbitrary_fields(spark):
    rng, files, expected = random.Random(2), [], []
    for file_id in range(200):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        for record_no in range(10):
            alphabet = rng.choice(
                ['a ,"\r\n\\\t#ñ\U0001f52a\u2028\x85\ufeff', "ab \\#ñ"]
            )
            fields = [
                "".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in TEXT_COLUMNS
            ]
            writer.writerow(["1/1/2020", *fields, "1"])
            expected.append(
                (file_id, record_no, "loaded", *(field or None for field in fields))
            )
        csv_text = f"{CSV_HEADER}\n{buffer.getvalue()}"
        files.append(
            {"file_id": file_id, "file_name": str(file_id), "csv_text": csv_text}
        )
    records_df = parse_deliveries(make_df(spark, "csv_files", files))
    assert (
        collect_sorted_rows(
            records_df, "file_id", "record_no", "outcome", *TEXT_COLUMNS
        )
        == expected
    )


def test_reachable_pages_match_sequential_pagination_for_irregular_pulls(spark):
    rng, pages, expected = random.Random(3), [], []
    for pull_id in range(150):
        offsets = [offset for offset in range(-3, 60) if rng.random() < 0.97]
        counts = {
            offset: rng.choices([0, 1, 2, 3, 7], [1, 1, 30, 30, 5])[0]
            for offset in offsets
        }
        pages += [(pull_id, offset, 2, count) for offset, count in counts.items()]
        offset = 0
        while offset in counts:
            expected.append((pull_id, offset))
            offset = offset + counts[offset] if counts[offset] >= 2 else None
    schema = "pull_id long, page_offset long, page_size int, record_count int"
    reachable_df = find_reachable_pages(spark.createDataFrame(pages, schema))
    assert collect_sorted_rows(reachable_df, "pull_id", "page_offset") == expected
