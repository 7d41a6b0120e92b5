"""Test secret spans against Python regular expressions and check ownership-based classification.

All keys, passwords and tokens in this module are fake.
"""

import hashlib
import random

from atalaya.llm import queries
from atalaya.llm.secret_scan import SecretScanner
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import assert_columns_preserved, documents

HEX_SECRET = "9f8e7d6c5b4a39281706"
ACCESS_KEY = "AKIA" + "MADEUP7Q2W9E4R5T"
TOKEN = "mk_Zq81LmW0pXv7Rt3YbN6cKd2F"


def _generate_random_text(rng: random.Random) -> str:
    fragments = [
        "Token",
        "API_KEY",
        "secret",
        "passwd",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é\U0001f600",
    ]
    fragments += [
        HEX_SECRET,
        HEX_SECRET[:9],
        ACCESS_KEY,
        "AKIA",
        "word",
        "apiKey = ",
        "\u017fecret=",
        "password: ",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(30)))


def test_spans_and_redactions_match_reference_regexes(spark):
    rng = random.Random(3)
    texts = [_generate_random_text(rng) for _ in range(300)] + [
        "token=secret: abcdefghijklmn"
    ]
    texts.append(f"ñ {HEX_SECRET} " * 20_000)
    docs_df = documents(spark, enumerate(texts))
    scanner = SecretScanner(
        [detector for detector in SecretScanner().detectors if not detector.tentative]
    )
    for row in scanner.scan(docs_df).collect():
        assert [
            finding[:3] for finding in row.findings
        ] == brute_force.find_secret_spans(row.text)
    for doc_id, redacted_text in collect_sorted_rows(
        scanner.redact(docs_df, "#"), "doc_id", "text"
    ):
        spans = brute_force.find_secret_spans(texts[doc_id])
        masked_offsets = {
            offset for _, start, end in spans for offset in range(start, end)
        }
        expected_chars = [
            (
                "#" * (offset - 1 not in masked_offsets)
                if offset in masked_offsets
                else character
            )
            for offset, character in enumerate(texts[doc_id])
        ]
        assert redacted_text == "".join(expected_chars)


def test_owner_counts_distinguish_examples_from_leaks(spark):
    example_rows = [
        (i, f"{ACCESS_KEY} and {TOKEN}", None, f"owner {i % 3}") for i in range(5)
    ]
    single_owner_rows = [
        (i, f"{HEX_SECRET} and {TOKEN[::-1]}", None, "owner 0") for i in range(10, 20)
    ]
    forked_rows = [
        (20 + i, HEX_SECRET[::-1], None, owner)
        for i, owner in enumerate(["owner 0", None])
    ]
    placeholder_rows = [(30, "password = your_password_here", None, "owner 1")] * 2
    docs_df = documents(
        spark, example_rows + single_owner_rows + forked_rows + placeholder_rows
    )
    findings_by_doc = {
        row.doc_id: [
            (finding.kind, finding.repositories, finding.owners, finding.verdict)
            for finding in row.findings
        ]
        for row in SecretScanner().scan(docs_df).collect()
    }
    assert findings_by_doc[0] == [("access", 5, 3, "example")]
    assert findings_by_doc[10] == [("hex", 10, 1, "live"), ("token", 10, 1, "live")]
    assert findings_by_doc[20] == [("hex", 2, 2, "unclear")]
    assert findings_by_doc[30] == [("assign", 1, 1, "unclear")]
    redacted_texts = dict(
        collect_sorted_rows(SecretScanner().redact(docs_df), "doc_id", "text")
    )
    assert (redacted_texts[0], redacted_texts[10]) == (
        example_rows[0][1],
        "<SECRET> and <SECRET>",
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    redacted_df = SecretScanner().redact(odd_docs)
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == collect_sorted_rows(
        odd_docs, "doc_id", "text"
    )
    assert_columns_preserved(redacted_df, set())
    assert SecretScanner().scan(no_docs).collect() == []
    duplicate_ids_df = documents(
        spark,
        [
            (None, HEX_SECRET),
            (None, f"a {HEX_SECRET}"),
            (1, HEX_SECRET),
            (1, HEX_SECRET),
            (1, "-"),
        ],
    )
    assert collect_sorted_rows(
        SecretScanner().redact(duplicate_ids_df, "#"), "doc_id", "text"
    ) == [
        *[(1, "#"), (1, "#"), (1, "-")],
        *[(None, "#"), (None, "a #")],
    ]


def test_reports_full_assignment_span_but_redacts_only_value(spark, tmp_path):
    docs_df = documents(
        spark, [(1, f'\U0001f600 API_Key" : "{HEX_SECRET}" token=short {ACCESS_KEY}')]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:34,hex:14:34,access:48:68"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert queries.secret_spans(spark, str(tmp_path)).first()[:6] == (
        1,
        1,
        1,
        1,
        digest,
        spans,
    )
    redacted_text = SecretScanner().redact(docs_df, "#").first().text
    assert redacted_text == '\U0001f600 API_Key" : "#" token=short #'


def test_secret_spans_query_matches_reference_without_python_udfs(
    spark, medium_dir, capsys
):
    report_df = queries.secret_spans(spark, medium_dir)
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, medium_dir, "documents"), "doc_id", "text"
        )
    )
    for row in report_df.collect():
        spans = brute_force.find_secret_spans(texts.pop(row.doc_id), whole_match=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
    report_df.explain()
    assert not texts and "Python" not in capsys.readouterr().out
