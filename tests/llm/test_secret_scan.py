"""Tests for secret detection rules, the blob ledger and redaction. All credentials are synthetic test data."""

import time
from dataclasses import replace

import pytest

from comptoir.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    BlobLedger,
    SecretRule,
    redact_secrets,
)
from comptoir.session import configured
from tests.llm.support import documents, with_conflicting_columns
from tests.support import NO_BROADCAST_CONF, create_dataframe, collect_sorted_rows

ACCESS = "AKIA" + "MADEUP00" * 2
DIGITS = "0123456789abcdef" * 2

CASES = [
    (None, []),
    ("", []),
    ("🙂 PassWord' : 'hunter22' x", [(15, 23, "assign")]),
    ("token=short api_key=12345 apikey=123456", [(33, 39, "assign")]),
    ("token: token: abcdefgh", []),
    ("to\u212aen=abcdefgh \u017fecret=abcdefgh token\t=abcdefgh", []),
    (f"secret={ACCESS} {ACCESS[:-1]}", [(7, 27, "assign"), (7, 27, "access")]),
    (
        f"{DIGITS[:23]} {DIGITS[:24]}G token={DIGITS}",
        [(24, 48, "hex"), (56, 88, "assign"), (56, 88, "hex")],
    ),
    ("db://ann:made-up@host", [(9, 16, "url_password")]),
    (
        "-----BEGIN PRIVATE KEY-----\nMADEUPMADEUPMADEUP==\n-----END",
        [(28, 48, "private_key")],
    ),
    (
        f"ghp_{'X' * 36} eyJmadeup00.eyJmadeup00.madeup00",
        [(0, 40, "service_token"), (41, 73, "web_token")],
    ),
    ("word " * 500_000 + ACCESS, [(2_500_000, 2_500_020, "access")]),
]


@pytest.fixture
def ledger(warehouse):
    return BlobLedger(warehouse)


def test_rules_match_expected_spans(spark, ledger):
    docs_df = with_conflicting_columns(
        documents(spark, [text for text, _ in CASES]), "findings", "path"
    )
    actual = collect_sorted_rows(ledger.scan(docs_df).select("doc_id", "findings"))
    assert [list(map(tuple, spans)) for _, spans in actual] == [
        spans for _, spans in CASES
    ]


def test_private_key_rule_avoids_excessive_backtracking_on_blank_lines():
    (rule,) = (rule for rule in DEFAULT_RULES if rule.kind == "private_key")
    header = "-----BEGIN PRIVATE KEY-----"
    text = header + "\n" * 40_000 + "!" + header + "\n" + "MADEUP00" * 3
    start_time = time.process_time()
    assert list(rule.spans(text)) == [(len(text) - 24, len(text))]
    assert time.process_time() - start_time < 1


def test_scans_only_new_blob_rule_pairs(spark, ledger):
    def scan(rows, rules):
        history_df = create_dataframe(
            spark, "file string, revision int, text string", rows
        )
        findings_df = ledger.scan(history_df, rules, path=["file", "revision"]).select(
            "file", "revision", "findings.kind"
        )
        return collect_sorted_rows(findings_df), sum(
            len(entry.versions) for entry in ledger.entries().collect()
        )

    initial_rows = [
        ("a", 1, ACCESS),
        ("a", 1, ACCESS),
        ("a", 2, "removed"),
        (None, None, ACCESS),
    ]
    expected = [
        (None, None, ["access"]),
        ("a", 1, ["access"]),
        ("a", 1, ["access"]),
        ("a", 2, []),
    ]
    updated_rules = [
        BASE_RULES[0],
        replace(BASE_RULES[1], least_length=21),
        SecretRule("note", "removed"),
    ]
    with configured(spark, NO_BROADCAST_CONF):
        assert scan(initial_rows, BASE_RULES) == (expected, 2 * 3)
    new_rows = [("b", 3, ACCESS), ("c", 3, DIGITS)]
    assert scan(initial_rows + new_rows, BASE_RULES) == (
        [*expected, ("b", 3, ["access"]), ("c", 3, ["hex"])],
        3 * 3,
    )
    assert scan(initial_rows[1:3], updated_rules) == (
        [("a", 1, []), ("a", 2, ["note"])],
        3 * 3 + 2 * 2,
    )


def test_redaction_masks_secrets_and_preserves_other_data(spark, ledger):
    secret_text = f"é token={DIGITS}, then {ACCESS}"
    rows = [
        (1, secret_text, 0),
        (1, secret_text, 0),
        (1, "clean", 99),
        (2, None, None),
        (None, ACCESS, 20),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, "doc_id bigint, text string, n_chars bigint", rows),
        "findings",
        "changed",
    )
    redacted_df = redact_secrets(docs_df, ledger, length="n_chars", mark="#")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (None, "#", 1),
        (1, "clean", 99),
        *[(1, "é token=#, then #", 17)] * 2,
        (2, None, None),
    ]
    assert [row[:3] for row in collect_sorted_rows(redacted_df)] == expected
