"""Secrets are detected by pattern matching and data-flow analysis. All credentials here are fake."""

import hashlib
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import make_docs_df, make_edge_case_rows
from washline.llm.jobs import scan_secrets_job
from washline.llm.secret_scan import find_secrets, redact_secrets, scan_secrets

VALUE = "n0t!r3al"

POSITIVE_CASES = {
    "python": f'db_password = "{VALUE}"',
    "annotated": f"DB_PASSWORD: str = r'{VALUE}'",
    "go": f'var dbPass string = "{VALUE}"',
    "c": f'static char password[] = "{VALUE}";',
    "macro": f'#define WIFI_PASSWORD "{VALUE}"',
    "json": f'{{"user": "someone1", "clientSecret": "{VALUE}"}}',
    "yaml": f"database:\n  password: {VALUE}\n  port: 54321",
    "shell": f"export API_KEY={VALUE} && run",
    "ruby": f"connect(:auth_token => '{VALUE}')",
    "subscript": f'os.environ["ACCESS_KEY"] = "{VALUE}"',
    "default": f'getenv("SMTP_PASSWORD", "{VALUE}")',
    "setter": f'client.setPassword("{VALUE}")',
    "xml": f"<password>{VALUE}</password>",
    "attribute pair": f'<add key="ApiKey" value="{VALUE}"/>',
    "list entry": f"- name: DB_PASSWORD\n  value: {VALUE}",
    "image file": f"ENV ADMIN_PASSWORD {VALUE}",
    "option": f"login --password {VALUE} --verbose",
    "connection string": f'url = "Server=db;Pwd={VALUE};Port=1"',
    "address": f"postgres://app:{VALUE}@db.example:5432/shop",
    "within prose": f"It's simple, and we don't hide it: senha = '{VALUE}' opens the door.",
    "after a colon": f"Note: pwd={VALUE}",
    "through two names": f'a = "{VALUE}"\nself.b = a\npassword = self.b',
    "interpolated": f'a="{VALUE}"\nAuthorization: "Bearer ${{a}}"',
}

NEGATIVE_CASES = {
    "harmless name": f'greeting = "{VALUE}"',
    "about a secret": f'password_file = "{VALUE}"',
    "comparison": f'if password == "{VALUE}":',
    "call": "password = read2(path)",
    "unknown variable": "password = args.pw",
    "environment": 'PASSWORD="${FROM_OUTSIDE}"',
    "placeholder": 'password = "<your password 123>"',
    "sentence": 'password = "Please choose a longer one"',
    "prose": "The secret: nobody knows.",
    "overwritten": f'a = "{VALUE}"\na = load()\npassword = a',
    "assigned too late": f'password = a\na = "{VALUE}"',
}


def find_pattern_spans(text):
    spans = []
    assign_pattern = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for rank, (kind, pattern, min_length) in enumerate(
        [
            ("assign", assign_pattern, 12),
            ("access", "(AKIA[A-Z0-9]+)", 18),
            ("hex", "([0-9a-f]+)", 16),
        ]
    ):
        spans += [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
    return [span for _, _, span in sorted(spans)]


def literals(text):
    return [
        text[finding.start : finding.end]
        for finding in find_secrets(text)
        if finding.kind == "literal"
    ]


@pytest.mark.parametrize("case", POSITIVE_CASES)
def test_detects_literal_flowing_to_sensitive_name(case):
    assert literals(POSITIVE_CASES[case]) == [VALUE]


@pytest.mark.parametrize("case", NEGATIVE_CASES)
def test_ignores_non_secret_assignments(case):
    assert find_secrets(NEGATIVE_CASES[case]) == []


def test_attributes_each_part_of_concatenated_secret_to_target():
    findings = find_secrets(
        'head = "x9!"\ntail = "k2"\ntail += "q7"\napi_key = head + "-z" + tail'
    )
    assert [(finding.start, finding.end, finding.target) for finding in findings] == [
        (8, 11, "api_key"),
        (21, 23, "api_key"),
        (34, 36, "api_key"),
        (56, 58, "api_key"),
    ]


TEXT_FRAGMENTS = [
    "Token",
    "apiKey",
    "ſecret",
    "=",
    ": ",
    '"',
    "'",
    " ",
    "🙂",
    "AKIA",
    "B2" * 4,
    "0123abcd",
    "x",
    "\n",
    "+",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_matches_are_always_reported(text):
    assert [
        f"{finding.kind}:{finding.start}:{finding.end}"
        for finding in find_secrets(text)
        if finding.kind != "literal"
    ] == find_pattern_spans(text)


@pytest.mark.parametrize(
    "piece",
    ["a=", 'a="', "a = a + a\n", 'a += "x1"\n', "a.", '"k=" + ', "a: ", "--a-", "<a>"],
)
def test_scans_adversarial_input_in_linear_time(piece):
    start_time = time.process_time()
    find_secrets('a = "seed1"\n' + piece * 20_000 + "\npassword = a")
    assert time.process_time() - start_time < 10


def test_sample_scan_matches_reference_patterns(spark, sample, sample_rows):
    results_by_id = {
        row.doc_id: row for row in scan_secrets_job(spark, sample).collect()
    }
    assert len(results_by_id) == len(sample_rows) and any(
        row.n_assign for row in results_by_id.values()
    )
    for doc_id, text, _ in sample_rows:
        row, spans = results_by_id[doc_id], find_pattern_spans(text)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            spans
        ) <= set(row.spans.split(","))


def test_assign_span_covers_full_match(spark, tmp_path):
    # Each case is (text, match counts for the three patterns, spans). The credentials are fake.
    cases = [
        ('🙂 Password = "abcdefghijkl"', (1, 0, 0), "assign:2:26"),
        ("token=abcdefghijk", (0, 0, 0), ""),
        (f"secret: AKIA{'B2' * 7}", (1, 1, 0), "assign:0:26,access:8:26"),
        (
            f"{'0' * 15}apikey={'ab12' * 4}",
            (1, 0, 2),
            "hex:0:16,assign:15:38,hex:22:38",
        ),
        (None, (0, 0, 0), ""),
    ]
    docs_df = make_docs_df(spark, enumerate(text for text, _, _ in cases))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    results = scan_secrets_job(spark, tmp_path).orderBy("doc_id").collect()
    for row, (_, counts, spans) in zip(results, cases, strict=True):
        assert ((row.n_assign, row.n_access, row.n_hex), row.spans) == (counts, spans)
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_redaction_preserves_key_name_unless_inside_another_secret(spark):
    # Fake credentials for testing.
    docs_df = make_docs_df(
        spark, [(1, "token='n0t-r3al-at-all'"), (2, "pwd='token=n0t-r3al-at-all'")]
    )
    results = redact_secrets(docs_df).orderBy("doc_id").collect()
    assert [(row.text, row.n_secrets) for row in results] == [
        ("token='[SECRET]'", 1),
        ("pwd='[SECRET]'", 2),
    ]


def test_redaction_merges_overlapping_spans_and_leaves_no_secrets(spark):
    row_with_secrets = (99, f'é token = "{"ab12" * 10}" and pwd="{VALUE}".')
    redacted_df = redact_secrets(
        make_docs_df(spark, [*make_edge_case_rows(), row_with_secrets])
    )
    results = redacted_df.collect()
    assert (results[-1].text, results[-1].n_secrets) == (
        'é token = "[SECRET]" and pwd="[SECRET]".',
        3,
    )
    assert [row.text for row in results[:-1]] == [
        text or "" for _, text, _ in make_edge_case_rows()
    ]
    assert [row.secrets for row in scan_secrets(redacted_df).collect()] == [[]] * len(
        results
    )
