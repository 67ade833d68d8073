"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from skyledger.llm import queries
from skyledger.llm.secrets import redact_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_dataframe,
    make_text_dataframe,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
LITERALS = {
    'dbPwd = "h0rse b@ttery"': ["h0rse b@ttery"],
    'x = "Zq9!kP2#vL"\ny = x\nconfig["passphrase"] = y': ["Zq9!kP2#vL"],
    "a = 'Zq9!kP2#vL'; b = 'mN4$tR7&'; auth.credentials = a + b": [
        "Zq9!kP2#vL",
        "mN4$tR7&",
    ],
    "RAW=Zq9kP2vLw8\nexport DB_PASS=${RAW}": ["Zq9kP2vLw8"],
    'v := `Zq9!kP2#vL`\nprivate_key: str = f"{v}"': ["Zq9!kP2#vL"],
    '{"user": "somebody", "access-key": "Zq9!kP2#vL"}': ["Zq9!kP2#vL"],
    "<db><passphrase>Zq9!kP2#vL</passphrase></db>": ["Zq9!kP2#vL"],
    "run --verbose --password Zq9!kP2#vL --port 80": ["Zq9!kP2#vL"],
    "Note: 'signing_key' => 'Zq9!kP2#vL'": ["Zq9!kP2#vL"],
    'Note: PWD_PROD_2 = "Zq9!kP2#vL"': ["Zq9!kP2#vL"],
    'pwd = backup = "Zq9!kP2#vL"; db_pass = "Zq9kP2vLw8="': [
        "Zq9!kP2#vL",
        "Zq9kP2vLw8=",
    ],
    'pem = """Zq9!kP2#vL\nmN4"tR7&"""\nprivate_key = pem': ['Zq9!kP2#vL\nmN4"tR7&'],
    "tls:\n  private_key: |-\n    Zq9!kP2\n    mN4$tR7\n  port: 443": [
        "Zq9!kP2\n    mN4$tR7"
    ],
    'pwd = (\n  "Zq9!kP2#vL"\n  "mN4$tR7&"\n)\n"Xw3@bY8%"': ["Zq9!kP2#vL", "mN4$tR7&"],
    'pwd = "Zq9!kP2#" +\n  "mN4$tR7&"\n  + "Xw3@bY8%";': [
        "Zq9!kP2#",
        "mN4$tR7&",
        "Xw3@bY8%",
    ],
    'script = """\npwd = "Zq9!kP2#vL"\n"""': ["Zq9!kP2#vL"],
    '+pwd = "Zq9!kP2#vL"\n+retries2 = 3': ["Zq9!kP2#vL"],
    "  private_key: |\n  region: eu-west-17": [],
    'x = "Zq9!kP2#vL"\nx = read()\npwd = x': [],
    'greeting = "Zq9!kP2#vL"; pwd_prompt = "Type it in 1 go"; compass = "N 40 W 3"': [],
    'pwd = "changeme1"; pwd = os.getenv("PWD1"); pwd = $UNSET; if pwd == "Zq9!kP2#vL"': [],
    "The key: patience. See https://example.com/pass": [],
}


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def findings(spark):
    rows = collect_by_id(scan_secrets(make_text_dataframe(spark, LITERALS)))
    return {text: rows[doc_id]["findings"] for doc_id, text in enumerate(LITERALS)}


@pytest.mark.parametrize("text", LITERALS)
def test_detects_literals_that_flow_into_sensitive_names(findings, text):
    assert [
        text[finding["start"] : finding["end"]] for finding in findings[text]
    ] == LITERALS[text]


def test_pattern_findings_match_reference_regexes(spark, tmp_path, documents):
    rng = random.Random(5)
    fragments = ["token", "API_KEY", "ſecret", "=", ":", " ", '"']
    fragments += ["AKIA", "0a1b2c3d", "Q7" * 8, "🙂", "\n"]
    texts = [*EDGE_CASE_TEXTS, *(doc["text"] for doc in documents)]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    make_text_dataframe(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_id(queries.secret_findings(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans = find_pattern_spans(text or "")
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            rows[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(rows[doc_id]["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert rows[doc_id][f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_scans_long_and_pathological_texts_without_truncation(spark):
    assignment_chain = "".join(f"v{i + 1} = v{i}\n" for i in range(20_000))
    fragments = ("zzz", "a=", "---", 'x="', "<a>", 'x = """\n', "  a: |\n", "a=b +\n")
    prefixes = [fragment * 100_000 for fragment in fragments]
    texts = [f'v0 = "Zq9!kP2#vL"\n{assignment_chain}pwd = v20000']
    texts += [f"{prefix}\npwd = 'Zq9!kP2#vL'" for prefix in prefixes]
    rows = collect_by_id(scan_secrets(make_text_dataframe(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [text[f["start"] : f["end"]] for f in rows[doc_id]["findings"]] == [
            "Zq9!kP2#vL"
        ]


def test_redacts_only_detected_secrets(spark):
    secret_text = "é token=" + "0a" * 16 + " and pwd: 'Zq9!kP2#vL'."
    rows = [
        (1, secret_text, 0),
        (1, secret_text, 0),
        (2, None, None),
        (None, "clean", 99),
    ]
    docs_df = make_dataframe(spark, rows, "doc_id long, text string, n_chars long")
    redacted_df, expected = redact_secrets(docs_df, "#"), "é # and pwd: '#'."
    assert redacted_df.dtypes == docs_df.dtypes
    actual = sorted((row[:3] for row in redacted_df.collect()), key=str)
    assert actual == [(1, expected, len(expected))] * 2 + rows[2:]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_text_dataframe(spark, [])
    assert scan_secrets(empty_df).collect() == redact_secrets(empty_df).collect() == []
