"""Detection and redaction of credentials in documents.

Three regular expressions match common secret formats anywhere in a text. In addition, assignments
are parsed, each name's sensitivity is propagated back to the constants that flow into it, and every
literal is scored by its entropy and by the most sensitive name it reaches.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.assignments import parse_assignments
from skyledger.llm.frames import pack_row, unpack_row

PATTERN_KINDS = ("assign", "access", "hex")
LITERAL_KIND = "literal"
MIN_SCORE = 0.5

# Maps each kind to (regex, capture group containing the secret, minimum secret length).
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
# Confidence that a name holds a secret, based on its suffix after conversion to snake_case.
_SENSITIVE_NAMES = (
    (
        r"password|passwd|passphrase|secret|(api|access|private|secret|signing|encryption)_?key",
        1.0,
    ),
    (r"token|credentials?|authorization|connection_string|(^|_)(pwd|pass|dsn)", 0.9),
    (r"(^|_)(key|auth|salt|cookie|signature|bearer)", 0.6),
)
# Suffixes that do not affect a name's sensitivity, as in PASSWORD_PROD_2.
_NEUTRAL_SUFFIX = re.compile(
    r"(_(value|string|str|prod|dev|live|b64|hex)){0,3}_?\d{0,4}$"
)
# Placeholder values that are not real secrets.
_PLACEHOLDER = re.compile(
    r"change_?me|example|placeholder|redacted|dummy|your[_ -]|x{4}|\*{3}|^<.*>$|\{\{|\$?\{\w+\}",
    re.IGNORECASE,
)
_MIN_LITERAL_LENGTH = 4
_FULL_SCORE_ENTROPY_BITS = 40

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("score", pa.float64()),
        ]
    )
)
Finding = tuple[str, int, int, float]


def find_secrets(text: Column | str = "text", min_score: float = MIN_SCORE) -> Column:
    """Return an array of findings (kind, start, end, score) for the full text; empty for null.

    Offsets are in code points and the end is exclusive. Findings are ordered by start, then by
    kind: assign, access, hex, literal. The first three are full regex matches and score 1. A literal
    is a value that scores at least `min_score` and is not contained in a regex match.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan_text(text.as_py() or "", min_score) for text in texts],
            _FINDINGS_TYPE,
        )

    return scan(text)


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return `doc_id` and `findings` (see `find_secrets`) for each row of `docs` (doc_id, text).

    Rows are scanned independently without a shuffle, so duplicate rows and null IDs are preserved.
    Other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", find_secrets("text", min_score).alias("findings"))


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace the findings in `text` with `marker`, merging those that overlap.

    All rows are preserved and null text stays null. If present, `n_chars` is recomputed for
    redacted rows.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted_texts = (
            _redact(text.as_py() or "", marker, min_score) for text in texts
        )
        return pa.array(redacted_texts, pa.string())

    has_n_chars = "n_chars" in docs.columns
    packed = pack_row(docs, redacted=redact_texts("text"))
    columns = {"text": F.coalesce("redacted", "carried.text")}
    if has_n_chars:
        length = F.char_length("redacted").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(length, "carried.n_chars")
    return unpack_row(packed, **columns)


def _redact(text: str, marker: str, min_score: float) -> str | None:
    """Return the redacted text, or None for clean text to avoid serializing it back to the JVM."""
    clean_parts, position = [], 0
    for _, start, end, _ in _scan_text(text, min_score):
        if start > position or not clean_parts:
            clean_parts.append(text[position:start])
        position = max(position, end)
    return marker.join([*clean_parts, text[position:]]) if clean_parts else None


def _scan_text(text: str, min_score: float) -> list[Finding]:
    candidates = [*_pattern_matches(text), *_scored_literals(text, min_score)]
    findings, max_match_end = [], 0
    for finding in sorted(candidates, key=lambda finding: finding[1]):
        kind, _, end, _ = finding
        if kind != LITERAL_KIND:
            max_match_end = max(max_match_end, end)
        if kind != LITERAL_KIND or end > max_match_end:
            findings.append(finding)
    return findings


def _pattern_matches(text: str) -> Iterator[Finding]:
    for kind, (pattern, group, min_length) in _PATTERNS.items():
        if kind != "assign" or "=" in text or ":" in text:
            for match in pattern.finditer(text):
                if len(match[group]) >= min_length:
                    yield kind, *match.span(), 1.0


def _scored_literals(text: str, min_score: float) -> Iterator[Finding]:
    assignments = parse_assignments(text)
    sensitivities = [
        max(map(_name_sensitivity, assignment.names)) for assignment in assignments
    ]
    # Sources always precede their uses, so one reverse pass propagates through chains of any length.
    for index in reversed(range(len(assignments))):
        for source in assignments[index].sources:
            sensitivities[source] = max(sensitivities[source], sensitivities[index])
        for start, end, quoted in (
            assignments[index].literals if sensitivities[index] else ()
        ):
            score = sensitivities[index] * _entropy_score(text[start:end], quoted)
            if score >= min_score:
                yield LITERAL_KIND, start, end, score


def _name_sensitivity(name: str) -> float:
    normalized = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[.-]", "_", name).lower()
    stem = _NEUTRAL_SUFFIX.sub("", normalized, count=1)
    return next(
        (
            weight
            for suffix, weight in _SENSITIVE_NAMES
            if re.search(f"({suffix})$", stem)
        ),
        0.0,
    )


def _entropy_score(value: str, quoted: bool) -> float:
    """Score a value from 0 to 1 by its total Shannon entropy, or 0 if it cannot be a secret.

    An unquoted word without digits or symbols is treated as prose or an identifier.
    """
    is_word = not quoted and re.sub(r"[._!?:-]", "", value).isalpha()
    if len(value) < _MIN_LITERAL_LENGTH or is_word or _PLACEHOLDER.search(value):
        return 0.0
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    return min(1.0, math.sqrt(entropy_bits / _FULL_SCORE_ENTROPY_BITS))
