"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.pii import PiiDetector, mask_spans
from shelfcast.llm.pii_candidates import base_spans, candidate_spans, span_features
from shelfcast.llm.pii_examples import generate_annotated_examples, generate_passage
from shelfcast.llm.queries import personal_data_spans
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.annotated_lines import HELD_OUT_LINES, DEV_LINES
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    def is_valid(pii_type, value):
        digits = [int(char) for char in value if char.isdigit()]
        if pii_type == "ip":
            return max(map(int, value.split("."))) <= 255
        if pii_type == "card":
            luhn_terms = (
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    matches = [
        (pii_type, m)
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return sorted(
        ((pii_type, *m.span()) for pii_type, m in matches if is_valid(pii_type, m[0])),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_annotated_examples(spark))


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+-_ (\né0",
                "b@c.d",
                "1.2",
                "255.",
                "256",
                "0007.",
                "4242",
                "424242424242",
            ]
        )
    )
)
def test_base_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert sorted(base_spans(text), key=lambda span: span.start) == reference_pii_spans(
        text
    )


def test_high_precision_and_recall_on_unseen_passages(detector):
    passages = [generate_passage(random.Random(f"unseen {n}")) for n in range(1500)]
    base_by_row, all_by_row = detector.spans_in(
        pa.array([text for text, _ in passages])
    )
    expected, base_detected, detected = (
        {(row, span) for row, spans in enumerate(column) for span in spans}
        for column in ([spans for _, spans in passages], base_by_row, all_by_row)
    )
    assert base_detected <= detected and len(base_detected & expected) < 0.3 * len(
        expected
    )
    assert len(detected & expected) > 0.93 * len(expected)
    assert len((detected - base_detected) & expected) > 0.93 * len(
        detected - base_detected
    )


def compute_recall_and_precision(detector, lines):
    """Return recall (annotations fully covered by a span) and precision (spans overlapping an annotation)."""
    _, detected = detector.spans_in(
        pa.array([re.sub("[⟦⟧]", "", line) for line in lines])
    )
    covered, overlapping = [], []
    for line, spans in zip(lines, detected, strict=True):
        start, end = line.find("⟦"), line.find("⟧") - 1
        covered += [any(span.start <= start and end <= span.end for span in spans)] * (
            start >= 0
        )
        overlapping += [span.start < end and start < span.end for span in spans]
    return sum(covered) / len(covered), sum(overlapping) / len(overlapping)


@pytest.mark.parametrize(
    ("lines", "least"),
    [(DEV_LINES, 1), (HELD_OUT_LINES, 0.8)],
    ids=["seen", "held out"],
)
def test_recall_and_precision_on_handwritten_prose_code_and_config(
    detector, lines, least
):
    assert min(compute_recall_and_precision(detector, lines)) >= least


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("please call 4155550132 today", "please call [PHONE] today"),
        ("your order 4155550132 is ready", None),
        ("she was born 04/12/1985 in town", "she was born [BIRTH_DATE] in town"),
        ("it was released 04/12/1985 in town", None),
        ("ask jo [at] example [dot] com for more", "ask [EMAIL] for more"),
        ("set password=9fe87309f41074dfa9 first", "set password=[SECRET] first"),
        ("see commit 9fe87309f41074dfa9 first", None),
        ("from 10.0.0.7 4242424242424242 again", "from [IP] [CARD] again"),
        ("then, 4242424242424242 4012888888881881 again", "then, [CARD] [CARD] again"),
        ("SPDX-License-Identifier: Apache-2.0", None),
        ("Licensed under CC BY-NC 4.0.", None),
    ],
)
def test_ambiguous_values_are_classified_by_context(detector, text, redacted):
    assert mask_spans(text, detector.spans_in(pa.array([text]))[1][0]) == (
        redacted or text
    )


@pytest.mark.parametrize("length", [157, 600, 20_000])
@pytest.mark.parametrize(
    ("lead", "form"),
    [
        ("use ", "sk-{0}"),
        ("set password=", "{0}!{0}"),
        ("send Bearer ", "eyJhbGciOiJIUzI1NiJ9.eyJ{0}.{0}"),
    ],
)
def test_long_credentials_are_fully_redacted(detector, lead, form, length):
    # Synthetic credential built from random characters.
    secret = form.format(
        "".join(
            random.Random(length).choices(
                string.ascii_letters + string.digits + "-_", k=length
            )
        )
    )
    text = f"{lead}{secret} first"
    assert (
        mask_spans(text, detector.spans_in(pa.array([text]))[1][0])
        == f"{lead}[SECRET] first"
    )


def test_chained_values_span_to_end_and_have_independent_features():
    # The credentials are synthetic.
    text = "see " + "a=1&key=sk-Ab3(x).é&b:0-" * 20 + "c=sk-0123456789abcdef."
    spans = candidate_spans(text)
    assert ("secret", len("see a="), len(text) - 1) in spans
    for span, features in zip(spans, span_features(text, spans), strict=True):
        assert features == pytest.approx(next(span_features(text, [span])))


def test_redact_preserves_schema_on_edge_cases_and_fully_scans_long_texts(
    spark, detector
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, "7" * 50_000),
        *[(None, f"{EDGE_CASE_TEXTS[-2]} \U0001f950 jo@example.com")] * 2,
    ]
    docs_df = create_documents_df(spark, rows)
    redacted_df = detector.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text and text.replace("jo@example.com", "[EMAIL]"))
        for doc_id, text in rows
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert_same_rows(
        detector.find(docs_df).selectExpr("inline(pii.all)"),
        [("email", 50_003, 50_017)] * 2,
    )
    assert_same_rows(detector.redact(create_documents_df(spark, [])), [])


def test_job_hashes_base_spans_and_does_not_flag_clean_documents(spark, medium_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    result_df = personal_data_spans(spark, medium_dir)
    assert get_physical_plan(result_df).count("by_slices(") == 1
    for row in result_df.collect():
        text = texts.pop(row.doc_id)
        expected = [
            f"{pii_type}:{start}:{end}"
            for pii_type, start, end in reference_pii_spans(text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(s.startswith(pii_type) for s in expected)
            for pii_type in REFERENCE_PATTERNS
        ]
        assert set(expected) <= set(row.spans.split(","))
        assert (
            expected or not row.spans or re.search("AKIA|password|token|[0-9]{4}", text)
        )
    assert not texts
