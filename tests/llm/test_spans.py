"""Tests for PII and secret span detection, using Python regular expressions as the reference.

All addresses, numbers, names and credentials are synthetic test data.
"""

import hashlib
import random
import re

import pytest

from lakemirror.llm import plans
from lakemirror.llm.credentials import scan_secrets
from lakemirror.llm.sanitisation import (
    IDENTIFIERS,
    named_entities,
    find_revealing_terms,
    sanitise,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
    load_sample_rows,
)


def _extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10
        == 0
    )


_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 12 <= len(_extract_digits(m)) <= 19
        and _passes_luhn(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 9 <= len(_extract_digits(m)) <= 15,
    ),
}
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
_FRAGMENTS = [
    *(
        "a@b.c",
        "@",
        "_x",
        ".",
        "-",
        " ",
        " ",
        "\n",
        "🙂",
        "+",
        "(",
        ")",
        "0",
        "12",
        "256",
    ),
    *(
        "4111 1111 1111 1111",
        "+49 30 1234567",
        "Token",
        "api_key",
        "paſſwd",
        "'",
        "=",
        " : ",
    ),
    *("AKIA", "ABCDEF", "0123456789abcdef", "secret=", "user=", "http://", "1.2.3"),
]


def _expected_spans(text, kinds):
    spans = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(kinds.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def _extract_detected_spans(text, row):
    return [(span.kind, text[span.start : span.end]) for span in row.spans]


@pytest.mark.parametrize(
    ("search", "kinds"), [(sanitise, _PII_PATTERNS), (scan_secrets, _SECRET_PATTERNS)]
)
def test_base_spans_match_regex_on_random_text(spark, search, kinds):
    rng = random.Random(1)
    texts = ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.0000000000004",
        "AKIA" + "A" * 12,
        "AKIA" + "A" * 11,
        None,
    ]
    actual = [
        [(span.kind, span.start, span.end) for span in row.spans if span.kind in kinds]
        for row in collect_sorted_by_id(search(make_documents_df(spark, texts)))
    ]
    assert actual == [_expected_spans(text, kinds) for text in texts]
    assert {span[0] for spans in actual for span in spans} == kinds.keys()


@pytest.mark.parametrize(
    ("plan", "kinds"),
    [(plans.personal_data, _PII_PATTERNS), (plans.secrets, _SECRET_PATTERNS)],
)
def test_sample_counts_and_checksums(spark, data_dir, plan, kinds):
    docs = load_sample_rows(data_dir, "documents")
    result_rows = plan(spark, data_dir).collect()
    assert len(result_rows) == len(docs)
    for row in result_rows:
        spans = _expected_spans(docs[row.doc_id]["text"], kinds)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert [
            text for text in row.spans.split(",") if text.split(":")[0] in kinds
        ] == span_strings
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in kinds
        )


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = ["a" * 300_000, "1" * 300_000, "1." * 100_000]
    long_runs += ["x@y" + ".z" * 50_000, "token" + " " * 100_000]
    many_spans_text = "a@b.cd user=ann pwd=1 " * 10_000
    docs_df = make_documents_df(spark, [*long_runs, many_spans_text])

    pii_rows = collect_sorted_by_id(sanitise(docs_df))
    secret_rows = collect_sorted_by_id(scan_secrets(docs_df))
    assert [len(row.spans) for row in pii_rows[:5]] == [0, 0, 25_000, 1, 0]
    assert pii_rows[-1].clean_text.count("[email]") == 10_000
    assert secret_rows[-1].clean_text == "a@b.cd [identifier] [password] " * 10_000


def test_revealing_terms_are_generalised_or_removed_in_all_documents(spark):
    rng = random.Random(1)
    texts = [
        "Ask Quillon of Zyx in Stanwick at q@mail.test today",
        "today Q@mail.test moved: stanwick, zyx, QUILLON",
        *["Lonely copied l@mail.test"] * 3,
        "A nearby name n@mail.test" + " today" * 30 + " Faraway",
        "Faraway " + "today " * 30 + "again n@mail.test",
        *(" ".join(["standard", "today", *generate_words(rng, 10)]) for _ in range(40)),
    ]
    docs_df = make_documents_df(spark, texts)
    assert collect_sorted_rows(
        find_revealing_terms(docs_df), "term", "round(disclosure, 6)", "action"
    ) == [
        ("quillon", 1.0, "removed"),
        ("stanwick", 1.0, "generalised"),
        ("zyx", 1.0, "removed"),
    ]
    clean_texts = [row.clean_text for row in collect_sorted_by_id(sanitise(docs_df))]
    assert clean_texts[:3] == [
        "Ask [removed] of [removed] in Sta… at [email] today",
        "today [email] moved: sta…, [removed], [removed]",
        "Lonely copied [email]",
    ]
    assert clean_texts[7:] == texts[7:]


def test_correlated_term_is_generalised_even_when_named_entity_is_absent(spark):
    diagnosis_texts = [f"case {i} of Blue Fever shows glowing" for i in range(100)]
    texts = [
        *diagnosis_texts,
        "he is glowing",
        *(f"case {i} of flu shows gloom" for i in range(300)),
    ]
    kinds = [*IDENTIFIERS, named_entities("diagnosis", ["blue fever"])]
    clean_texts = [
        row.clean_text
        for row in collect_sorted_by_id(
            sanitise(make_documents_df(spark, texts), kinds)
        )
    ]
    assert clean_texts[99:102] == [
        "case 99 of [diagnosis] shows glo…",
        "he is glo…",
        texts[101],
    ]


def test_weak_matches_require_complementary_match_in_scope(spark):
    key_id = "AKIA" + "TEST" * 4
    opaque_token = "Zm9v/YmFy+YmF6" * 3
    expected = {
        "user=ann pwd=abc": [("identifier", "user=ann"), ("password", "pwd=abc")],
        "pwd=abc": [],
        "pwd=abc pass=def": [],
        "user=ann host=db.test": [],
        "user=ann\n\npwd=abc": [],
        "user=ann\n[other]\npwd=abc": [],
        f"user=ann{' ' * 200}pwd=abc": [
            ("identifier", "user=ann"),
            ("password", "pwd=abc"),
        ],
        f"user=ann{' ' * 201}pwd=abc": [],
        opaque_token: [],
        key_id: [("access", key_id)],
        f"{key_id}\n{opaque_token}": [("access", key_id), ("opaque", opaque_token)],
        "mysql://ann:abc@db.test/x": [
            ("endpoint", "mysql://"),
            ("url_password", "ann:abc"),
        ],
        "10.0.0.1:22 token=abcdefgh": [
            ("endpoint", "10.0.0.1:22"),
            ("assign", "token=abcdefgh"),
        ],
    }
    scanned_rows = collect_sorted_by_id(
        scan_secrets(make_documents_df(spark, expected))
    )
    assert [*map(_extract_detected_spans, expected, scanned_rows)] == [
        *expected.values()
    ]
    assert [span.linked_to for span in scanned_rows[0].spans] == [9, 0]


def test_links_nearest_match_and_merges_overlapping_redactions(spark):
    texts = ["uid=a pwd=b uid=c", f"é🙂 token = '{'ab12' * 10}' end"]
    tied_row, overlapping_row = collect_sorted_by_id(
        scan_secrets(make_documents_df(spark, texts))
    )
    assert [span.linked_to for span in tied_row.spans] == [6, 0, 6]
    assert [span.kind for span in overlapping_row.spans] == ["assign", "hex"]
    assert overlapping_row.clean_text == "é🙂 [assign]' end"
