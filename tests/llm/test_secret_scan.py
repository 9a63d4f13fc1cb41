"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import math
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from careloom.llm.queries import leaked_secrets
from careloom.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    chi_squared_tail,
    combined_p_value,
)
from careloom.llm.secret_scan import calibrate_cutoffs, find_secrets, redact_secrets
from tests.llm.corpus import read_column, collect_sorted

# Maps each secret kind to (regex, capture group, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NON_SECRET_STRINGS = [
    "getElementsByClassName",
    "AbstractSingletonProxyFactoryBean",
    "/usr/lib/python3/dist-packages/numpy",
    "Donaudampfschifffahrtsgesellschaft",
    "how-to-bake-bread-in-10-easy-steps",
    "MAX_CONNECTION_RETRIES_PER_HOST",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "Zz9Zz9Zz9Zz9Zz9Zz9Zz9Zz9Zz9",
]


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def keys(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(f"{encoding} {length}")
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def test_base_spans_match_reference_patterns(documents):
    rng = random.Random(1)
    fragments = [
        *":= \"'é😀x",
        "token",
        "API_Key",
        "ſecret",
        "passwd=",
        "AKIA",
        "Q7Q7Q7Q7",
        "0123abcd",
    ]
    texts = [
        "".join(rng.choices(fragments, [1] * 13 + [4, 4], k=60)) for _ in range(800)
    ]
    texts.append("token=token: abcdefg")
    rows = collect_sorted(find_secrets(documents(texts), {}))
    base_spans = [
        [(s.kind, s.start, s.end) for s in row.secret_spans if s.base] for row in rows
    ]
    assert base_spans == [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in base_spans for span in spans} == REFERENCE_RULES.keys()


def test_chi_squared_tail_matches_published_critical_values(spark):
    critical_values = [(5.991, 2), (24.996, 15), (82.529, 63)]
    p_values_df = spark.range(1).select(
        *(chi_squared_tail(F.lit(x), F.lit(dof)) for x, dof in critical_values)
    )
    assert list(p_values_df.first()) == pytest.approx([0.05] * 3, abs=0.002)


def test_randomness_tests_reject_random_strings_at_nominal_rate(documents):
    test_results = run_randomness_tests(F.col("text"), F.lit(ENCODINGS["base64"]))
    rows = (
        documents(keys("base64", 48, 2000))
        .select(F.inline(F.array(test_results)))
        .collect()
    )
    for p_values in zip(*rows):
        assert 0.02 < sum(p < 0.05 for p in p_values) / len(rows) < 0.08


def test_each_randomness_test_detects_its_target_pattern(documents):
    alphabet = ENCODINGS["hex"]
    texts = ["0f" * 32, "".join(sorted(alphabet * 4)), "08192a3b4c5d6e7f" * 4]
    test_results = F.inline(
        F.array(run_randomness_tests(F.col("text"), F.lit(alphabet)))
    )
    skewed, ascending, alternating = collect_sorted(
        documents(texts).select("doc_id", test_results)
    )
    assert (
        skewed.uniformity
        < 1e-6
        < 0.9
        < min(ascending.uniformity, alternating.uniformity)
    )
    assert ascending.serial < 1e-6 and alternating.runs < 1e-6


def test_detects_random_keys_and_ignores_non_secrets(documents):
    secret_keys = [
        key
        for encoding in ENCODINGS
        for length in (22, 40)
        for key in keys(encoding, length, 25)
    ]
    rows = collect_sorted(
        find_secrets(
            documents([f"é {value}." for value in [*NON_SECRET_STRINGS, *secret_keys]])
        )
    )
    assert [
        row.text for row in rows[: len(NON_SECRET_STRINGS)] if row.secret_spans
    ] == []
    has_full_match = [
        any((s.start, s.end) == (2, len(r.text) - 1) for s in r.secret_spans)
        for r in rows
    ]
    assert sum(has_full_match) >= 0.95 * len(secret_keys)


def test_detects_key_embedded_in_readable_text_once(documents):
    templates = [
        "service_account_live_{}",
        "https://example.com/services/hooks/incoming/{}/send",
    ]
    templates += ["bot-123456789012-1234567890123-{}", "{}_a"]
    secret_cases = [
        (template.format(key), key)
        for template in templates
        for key in keys("base62", 32, 25)
    ]
    non_secret_texts = [
        template.format(value)
        for template in templates[:3]
        for value in NON_SECRET_STRINGS
    ]
    rows = collect_sorted(
        find_secrets(
            documents([*(text for text, _ in secret_cases), *non_secret_texts])
        )
    )
    assert [row.text for row in rows[len(secret_cases) :] if row.secret_spans] == []
    detected_secrets = [
        [row.text[span.start : span.end] for span in row.secret_spans] for row in rows
    ]
    assert max(map(len, detected_secrets)) == 1
    assert (
        sum(
            key in "".join(values)
            for (_, key), values in zip(secret_cases, detected_secrets)
        )
        >= 95
    )


def test_calibrates_benjamini_hochberg_cutoff_per_length_bucket(documents):
    short_keys = keys("hex", 24, 40) + [
        key[:14] + "0" * 10 for key in keys("hex", 25, 60)
    ]
    docs_df = documents(short_keys + keys("hex", 70, 5))
    p_value_col = combined_p_value(F.col("text"), F.lit(ENCODINGS["hex"]))
    p_values = sorted(
        row[0] for row in documents(short_keys).select(p_value_col).collect()
    )
    rounded_p_values = [10 ** (math.ceil(10 * math.log10(p)) / 10) for p in p_values]
    cutoff = max(
        p
        for rank, p in enumerate(rounded_p_values, 1)
        if p <= 0.05 * rank / len(short_keys)
    )
    assert calibrate_cutoffs(docs_df) == pytest.approx({"hex:4": cutoff, "hex:6": 0})


def test_redaction_handles_edge_cases_and_long_texts(documents):
    (key,), (blob,) = keys("hex", 40, 1), keys("base64", 200_000, 1)
    texts = [f'😀 token = "{key}" ok', None, "", blob, "token=abcdef " * 20_000]
    assert [row.text for row in collect_sorted(redact_secrets(documents(texts)))] == [
        '😀 [ASSIGN]" ok',
        None,
        "",
        "[RANDOM_BASE64]",
        "[ASSIGN] " * 20_000,
    ]


def test_secrets_report_matches_reference_on_sample(spark, sample_dir):
    rows = collect_sorted(leaked_secrets(spark, sample_dir))
    for row, text in zip(
        rows, read_column(sample_dir, "documents", "text"), strict=True
    ):
        spans = find_reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
