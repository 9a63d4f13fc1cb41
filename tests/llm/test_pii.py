"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from careloom.llm.pii import find_personal_data, fit_classifier, redact_personal_data
from careloom.llm.queries import personal_data
from careloom.llm.weak_supervision import estimate_reliabilities
from tests.llm.corpus import read_column, create_df, collect_sorted


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d << index % 2, 10))
        for index, d in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_classifier(create_df(spark, [], "text string"))


def test_base_spans_match_reference_patterns(documents, classifier):
    rng = random.Random(1)
    fragments = [
        *"a_@.- +()0é😀\n",
        "b.c",
        "x@y.z",
        "1.",
        "255.",
        "256",
        "007",
        "4111",
        "1111",
        "+49",
    ]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0001.2.3.4",
        "+4111 1111 1117",
    ]
    rows = collect_sorted(find_personal_data(documents(texts), classifier))
    base_spans = [
        [(s.kind, s.start, s.end) for s in row.pii_spans if s.base] for row in rows
    ]
    assert base_spans == [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in base_spans for span in spans} == REFERENCE_RULES.keys()


def test_weak_supervision_redacts_additional_pii_without_false_positives(documents):
    cases = {
        "Contact Maria Schneider today": "Contact [NAME] today",
        "We met Dr. Qorvan Telisk there": "We met Dr. [NAME] there",
        "Mrs. Qorvan left": "Mrs. [NAME] left",
        "Call me on 0171 5550 123": "Call me on [LOCAL_PHONE]",
        "It is (555) 010-4477.": "It is [LOCAL_PHONE].",
        "SSN: 078-05-1120": "SSN: [NATIONAL_ID]",
        "Pay GB82 WEST 1234 5698 7654 32 now": "Pay [IBAN] now",
        "born on 3 March 1971 in a town": "born on [BIRTH_DATE] in a town",
        "from 12 Alder Grove Road on": "from [ADDRESS] on",
        "kim [at] example [dot] org": "[SPELLED_EMAIL]",
        "seen at 2001:db8::8a2e:370:7334 twice": "seen at [IPV6] twice",
    }
    non_pii_texts = [
        "The Quiet Harbour opened on 3 March 1971.",
        "They walked past George Square and Central Station.",
        "Your order 555-010-4477 has left, as in 1990-1995.",
        "Pay GB00 WEST 1234 5698 7654 32 or call std::abs at 10:30:15.",
    ]
    rows = collect_sorted(redact_personal_data(documents([*cases, *non_pii_texts])))
    assert [row.text for row in rows] == [*cases.values(), *non_pii_texts]


def test_redacts_international_pii_formats(documents):
    cases = {
        "Sie wohnt in der Erlenstraße 12a in Bonn.": "Sie wohnt in der [ADDRESS] in Bonn.",
        "Il habite 12, rue de l'Aulne à Paris.": "Il habite [ADDRESS] à Paris.",
        "Vive en la calle de los Alisos 5, Madrid.": "Vive en la [ADDRESS], Madrid.",
        "geboren am 3. März 1980": "geboren am [BIRTH_DATE]",
        "née le 1er août 1980": "née le [BIRTH_DATE]",
        "nacido el 3 de marzo de 1980": "nacido el [BIRTH_DATE]",
        "phone: 5550104477": "phone: [LOCAL_PHONE]",
        "passport number X1234567.": "passport number [PASSPORT].",
        "an jürgen@example.org, josé@exämple.de": "an [INTERNATIONAL_EMAIL], [INTERNATIONAL_EMAIL]",
        "请写信给kim@example.org谢谢": "请写信给[EMAIL]谢谢",
    }
    non_pii_texts = [
        "Am 3. März 1980 kamen 12 Gäste, und el 3 de marzo de 1980 llovió.",
        "Il y a 12 places et la calle tiene 5 casas.",
        "Model X1234567 was made 1700000000 seconds after the epoch.",
    ]
    rows = collect_sorted(redact_personal_data(documents([*cases, *non_pii_texts])))
    assert [row.text for row in rows] == [*cases.values(), *non_pii_texts]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(
    documents, classifier
):
    texts = ["\ufeff😀 a@b.org\ufeffé 1.2.3.4", "x 1.2.3.4@b.org y", None, ""]
    rows = collect_sorted(redact_personal_data(documents(texts), classifier))
    assert [row.text for row in rows] == [
        "\ufeff😀 [EMAIL]\ufeffé [IP]",
        "x [EMAIL] y",
        None,
        "",
    ]


def test_redaction_handles_long_repetitive_texts_and_many_spans(documents, classifier):
    repetitive_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @ (",
        "+1" + "-" * 200_000,
    ]
    repetitive_texts += ["a:" * 100_000, "A" * 200_000 + " an Other"]
    texts = [*repetitive_texts, "a@b" + ".c" * 100_000, "é a@b.org " * 20_000]
    rows = collect_sorted(redact_personal_data(documents(texts), classifier))
    assert [row.text for row in rows] == [
        *repetitive_texts,
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_reliabilities, labels, -labels)
    votes, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.6), axis=0, return_counts=True
    )
    assert estimate_reliabilities(votes, counts) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_conflicting_labeling_function_is_downweighted(documents, classifier):
    # "Park" is a surname here, but the gazetteer labels it as a location.
    fitted_classifier = fit_classifier(documents(["Dear Anna Park Smith,"] * 200))
    assert (
        fitted_classifier.reliabilities["gazetteer_against"]
        < 0.6
        < fitted_classifier.reliabilities["context_cue"]
    )
    docs_df = documents(["we saw Anna Park there"])
    assert (
        redact_personal_data(docs_df, classifier).first().text
        == "we saw Anna Park there"
    )
    assert (
        redact_personal_data(docs_df, fitted_classifier).first().text
        == "we saw [NAME] there"
    )


def test_pii_report_matches_reference_on_sample(spark, sample_dir):
    rows = collect_sorted(personal_data(spark, sample_dir))
    for row, text in zip(
        rows, read_column(sample_dir, "documents", "text"), strict=True
    ):
        spans = find_reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
