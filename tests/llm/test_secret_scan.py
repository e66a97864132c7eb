"""All credentials in this file are synthetic test data."""

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from playtally.llm import crf, queries, secret_scan
from playtally.llm.secret_examples import inject_synthetic_example
from tests.llm.corpora import documents, prose, read_sample_rows

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_reference_matches(text, group=2):
    lowered = text.encode().lower().decode()
    spans = [
        (*match.span(group), "assign")
        for match in SECRET_ASSIGNMENT_PATTERN.finditer(lowered)
        if len(match[2]) >= 12
    ]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return [
        (kind, start, end)
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    return secret_scan.fit_secret_tagger(
        queries.read_table(spark, medium_dir, "documents")
    )


def path_score(emissions, transitions, path):
    return sum(
        emission[tag] + transitions[prev_tag, tag]
        for emission, prev_tag, tag in zip(emissions, [0, *path], path)
    )


@pytest.mark.parametrize("tokens", [1, 191, 192, 193, 2000])
def test_blocked_viterbi_finds_best_path(tokens):
    rng = np.random.default_rng(tokens)
    emissions = rng.normal(size=(tokens, 3))
    transitions = 2 * rng.normal(size=(3, 3))
    best_scores = transitions[0] + emissions[0]
    for emission in emissions[1:]:
        best_scores = (best_scores[:, None] + transitions).max(axis=0) + emission
    assert path_score(
        emissions, transitions, crf.viterbi(emissions, transitions)
    ) == pytest.approx(best_scores.max())


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((4, 3))
    transition_counts = np.zeros((3, 3))
    for path in product(range(3), repeat=4):
        weight = np.exp(
            path_score(emissions, transitions, path) - transitions[0, path[0]]
        )
        marginals[range(4), path] += weight
        np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    actual = crf.forward_backward(emissions[None], transitions)
    assert np.allclose(actual[0][0], marginals / marginals[0].sum())
    assert np.allclose(actual[1], transition_counts / marginals[0].sum())


def test_held_out_recall_and_false_positive_rate(tagger, large_dir):
    rng = Random(99)
    clean_texts = [
        text
        for (text,) in read_sample_rows(large_dir, "documents", "text")[2000:4000]
        if not find_reference_matches(text)
    ]
    texts, injected_spans = zip(
        *(inject_synthetic_example(text, rng) for text in clean_texts)
    )
    predicted_spans = secret_scan.scan_texts(list(texts), tagger)
    detected = [
        any(
            start <= expected[0][0] and expected[0][1] <= end for _, start, end in spans
        )
        for spans, expected in zip(predicted_spans, injected_spans)
        if expected
    ]
    false_positives = [
        bool(spans)
        for spans, expected in zip(predicted_spans, injected_spans)
        if not expected
    ]
    assert np.mean(detected) >= 0.9 and np.mean(false_positives) <= 0.01


def test_edge_case_rows(spark, tagger):
    key = "ghp_Zq8Lw2Xr5Tn1Vb7Ym4Kc9Hs3Jd6Pf0GaU2eR"
    texts = [
        *[
            None,
            "",
            "token = short",
            "secret=token=abcdefghijk",
            "ſecret = abcdefghijklmnop",
            "0123456789abcde",
        ],
        *[
            "😀 API_KEY: 'AKIA0123456789ABCD'",
            "password=0123456789abcdef01",
            "AKIA0123456789ABC",
            "\0 \0",
        ],
        *[f"{prose(60_000, 1)} {key}", f"é {key} é", f"é {key} é"],
    ]
    docs_df = documents(
        spark, [(None if i % 2 else 1, text) for i, text in enumerate(texts)]
    )
    rows = secret_scan.find_secrets(docs_df, tagger).collect()
    assert len(rows) == len(texts)
    for text, spans in ((row.text or "", row.secrets) for row in rows):
        assert [
            span for span in spans if span.kind != "tagged"
        ] == find_reference_matches(text)
        assert key not in text or [text[start:end] for _, start, end in spans] == [key]

    redacted = {
        row.text for row in secret_scan.redact_secrets(docs_df, tagger).collect()
    }
    assert {
        None,
        "",
        "token = short",
        "password=[SECRET]",
        "😀 API_KEY: '[SECRET]'",
        "é [SECRET] é",
    } <= redacted


def test_batch_scan_matches_individual_scans(tagger):
    texts = [
        "pwd=",
        "x7Kq9mZ2pL",
        "Authorization: Bearer",
        "a1b2c3d4e5f6g7h8",
        "A B C = {}",
    ] * 20
    assert secret_scan.scan_texts(texts, tagger) == [
        secret_scan.scan_texts([text], tagger)[0] for text in texts
    ]


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        secret_scan.find_secrets(
            docs_df, secret_scan.fit_secret_tagger(docs_df, examples=200)
        ).collect()
        == []
    )


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    # The credentials are synthetic test data.
    cases = [
        ('😀 my_Token = "0123456789abcdef"', (1, 0, 1), "assign:5:30,hex:14:30"),
        ("API_KEY:AKIA0123456789ABCD", (1, 1, 0), "assign:0:26,access:8:26"),
        ("0123456789abcdeapikey=twelve-chars", (1, 0, 1), "hex:0:16,assign:15:34"),
        ("passwd=elevenchars", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    documents(spark, [(i, case[0]) for i, case in enumerate(cases)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    for row, (_, counts, expected_spans) in zip(rows, cases, strict=True):
        assert row[1:5] == (
            *counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("tagged")
            )
            == expected_spans
        )


def test_query_reports_pattern_matches_and_no_spans_for_clean_documents(
    spark, medium_dir
):
    texts = dict(read_sample_rows(medium_dir, "documents", "doc_id", "text"))
    rows = queries.secret_findings(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        matches = find_reference_matches(texts[row.doc_id], group=0)
        expected_spans = [":".join(map(str, span)) for span in matches]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in matches)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and (
            expected_spans or not row.spans
        )
