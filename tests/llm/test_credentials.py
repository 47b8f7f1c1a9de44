"""Test credential span detection and linking. All keys, passwords and addresses here are fake."""

from __future__ import annotations

import random
import re

from tests.llm.support import edge_case_texts, collect_by_id, table
from tests.support.compare import collect_rows
from tillwise.llm import corpus, credentials

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0000000000"
TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "Passwd",
    "ſecret",
    " = ",
    ":",
    '"',
    "'",
    " ",
    "\n",
    "\n\n",
    "😀",
    "AKIA",
]
TEXT_FRAGMENTS += [
    "MADEUP0",
    "abcdef12",
    "password=abcd ",
    "user=bob ",
    "https://a.example ",
    "secret: ",
    FAKE_ACCESS_KEY,
    "-" * 25,
]


def random_texts():
    rng = random.Random(0)
    return {
        doc_id: "".join(rng.choices(TEXT_FRAGMENTS, k=40)) for doc_id in range(300)
    } | edge_case_texts()


def find_strong_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 12
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16
        ],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_findings_match_reference_regexes(spark):
    texts = random_texts()
    results = collect_by_id(credentials.find_credentials(table(spark, texts)))
    spans = {
        doc_id: [
            (finding["kind"], finding["start"], finding["end"])
            for finding in row["findings"]
            if finding["strong"]
        ]
        for doc_id, row in results.items()
    }
    assert spans == {
        doc_id: find_strong_spans(text or "") for doc_id, text in texts.items()
    }


def test_weak_candidates_require_nearby_complementary_candidate(spark):
    cases = {
        "password = hunter2": [],
        "user: bob, see https://docs.example": [],
        "user: bob\npassword = hunter2": ["user: bob", "password = hunter2"],
        "user: bob\n \npassword = hunter2": [],
        "user: bob\n[other]\npassword = hunter2": [],
        f"user: bob{' ' * 200}passwd=hunter2": ["user: bob", "passwd=hunter2"],
        f"user: bob{' ' * 201}passwd=hunter2": [],
        "token=abcd secret=efgh": [],
        "token=abcd host=db.example:5432": ["token=abcd", "host=db.example:5432"],
        f"é {FAKE_ACCESS_KEY} {'Zz9/' * 10}": [FAKE_ACCESS_KEY, "Zz9/" * 10],
        "Zz9/" * 10: [],
    }
    results = collect_by_id(
        credentials.find_credentials(table(spark, dict(enumerate(cases))))
    )
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            text[finding["start"] : finding["end"]]
            for finding in results[doc_id]["findings"]
        ] == expected


def test_interval_join_finds_each_nearby_pair_once_without_python_udfs(spark):
    candidates_df = credentials.find_candidates(
        corpus.select_texts(table(spark, random_texts(), untidy=False))
    )
    links_df = credentials.link_candidates(candidates_df, reach=20)
    rows = collect_rows(candidates_df)
    secrets, others = (
        [row for row in rows if (row["role"] == "secret") == is_secret]
        for is_secret in (True, False)
    )
    expected = [
        (
            secret["doc_id"],
            secret["start"],
            secret["kind"],
            other["start"],
            other["kind"],
        )
        for secret in secrets
        for other in others
        if (secret["doc_id"], secret["scope"]) == (other["doc_id"], other["scope"])
        and 0
        <= max(secret["start"] - other["end"], other["start"] - secret["end"])
        <= 20
    ]
    actual = links_df.select(
        "doc_id", "secret.start", "secret.kind", "other.start", "other.kind"
    ).collect()
    assert expected and sorted(map(tuple, actual)) == sorted(expected)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop",
        links_df._jdf.queryExecution().executedPlan().toString(),
    )
