import random
import re

from shelfproof.llm import queries
from shelfproof.llm.credentials import find_credentials
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    sha256,
)
from tests.support import assert_same_rows, collect_by_key, collect_rows, table_rows

# These credentials are fake and used only in tests.
FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET = "madeUp0Key/" * 4
KEYWORD_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
STRONG_PATTERNS = {
    "assign": (
        KEYWORD_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_strong_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            STRONG_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def detect_span_kinds(spark, texts, **kwargs):
    rows_by_id = collect_by_key(
        find_credentials(make_documents_df(spark, enumerate(texts)), **kwargs), "doc_id"
    )
    return [
        [span["kind"] for span in rows_by_id[i]["spans"]] for i in range(len(texts))
    ]


def test_strong_spans_match_reference_on_random_and_edge_case_texts(spark):
    fragments = [
        "token",
        "API_key",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "abc12",
    ]
    fragments += ["AKIA", "ABCD1234", "0123456789ab", "token=", "token=token =abcdefg"]
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(fragments, k=60))) for i in range(200)]
    rows += [
        (300, f"{FAKE_ACCESS_KEY} " * 3000),
        (301, "a" * 300_000),
        (302, FAKE_ACCESS_KEY[:-1] + " " + "f" * 23),
    ]
    rows += [
        (303, FAKE_ACCESS_KEY),
        (303, FAKE_ACCESS_KEY),
        (None, f"é {FAKE_ACCESS_KEY}"),
    ]
    actual = [
        {
            "doc_id": row["doc_id"],
            "spans": [
                tuple(s.values())[:3]
                for s in row["spans"]
                if s["kind"] in STRONG_PATTERNS
            ],
        }
        for row in collect_rows(
            find_credentials(make_edge_case_documents_df(spark, rows))
        )
    ]
    distinct_docs = {row[:2] for row in [*rows, *EDGE_CASE_ROWS]}
    assert_same_rows(
        actual,
        [
            {"doc_id": i, "spans": reference_strong_spans(text)}
            for i, text in distinct_docs
        ],
    )


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        FAKE_SECRET: [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": ["access"],
        "user=ann host=db.example.org https://example.org": [],
        f"pwd=x!z {FAKE_SECRET}": [],
        "user=ann\npwd=x!z\nhost=db.example.org": ["account", "passcode", "host"],
        "[one]\nuser=ann\n[two]\npwd=x!z": [],
        "token=abcdef at https://api.example.org": ["assign", "url"],
    }
    assert detect_span_kinds(spark, list(cases)) == list(cases.values())


def test_max_distance_is_exact_across_bucket_boundaries(spark):
    layouts = [(offset, gap) for offset in range(22) for gap in (20, 21)]
    texts = [
        f"{' ' * offset}user=ann{' ' * gap}{FAKE_SECRET}" for offset, gap in layouts
    ]
    expected = [["account", "opaque"] if gap == 20 else [] for _, gap in layouts]
    assert detect_span_kinds(spark, texts, reach=20) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(make_documents_df(spark, [])).collect() == []


def test_report_matches_reference_on_generated_documents(spark, larger_folder):
    rows_by_id = collect_by_key(
        queries.leaked_credentials(spark, larger_folder), "doc_id"
    )
    for row in table_rows(larger_folder, "documents"):
        spans = reference_strong_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in STRONG_PATTERNS
        }
        expected = counts | {
            "base_sha256": sha256(serialized_spans),
            "spans": serialized_spans,
        }
        assert expected.items() <= rows_by_id[row["doc_id"]].items()
