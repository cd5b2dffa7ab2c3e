"""Test secret spans and entropy against pure Python reference implementations. All credentials here are fake."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from reelsync.llm.secret_scan import (
    ALLOWLIST_PATTERNS,
    ALPHABET,
    find_secrets,
    max_window_entropy,
)
from tests.compare import create_dataframe, get_physical_plan, collect_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
RANDOM_KEY = "q7Zp0Lx9Vb2Rk4Tn8Wc1Ym6Hd3"


def reference_spans(text):
    spans = sorted(
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in spans]


def test_known_secret_formats_match_reference_patterns(spark):
    rng = random.Random(21)
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        " = ",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "deadbeef",
        *':" 🎬é\n',
    ]
    texts = [*EDGE_CASE_TEXTS, "token=short token=longenoughvalue"]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += [
        " é ".join(f"{rng.getrandbits(64):016x}" for _ in range(700)),
        f"{generate_text(rng, 50_000)} {'a' * 16}",
    ]
    scanned_df = find_secrets(documents(spark, [*enumerate(texts), (9, texts[9])]))
    rows = collect_dicts(scanned_df)
    assert len(rows) == len(texts) + 1 and "Python" not in get_physical_plan(scanned_df)
    assert {span["kind"] for row in rows for span in row["secrets"]} >= {
        "assign",
        "access",
        "hex",
    }
    for row in rows:
        pattern_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["secrets"]
            if span["kind"] != "entropy"
        ]
        assert pattern_spans == reference_spans(texts[row["doc_id"]])


def test_incremental_window_entropy_matches_brute_force(spark):
    rng = random.Random(22)
    cases = [
        ("".join(rng.choices(ALPHABET[: rng.randint(1, 66)], k=rng.randint(1, 60))), 12)
        for _ in range(200)
    ]
    df = create_dataframe(spark, cases, "value string, width int")
    for row in collect_dicts(
        df.select(
            "value", max_window_entropy(F.col("value"), F.col("width")).alias("bits")
        )
    ):
        window_counts = [
            Counter(row["value"][start : start + 12])
            for start in range(len(row["value"]) - 11)
        ]
        entropies = [
            -sum(count / 12 * math.log2(count / 12) for count in counts.values())
            for counts in window_counts
        ]
        assert (
            math.isclose(row["bits"], max(entropies), abs_tol=1e-9)
            if entropies
            else row["bits"] is None
        )


def test_random_keys_near_window_length_reach_entropy_threshold(spark):
    rng = random.Random(29)
    upper = string.ascii_uppercase
    digits = string.digits
    alphabets = [
        f"{digits}ABCDEF",
        f"{upper}234567",
        upper.lower() + digits,
        string.ascii_letters + digits,
    ]
    key_formats = [
        (alphabet, length) for alphabet in alphabets for length in (20, 24, 32)
    ]
    keys = [
        (f"{len(alphabet)}/{length}", "".join(rng.choices(alphabet, k=length)))
        for alphabet, length in key_formats * 1000
    ]
    scanned_df = find_secrets(
        documents(spark, keys, "kind string, text string"), allowed=(), keep=["kind"]
    )
    false_negatives = Counter(
        row["kind"] for row in collect_dicts(scanned_df) if not row["secrets"]
    )
    assert max(false_negatives.values(), default=0) <= 5, false_negatives


def test_entropy_scan_detects_random_strings_unless_allowlisted(spark):
    secrets = [
        RANDOM_KEY,
        "9F8A7C6E5D4B3A2F1E0D9C8B",
        "qz7px0lv9bk2rt4nw8cy",
        "a" * 200 + RANDOM_KEY + "a" * 200,
    ]
    negative_cases = [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "getQuickBrownFoxJumpingOverLazyDog",
        "src/main/python3/quick_brown_fox",
        "123e4567-e89b-12d3-a456-426614174000",
        f"sha256-{RANDOM_KEY}",
        f"fixture_{RANDOM_KEY}",
        "A1" * 20,
        f"secret={RANDOM_KEY}",
    ]
    text = " ".join(["🎬", *secrets, *negative_cases])
    spans = (
        find_secrets(
            documents(spark, [(None, text)]), allowed=[*ALLOWLIST_PATTERNS, "^fixture_"]
        )
        .first()
        .secrets
    )
    assert [
        text[span.start : span.end] for span in spans if span.kind == "entropy"
    ] == secrets
    assert find_secrets(documents(spark, [])).isEmpty()
