"""Test repeat removal against a sliding-window reference, and repeat groups against brute-force substring search."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from reelsync.llm.repeats import RepeatIndex
from tests.compare import assert_rows_equal, collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_null_and_duplicate_ids,
)


def reference_remove_repeats(texts, width):
    seen = set()
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(window)
        removed_spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(data), removed_spans, bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )


@pytest.mark.parametrize(("width", "bucket_size"), [(100, 256), (100, 2), (12, 8)])
def test_removal_matches_reference_for_duplicates_shared_lines_and_periodic_text(
    spark, width, bucket_size
):
    rng = random.Random(18)
    base_text = generate_text(rng, 120, "de")
    line = generate_text(rng, 20)[:70]
    passage = generate_text(rng, 40)[:130]
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 400,
        "\0" * 150,
        "🎬" * 60,
        passage[:99],
        passage[:100],
        passage[1:101],
        *[base_text] * 20,
    ]
    for _ in range(50):
        position = rng.randrange(len(base_text))
        texts.append(
            base_text[:position]
            + rng.choice(["", "é", "è", "\0"])
            + base_text[position + rng.randrange(3) :]
        )
        texts.append(
            generate_text(rng, rng.randrange(30))
            + rng.choice([line, passage])
            + generate_text(rng, rng.randrange(30))
        )
        texts.append("".join(rng.choices(["a" * 30, "ab" * 17, "b"], k=12)))
    texts.append(
        f"{generate_text(rng, 4000)} {base_text} {generate_text(rng, 100)} {base_text}"
    )
    texts = dict(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    index = RepeatIndex(
        documents(spark, with_null_and_duplicate_ids(texts)), width, bucket_size
    )
    assert_rows_equal(index.without_repeats(), reference_remove_repeats(texts, width))


@pytest.mark.parametrize("bucket_size", [256, 2])
def test_groups_contain_all_occurrences_and_cover_every_repeated_window(
    spark, bucket_size
):
    rng = random.Random(19)
    passage = generate_text(rng, 30)[:60]
    texts = {
        doc_id: f"{generate_text(rng, 5)}{passage[doc_id % 4 : 60 - doc_id % 3]}{generate_text(rng, 5)}"
        for doc_id in range(14)
    }
    texts |= {20: texts[0], 21: f"{passage}|{passage}"}
    groups = defaultdict(list)
    for row in collect_dicts(
        RepeatIndex(documents(spark, texts.items()), 30, bucket_size).groups()
    ):
        groups[row["repeat"].decode(), row["occurrences"]].append(
            (row["doc_id"], row["start"])
        )

    def find_occurrences(substring):
        pattern = re.compile(f"(?={re.escape(substring)})")
        return [
            (doc_id, match.start())
            for doc_id, text in texts.items()
            for match in pattern.finditer(text)
        ]

    for (repeat, count), occurrences in groups.items():
        assert (
            sorted(occurrences) == find_occurrences(repeat)
            and len(occurrences) == count > 1
        )
    windows = {
        text[start : start + 30]
        for text in texts.values()
        for start in range(len(text) - 29)
    }
    for window in windows:
        max_count = max(
            (count for repeat, count in groups if window in repeat), default=1
        )
        assert max_count == len(find_occurrences(window))


def test_repeat_is_reported_once_at_full_length(spark):
    texts = [
        (1, "abcdefghi"),
        (2, "1abcdefghi2"),
        (3, "3abcdefghi4"),
        (4, "5abcdefghi"),
    ]
    groups_df = RepeatIndex(documents(spark, texts), 9).groups()
    assert_rows_equal(
        groups_df, [(b"abcdefghi", 4, doc_id, int(doc_id > 1)) for doc_id, _ in texts]
    )


def test_long_repeats_are_maximal_across_contexts_and_more_frequent_substrings(
    spark, as_on_a_cluster
):
    rng = random.Random(21)
    prefix, common, suffix = (
        generate_text(rng, num_words, "de") for num_words in (60, 250, 80)
    )
    full_text = prefix + common + suffix
    texts = [
        full_text,
        full_text,
        f"<{common}>",
        f"1{prefix}{common[:700]}2",
        f"3{common[-650:]}{suffix}",
        None,
        "",
    ]
    texts += ["ab" * 400, "\0" * 150, "🎬" * 60, generate_text(rng, 50) * 3]
    outer_repeat = (
        generate_text(rng, 30, "ru")
        + (inner_repeat := generate_text(rng, 150))
        + generate_text(rng, 30, "ru")
    )
    texts += [f"4{outer_repeat}5", f"6{outer_repeat}7", inner_repeat]
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in enumerate(texts)}
    groups = defaultdict(list)
    windows = defaultdict(list)
    for row in collect_dicts(RepeatIndex(documents(spark, enumerate(texts))).groups()):
        groups[bytes(row["repeat"]), row["occurrences"]].append(
            (row["doc_id"], row["start"])
        )
    for doc_id, data in encoded_texts.items():
        for start in range(len(data) - 99):
            windows[data[start : start + 100]].append((doc_id, start))

    def is_extendable(occurrences, offset):
        adjacent_bytes = {
            encoded_texts[doc_id][start + offset : start + offset + 1]
            for doc_id, start in occurrences
        }
        return len(adjacent_bytes) == 1 and adjacent_bytes != {b""}

    for (repeat, count), occurrences in groups.items():
        expected = [
            (doc_id, position)
            for doc_id, position in windows[repeat[:100]]
            if encoded_texts[doc_id].startswith(repeat, position)
        ]
        assert sorted(occurrences) == expected and len(occurrences) == count > 1
        assert not is_extendable(occurrences, -1) and not is_extendable(
            occurrences, len(repeat)
        )
    for window, occurrences in windows.items():
        assert max(
            (count for repeat, count in groups if window in repeat), default=1
        ) == len(occurrences)
    assert {
        (outer_repeat.encode(), 2),
        (inner_repeat.encode(), 3),
        (common.encode(), 3),
    } <= groups.keys()
    # Documented limitation: every window of this repeat also occurs in a third text, so only its more frequent substrings are reported.
    assert (full_text.encode(), 2) not in groups


def test_empty_input_returns_no_rows(spark):
    index = RepeatIndex(documents(spark, []))
    assert index.without_repeats().isEmpty() and index.groups().isEmpty()
