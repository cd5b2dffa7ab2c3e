"""PII detection and masking with strict regex formats, plus a character-level tagger for what the formats miss."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm.arrays import lengths_to_offsets, run_start_mask
from reelsync.llm.tables import Batches, bounded_sample, map_batches
from reelsync.llm.tagger import (
    BEYOND,
    CORE_LENGTH,
    MARGIN,
    Tagger,
    fit_tagger,
    encode_symbols,
)
from reelsync.llm.texts import annotate_documents, valid_utf8_text
from reelsync.scratch import stage

EXAMPLE_LENGTH = 72
# Anything shorter cannot identify a person.
MIN_SPAN_LENGTH = 7


class Span(NamedTuple):
    """A PII span over code points ``[start, end)``. ``learned`` is true if only the tagger detected it."""

    kind: str
    start: int
    end: int
    learned: bool = False


class PiiFormat(NamedTuple):
    """A regex, validators for its matches and for tagger spans, and substitutions that generate spelling variants."""

    pattern: regex.Pattern
    valid: Callable[[str], object]
    plausible: Callable[[str], object]
    spellings: tuple[tuple[str, str], ...]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in regex.findall("[0-9]+", text)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _compile_run_anchored_pattern(char_class: str, suffix: str) -> regex.Pattern:
    """Compile ``char_class+suffix`` to match in linear time.

    A match that fails at the start of a run would also fail inside it, so those positions are skipped.
    """
    return regex.compile(rf"(?:\G|(?<!{char_class})){char_class}++{suffix}")


PII_FORMATS = {
    "email": PiiFormat(
        _compile_run_anchored_pattern(
            "[A-Za-z0-9._%+-]", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
        regex.compile(r"\w(?:@|\Wat\W)[\w-]+\.\w").search,
        (
            ("@", "[at]"),
            ("@", "(at)"),
            (r"\.?[0-9]+", ""),
            (r"\.?[0-9]*@[^.]+\.(?=.+\.)", "[at]"),
        ),
    ),
    "ip": PiiFormat(
        _compile_run_anchored_pattern("[0-9]", r"(?:\.[0-9]+){3}"),
        _is_ipv4_address,
        _is_ipv4_address,
        ((r"\.", "[.]"),),
    ),
    "card": PiiFormat(
        regex.compile("[0-9](?:[ -]?[0-9])+"),
        _is_card_number,
        _is_card_number,
        tuple((r"([0-9]{4})[ -]?(?=[0-9])", rf"\1{separator}") for separator in " -."),
    ),
    "phone": PiiFormat(
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone_number,
        regex.compile(r"(?:[ ()+.-]{0,2}[0-9]){9,15}").fullmatch,
        (
            (r"^\+[0-9]+ ", ""),
            (r"^\+[0-9]+ \(?([0-9]+)\)? ", r"\1-"),
            (r"[ ()-]+", "."),
            (r"[ ()-]+", " "),
        ),
    ),
}
PII_KINDS = tuple(PII_FORMATS)

# Non-PII numbers that are placed in the same context as PII during training. Each # becomes a random digit.
HARD_NEGATIVE_TEMPLATES = "20##-0#-1# 1#.0#.19## #,###,###.## v#.##.# 19##-20## 1#:3#:0# (19##) #a##f#c###e#b##".split()


def find_format_spans(column: pa.Array) -> list[list[Span]]:
    """Return each text's valid ``PII_FORMATS`` matches, ordered by kind and start. Invalid matches are not retried."""
    spans: list[list[Span]] = [[] for _ in range(len(column))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(column, "[0-9@]")
    ).to_pylist():
        text = column[row].as_py()
        for kind, fmt in PII_FORMATS.items():
            spans[row] += [
                Span(kind, *match.span())
                for match in fmt.pattern.finditer(text)
                if fmt.valid(match[0])
            ]
    return spans


def train_tagger(
    docs: DataFrame,
    max_documents: int = 40_000,
    max_examples: int = 16_000,
    steps: int = 400,
) -> Tagger | None:
    """Train a tagger on regex-labelled spans from two samples of at most ``max_documents`` documents each.

    One sample is drawn from all of ``docs`` and the other from documents that contain a span, however rare they are.
    Each span is used in context, once verbatim and once as a spelling variant, so the tagger learns what the formats
    miss. At most ``max_examples`` windows of ``EXAMPLE_LENGTH`` characters are collected, half of them around spans.
    Returns ``None`` if there are no spans to train on.
    """

    def build_example_batches(batches: Batches) -> Batches:
        for batch in batches:
            labelled = zip(
                batch["text"].to_pylist(), find_format_spans(batch["text"]), strict=True
            )
            if examples := [
                example
                for text, spans in labelled
                if text
                for example in _generate_training_examples(text, spans)
            ]:
                yield pa.record_batch(
                    list(map(list, zip(*examples))), ["around_span", "symbols", "tags"]
                )

    def flag_texts_with_spans(column: pa.Array) -> dict:
        return {"has_span": pa.array(map(bool, find_format_spans(column)), pa.bool_())}

    # IDs may be null or duplicated, so the key also hashes the text.
    keyed_docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    flagged = stage(
        annotate_documents(
            keyed_docs, flag_texts_with_spans, "has_span boolean", ["key"]
        )
    )
    corpus_keys, pii_keys = (
        bounded_sample(df.select("key"), max_documents)
        for df in (flagged, flagged.filter("has_span"))
    )
    texts = keyed_docs.join(
        F.broadcast(corpus_keys.union(pii_keys)), "key", "left_semi"
    ).select(valid_utf8_text().alias("text"))
    candidates = stage(
        map_batches(
            texts,
            build_example_batches,
            "around_span boolean, symbols binary, tags binary",
        ).distinct()
    )
    hash_ordered = candidates.orderBy(F.xxhash64("symbols"), "symbols", "tags")
    positives, negatives = (
        hash_ordered.filter(F.col("around_span") == flag).take(max_examples // 2)
        for flag in (True, False)
    )
    if not positives:
        return None
    # Oversample the positives to balance the two classes when spans are rare.
    examples = positives * max(1, len(negatives) // len(positives)) + negatives
    symbols, tags = (
        np.array([np.frombuffer(row[name], np.uint8) for row in examples])
        for name in ("symbols", "tags")
    )
    return fit_tagger(symbols, tags, len(PII_KINDS) + 1, steps)


def find_personal_data(
    docs: DataFrame, tagger: Tagger | None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``spans``, a list of ``(kind, start, end, learned)``, for each row of ``docs``.

    Offsets are in code points with exclusive ends, and spans are ordered by kind and then start. Every valid format
    match is included. The tagger scans every character, and its spans are added if they do not overlap a format match,
    do not split a word, and pass the checks that a network cannot learn, such as a card's check digit.
    A null or empty text has no spans. Texts are not truncated, duplicate rows are kept, and other columns are ignored.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )

    def detect_spans(column: pa.Array) -> dict:
        return {"spans": pa.array(_find_all_spans(column, tagger), pa.list_(span_type))}

    return annotate_documents(
        docs,
        detect_spans,
        "spans array<struct<kind: string, start: int, end: int, learned: boolean>>",
        keep,
    )


def mask_personal_data(
    docs: DataFrame, tagger: Tagger | None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and ``text``, with every PII span replaced by its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. A null text stays null. Otherwise behaves like
    ``find_personal_data``.
    """

    def mask_text(text: str | None, spans: list[Span]) -> str | None:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda s: s.start):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return text and "".join([*parts, text[cursor:]])

    def mask_column(column: pa.Array) -> dict:
        return {
            "text": pa.array(
                map(mask_text, column.to_pylist(), _find_all_spans(column, tagger)),
                pa.string(),
            )
        }

    return annotate_documents(docs, mask_column, "text string", keep)


def _find_all_spans(column: pa.Array, tagger: Tagger | None) -> list[list[Span]]:
    spans = find_format_spans(column)
    if tagger is None or not spans:
        return spans
    # Align each text to a window boundary and pad it with a margin, so its tags do not depend on adjacent texts.
    texts = [text or "" for text in column.to_pylist()]
    offsets = lengths_to_offsets(
        [-(-(len(text) + MARGIN) // CORE_LENGTH) * CORE_LENGTH for text in texts]
    )
    symbols = np.full(offsets[-1], BEYOND, np.uint8)
    covered = np.zeros(offsets[-1], bool)
    for offset, text, text_spans in zip(offsets, texts, spans):
        symbols[offset : offset + len(text)] = encode_symbols(text)
        for span in text_spans:
            covered[offset + span.start : offset + span.end] = True
    tags = tagger.tag(symbols)
    bounds = np.append(np.flatnonzero(run_start_mask(tags)), len(tags))
    for run in np.flatnonzero(
        (tags[bounds[:-1]] > 0) & (np.diff(bounds) >= MIN_SPAN_LENGTH)
    ):
        row = np.searchsorted(offsets, bounds[run], "right") - 1
        candidates = _validate_tagged_span(
            texts[row],
            PII_KINDS[tags[bounds[run]] - 1],
            *(bounds[run : run + 2] - offsets[row]).tolist(),
        )
        spans[row] += [
            span
            for span in candidates
            if not covered[offsets[row] + span.start : offsets[row] + span.end].any()
        ]
    return [
        sorted(text_spans, key=lambda span: (PII_KINDS.index(span.kind), span.start))
        for text_spans in spans
    ]


def _validate_tagged_span(text: str, kind: str, start: int, end: int) -> list[Span]:
    """Return the whole tagged span if it is plausible, otherwise a span for each plausible word in it."""

    def splits_word(position: int) -> bool:
        return 0 < position < len(text) and text[position - 1 : position + 1].isalnum()

    def is_plausible(begin: int, stop: int) -> bool:
        return (
            not splits_word(begin)
            and not splits_word(stop)
            and bool(PII_FORMATS[kind].plausible(text[begin:stop]))
        )

    if is_plausible(start, end):
        return [Span(kind, start, end, learned=True)]
    words = regex.finditer(r"\S+", text, pos=start, endpos=end)
    return [
        Span(kind, *word.span(), learned=True)
        for word in words
        if is_plausible(*word.span())
    ]


def _generate_training_examples(
    text: str, spans: list[Span]
) -> Iterator[tuple[bool, bytes, bytes]]:
    """Yield ``(around_span, symbols, tags)`` training windows for one text.

    Each span produces three windows: the original, a spelling variant and a hard negative. Background windows are
    taken around a random position and around the first digit or special character from there on, if any.
    """
    rng = np.random.default_rng(zlib.crc32(text.encode()))
    labelled = np.zeros((2, len(text) + 2 * EXAMPLE_LENGTH), np.uint8)
    labelled[0] = np.pad(encode_symbols(text), EXAMPLE_LENGTH, constant_values=BEYOND)
    for span in spans:
        labelled[1, EXAMPLE_LENGTH + span.start : EXAMPLE_LENGTH + span.end] = (
            PII_KINDS.index(span.kind) + 1
        )

    def sample_window(
        start: int, end: int, replacement: np.ndarray
    ) -> tuple[bytes, bytes]:
        before = labelled[:, start : start + EXAMPLE_LENGTH]
        after = labelled[:, end + EXAMPLE_LENGTH :]
        offset = (
            EXAMPLE_LENGTH
            - 1
            - rng.integers(max(EXAMPLE_LENGTH - replacement.shape[1] - 1, 1))
        )
        symbols, tags = np.hstack([before, replacement, after[:, :EXAMPLE_LENGTH]])[
            :, offset : offset + EXAMPLE_LENGTH
        ]
        return symbols.tobytes(), tags.tobytes()

    for kind, start, end, _ in spans:
        spellings = PII_FORMATS[kind].spellings
        for variant in (
            text[start:end],
            regex.sub(*spellings[rng.integers(len(spellings))], text[start:end]),
        ):
            tags = np.full(len(variant), PII_KINDS.index(kind) + 1, np.uint8)
            yield True, *sample_window(
                start, end, np.stack([encode_symbols(variant), tags])
            )
        hard_negative = encode_symbols(
            regex.sub(
                "#",
                lambda _: str(rng.integers(10)),
                rng.choice(HARD_NEGATIVE_TEMPLATES),
            )
        )
        yield True, *sample_window(
            start, end, np.stack([hard_negative, 0 * hard_negative])
        )
    position = int(rng.integers(len(text)))
    special_match = regex.search(r"[^\pL\s.,]", text, pos=position)
    for centre in (position, special_match.start()) if special_match else (position,):
        yield False, *sample_window(centre, centre, labelled[:, :0])
