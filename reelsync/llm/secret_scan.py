"""Finding secrets by known formats and by sliding-window Shannon entropy, with built-in functions only.

Everything is an expression over one row, so nothing is shuffled and no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTROPY_KIND = "entropy"
SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, entropy: double>>"
)


class SecretFormat(NamedTuple):
    """A known format: leftmost matches that do not overlap, kept if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


class CharacterClass(NamedTuple):
    """A candidate that matches ``pattern`` is a secret if some ``window`` of it has ``bits`` per character.

    A short candidate has few windows to choose from, so ``short_bits`` holds the cutoffs for one, two and more windows.
    """

    pattern: str
    window: int
    bits: float
    short_bits: tuple[float, ...] = ()


SECRET_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{14,}"),
    SecretFormat("hex", "[0-9a-f]{16,}"),
)

ALPHABET = string.ascii_letters + string.digits + "+/_-"
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}"
# What the best window of 99.9% of random strings reaches, from 20 characters on, until that is the class's own cutoff.
# Each is from 100,000 simulated strings, over 16, 32 and 62 symbols.
SHORT_HEX_THRESHOLDS = (2.70, 2.76, 2.80, 2.83, 2.84, 2.88, 2.90, 2.92, 2.94, 2.97)
SHORT_SINGLE_CASE_THRESHOLDS = (
    *(3.16, 3.20, 3.24, 3.28, 3.30, 3.34, 3.34, 3.38, 3.40, 3.42, 3.44),
    *(3.44, 3.48, 3.48, 3.52, 3.52, 3.54, 3.54, 3.54, 3.58, 3.58, 3.58),
)
SHORT_MIXED_THRESHOLDS = (
    3.48,
    3.54,
    3.54,
    3.58,
    3.62,
    3.64,
    3.64,
    3.68,
    3.68,
    3.72,
    3.72,
    3.74,
    3.78,
    3.78,
    3.78,
    3.78,
)
# From the narrowest alphabet to the widest: hexadecimal, base 32 or 36 in one case, and base 64.
CHARACTER_CLASSES = (
    CharacterClass("^[0-9a-fA-F]+$", 20, 3.0, SHORT_HEX_THRESHOLDS),
    CharacterClass("^(?:[A-Z0-9]+|[a-z0-9]+)$", 20, 3.6, SHORT_SINGLE_CASE_THRESHOLDS),
    CharacterClass("", 20, 3.8, SHORT_MIXED_THRESHOLDS),
)
# Harmless strings: numbers, words, identifiers and paths made of words, UUIDs, integrity digests and placeholders.
ALLOWLIST_PATTERNS = (
    "^[0-9+/_-]+$",
    "^[A-Z+/_-]+$",
    "^[+/_-]*+(?:[A-Z]?[a-z]{2,}+(?:[0-9]{1,4}+(?![a-z]))?+[+/_-]*+)++$",
    "^[A-Z]?[a-z+/_-]+$",
    "^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "^sha(?:1|256|384|512)-",
    "(?i)example|placeholder|abcdefgh|01234567",
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Per row of ``docs``: the ``keep`` columns and ``secrets``, a list of ``(kind, start, end, entropy)``.

    Spans count code points, with exclusive ends, and ascend by start and then by kind in the order of ``FORMATS``.
    Every match of a format is reported. A candidate string that none of them covers is added as kind ``entropy``
    if it reaches its first matching class's bits for its length, unless a pattern in ``allowed`` is found in it.
    A null or empty text has no secrets. Texts are read whole; repeated rows repeat, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = F.concat(
        *(
            _find_format_spans(text, rank, own)
            for rank, own in enumerate(SECRET_FORMATS)
        )
    )

    def with_entropy_spans(spans: Column) -> Column:
        def uncovered(new: Column) -> Column:
            return ~F.exists(
                spans,
                lambda old: (old["start"] <= new["start"]) & (new["end"] <= old["end"]),
            )

        candidates = F.filter(_find_matches(text, CANDIDATE_PATTERN), uncovered)
        return F.sort_array(
            F.concat(spans, _find_entropy_spans(candidates, classes, allowed))
        )

    def public(span: Column) -> Column:
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "entropy"))
        )

    secrets = F.transform(_bind_once(known, with_entropy_spans), public)
    return docs.select(
        *(name for name in keep if name != "secrets"), secrets.alias("secrets")
    )


def max_window_entropy(candidate: Column, window: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of a string over ``ALPHABET``.

    With counts c, a window has log2(window) - sum(c log2 c) / window bits. As it slides, one count rises and one
    falls, so the sum is updated from two terms. A string shorter than the window gives null.
    """

    def change(count: Column) -> Column:
        return (count + 1) * F.log2(count + 1) - count * F.log2(
            F.greatest(count, F.lit(1))
        )

    def slide(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        lost = F.when(leaving >= 0, change(F.get(counts, leaving) - 1)).otherwise(0.0)
        total = state["total"] + F.when(entering == leaving, 0.0).otherwise(
            change(F.get(counts, entering)) - lost
        )
        moved = F.transform(
            counts,
            lambda n, code: n
            + (code == entering).cast("int")
            - (code == leaving).cast("int"),
        )
        return _build_entropy_state(
            moved, total, F.when(step["full"], F.least(state["least"], total))
        )

    def steps(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, place: F.struct(
                code.alias("entering"),
                F.coalesce(F.get(codes, place - window), F.lit(-1)).alias("leaving"),
                (place >= window - 1).alias("full"),
            ),
        )

    codes = F.transform(
        F.split(candidate, ""),
        lambda character: F.position(character, F.lit(ALPHABET)) - 1,
    )
    empty = _build_entropy_state(
        F.array_repeat(F.lit(0), len(ALPHABET)), F.lit(0.0), F.lit(None).cast("double")
    )
    return F.aggregate(
        _bind_once(codes, steps),
        empty,
        slide,
        lambda state: F.log2(window) - state["least"] / window,
    )


def _build_entropy_state(counts: Column, total: Column, least: Column) -> Column:
    return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))


def _find_format_spans(text: Column, rank: int, own: SecretFormat) -> Column:
    def long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], own.pattern, own.group))
            >= own.least
        )

    kept = F.filter(_find_matches(text, own.pattern), long_enough)
    return F.transform(
        kept, lambda match: _build_span(match, rank, own.kind, F.lit(None))
    ).cast(SPANS_TYPE)


def _find_entropy_spans(
    candidates: Column, classes: Sequence[CharacterClass], allowed: Sequence[str]
) -> Column:
    def judged(match: Column) -> Column:
        def of_class(value: Callable[[CharacterClass], Column | int]) -> Column:
            return F.coalesce(
                *(
                    F.when(match["value"].rlike(own.pattern), value(own))
                    for own in classes
                )
            )

        def cutoff(own: CharacterClass) -> Column:
            by_length = F.lit(list(own.short_bits)).cast("array<double>")
            return F.coalesce(
                F.get(by_length, F.length(match["value"]) - own.window), F.lit(own.bits)
            )

        bits = _bind_once(
            of_class(lambda own: own.window),
            lambda window: max_window_entropy(match["value"], window),
        )
        return _bind_once(
            bits,
            lambda found: F.when(
                found >= of_class(cutoff),
                _build_span(match, len(SECRET_FORMATS), ENTROPY_KIND, found),
            ),
        )

    if allowed:
        harmless = "|".join(f"(?:{pattern})" for pattern in allowed)
        candidates = F.filter(candidates, lambda match: ~match["value"].rlike(harmless))
    return F.array_compact(F.transform(candidates, judged)).cast(SPANS_TYPE)


def _build_span(match: Column, rank: int, kind: str, entropy: Column) -> Column:
    return F.struct(
        match["start"], F.lit(rank), match["end"], F.lit(kind), entropy.cast("double")
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """``(value, start, end)`` of each match. The places are summed from the lengths of the matches and their gaps."""

    def placed(value: Column, end: Column) -> Column:
        return F.struct(
            value.alias("value"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
        )

    def located(values: Column) -> Column:
        gaps = F.slice(
            F.split(F.when(F.size(values) > 0, text).otherwise(""), pattern),
            1,
            F.size(values),
        )
        advances = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(values, _bind_once(advances, _cumulative_sums), placed)

    return _bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def _cumulative_sums(values: Column, block: int = 128) -> Column:
    """The sum up to each value. Appending copies an array, so long ones are summed in blocks."""

    def sums_from(start: Column, steps: Column) -> Column:
        begun = F.array(start).cast("array<int>")
        return F.aggregate(
            steps,
            begun,
            lambda sums, step: F.concat(sums, F.array(F.element_at(sums, -1) + step)),
        )

    def joined(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda own: F.aggregate(own, F.lit(0), lambda total, step: total + step),
        )
        starts = F.slice(sums_from(F.lit(0), totals), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                starts,
                blocks,
                lambda start, own: F.slice(sums_from(start, own), 2, block),
            )
        )

    firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(block))
    return _bind_once(
        F.transform(firsts, lambda first: F.slice(values, first, block)), joined
    )


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]
