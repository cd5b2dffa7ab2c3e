"""Term extraction using Unicode word segmentation (UAX #29), matching the behaviour of search engine analyzers.

Tokenization runs in the JVM. Java regexes lack the Word_Break property, so the character classes below are built from
the properties that define it. Tokens are deduplicated within each batch before stemming.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsync.functions.terms import TOKEN_CACHE_SIZE, term_of
from reelsync.functions.tokens import RUSSIAN_STOP_WORDS
from reelsync.session import register_pickle_by_value

MAX_WORD_LENGTH = 255

# Search engines ship the full Snowball Russian stop word list, which has eight additional words.
FULL_RUSSIAN_STOP_WORDS = RUSSIAN_STOP_WORDS.union(
    "сказал человек жизнь говорил кажется сказать сегодня сказала".split()
)

# They also use simple case mapping: İ maps to a single character, and Σ has no special word-final form.
_SIMPLE_LOWERCASE_MAP = str.maketrans("İΣ", "iσ")

# Scripts written without spaces between words.
_UNSPACED_SCRIPTS = r"\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}"
_KANA = r"\p{IsKatakana}\u3031-\u3035\u309B\u309C\u30A0\u30FC\uFF70"

_MARKS = r"(?:(?![\x00-\xAC])[\p{M}\p{Cf}\uFF9E\uFF9F\x{1F3FB}-\x{1F3FF}&&[^\u200B]])*+"
_OTHER_LETTER = rf"[\p{{IsAlphabetic}}&&[^\p{{M}}\p{{IsIdeographic}}\p{{IsHiragana}}{_KANA}{_UNSPACED_SCRIPTS}]]"
_LETTER = f"(?:[a-zA-Zа-яА-Я]|{_OTHER_LETTER}){_MARKS}"
_HEBREW = r"[\u05D0-\u05F2\uFB1D-\uFB4F&&\p{Lo}]" + _MARKS
_DIGIT = r"[\p{Nd}\u066B]" + _MARKS
_KATAKANA = f"[{_KANA}]{_MARKS}"
# Punctuation allowed inside any word, only between letters, and only between digits, respectively.
_MID_WORD_PUNCTUATION = r".'\u2018\u2019\u2024\uFE52\uFF07\uFF0E"
_BETWEEN_LETTERS = rf"[{_MID_WORD_PUNCTUATION}:\u00B7\u0387\u055F\u05F4\u2027\uFE13\uFE55\uFF1A]{_MARKS}"
_BETWEEN_DIGITS = rf"[{_MID_WORD_PUNCTUATION},;\u037E\u0589\u060C\u060D\u066C\u07F8\u2044\uFE50\uFE54\uFF0C\uFF1B]{_MARKS}"
_CONNECTOR = rf"(?:[\p{{Pc}}\u202F]{_MARKS})"

_ALPHANUMERIC_RUN = (
    f"(?:(?:{_LETTER}{_BETWEEN_LETTERS}(?={_LETTER})"
    f"|{_HEBREW}(?:'{_MARKS}|\"{_MARKS}(?={_HEBREW}))"
    f"|{_LETTER}"
    f"|{_DIGIT}(?:{_BETWEEN_DIGITS}(?={_DIGIT}))?)++"
    f"|(?:{_KATAKANA})++)"
)


def located_terms(text: Column | str, verbatim: Column | bool = False) -> Column:
    """Extract terms as ``(position, term, start_offset, end_offset)`` structs, with offsets in UTF-16 code units.

    Unlike plain tokenization, this keeps ``3.14``, ``u.s.a`` and words with combining accents intact, and emits
    emoji and single ideographs. ``verbatim`` lowercases each word without stemming or stop word removal.
    """
    register_pickle_by_value()
    return_type = (
        "array<struct<position:int,term:string,start_offset:int,end_offset:int>>"
    )
    return F.arrow_udf(_extract_term_batches, return_type)(
        _split_on_word_boundaries(text), F.lit(verbatim)
    )


@cache
def _build_word_pattern() -> str:
    matches = regex.finditer(
        r"\p{Extended_Pictographic}+", "".join(map(chr, range(0x20000)))
    )
    ranges = "".join(
        rf"\x{{{match.start():X}}}-\x{{{match.end() - 1:X}}}" for match in matches
    )
    pictograph = f"[{ranges}]{_MARKS}"
    non_ascii_patterns = [
        rf"(?:[{_UNSPACED_SCRIPTS}&&[\p{{L}}\p{{M}}]]{_MARKS})++",
        rf"[\p{{IsHan}}\p{{IsHiragana}}]{_MARKS}",
        rf"{pictograph}(?:(?<=\u200D){pictograph})*+",
        rf"(?:[\x{{1F1E6}}-\x{{1F1FF}}]{_MARKS}){{2}}",
    ]
    word, keycap = (
        f"{_CONNECTOR}*+{_ALPHANUMERIC_RUN}(?:{_CONNECTOR}++{_ALPHANUMERIC_RUN})*+{_CONNECTOR}*+",
        r"[#*]\uFE0F?\u20E3",
    )
    return (
        rf"(?! )(?:{word}|{keycap}|(?!\p{{ASCII}})(?:{'|'.join(non_ascii_patterns)}))"
    )


def _split_on_word_boundaries(text: Column | str) -> Column:
    """Split text into alternating separators and words, using two control characters to mark word boundaries."""
    delimited = F.regexp_replace(
        F.translate(text, "\x01\x02", "  "), _build_word_pattern(), "\x01$0\x02"
    )
    long_word_pattern = rf"(?:\x01|\G(?!\A))[^\x02]{{{MAX_WORD_LENGTH}}}+(?!\x02)"
    return F.split(
        F.regexp_replace(delimited, long_word_pattern, "$0\x02\x01"), r"[\x01\x02]"
    )


def _extract_term_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    cached_term_of = lru_cache(TOKEN_CACHE_SIZE)(
        lambda token: term_of(token, FULL_RUSSIAN_STOP_WORDS)
    )
    for texts, verbatim in batches:
        segments = texts.flatten().dictionary_encode()
        rows = texts.value_parent_indices().to_numpy()
        distinct_segments, codes = (
            segments.dictionary.to_pylist(),
            segments.indices.to_numpy(),
        )
        tokens = [
            segment.translate(_SIMPLE_LOWERCASE_MAP).lower()
            for segment in distinct_segments
        ]
        terms = pa.array([*map(cached_term_of, tokens), *tokens], pa.string())
        terms = terms.take(
            codes + len(tokens) * verbatim.to_numpy(zero_copy_only=False)[rows]
        )

        lengths = np.array(
            [len(segment.encode("utf-16-le")) // 2 for segment in distinct_segments],
            np.int64,
        )[codes]
        batch_offsets = np.cumsum(lengths) - lengths
        row_starts = np.searchsorted(rows, rows)
        indices, starts = (
            np.arange(len(rows)) - row_starts,
            batch_offsets - batch_offsets[row_starts],
        )
        is_term = (indices % 2 == 1) & terms.is_valid().to_numpy(zero_copy_only=False)
        position, start, end = (
            values[is_term].astype(np.int32)
            for values in (indices // 2, starts, starts + lengths)
        )
        fields = {
            "position": position,
            "term": terms.filter(is_term),
            "start_offset": start,
            "end_offset": end,
        }
        entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        yield pa.ListArray.from_arrays(
            np.searchsorted(rows[is_term], np.arange(len(texts) + 1)), entries
        )
