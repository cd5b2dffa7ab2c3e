"""Tokenize documents and split their token ids into pieces."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelsync.llm.arrays import to_binary_array, cut, lengths_to_offsets
from reelsync.llm.tables import Batches, map_batches, deduplicate_by_key
from reelsync.llm.texts import TextBatch, valid_utf8_text

DEFAULT_TOKENIZER = "word_bpe_49k.json"
WORD_CACHE_SIZE = 600_000
# Lowercase Latin-1 and Russian letters.
PLAIN_LETTERS = frozenset(
    map(
        chr,
        [
            *range(0x61, 0x7B),
            *range(0xDF, 0xF7),
            *range(0xF8, 0x100),
            *range(0x430, 0x450),
        ],
    )
)
IS_TRAILING_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?#$%&*"))
# Synthetic text for detecting whether a tokenizer is sensitive to case, whitespace or splitting before punctuation.
PROBE_TEXT = " The Quick,  brown fox's 12 Cafés!\n\tNew York; e.g. A.B... R&D? x#1 Zürich: OK мир "

EncodedBatch = tuple[np.ndarray, np.ndarray]


def tokenize_into_pieces(
    docs: DataFrame, max_length: int, tokenizer_path: str | None = None, eos_id: int = 1
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces of at most ``max_length`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian unsigned 32-bit integers. The
    tokenizer is a ``tokenizers`` library file, by default under ``TOKENIZER_DIR``, and is only read on the driver.
    A null or empty text yields just ``eos_id``. Rows with a null id are dropped, and duplicate ids keep the greatest
    text. Other columns are ignored.
    """
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")

    def tokenize_batches(batches: Batches) -> Batches:
        encode = None
        for batch in batches:
            encode = encode or build_encoder(tokenizer_json)
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            bounds, doc_indices = cut(offsets, max_length)
            starts = bounds[:-1] - offsets[doc_indices]
            columns = [
                batch["doc_id"].take(doc_indices),
                (starts // max_length).astype(np.int32),
                starts,
                np.diff(bounds),
            ]
            yield pa.record_batch(
                [*columns, to_binary_array(ids, bounds)],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    )
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def build_encoder(tokenizer_json: str) -> Callable[[pa.Array], EncodedBatch]:
    """Build a function that encodes texts to token ids and offsets, caching per word if the tokenizer allows it."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = pa.array(
        [PROBE_TEXT, *added_tokens, *(token.capitalize() for token in added_tokens)]
    )
    word_encoder = partial(_encode_words, _WordTokenCache(tokenizer))
    text_encoder = partial(_encode_texts, tokenizer)
    return (
        word_encoder
        if all(map(np.array_equal, word_encoder(probe), text_encoder(probe)))
        else text_encoder
    )


def _encode_texts(tokenizer: Tokenizer, column: pa.Array) -> EncodedBatch:
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in column.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(ids), "<u4"), lengths_to_offsets(
        list(map(len, ids))
    )


class _WordTokenCache(dict):
    """Lazily populated cache from words to their token ids, packed as bytes.

    A word of plain lowercase letters needs no normalization or splitting, so its letters are mapped to the
    pre-tokenizer's alphabet and passed directly to the tokenizer's model. This is three times faster.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        pre_tokenize = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer
            else lambda letter: [(letter,)]
        )
        self.spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in PLAIN_LETTERS
        }

    def __missing__(self, word: str) -> bytes:
        if PLAIN_LETTERS.issuperset(word):
            ids = [
                token.id for token in self.model.tokenize(word.translate(self.spelling))
            ]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


def _encode_words(known: _WordTokenCache, column: pa.Array) -> EncodedBatch:
    words, word_offsets = _words(TextBatch(column))
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
    if len(known) > WORD_CACHE_SIZE:
        known.clear()
    packed_ids = TextBatch(
        pa.array([known[word] for word in distinct_words.tolist()], pa.binary()).take(
            encoded.indices
        )
    )
    return packed_ids.data.view("<u4"), packed_ids.offsets[word_offsets] // 4


def _words(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and where punctuation follows a letter, lowercasing each word's leading ASCII capital.

    A capital is preserved before a possible combining mark, since not all marks compose with both cases.
    """
    data = np.append(texts.data, np.uint8(32))
    is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
    is_boundary = np.ones(len(data), bool)
    is_boundary[1:] = ~is_word_byte[:-1] | (
        IS_TRAILING_PUNCTUATION[data[1:]] & ((data[:-1] | 32) - np.uint8(97) < 26)
    )
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary & is_word_byte)
    data[starts[(data[starts] - np.uint8(65) < 26) & (data[starts + 1] < 0xCC)]] |= 32
    bounds = np.flatnonzero(np.append(is_boundary[is_word_byte], True))
    return to_binary_array(data[is_word_byte], bounds), np.searchsorted(
        starts, texts.offsets
    )
