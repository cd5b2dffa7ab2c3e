"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context where it was observed, with an
escape cost for each longer one (method C with exclusion: Moffat, "Implementing the PPM data compression scheme", 1990).
Counts are frozen after training, so a text's code length is a plain sum. The language that minimizes it is predicted.

Each tree node is an n-gram: a context and the next byte, packed into an integer in little-endian order.
Trees are stored as cells with additive bit costs: a context cell holds the escape cost, and an n-gram cell replaces that
cost and the suffix's code length with the n-gram's own. A model of any size can thus be applied in bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelsync.llm.arrays import sliding_uint64, segment_sums
from reelsync.llm.tables import Batches, map_batches, release_staged_resources
from reelsync.llm.texts import TextBatch, annotate_documents, valid_utf8_text
from reelsync.scratch import stage, stage_all

UNDETERMINED = "und"
# This byte never occurs in valid UTF-8, so it is used to pad the context at the start of a text.
PADDING_BYTE = 0xFF
MAX_LANGUAGES = 1024
# Cost of a byte under the uniform fallback, after escaping from the empty context.
UNIFORM_BITS = 8.0
# The high bits of a cell's key hold twice its depth, plus one for an n-gram cell.
KIND_SHIFT = 56
SHORTEST_CODE_SCHEMA = "language int, bits double, weight double"


class ModelBlock(NamedTuple):
    """The complete trees of the languages in ``[first, end)``, or one of ``parts`` hash partitions of a single tree."""

    first: int
    end: int
    part: int = 0
    parts: int = 1


@dataclass(frozen=True)
class ContextTrees:
    """The cells of one model block: sorted keys and their bit costs for each language, starting at ``first``."""

    order: int
    first: int
    keys: list[np.ndarray]
    bits: list[np.ndarray]

    def code_lengths(self, texts: TextBatch) -> np.ndarray:
        """Return this block's contribution to each text's code length in bits, with shape ``(texts, languages)``."""
        encoded = pa.array(_extract_byte_ngrams(texts, self.order)).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        lookups = []
        for depth in range(self.order + 1):
            ngrams = unique_ngrams >> 8 * (self.order - depth)
            for kind, values in enumerate(
                (_extract_context(ngrams, depth), ngrams), 2 * depth
            ):
                lookups.append(
                    np.unique(values | kind << KIND_SHIFT, return_inverse=True)
                )

        def score_language(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
            bits = np.append(bits, 0.0)
            ngram_bits = sum(
                bits[_find_key_indices(keys, query_keys)].take(inverse)
                for query_keys, inverse in lookups
            )
            return segment_sums(ngram_bits.take(ngram_indices), texts.offsets)

        return np.stack(list(map(score_language, self.keys, self.bits)), axis=1)

    def shortest_codes(self, texts: pa.Array) -> dict:
        """Return each text's best ``language`` in this block, its code length in ``bits``, and ``weight``.

        ``weight`` sums the likelihoods of the block's languages relative to the best one. A text without letters gets
        a null language.
        """
        has_letter = pc.fill_null(
            pc.match_substring_regex(texts, r"\pL"), False
        ).to_numpy(zero_copy_only=False)
        bits = self.code_lengths(TextBatch(texts))
        min_bits = bits.min(axis=1)
        return {
            "language": pa.array(
                self.first + bits.argmin(axis=1), pa.int32(), mask=~has_letter
            ),
            "bits": min_bits,
            "weight": np.exp2(min_bits[:, None] - bits).sum(axis=1),
        }


@dataclass(frozen=True)
class LanguageModel:
    """The complete context trees of all languages, stored as a ``(language, key, bits)`` table split into blocks."""

    languages: list[str]
    order: int
    cells: DataFrame
    blocks: list[ModelBlock]

    def trees(self, block: ModelBlock) -> ContextTrees:
        """Collect the cells of one block to the driver."""
        in_partition = F.pmod(F.xxhash64("key"), F.lit(block.parts)) == block.part
        cells = self.cells.filter(
            F.col("language").between(block.first, block.end - 1) & in_partition
        ).toArrow()
        cells = cells.sort_by([("language", "ascending"), ("key", "ascending")])
        split_indices = np.searchsorted(
            cells["language"].to_numpy(), np.arange(block.first + 1, block.end)
        )
        return ContextTrees(
            self.order,
            block.first,
            *(
                np.split(cells[name].to_numpy(), split_indices)
                for name in ("key", "bits")
            ),
        )

    def code_lengths(self, texts: TextBatch) -> np.ndarray:
        """Return each text's code length in bits under each language, with shape ``(texts, languages)``."""
        bits = np.zeros((len(texts), len(self.languages)))
        for block in self.blocks:
            bits[:, block.first : block.end] += self.trees(block).code_lengths(texts)
        return bits


def train_language_model(
    docs: DataFrame, order: int = 3, max_cells: int = 4_000_000
) -> LanguageModel:
    """Train a PPM model with contexts of up to ``order`` (at most 6) bytes on every ``text`` with a non-null ``lang``.

    No nodes are pruned. At most about ``max_cells`` cells are broadcast at a time, and each block takes one pass over
    the texts at inference, so the limit affects memory use and run time but not the results.
    """

    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for language in batch["lang"].unique():
                counts = pc.value_counts(
                    _extract_byte_ngrams(
                        TextBatch(
                            batch["text"].filter(pc.equal(batch["lang"], language))
                        ),
                        order,
                    )
                )
                yield pa.record_batch(
                    [pa.repeat(language, len(counts)), *counts.flatten()],
                    ["lang", "gram", "n"],
                )

    labelled_docs = docs.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    ).dropna()
    ngram_counts = (
        map_batches(labelled_docs, count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(_sum_counts())
    )
    suffixes = ngram_counts.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    )
    suffixes = suffixes.withColumn(
        "gram", F.expr(f"shiftright(gram, 8 * ({order} - depth))")
    )
    nodes = suffixes.groupBy("lang", "depth", "gram").agg(_sum_counts())
    nodes = nodes.withColumn("context", F.expr("gram & (shiftleft(1L, 8 * depth) - 1)"))
    nodes = stage(
        nodes.withColumn("total", _over_context_window(F.sum(F.col("n") + 1)))
    )

    cell_count = F.count("*") + F.count_distinct("depth", "context")
    tree_sizes = dict(
        sorted(nodes.groupBy("lang").agg(cell_count).limit(MAX_LANGUAGES + 1).collect())
    )
    if len(tree_sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(tree_sizes)
    return LanguageModel(
        languages,
        order,
        stage(_compute_code_lengths(nodes, languages)),
        _plan_blocks(list(tree_sizes.values()), max_cells),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred``, its probability ``score`` and ``bits_per_byte`` for each input row.

    The prior over languages is uniform, and ties go to the first by name. The prediction is ``und``, with score 0 and
    null bits, if the text is null or has no letters, or if the model has no languages.
    Texts are not truncated, duplicate rows are preserved, and other columns are ignored.
    """
    keep_cols = [
        name for name in keep if name not in ("lang_pred", "score", "bits_per_byte")
    ]
    # Nest the passthrough columns in a struct to avoid column name collisions.
    passthrough_cols = [name for name in keep_cols if name != "text"]
    aliased_cols = [
        F.col(name).alias(f"kept_{i}") for i, name in enumerate(passthrough_cols)
    ]
    inputs = docs.select(*passthrough_cols, valid_utf8_text().alias("text"))
    inputs = inputs.select(
        "text",
        F.struct(F.octet_length("text").alias("bytes"), *aliased_cols).alias("rest"),
    )
    scored = _with_shortest_codes(
        inputs, model, ["rest", "text"] if "text" in keep_cols else ["rest"]
    )

    has_language = F.col("language").isNotNull()
    return scored.select(
        *(
            F.col(
                f"rest.kept_{passthrough_cols.index(name)}"
                if name in passthrough_cols
                else name
            ).alias(name)
            for name in keep_cols
        ),
        F.coalesce(
            F.get(_names(model.languages), "language"), F.lit(UNDETERMINED)
        ).alias("lang_pred"),
        F.when(has_language, 1 / F.col("weight")).otherwise(0.0).alias("score"),
        F.when(has_language, F.col("bits") / F.col("rest.bytes")).alias(
            "bits_per_byte"
        ),
    )


def _with_shortest_codes(
    docs: DataFrame, model: LanguageModel, keep: list[str]
) -> DataFrame:
    """Return the ``keep`` columns and the output of ``ContextTrees.shortest_codes``, combined across model blocks."""
    spark = docs.sparkSession
    schema = StructType.fromDDL(SHORTEST_CODE_SCHEMA)
    if not model.blocks:
        return docs.select(
            *keep,
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema),
        )
    if len(model.blocks) == 1:
        return annotate_documents(
            docs,
            model.trees(model.blocks[0]).shortest_codes,
            SHORTEST_CODE_SCHEMA,
            keep,
        )
    docs = stage(docs.withColumn("row", F.monotonically_increasing_id()))

    def score_blocks() -> Iterator[DataFrame]:
        for block in model.blocks:
            yield annotate_documents(
                docs, model.trees(block).shortest_codes, SHORTEST_CODE_SCHEMA, ["row"]
            )
            release_staged_resources(spark)

    block_scores = stage_all(
        spark, score_blocks(), StructType([docs.schema["row"], *schema])
    ).repartition("row")
    # Sum in sorted order so that identical trees tie exactly, regardless of row order.
    total_bits = F.aggregate(
        F.sort_array(F.collect_list("bits")), F.lit(0.0), lambda acc, bits: acc + bits
    )
    language_scores = block_scores.groupBy("row", "language").agg(
        total_bits.alias("bits"), F.max("weight").alias("weight")
    )
    ranked = language_scores.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("bits", "language", "weight"))).alias(
            "all"
        )
    )
    best = F.col("all")[0]
    weight = F.aggregate(
        "all",
        F.lit(0.0),
        lambda acc, x: acc + x.weight * F.pow(2.0, best.bits - x.bits),
    )
    predictions = ranked.select(
        "row",
        best.language.alias("language"),
        best.bits.alias("bits"),
        weight.alias("weight"),
    )
    return docs.join(predictions, "row").select(*keep, *schema.names)


def _names(languages: list[str]) -> Column:
    return F.lit(languages).cast("array<string>")


def _over_context_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("lang", "depth", "context"))


def _sum_counts() -> Column:
    return F.sum("n").alias("n")


def _extract_byte_ngrams(texts: TextBatch, order: int) -> np.ndarray:
    """Pack each byte of the batch and the ``order`` preceding bytes into an integer n-gram."""
    padded = np.concatenate([np.zeros(order, np.uint8), texts.data])
    ngrams = sliding_uint64(padded)[: len(texts.data)].view(np.int64) & (
        (1 << 8 * (order + 1)) - 1
    )
    for position in range(order):
        pad_indices = texts.offsets[:-1][np.diff(texts.offsets) > position] + position
        ngrams[pad_indices] |= int.from_bytes(
            bytes([PADDING_BYTE]) * (order - position)
        )
    return ngrams


def _extract_context(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return ngrams & ((1 << 8 * depth) - 1)


def _find_key_indices(keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in the sorted ``keys``, or ``len(keys)`` if it is missing."""
    indices = np.searchsorted(keys, query_keys)
    return np.where(np.append(keys, -1)[indices] == query_keys, indices, len(keys))


def _compute_code_lengths(nodes: DataFrame, languages: list[str]) -> DataFrame:
    """Convert counts to code lengths. Escape costs apply exclusion by renormalizing the suffix's remaining mass."""
    suffix_counts = nodes.selectExpr(
        "lang",
        "depth + 1 AS depth",
        "gram AS suffix",
        "n AS suffix_n",
        "total AS suffix_total",
    )
    joined = nodes.withColumn("suffix", F.shiftright("gram", 8))
    joined = joined.join(
        suffix_counts.hint("merge"), ["lang", "depth", "suffix"], "left"
    )
    # The empty context backs off to a uniform distribution over bytes.
    joined = joined.fillna({"suffix_n": 1, "suffix_total": 256})

    remaining_mass = (
        F.col("suffix_total") - _over_context_window(F.sum("suffix_n"))
    ) / F.col("suffix_total")
    escape_bits = -F.log2(
        _over_context_window(F.count("*")) / (F.col("total") * remaining_mass)
    )
    joined = joined.withColumns(
        {
            "escape": escape_bits,
            "opens": F.col("gram") == _over_context_window(F.min("gram")),
        }
    )

    def build_cell(kind: int, value_col: str, bits: Column) -> Column:
        key = F.shiftleft((2 * F.col("depth") + kind).cast("long"), KIND_SHIFT) + F.col(
            value_col
        )
        return F.struct(key.alias("key"), bits.alias("bits"))

    context_cell = build_cell(
        0,
        "context",
        F.col("escape") + F.when(F.col("depth") == 0, UNIFORM_BITS).otherwise(0.0),
    )
    ngram_cell = build_cell(
        1,
        "gram",
        F.expr("log2(suffix_n / suffix_total) - log2(n / total)") - F.col("escape"),
    )
    language_index = (
        (F.array_position(_names(languages), F.col("lang")) - 1)
        .cast("int")
        .alias("language")
    )
    return joined.select(
        language_index,
        F.inline(
            F.when(F.col("opens"), F.array(context_cell, ngram_cell)).otherwise(
                F.array(ngram_cell)
            )
        ),
    )


def _plan_blocks(tree_sizes: list[int], max_cells: int) -> list[ModelBlock]:
    """Group consecutive trees into blocks of up to ``max_cells`` cells, hash-partitioning any oversized tree by key."""
    blocks, remaining_capacity = [], 0
    for language, size in enumerate(tree_sizes):
        if size <= remaining_capacity:
            blocks[-1] = blocks[-1]._replace(end=language + 1)
        else:
            num_parts, remaining_capacity = -(-size // max_cells), max_cells
            blocks += [
                ModelBlock(language, language + 1, part, num_parts)
                for part in range(num_parts)
            ]
        remaining_capacity -= size
    return blocks
