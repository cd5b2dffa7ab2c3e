"""Text analysis: explode a ``text`` column into rows of tokens or terms.

Every step preserves the other input columns, which identify the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from reelsync.functions.terms import postings
from reelsync.functions.tokens import tokens

FILM_TEXT_FIELDS = ("title", "description")

# Control characters are safe delimiters because no term contains them.
_BETWEEN_ENTRIES, _BETWEEN_FIELDS = "\x01", "\x02"


def unpivot_film_texts(films: DataFrame) -> DataFrame:
    """Unpivot each film's title and description into ``(film_id, field, text)`` rows."""
    return films.unpivot(
        F.col("id").alias("film_id"), list(FILM_TEXT_FIELDS), "field", "text"
    )


def explode_tokens(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with one row per ``token``, with its zero-based ``position``."""
    return texts.select(
        "*", F.posexplode(tokens("text")).alias("position", "token")
    ).drop("text")


def explode_terms(texts: DataFrame, verbatim: Column | bool = False) -> DataFrame:
    """Replace ``text`` with one row per distinct ``term``, with its ``frequency`` and ascending ``positions``."""
    return texts.select("*", F.inline(postings("text", verbatim))).drop("text")


def serialize_entries(entries: Column, entry_schema: StructType) -> Column:
    """Serialize an array of term entries to a delimited string, which shuffles far fewer bytes than nested arrays."""

    def serialize_field(value: Column, data_type: DataType) -> Column:
        return (
            F.array_join(value.cast("array<string>"), ",")
            if isinstance(data_type, ArrayType)
            else value.cast("string")
        )

    def serialize_entry(entry: Column) -> Column:
        return F.concat_ws(
            _BETWEEN_FIELDS,
            *(
                serialize_field(entry[field.name], field.dataType)
                for field in entry_schema
            ),
        )

    return F.array_join(F.transform(entries, serialize_entry), _BETWEEN_ENTRIES)


def explode_serialized_entries(
    df: DataFrame, column: str, entry_schema: StructType
) -> DataFrame:
    """Deserialize a ``column`` produced by ``serialize_entries`` into one row per entry."""

    def parse_field(index: int, field: StructField) -> Column:
        text = F.col("_fields")[index]
        value = F.split(text, ",") if isinstance(field.dataType, ArrayType) else text
        return value.cast(field.dataType).alias(field.name)

    entries = df.filter(F.col(column) != "").withColumn(
        column, F.explode(F.split(column, _BETWEEN_ENTRIES))
    )
    split_entries = entries.withColumn("_fields", F.split(column, _BETWEEN_FIELDS))
    return split_entries.select(
        *df.drop(column).columns,
        *(parse_field(index, field) for index, field in enumerate(entry_schema)),
    )


def distinct_terms(text: Column | str) -> Column:
    """Return the text's distinct terms in ascending order."""
    return F.sort_array(postings(text)["term"])


def inverse_document_frequency(num_docs: Column, doc_frequency: Column) -> Column:
    """Compute the BM25 inverse document frequency of a term."""
    return F.log(1 + (num_docs - doc_frequency + 0.5) / (doc_frequency + 0.5))
