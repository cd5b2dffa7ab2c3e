"""Tests that member rows use a compact, lossless format when joined to films and staged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelsync.functions.terms import postings
from reelsync.functions.word_breaks import located_terms
from reelsync.operators import analysis, relations
from reelsync.plans.text import terms
from reelsync.scratch import stage
from reelsync.sources.parquet import read_catalog
from tests.compare import assert_rows_equal, create_dataframe, collect_dicts


@pytest.fixture
def staged_members(monkeypatch):
    """Capture the member rows staged during a test."""
    members = []

    def stage_spy(df, **options):
        staged_df = stage(df, **options)
        members.extend(staged_df.collect() if "ordinal" in df.columns else [])
        return staged_df

    monkeypatch.setattr(relations, "stage", stage_spy)
    return members


@pytest.mark.parametrize("analyze", [postings, located_terms])
def test_entry_serialization_round_trips(spark, analyze):
    # Synthetic names, one of them deliberately corrupted with control characters.
    names = ["Ann Lee Ann", "O'Neil, 1,000.5 Ёж 🎬", "a\x01b\x02c", "the", "", None]
    df = create_dataframe(spark, [(name,) for name in names], "name string").withColumn(
        "terms", analyze("name")
    )
    entry_type = df.schema["terms"].dataType.elementType
    serialized_df = df.withColumn(
        "terms", analysis.serialize_entries(F.col("terms"), entry_type)
    )
    assert_rows_equal(
        analysis.explode_serialized_entries(serialized_df, "terms", entry_type),
        collect_dicts(df.select("name", F.inline("terms"))),
    )


def test_member_terms_are_staged_as_strings(spark, small_dir, staged_members):
    terms.member_term_index(spark, small_dir)
    assert {type(member.terms) for member in staged_members} == {str}


def test_located_terms_are_staged_as_strings(spark, small_dir, staged_members):
    terms.server_exact_terms(spark, small_dir)
    assert {type(member.terms) for member in staged_members} == {str}


def test_term_table_does_not_stage_member_ids(spark, small_dir, staged_members):
    terms.term_table(spark, small_dir)
    assert {member.member_id for member in staged_members} == {None}


def test_long_member_lists_preserve_order_without_ids(spark, small_dir, monkeypatch):
    catalog = read_catalog(spark, small_dir)
    expected = collect_dicts(
        relations.get_members_with_ordinals(catalog).drop("member_id")
    )
    monkeypatch.setattr(relations, "LONGEST_PLAIN_LIST", 2)
    assert_rows_equal(
        relations.get_members_with_ordinals(catalog, with_ids=False), expected
    )
