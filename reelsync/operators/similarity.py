"""Nearest-neighbour search over texts by TF-IDF cosine similarity, using locality-sensitive hashing (LSH).

Texts with identical terms are deduplicated before comparison and reported as exact matches of each other. Each
remaining text gets a MinHash signature, and texts whose signatures match in a band of adjacent positions become
candidate pairs. Reported similarities are exact cosines; only candidate generation is approximate.

Near-duplicates collide in almost every band, so an oversized bucket is instead split by how its texts differ from
its centroid. A text's nearest neighbours in that bucket either share some of its differences, or share none and are
closest to the centroid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsync.functions.fields import evaluate_once
from reelsync.functions.minhash import (
    SIGNATURE_LENGTH,
    estimate_signature_matches,
    digest,
    signature,
)
from reelsync.functions.sparse_vectors import dot_product, sample_differing_entry
from reelsync.functions.terms import postings
from reelsync.operators.copies import DuplicateGroups, top_matches_excluding_self
from reelsync.operators.frames import semi_join, union_all
from reelsync.operators.keyed import top_n_per_key
from reelsync.operators.sieves import apply_bloom_filter
from reelsync.operators.skew import (
    find_hot_keys_from_counts,
    find_hot_keys,
    is_small,
    join_salted,
)
from reelsync.scratch import COMPRESSION, stage, stage_with_count, stage_with_metrics

# Texts with a cosine of 0.7 match in about half of all signature positions, and in two adjacent ones 99.9% of the time.
# Unrelated texts that happen to share a bucket match in about five positions.
MIN_SIGNATURE_MATCHES = 10

BAND_LENGTH = 2
# Maximum number of texts per bucket. Larger buckets are split repeatedly until they fit.
BUCKET_SIZE = 64
# Number of texts sampled from an oversized bucket. Its centroid consists of the weights shared by most of the sample.
CENTROID_SAMPLE_SIZE = 15


def find_similar_texts(
    texts: DataFrame,
    top_n: int,
    threshold: float,
    min_terms: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(id, other, similarity)`` for up to ``top_n`` neighbours per ``(id, text)`` at or above ``threshold``.

    Texts with fewer than ``min_terms`` distinct terms are excluded. The signatures are tuned for thresholds >= 0.7.
    """
    # Each text is exploded into a row per term and band, so use a numeric surrogate key until the cosines are computed.
    bags = (
        _build_bags_of_words(texts)
        .filter(F.size("bag") >= min_terms)
        .withColumn("number", F.monotonically_increasing_id())
    )
    bags, corpus_size = stage_with_count(bags)
    duplicates = DuplicateGroups(bags, top_n + 1)
    vectors = stage(
        _build_tfidf_vectors(bags, duplicates.leaders, corpus_size),
        compression=COMPRESSION,
    )
    matches = _with_cosine_similarity(
        _candidates(vectors, top_n, bucket_size), vectors
    ).filter(F.col("score") >= threshold)
    scores = matches.selectExpr("stack(2, a, b, b, a) AS (a, b)", "score").unionByName(
        duplicates.leaders.selectExpr("id AS a", "id AS b", "1D AS score")
    )
    return top_matches_excluding_self(
        duplicates.best_matches(scores), top_n
    ).selectExpr("id", "other", "score AS similarity")


def _build_bags_of_words(texts: DataFrame) -> DataFrame:
    """Return ``(id, bag, fingerprint)``: each text's hashed terms with their counts, and a 128-bit hash of the bag."""

    def to_term_count(posting: Column) -> Column:
        return F.struct(
            F.xxhash64(posting["term"]).alias("term"),
            posting["frequency"].alias("count"),
        )

    bags = texts.select(
        "id",
        evaluate_once(F.sort_array(F.transform(postings("text"), to_term_count))).alias(
            "bag"
        ),
    )
    hashes = (F.xxhash64(F.lit(half), "bag").alias(half) for half in ("high", "low"))
    return bags.withColumn("fingerprint", F.struct(*hashes))


def _build_tfidf_vectors(
    bags: DataFrame, representatives: DataFrame, corpus_size: int
) -> DataFrame:
    """Return ``(number, weights, norm, id, signature)`` per representative. Duplicates still count towards the IDF."""
    idf = F.log(1 + corpus_size / F.count("*")).alias("rarity")
    term_stats = stage(
        bags.select(F.inline("bag"))
        .groupBy("term")
        .agg(idf, F.count("*").alias("texts"))
    )
    entries = semi_join(bags, "id", representatives).select("number", F.inline("bag"))
    entries = join_salted(
        entries,
        term_stats.drop("texts"),
        "term",
        hot=find_hot_keys_from_counts(term_stats.drop("rarity"), "term"),
    )
    if not is_small(term_stats.drop("texts")):
        # Shuffle before aggregating: the join output is clustered by term and compresses far better than partial vectors.
        entries = entries.repartition("number")
    weight = F.col("count") * F.col("rarity")
    vectors = entries.groupBy("number").agg(
        F.collect_list(F.struct("term", weight.alias("weight"))).alias("weights"),
        F.sqrt(F.sum(weight * weight)).alias("norm"),
    )
    return vectors.join(bags.select("number", "id"), "number").withColumn(
        "signature", signature("weights")
    )


def _candidates(vectors: DataFrame, top_n: int, bucket_size: int) -> DataFrame:
    """Return distinct surrogate key pairs ``(a, b)`` sharing a bucket. Oversized buckets are split before the self-join."""
    banded = vectors.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(SIGNATURE_LENGTH)))
    )
    bucket = F.xxhash64(
        F.slice(F.concat("signature", "signature"), "band", BAND_LENGTH)
    )
    bucketed = banded.select(
        bucket.alias("bucket"),
        F.struct("number", digest("signature").alias("digest")).alias("text"),
    )
    pairs = []
    while True:
        sizes, metrics = stage_with_metrics(
            bucketed.groupBy("bucket").count().filter("count > 1"),
            largest=F.max("count"),
        )
        prefiltered = apply_bloom_filter(bucketed, ["bucket"], sizes.select("bucket"))
        members = stage(
            join_salted(
                prefiltered,
                sizes,
                "bucket",
                hot=find_hot_keys_from_counts(sizes, "bucket"),
            )
        )
        pairs.append(
            _generate_candidate_pairs(members.filter(F.col("count") <= bucket_size))
        )
        if (metrics["largest"] or 0) <= bucket_size:
            break
        oversized = stage(
            _compare_to_centroids(members.filter(F.col("count") > bucket_size), vectors)
        )
        nearest_to_centroid = top_n_per_key(
            oversized, ["bucket"], [F.desc("closeness"), "id"], 2 * top_n
        )
        nearest_to_centroid = stage(
            nearest_to_centroid.selectExpr("bucket", "text AS b")
        )
        pairs.append(
            join_salted(
                oversized.selectExpr("bucket", "text AS a"),
                nearest_to_centroid,
                "bucket",
            ).select("a", "b")
        )
        bucketed = oversized.selectExpr(
            "xxhash64(bucket, difference) AS bucket", "text"
        )

    likely_pairs = union_all(pairs).filter(
        estimate_signature_matches(F.col("a.digest"), F.col("b.digest"))
        >= MIN_SIGNATURE_MATCHES
    )
    ordered_pairs = likely_pairs.selectExpr(
        "least(a.number, b.number) AS a", "greatest(a.number, b.number) AS b"
    )
    return ordered_pairs.filter("a != b").distinct()


def _compare_to_centroids(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each text's ``closeness`` to its bucket's centroid, and sample one ``difference`` from that centroid.

    At least half of the sampled texts lack any given difference, so splitting on it always shrinks the bucket.
    """

    def prefilter_vectors(df: DataFrame) -> DataFrame:
        return apply_bloom_filter(vectors, ["number"], df.select("number"))

    members = members.select("bucket", "text", "text.number")
    with_ids = members.drop("text").join(
        prefilter_vectors(members).select("number", "id"), "number"
    )
    sample = stage(
        top_n_per_key(
            with_ids, ["bucket"], [F.xxhash64("bucket", "id")], CENTROID_SAMPLE_SIZE
        ).drop("id", "rank")
    )
    sample_vectors = sample.join(prefilter_vectors(sample), "number")
    sample_vectors = sample_vectors.withColumn(
        "voters", F.count("*").over(Window.partitionBy("bucket"))
    )
    by_entry = sample_vectors.select(
        "bucket", "voters", F.explode("weights").alias("entry")
    ).groupBy("bucket", "voters", "entry")
    majority_entries = F.collect_list(
        F.when(2 * F.col("count") > F.col("voters"), F.col("entry"))
    ).alias("centre")
    centroids = stage(by_entry.count().groupBy("bucket").agg(majority_entries))
    # Centroids are usually much smaller than text vectors, so join them first and shuffle the text weights only once.
    return (
        join_salted(members, centroids, "bucket")
        .join(prefilter_vectors(members), "number")
        .select(
            "bucket",
            "id",
            "text",
            (dot_product("weights", "centre") / F.col("norm")).alias("closeness"),
            sample_differing_entry("weights", "centre", "bucket").alias("difference"),
        )
    )


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    a, b = (members.selectExpr("bucket", f"text AS {side}") for side in "ab")
    return a.join(b, "bucket").filter("a.number < b.number").select("a", "b")


def _with_cosine_similarity(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    joined = pairs = stage(pairs)
    for side in "ab":
        side_vectors = apply_bloom_filter(
            vectors, ["number"], pairs.select(side)
        ).select("number", "id", "weights", "norm")
        side_vectors = side_vectors.toDF(
            side, f"{side}_id", f"{side}_weights", f"{side}_norm"
        )
        joined = join_salted(joined, side_vectors, side, hot=find_hot_keys(pairs, side))
    cosine = F.least(
        dot_product("a_weights", "b_weights") / (F.col("a_norm") * F.col("b_norm")),
        F.lit(1.0),
    )
    return joined.select("a_id", "b_id", evaluate_once(cosine)).toDF("a", "b", "score")
