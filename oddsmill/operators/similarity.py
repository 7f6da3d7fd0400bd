"""An exact Jaccard similarity self-join that avoids comparing all sets that share a member.

It uses prefix filtering (Chaudhuri et al. 2006; Xiao et al. 2008): with members sorted by ascending
frequency, two sets with enough overlap must share members in their prefixes. The prefixes are
extended beyond the length that guarantees one match (Wang et al. 2012), so the prefix overlap count
decides nearly every pair. The most frequent members, which would generate nearly all pairs, are
only used to verify the few remaining candidates. A bitmap filter (Sandes et al. 2020) prunes most
other pairs during the join, before they are shuffled. None of the filters has false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.operators.joins import remap_column, skew_join
from oddsmill.operators.merge import generate_unique_numbers
from oddsmill.operators.ordered import row_count, running
from oddsmill.runtime.scratch import materialize

# The 64-bit words of a set's bitmap.
_BITMAP_COLUMNS = [f"bits_{number}" for number in range(4)]
_PAIR_COLUMNS = ["small_id", "large_id", "small_size", "large_size"]
# Sets sharing a member are paired in blocks of about this size, which can run in separate tasks.
# A member is rare if its sets fit in one block, so pairing them all is bounded work per membership.
SETS_PER_BLOCK = 256
# Exclude at least this many trailing common members from a set's prefix, if the threshold allows.
_SHORT_SUFFIX_LENGTH = 8


def find_similar_sets(
    memberships: DataFrame,
    min_jaccard: float,
    *,
    min_shared: int = 1,
    min_size: int = 1,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Find all pairs of similar sets in a two-column (set ID, member) DataFrame.

    Both sets must have at least `min_size` members, share at least `min_shared`, and have a Jaccard
    similarity of at least `min_jaccard`. Returns ``id_a`` (the lower ID), ``id_b``, ``size_a``,
    ``size_b``, ``shared`` and ``jaccard``.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    threshold = Fraction(min_jaccard).limit_denominator()
    renamed = memberships.toDF("name", "value")
    set_names, entries = _rank_memberships(
        renamed, max(min_size, min_shared), block_sets
    )

    def build_min_overlap_sql(ratio: Fraction, size_sql: str) -> str:
        rounded_up = (
            f"({ratio.numerator} * ({size_sql}) - 1) DIV {ratio.denominator} + 1"
        )
        return f"greatest({rounded_up}, {min_shared})"

    def select_prefixes(ratio: Fraction) -> DataFrame:
        """Return each set's prefix, which must contain a member of any sufficiently similar set."""
        return entries.filter(
            f"is_rare OR size - place >= {_suffix_length_sql(build_min_overlap_sql(ratio, 'size'))}"
        )

    # A set needs more overlap with an equal or larger set than with a smaller one.
    small_prefixes = select_prefixes(2 * threshold / (1 + threshold))
    large_prefixes = select_prefixes(threshold)
    min_overlap = build_min_overlap_sql(
        threshold / (1 + threshold), "small_size + large_size"
    )
    prefix_matches = _meetings(small_prefixes, large_prefixes, min_overlap, block_sets)
    pairs = _count_shared(_candidates(prefix_matches, min_overlap), entries).filter(
        f"shared >= {min_overlap}"
    )
    return remap_column(
        remap_column(pairs, "small_id", set_names), "large_id", set_names
    ).selectExpr(
        "least(small_id, large_id) AS id_a",
        "greatest(small_id, large_id) AS id_b",
        "IF(small_id < large_id, small_size, large_size) AS size_a",
        "IF(small_id < large_id, large_size, small_size) AS size_b",
        "shared",
        "shared / (small_size + large_size - shared) AS jaccard",
    )


def _suffix_length_sql(needed: str) -> str:
    """Return SQL for the suffix length, which is always less than the `needed` overlap."""
    return f"least({needed} - 1, greatest({needed} DIV 2, {_SHORT_SUFFIX_LENGTH}))"


def _rank_memberships(
    memberships: DataFrame, min_size: int, block_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Return a set ``id``-to-name mapping and the distinct memberships of members in multiple sets.

    Each membership includes its set's size, ``common`` member count and bitmap, and the member's
    rank by ascending frequency. Sets and members are encoded as integer IDs, which are much
    smaller than most names.
    """
    deduplicated = materialize(memberships.dropna().distinct())
    members = deduplicated.groupBy("value").agg(F.count("*").alias("frequency"))
    members = members.withColumn("member", generate_unique_numbers("value"))
    deduplicated = materialize(
        skew_join(deduplicated, members, ["value"], "inner").drop("value")
    )
    is_rare = F.col("frequency") <= block_sets
    bit = f"pmod(hash(member), {64 * len(_BITMAP_COLUMNS)})"
    bitmap_words = (
        F.expr(
            f"bit_xor(IF({bit} DIV 64 = {index}, shiftleft(1L, {bit} % 64), 0)) AS {word}"
        )
        for index, word in enumerate(_BITMAP_COLUMNS)
    )
    counts = F.count("*").alias("size"), F.count_if(~is_rare).alias("common")
    sets = (
        deduplicated.groupBy("name")
        .agg(*counts, *bitmap_words)
        .filter(F.col("size") >= min_size)
    )
    sets = materialize(sets.withColumn("id", generate_unique_numbers("name")))
    set_names = sets.select("id", "name")
    entries = materialize(
        skew_join(deduplicated, set_names, ["name"], "inner").drop("name")
    )
    entries = running(entries, ["id"], ["frequency", "member"], {"place": row_count()})
    entries = skew_join(
        entries.filter("frequency > 1"), sets.drop("name"), ["id"], "inner"
    )
    return set_names, materialize(entries).withColumn("is_rare", is_rare)


def _meetings(
    smaller: DataFrame, larger: DataFrame, needed: str, block_sets: int
) -> DataFrame:
    """Return one row per candidate pair and shared member that is rare or in both prefixes."""
    num_blocks = f"(frequency DIV {block_sets} + 1)"

    def prepare_join_side(prefixes: DataFrame, side: str, block_sql: str) -> DataFrame:
        columns = ("id", "size", "common", "place", "is_rare", *_BITMAP_COLUMNS)
        aliased = (f"{column} AS {side}_{column}" for column in columns)
        return prefixes.selectExpr("member", f"{block_sql} AS block", *aliased)

    remaining = "least(small_size - small_place, large_size - large_place)"
    # Each differing bit implies at least one member that is in only one of the sets.
    hamming_distance = " + ".join(
        f"bit_count(small_{word} ^ large_{word})" for word in _BITMAP_COLUMNS
    )
    return (
        prepare_join_side(smaller, "small", f"pmod(xxhash64(id), {num_blocks})")
        .join(
            prepare_join_side(
                larger, "large", f"explode(sequence(0L, {num_blocks} - 1))"
            ),
            ["member", "block"],
        )
        .filter(
            "small_size < large_size OR small_size = large_size AND small_id < large_id"
        )
        .filter(f"small_is_rare OR {remaining} >= {_suffix_length_sql(needed)}")
        .filter(
            f"least(small_size, (small_size + large_size - ({hamming_distance})) DIV 2) >= {needed}"
        )
        .selectExpr(
            *_PAIR_COLUMNS,
            "small_place",
            f"least(small_common, large_common, {remaining}) AS unseen",
        )
    )


def _candidates(prefix_matches: DataFrame, needed: str) -> DataFrame:
    """Return the pairs with enough prefix matches (``met``) to still reach the `needed` overlap.

    ``met`` counts every shared member up to position ``last_place`` in the smaller set.
    """
    pairs = prefix_matches.groupBy(*_PAIR_COLUMNS).agg(
        F.count("*").alias("met"),
        F.max("small_place").alias("last_place"),
        F.min("unseen").alias("unseen"),
    )
    return materialize(
        pairs.filter(f"met + least(unseen, {_suffix_length_sql(needed)}) >= {needed}")
    )


def _count_shared(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute exact overlaps by joining the smaller set's remaining members to the larger set.

    No set is ever collected into a single row.
    """
    common = entries.filter("NOT is_rare")
    small = common.selectExpr("id AS small_id", "member", "place")
    large = common.selectExpr("id AS large_id", "member")
    probes = skew_join(small, candidates.filter("unseen > 0"), ["small_id"], "inner")
    suffix_matches = skew_join(
        probes.filter("place > last_place"), large, ["large_id", "member"], "left_semi"
    )
    match_counts = candidates.select(*_PAIR_COLUMNS, "met").union(
        suffix_matches.selectExpr(*_PAIR_COLUMNS, "1L")
    )
    return match_counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("met").alias("shared"))
