"""Co-occurrence counting that avoids quadratic blowup on very large groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.numbers import floor_div, zero_fill
from tillwork.operators.joins import null_safe_join, spread
from tillwork.sources.scratch import materialize

BLOCK_SIZE = 64


def count_cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Return pairs ``a`` < ``b`` that share at least two groups, with the count in ``together``.

    ``memberships`` holds distinct (``group``, ``member``) rows and should be materialized.

    Uses prefix filtering (Chaudhuri et al., 2006): each member is first removed from its largest
    group. Members that share two groups still co-occur in the smaller one, so no pair is lost. This
    eliminates the largest group and reduces other large groups to their overlaps with larger ones,
    which contain the qualifying pairs. At most one shared group is removed per pair, and a single
    lookup per candidate adds it back to the count.
    """
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    large_groups = materialize(group_sizes.filter(F.col("size") > BLOCK_SIZE))
    sort_key = F.struct(zero_fill("size").alias("size"), "group")
    with_sort_key = null_safe_join(
        memberships, large_groups, ["group"], "left"
    ).withColumn("place", sort_key)
    largest_per_member = with_sort_key.groupBy("member").agg(
        F.max("place").alias("largest")
    )
    prefixes = null_safe_join(with_sort_key, largest_per_member, ["member"]).filter(
        "place < largest"
    )

    candidates = generate_member_pairs(
        prefixes.select(
            "group", "place.size", F.struct("member", "largest").alias("member")
        )
    )
    a_prefix_ends_first = F.col("a.largest") < F.col("b.largest")
    pair_counts = (
        candidates.groupBy("a", "b")
        .count()
        .select(
            F.col("a.member").alias("a"),
            F.col("b.member").alias("b"),
            "count",
            F.least("a.largest", "b.largest")["group"].alias("group"),
            F.when(a_prefix_ends_first, F.col("b.member"))
            .otherwise(F.col("a.member"))
            .alias("member"),
        )
    )
    membership_lookup = memberships.withColumn("restored", F.lit(1))
    shared_count = F.col("count") + zero_fill("restored")
    pairs = null_safe_join(pair_counts, membership_lookup, ["group", "member"], "left")
    return pairs.select("a", "b", shared_count.alias("together")).filter(
        "together >= 2"
    )


def generate_member_pairs(memberships: DataFrame) -> DataFrame:
    """Generate all pairs ``a`` < ``b`` within each ``group`` of at most ``size`` distinct members.

    Callers should first filter the groups down to the pairs they need. Each group is hashed into
    blocks of about BLOCK_SIZE members, and a large group's block pairs are spread across tasks.
    """
    block_count = floor_div("size", BLOCK_SIZE) + 1
    blocks = memberships.groupBy(
        "group",
        F.pmod(F.xxhash64("member"), block_count).alias("block"),
        block_count.alias("blocks"),
    ).agg(F.collect_list("member").alias("members"))

    exploded = blocks.select(
        "members", F.posexplode("members").alias("position", "one")
    )
    later_members = F.slice("members", F.col("position") + 2, F.array_size("members"))
    within_block_pairs = exploded.select("one", F.explode(later_members).alias("other"))

    partner_blocks = blocks.filter("block > 0").select(
        "group",
        F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("block"),
        F.col("members").alias("partners"),
    )
    joined_blocks = spread(partner_blocks, "group", "block").join(
        blocks.filter("blocks > 1"), ["group", "block"]
    )
    cross_block_pairs = joined_blocks.select(
        "partners", F.explode("members").alias("one")
    ).select("one", F.explode("partners").alias("other"))
    return within_block_pairs.union(cross_block_pairs).select(
        F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
    )
