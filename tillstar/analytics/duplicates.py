"""Fuzzy duplicate detection for customer records."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from tillstar.functions.columns import named_columns
from tillstar.functions.text import normalize_text
from tillstar.operators.components import connected_components
from tillstar.operators.frames import union_all
from tillstar.operators.lookup import Lookup, join_lookups
from tillstar.operators.spreading import repartition_if_needed
from tillstar.runtime.scratch import materialize
from tillstar.runtime.session import shuffle_partitions

NAME = ("first_name", "last_name")
ADDRESS = ("country", "postal_code")
PET = ("pet_type", "pet_name", "pet_breed")
PERSONAL_FIELDS = (*NAME, *ADDRESS, *PET, "age")
PROFILE_FIELDS = ("email", "mailbox", "host", *PERSONAL_FIELDS)

# Customers with equal, non-null values in every field of one of these keys form a block.
BLOCKING_KEYS = (
    ("email",),
    ("mailbox",),
    ("mailbox", "last_name"),
    ("first_name", "last_name", "postal_code"),
    ("first_name", "last_name", "pet_name"),
    ("first_name", "last_name", "country", "age"),
    ("first_name", "postal_code", "pet_name"),
    ("last_name", "postal_code", "pet_name"),
)
# Blocks above this size are split into tiles to distribute their comparisons across tasks.
BLOCK_TILING_THRESHOLD = 256
# Aliases are profiles with the same mailbox that differ only in email. More than this many form a dense group.
DENSE_GROUP_THRESHOLD = 32

# Feature name -> (weight, fields compared).
MATCH_FEATURES = {
    "email_similarity": (4, ("mailbox",)),
    "name_similarity": (3, NAME),
    "address_similarity": (1, ADDRESS),
    "pet_similarity": (2, PET),
    "age_similarity": (1, ("age",)),
}
# Minimum weight of fields present in both rows to score a pair with different emails. A mailbox alone is not enough.
MIN_EVIDENCE = 6
# Multiplier applied to mailbox similarity when the email hosts differ.
HOST_MISMATCH_FACTOR = 0.9
# Age difference, in years, at which age similarity reaches zero.
AGE_SPAN = 10
# Rows that score below this are treated as different people, even if they match transitively.
CONFLICT_THRESHOLD = 0.6

_PAIR_COLUMNS = ("customer_a", "customer_b")
_ROUNDING_TOLERANCE = 1e-9


def find_fuzzy_duplicates(customers: DataFrame, min_score: float = 0.8) -> DataFrame:
    """Return likely duplicate pairs (`customer_a` < `customer_b`) with a `score` and feature similarities in [0, 1].

    All profiles within a block are compared, regardless of block size. Fields missing from either row do not
    affect the score, but the remaining fields must provide enough evidence.

    Rows with identical profiles are each paired with the oldest of them, which represents them in all other
    comparisons. Aliases in a dense group are also linked through their oldest row, and keep all their pairs with
    other rows. This keeps the cost linear even if a third of all rows are duplicates of one customer.
    """
    profiles = _build_profiles(customers)
    candidates = _candidate_pairs(
        profiles.selectExpr("*", f"double({min_score}) AS min_score")
    )
    return _score_pairs(candidates, profiles).where(f"score >= {min_score}")


def drop_conflicting_pairs(customers: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop pairs from `duplicates` that link a row to a component whose most complete row it conflicts with.

    Detached rows keep their pairs with each other, and the check repeats until no conflicts remain.
    """
    profiles = _build_profiles(customers)
    null_count = " + ".join(f"int(profile.{name} IS NULL)" for name in PROFILE_FIELDS)
    pairs = materialize(duplicates.select(*_PAIR_COLUMNS), "duplicate-pairs")
    while True:
        members = connected_components(pairs.toDF("a", "b")).toDF(
            "customer_id", "label"
        )
        most_complete_id = named_columns(
            customer_a=f"min(struct({null_count}, customer_id)).customer_id"
        )
        anchor_lookup = Lookup(
            members.join(profiles, "customer_id")
            .groupBy("label")
            .agg(*most_complete_id),
            ["label"],
        )
        anchor_pairs = join_lookups(
            members, anchor_lookup, spread_by="customer_id"
        ).selectExpr("customer_a", "customer_id customer_b")
        conflicts = (
            _score_pairs(anchor_pairs, profiles)
            .where(f"score < {CONFLICT_THRESHOLD}")
            .selectExpr("customer_b", "true")
        )
        if conflicts.isEmpty():
            return pairs
        conflict_lookups = [
            Lookup(conflicts.toDF(id_col, f"{id_col}_cut"), [id_col])
            for id_col in _PAIR_COLUMNS
        ]
        valid_pairs = join_lookups(
            pairs, *conflict_lookups, spread_by=", ".join(_PAIR_COLUMNS)
        ).where("customer_a_cut <=> customer_b_cut")
        pairs = materialize(valid_pairs.select(*_PAIR_COLUMNS), "duplicate-pairs")


def _build_profiles(customers: DataFrame) -> DataFrame:
    """Build a normalized profile for each customer. The mailbox is the email's local part without dots or a '+' suffix."""
    fields = {
        name: normalize_text(f"customer_{name}") for name in ("email", *PERSONAL_FIELDS)
    }
    fields["age"] = "customer_age"
    fields["mailbox"] = (
        rf"nullif(regexp_replace({fields['email']}, r'(?s)[+@].*|\.', ''), '')"
    )
    fields["host"] = f"regexp_extract({fields['email']}, '(?s)@(.*)')"
    struct_fields = ", ".join(f"{fields[name]} AS {name}" for name in PROFILE_FIELDS)
    profiles = repartition_if_needed(customers, "customer_id").selectExpr(
        "customer_id", f"struct({struct_fields}) AS profile"
    )
    return materialize(profiles, "customer-profiles")


def _candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Pair exact duplicates with their oldest row, and profiles within a block that could reach `min_score`."""
    distinct_profiles = profiles.groupBy("profile", "min_score").agg(
        *named_columns(customer_id="min(customer_id)")
    )
    distinct_profiles = materialize(distinct_profiles, "distinct-profiles")
    oldest_lookup = Lookup(
        distinct_profiles.selectExpr("profile", "customer_id AS oldest"), ["profile"]
    )
    exact_matches = join_lookups(
        profiles, oldest_lookup, spread_by="customer_id"
    ).select("oldest", "customer_id")

    grouped_profiles = materialize(
        _with_dense_groups(distinct_profiles), "customer-crowds"
    )
    # The oldest row represents its dense group in all blocks except the email blocks.
    masks = f"filter({_blocking_key_masks()}, mask -> crowd IS NULL OR crowd = customer_id OR mask = {_mask(['email'])})"
    blocks = materialize(
        _with_blocks(grouped_profiles.selectExpr("*", f"explode({masks}) AS mask")),
        "customer-blocks",
    )
    fuzzy_matches = _match_within_blocks(blocks)
    aliases = grouped_profiles.where("crowd IS NOT NULL").select("crowd", "customer_id")
    for id_col in _PAIR_COLUMNS:
        fuzzy_matches = fuzzy_matches.join(
            aliases.toDF("crowd", "alias"),
            F.expr(f"{id_col} = crowd AND under_any_email"),
            "left",
        )
        fuzzy_matches = fuzzy_matches.withColumn(
            id_col, coalesce("alias", id_col)
        ).drop("crowd", "alias")
    ordered_pairs = fuzzy_matches.select(
        least(*_PAIR_COLUMNS), greatest(*_PAIR_COLUMNS)
    )
    pairs = union_all(
        df.toDF(*_PAIR_COLUMNS) for df in (exact_matches, aliases, ordered_pairs)
    )
    return materialize(
        pairs.where("customer_a < customer_b").distinct(), "candidate-pairs"
    )


def _with_dense_groups(distinct_profiles: DataFrame) -> DataFrame:
    """Add `crowd`, the lowest id in each profile's dense group, unless aliases could score below `min_score`."""
    key_fields = ", ".join(f"profile.{name}" for name in ("mailbox", *PERSONAL_FIELDS))
    keyed_profiles = distinct_profiles.selectExpr(
        "*", f"struct({key_fields}) AS person"
    )
    min_alias_score = (
        1
        - MATCH_FEATURES["email_similarity"][0]
        * (1 - HOST_MISMATCH_FACTOR)
        / MIN_EVIDENCE
    )
    dense_groups = (
        keyed_profiles.where(f"min_score < {min_alias_score - _ROUNDING_TOLERANCE}")
        .groupBy("person")
        .agg(*named_columns(crowd="min(customer_id)", size="count(*)"))
        .where(f"size > {DENSE_GROUP_THRESHOLD}")
    )
    dense_groups = materialize(dense_groups.drop("size"), "crowds")
    return join_lookups(
        keyed_profiles, Lookup(dense_groups, ["person"]), spread_by="customer_id"
    ).drop("person")


def _match_within_blocks(blocks: DataFrame) -> DataFrame:
    """Return pairs within each block that reach `min_score` before the host penalty, which can only lower a score.

    Each pair of tiles in a block is joined once. Pairs are filtered during the join, so non-matches are never stored.
    `under_any_email` flags pairs with enough evidence; the rest match only because their emails are equal.
    """
    num_tiles = f"ceil(sqrt(size / {BLOCK_TILING_THRESHOLD}))"
    tiled = blocks.selectExpr("*", f"pmod(xxhash64(customer_id), {num_tiles}) AS tile")
    exprs_by_side = {
        "a": (
            "tile AS tile_a",
            f"explode(sequence(tile, {num_tiles} - 1)) AS tile_b",
            "min_score",
        ),
        "b": ("explode(sequence(0, tile)) AS tile_a", "tile AS tile_b"),
    }
    join_keys = ["block", "tile_a", "tile_b"]
    num_partitions = shuffle_partitions(blocks.sparkSession)
    a, b = (
        tiled.selectExpr(
            "block", *exprs, f"customer_id AS customer_{side}", f"profile AS {side}"
        )
        for side, exprs in exprs_by_side.items()
    )
    pairs = a.repartition(num_partitions, *join_keys).join(
        b.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    margins = (
        f"coalesce({MATCH_FEATURES[name][0]} * ({expr} - min_score), 0)"
        for name, expr in _similarities().items()
    )
    is_match = f"(a.email = b.email OR {_has_enough_evidence()}) AND {' + '.join(margins)} >= -{_ROUNDING_TOLERANCE}"
    pairs = pairs.where(f"(tile_a < tile_b OR customer_a < customer_b) AND {is_match}")
    return pairs.selectExpr(
        *_PAIR_COLUMNS, f"{_has_enough_evidence()} AS under_any_email"
    )


def _mask(fields: Sequence[str]) -> int:
    """Encode a set of profile fields as a bitmask."""
    return sum(1 << PROFILE_FIELDS.index(name) for name in fields)


def _blocking_key_masks() -> str:
    """Build SQL for the array of blocking key bitmasks that apply to a profile.

    These cover `BLOCKING_KEYS` and, if the profile has a full name, each leave-one-out subset of `PERSONAL_FIELDS`.
    """
    keys = [(key, key) for key in BLOCKING_KEYS]
    keys += [
        (NAME, key) for key in combinations(PERSONAL_FIELDS, len(PERSONAL_FIELDS) - 1)
    ]
    null_checks = [
        " OR ".join(f"profile.{name} IS NULL" for name in required_fields)
        for required_fields, _ in keys
    ]
    masks = (
        f"IF({has_null}, NULL, {_mask(key)})"
        for has_null, (_, key) in zip(null_checks, keys)
    )
    return f"array_compact(array({', '.join(masks)}))"


def _with_blocks(profiles: DataFrame) -> DataFrame:
    """Add `block`, a hash of the fields in each row's `mask`, and the block's `size`. Drop single-row blocks."""
    key_exprs = (
        f"IF(mask & {_mask([name])} > 0, concat_ws('', string(profile.{name})), '')"
        for name in PROFILE_FIELDS
    )
    blocked = profiles.selectExpr(
        "*", f"xxhash64(mask, {', '.join(key_exprs)}) AS block"
    )
    block_sizes = (
        blocked.groupBy("block").agg(*named_columns(size="count(*)")).where("size > 1")
    )
    return join_lookups(
        blocked, Lookup(block_sizes, ["block"]), spread_by="customer_id"
    ).where("size IS NOT NULL")


def _score_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the pairs with equal emails or enough evidence, with their `score` and feature similarities."""
    profile_lookups = [
        Lookup(profiles.toDF(f"customer_{side}", side), [f"customer_{side}"])
        for side in "ab"
    ]
    pairs = join_lookups(
        repartition_if_needed(pairs, *_PAIR_COLUMNS),
        *profile_lookups,
        spread_by=", ".join(_PAIR_COLUMNS),
    )
    pairs = pairs.where(f"a.email = b.email OR {_has_enough_evidence()}")

    similarities = _similarities()
    similarities[
        "email_similarity"
    ] += f" * IF(a.host = b.host, 1, {HOST_MISMATCH_FACTOR})"
    # Materialize so Spark does not recompute the edit distances for each reference in the score and its filter.
    features = materialize(
        pairs.select(*_PAIR_COLUMNS, *named_columns(**similarities)), "compared-pairs"
    )
    score = _weighted_mean(
        {name: weight for name, (weight, _) in MATCH_FEATURES.items()}
    )
    return features.selectExpr(*_PAIR_COLUMNS, f"{score} AS score", *similarities)


def _similarities() -> dict[str, str]:
    """Build SQL for each feature's similarity between `a` and `b`, ignoring hosts; null if either lacks the feature."""
    similarities = {
        name: _text_similarity(fields) for name, (_, fields) in MATCH_FEATURES.items()
    }
    age_gap = "abs(double(a.age) - b.age)"
    return similarities | {
        "age_similarity": f"IF({age_gap} > {AGE_SPAN}, 0, 1 - {age_gap} / {AGE_SPAN})"
    }


def _has_enough_evidence() -> str:
    evidence = " + ".join(
        f"{weight} * ({_count_shared_fields(fields)}) / {len(fields)}"
        for weight, fields in MATCH_FEATURES.values()
    )
    return f"{evidence} >= {MIN_EVIDENCE}"


def _count_shared_fields(fields: Sequence[str]) -> str:
    """Build SQL that counts the fields that are non-null in both rows."""
    return " + ".join(
        f"int(a.{field} IS NOT NULL AND b.{field} IS NOT NULL)" for field in fields
    )


def _text_similarity(fields: Sequence[str]) -> str:
    """Build SQL for the mean Levenshtein similarity of the fields that are non-null in both rows.

    A field scores 1 for equal strings and 0 once the edit distance reaches half the length of the longer string.
    """
    distance_template = (
        "levenshtein(a.{0}, b.{0}) / greatest(length(a.{0}), length(b.{0}))"
    )
    scores = (
        f"greatest(1 - 2 * {distance_template.format(field)}, 0)" for field in fields
    )
    return f"try_divide({' + '.join(scores)}, {_count_shared_fields(fields)})"


def _weighted_mean(weights: dict[str, int]) -> str:
    """Build SQL for the weighted mean of the non-null columns."""
    weighted_sum = " + ".join(
        f"coalesce({weight} * {column}, 0)" for column, weight in weights.items()
    )
    total_weight = " + ".join(
        f"nvl2({column}, {weight}, 0)" for column, weight in weights.items()
    )
    return f"try_divide({weighted_sum}, {total_weight})"
