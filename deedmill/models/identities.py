"""Entity resolution: identify the party records that refer to the same person or company.

Two records match if their names agree, allowing for word order and one typo, and they also share a
mailing address or a property. Matching on property tracks a person across address changes;
requiring one of the two separates different people with the same name. Street addresses only match
within the same postal code or town. Company names are registered, so an exact name match is enough
for them. Records without an address are assigned to the party with the same name, provided exactly
one such party has an address.

There are no pairwise comparisons. Each record generates *match keys*, which combine a name variant
with an address or a lot, and is linked to the first record with the same key. Parties are the
connected components of those links. Unique names with no similar name are excluded from matching.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedmill.functions.text import (
    is_non_empty,
    normalize_text,
    sort_words,
    expand_street_suffix,
)
from deedmill.jobs import job
from deedmill.operators.components import with_component
from deedmill.operators.frames import with_pushdown_barrier, first_per_group, union_all
from deedmill.operators.membership import key_filter, sparse_lookup
from deedmill.operators.skew import (
    join_with_skew_handling,
    lookup,
    detect_join_hot_keys,
    repartition_by_keys,
)
from deedmill.sources.records import Records
from deedmill.sources.schemas import (
    DOCUMENT_ID,
    LOT_KEYS,
    RECORD_GROUPS,
    VERSION_COLUMN,
)
from deedmill.sources.scratch import materialize, resolve_output_folder
from deedmill.sources.store import StoredTable
from deedmill.sources.tables import read_records

# Keywords that identify a company name.
COMPANY_KEYWORDS = (
    *(
        "ASSOCIATES",
        "ASSOCIATION",
        "BANK",
        "COMPANY",
        "CORP",
        "CORPORATION",
        "INC",
        "LLC",
        "LLP",
    ),
    *("LP", "LTD", "PARTNERS", "REALTY", "UNION"),
)
# Initials, numbers and generational suffixes must match exactly: they distinguish relatives and
# affiliated companies.
_FUZZY_WORD_PATTERN = r"^(?!(?:JR|SR|II|III|IV)$)\p{L}{2,}$"

MENTION_COLUMNS = [
    "doc_group",
    DOCUMENT_ID,
    "party_type",
    "name",
    "address_1",
    "city",
    "state",
    "zip",
]
_DOCUMENT_KEYS = ["doc_group", DOCUMENT_ID]


def resolve_identities(groups: Mapping[str, Records]) -> DataFrame:
    """Assign a ``party_id`` to each distinct named party record in current document versions."""
    current = {group: records.current() for group, records in groups.items()}
    parties = _distinct_current_rows(
        {group: records.parties for group, records in current.items()},
        MENTION_COLUMNS[2:],
    )
    legals = _distinct_current_rows(
        {group: records.legals for group, records in current.items()}, LOT_KEYS
    )
    mentions = materialize(_build_mentions(parties), "zstd")
    candidates, variants = _find_candidate_mentions(mentions)
    links = _link_profiles(_build_match_keys(candidates, variants, legals))

    profiles = candidates.groupBy(
        "profile", F.xxhash64(sort_words("plain")).alias("words")
    ).agg((F.count("address") > 0).alias("located"))
    parties = _merge_addressless_components(
        materialize(with_component(profiles, "profile", links))
    )
    merged = materialize(parties.filter("component != profile"))
    resolved = sparse_lookup(
        mentions.select(*MENTION_COLUMNS, "profile"), merged, ["profile"]
    )
    party_id = F.lower(F.hex(F.coalesce("component", "profile")))
    return resolved.select(*MENTION_COLUMNS, party_id.alias("party_id"))


def preserve_party_ids(resolved: DataFrame, earlier: DataFrame) -> DataFrame:
    """Reuse party IDs from an earlier run so that they stay stable across runs.

    Each existing ID goes to the party with the most of its records. When two parties merge, the
    larger one's ID is kept; when a party splits, the smaller part gets a new, unused ID.
    """
    key_columns = earlier.drop("party_id").columns
    record = F.struct(*key_columns).alias("record")
    overlap_counts = (
        resolved.select(record, "party_id")
        .join(earlier.select(record, F.col("party_id").alias("known_id")), "record")
        .groupBy("party_id", "known_id")
        .count()
    )
    best_matches = first_per_group(
        overlap_counts, ["known_id"], [F.desc("count"), "party_id"]
    )
    id_mapping = first_per_group(
        best_matches, ["party_id"], [F.desc("count"), "known_id"]
    )
    digest = F.bit_xor(F.xxhash64(*key_columns)).alias("former_records")
    existing_ids = earlier.groupBy("party_id").agg(digest)
    joined = lookup(
        lookup(resolved, id_mapping, ["party_id"], "left"),
        existing_ids,
        ["party_id"],
        "left",
    )
    new_id = F.md5(F.concat("party_id", F.col("former_records").cast("string")))
    remapped = joined.withColumn("party_id", F.coalesce("known_id", new_id, "party_id"))
    return remapped.select(resolved.columns)


def _distinct_current_rows(
    groups: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate each group's current rows by document and ``columns``, then union the groups.

    The version stays in the key so that deduplication reuses the shuffle from version selection.
    """
    return union_all(
        df.select(DOCUMENT_ID, VERSION_COLUMN, *columns)
        .distinct()
        .withColumn("doc_group", F.lit(group))
        for group, df in groups.items()
    ).drop(VERSION_COLUMN)


def _build_mentions(parties: DataFrame) -> DataFrame:
    """Return named party records with normalised name and address fields and a ``profile`` hash.

    A profile identifies a name at an address, or within one document if the address is missing.
    Company profiles use the name alone.
    """
    df = parties.select(MENTION_COLUMNS)
    town = F.concat_ws("|", normalize_text("city"), normalize_text("state"))
    for name, expr in {
        "plain": normalize_text("name"),
        "address": expand_street_suffix(normalize_text("address_1")),
        "postcode": F.left(normalize_text("zip"), F.lit(5)),
        "town": F.when(is_non_empty("city"), town),
    }.items():
        df = with_pushdown_barrier(df, name, expr).withColumn(
            name, F.nullif(name, F.lit(""))
        )
    is_company = F.col("plain").rlike(rf"\b({'|'.join(COMPANY_KEYWORDS)})\b")
    full_address = F.concat("address", F.lit("|"), F.concat_ws("|", "postcode", "town"))
    scope = F.when(~is_company, F.coalesce(full_address, F.concat(*_DOCUMENT_KEYS)))
    profile = F.unhex(F.md5(F.concat_ws("|", "plain", scope)))
    return df.filter(is_non_empty("plain")).withColumn("profile", profile)


def _find_candidate_mentions(mentions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the mentions that could match another profile, and their name variants.

    Both DataFrames include ``spelling``, a hash of the normalised name.
    """
    name_hash = F.xxhash64("plain").alias("spelling")
    profile_hash = F.xxhash64("profile")
    has_multiple_profiles = (F.min(profile_hash) != F.max(profile_hash)).alias(
        "is_common"
    )
    names = materialize(mentions.groupBy("plain").agg(has_multiple_profiles), "zstd")
    variants = materialize(_build_name_variants(names.select("plain")))
    candidate_keys = (
        names.filter("is_common").select(name_hash).union(variants.select("spelling"))
    )
    candidates, _ = key_filter(candidate_keys, ["spelling"])(
        mentions.select("*", name_hash)
    )
    return candidates, variants


def _link_profiles(match_keys: DataFrame) -> DataFrame:
    """Link each ``profile`` to the ``first`` one with the same match key, unless towns conflict."""
    key_window = Window.partitionBy("clue")
    towns_match = (
        F.min("town").over(key_window).eqNullSafe(F.max("town").over(key_window))
    )
    links = match_keys.select(
        "profile", "town", F.xxhash64("form", "place").alias("clue")
    ).select(
        "profile",
        F.min("profile").over(key_window).alias("first"),
        towns_match.alias("tells"),
    )
    return links.filter("tells AND profile != first").drop("tells")


def _build_match_keys(
    mentions: DataFrame, variants: DataFrame, legals: DataFrame
) -> DataFrame:
    """Return every hashed name variant (``form``) and location (``place``) pair per ``profile``.

    The street address alone also counts as a location, to match records with partial addresses.
    These keys carry the ``town``, if known, and are ignored during linking if the same name and
    address appear in multiple towns.
    """

    def build_location_key(
        *columns: str, town: Column = F.lit(None).cast("string")
    ) -> Column:
        location_key = F.struct(F.xxhash64(*columns).alias("place"), town.alias("town"))
        return F.when(F.concat(*columns).isNotNull(), location_key)

    addresses = F.array(
        build_location_key("address", "postcode"),
        build_location_key("address", "town"),
        build_location_key("address", town=F.coalesce("postcode", "town")),
    )

    def with_name_variants(df: DataFrame, *columns: Column | str) -> DataFrame:
        joined = sparse_lookup(
            df.select("profile", "spelling", *columns), variants, ["spelling"]
        )
        return joined.withColumn(
            "forms", F.coalesce("forms", F.array("spelling"))
        ).drop("spelling")

    with_address = with_name_variants(
        mentions.filter("address IS NOT NULL"), "address", "postcode", "town"
    )
    by_address = with_address.distinct().select(
        "profile", "forms", F.inline(F.array_compact(addresses))
    )

    document_hash = F.xxhash64(*_DOCUMENT_KEYS).alias("recording")
    valid_legals = legals.filter("block > 0 AND lot > 0")
    lots = materialize(
        valid_legals.select(document_hash, F.xxhash64(*LOT_KEYS).alias("place"))
    )
    hot_keys = detect_join_hot_keys(
        [mentions.select(document_hash), lots], ["recording"]
    )
    by_lot = join_with_skew_handling(
        with_name_variants(mentions, document_hash),
        [lots],
        ["recording"],
        hot_keys,
        "inner",
    )
    locations = union_all([by_address, by_lot.drop("recording")])
    return locations.select(
        "profile", F.explode("forms").alias("form"), "place", "town"
    )


def _build_name_variants(names: DataFrame) -> DataFrame:
    """Return the hashed variants (``forms``) that each ``spelling`` shares with another name.

    The variants are the name itself and its single-letter deletions. Names that differ by one
    substitution, deletion, insertion or transposition always share a variant. A name's hash is the
    sum of its word hashes, which makes it independent of word order.
    """

    def hash_word(word: Column) -> Column:
        return F.xxhash64(word).cast("decimal(37,0)")

    words = F.split("plain", " ")
    zero = F.lit(0).cast("decimal(38,0)")
    name_hashes = repartition_by_keys(names, "plain").withColumn(
        "whole", F.aggregate(words, zero, lambda acc, word: acc + hash_word(word))
    )
    word_variant = F.overlay("word", F.lit(""), "cut", 1)
    variants = (
        name_hashes.withColumn("word", F.explode(F.array_distinct(words)))
        .filter(F.col("word").rlike(_FUZZY_WORD_PATTERN))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .filter("cut = 1 OR substr(word, cut, 1) != substr(word, cut - 1, 1)")
        .select(
            "plain",
            (F.col("whole") - hash_word(F.col("word")) + hash_word(word_variant)).alias(
                "sum"
            ),
        )
        .union(name_hashes)
        .select(F.xxhash64("plain").alias("spelling"), F.xxhash64("sum").alias("form"))
    )
    # Repeated words and doubled letters produce only one deletion, so variants are distinct per
    # name. Nearly all variants are unique, so map-side aggregation would only widen the rows.
    counts = variants.select("form").repartition("form").groupBy("form").count()
    shared_variants = materialize(counts.filter("count > 1").select("form"))
    candidates, _ = key_filter(shared_variants, ["form"])(variants)
    matched = candidates.join(shared_variants, "form", "left_semi")
    return matched.groupBy("spelling").agg(F.collect_set("form").alias("forms"))


def _merge_addressless_components(profiles: DataFrame) -> DataFrame:
    """Merge each addressless component into a same-name component with an address, if unique."""
    with_address = profiles.filter("located")
    without_address = profiles.filter("NOT located")
    components_by_name = with_address.groupBy("words").agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest")
    )
    unmatched = without_address.join(
        with_address.select("component"), "component", "left_anti"
    )
    merge_targets = (
        lookup(unmatched, components_by_name, ["words"])
        .groupBy("component")
        .agg(
            F.when(F.min("lowest") == F.max("highest"), F.min("lowest")).alias(
                "adopter"
            )
        )
    )
    merged = union_all(
        [lookup(without_address, merge_targets, ["component"], "left"), with_address]
    )
    return merged.select(
        "profile", F.coalesce("adopter", "component").alias("component")
    )


@job
def resolve_party_identities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign one ID per person or company, handling typos, address changes and shared names.

    The result is persisted. Party IDs stay stable across runs that use the same output folder.
    """
    groups = {group: read_records(spark, data_dir, group) for group in RECORD_GROUPS}
    resolved = resolve_identities(groups)
    table = StoredTable(resolve_output_folder(spark, output_dir) / "party_identities")
    if table.exists():
        resolved = preserve_party_ids(materialize(resolved), table.read())
    return table.replace(resolved)
