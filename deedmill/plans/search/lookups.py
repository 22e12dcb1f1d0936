"""Search the real-property flat table by address, party name or owner.

Search terms are bound as literals and never interpolated into SQL strings.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from deedmill.functions.dates import start_of_day, format_timestamp
from deedmill.functions.text import is_non_empty
from deedmill.jobs import job
from deedmill.operators.frames import build_report
from deedmill.operators.versions import get_latest_versions
from deedmill.plans.warehouse.flat import (
    ADDRESS_INDEX,
    SEARCH_LAYOUT,
    flatten,
    role_name,
    with_type_names,
)
from deedmill.sources.csv_files import write_csv
from deedmill.sources.locations import Location
from deedmill.sources.records import DEEDS, GRANTEE, MORTGAGE, Records
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS, VERSION_COLUMN
from deedmill.sources.scratch import materialize, resolve_output_folder
from deedmill.sources.store import Output, StoredTable
from deedmill.sources.tables import (
    is_up_to_date,
    read_code_lists,
    read_history,
    read_records,
    read_table,
)

# Default address and party name for the search jobs.
EXAMPLE_STREET = "VAN BUREN%"
EXAMPLE_NUMBER = "60"
EXAMPLE_BOROUGH = 1
EXAMPLE_NAME = "VELMORRA"

OWNER_LINKS = ("name", "address_1", "address_2")

_SEPARATOR = "|"
# If an address has this many distinct recording dates or more, skip the date IN filter and rely
# on partition pruning by type and decade.
_MAX_DAYS_LISTED = 1_000


@dataclass(frozen=True)
class FlatSource:
    """Reader for the flattened real-property rows in a data directory.

    A refresh materializes the flat table partitioned by type and period, so searches can use
    partition pruning. If the table is missing or stale, a search first finds the candidate
    documents and flattens only those.
    """

    spark: SparkSession
    data_dir: str

    def at_address(self, address_filter: Column) -> DataFrame:
        """Return the rows matching a predicate on ``street_name`` and ``street_number``."""
        if not self._is_stored:
            return self._flattened(self._records.legals.filter(address_filter)).filter(
                address_filter
            )
        if not is_up_to_date(self.spark, self.data_dir, ADDRESS_INDEX):
            return self._stored().filter(address_filter)
        index_entries = read_table(self.spark, self.data_dir, ADDRESS_INDEX).filter(
            address_filter
        )
        timestamps = index_entries.select(
            F.col("recorded_filed").cast("string")
        ).distinct()
        recording_dates = [
            F.lit(ts).cast("timestamp_ntz")
            for (ts,) in timestamps.take(_MAX_DAYS_LISTED)
        ]
        if len(recording_dates) < _MAX_DAYS_LISTED:
            address_filter &= F.col("recorded_filed").isin(recording_dates)
        return self._stored(like=index_entries).filter(address_filter)

    def naming(
        self, doc_type: str, first_day: date, last_day: date, name: str
    ) -> DataFrame:
        """Return all rows of documents of a given type and period whose parties may match ``name``.

        A search term may span multiple entries in the concatenated party list, but each delimited
        segment falls within one entry, so candidates are prefiltered on the longest segment.
        """
        document_filter = matches_type_and_period(doc_type, first_day, last_day)
        is_candidate = _party_entry().contains(max(name.split(_SEPARATOR), key=len))
        if self._is_stored:
            years = range(first_day.year, last_day.year + 1)
            sample_rows = [(doc_type, date(year, 1, 1)) for year in years]
            like = build_report(
                self.spark, sample_rows, "doc_type string, recorded_filed date"
            )
            flat_df = self._stored(like).filter(document_filter)
            return flat_df.join(
                flat_df.filter(is_candidate).select(DOCUMENT_ID),
                DOCUMENT_ID,
                "left_semi",
            )
        documents = (
            self._records.master.filter(document_filter)
            .select(DOCUMENT_ID, "doc_type")
            .distinct()
        )
        enriched_documents = with_type_names(
            documents, read_code_lists(self.spark, self.data_dir)
        )
        parties = self._records.parties.join(enriched_documents, DOCUMENT_ID)
        candidates = parties.withColumn("party_type_string", role_name()).filter(
            is_candidate
        )
        return self._flattened(candidates).filter(document_filter)

    def buyers_at(
        self, street_pattern: str, street_number: str, borough: int
    ) -> DataFrame:
        """Return the same buyers as the module-level ``buyers_at``, possibly with duplicates."""
        if not self._is_stored:
            return buyers_at(self._records, street_pattern, street_number, borough)
        lots = find_lots_by_address(
            self._records, street_pattern, street_number, borough
        )
        return self.deeds(F.col("party_type") == GRANTEE).join(
            lots, LOT_KEYS, "left_semi"
        )

    def deeds(self, party_filter: Column) -> DataFrame:
        """Return the deed rows matching a predicate on the party columns."""
        if self._is_stored:
            flat_df = self._table.read(folders=F.col("type_class") == "deed")
        else:
            flat_df = self._flattened(self._records.parties.filter(party_filter))
        return flat_df.filter(party_filter & F.col("doc_type").isin(*DEEDS))

    @cached_property
    def _records(self) -> Records:
        return read_history(self.spark, self.data_dir)

    @cached_property
    def _table(self) -> StoredTable:
        return StoredTable(Location(self.spark, self.data_dir) / "real_flat")

    @cached_property
    def _is_stored(self) -> bool:
        return self._table.exists() and is_up_to_date(
            self.spark, self.data_dir, "real_flat"
        )

    def _stored(self, like: DataFrame | None = None) -> DataFrame:
        """Read the stored table, optionally pruned to the partitions of the rows in ``like``."""
        if like is None:
            return self._table.read()
        partition_exprs = SEARCH_LAYOUT.folders
        paths = (
            like.select(F.concat_ws("/", *map(F.expr, partition_exprs.values())))
            .distinct()
            .collect()
        )
        return self._table.read(
            folders=F.concat_ws("/", *partition_exprs).isin([path for (path,) in paths])
        )

    def _flattened(self, documents: DataFrame) -> DataFrame:
        tax_lots = read_table(self.spark, self.data_dir, "tax_lots")
        code_lists = read_code_lists(self.spark, self.data_dir)
        return flatten("real", self._records.only(documents), tax_lots, code_lists)


def _party_entry() -> Column:
    return F.concat("party_type_string", F.lit(":"), "name")


def at_address(street_pattern: str, street_number: str) -> Column:
    """Build a predicate matching an exact street number and a street name ``LIKE`` pattern."""
    return F.col("street_name").like(street_pattern) & (
        F.col("street_number") == street_number
    )


def matches_type_and_period(doc_type: str, first_day: date, last_day: date) -> Column:
    """Build a predicate on document type and recording time, with inclusive start-of-day bounds."""
    in_period = F.col("recorded_filed").between(
        start_of_day(first_day), start_of_day(last_day)
    )
    return (F.col("doc_type") == doc_type) & in_period


def find_documents_by_name(flat_df: DataFrame, name: str) -> DataFrame:
    """Return one row per document and map point whose ``role:name`` list contains ``name``."""
    grouped = flat_df.groupBy(
        F.col("pl_xcoord").alias("x"), F.col("pl_ycoord").alias("y"), DOCUMENT_ID
    )
    document_points = grouped.agg(
        F.min("doc_amount").alias("doc_amount"),
        F.array_join(F.sort_array(F.collect_list(_party_entry())), _SEPARATOR).alias(
            "name_concat"
        ),
        F.min("doc_date").alias("time"),
        F.min("pl_unitsres").alias("res_units"),
    )
    matches = document_points.filter(
        is_non_empty("name_concat") & F.col("name_concat").contains(name)
    )
    return matches.withColumn("time", format_timestamp("time"))


def find_lots_by_address(
    records: Records, street_pattern: str, street_number: str, borough: int
) -> DataFrame:
    """Return the distinct lot keys for an address.

    All document versions are searched, since an address that was later corrected still
    identifies the lot it was recorded with.
    """
    matching_legals = records.legals.filter(
        at_address(street_pattern, street_number) & (F.col("borough") == borough)
    )
    return materialize(matching_legals.select(LOT_KEYS).distinct())


def buyers_at(
    records: Records, street_pattern: str, street_number: str, borough: int
) -> DataFrame:
    """Return the buyer rows for all deeds on the lots at an address."""
    lots = find_lots_by_address(records, street_pattern, street_number, borough)
    matched_versions = (
        records.legals.join(lots, LOT_KEYS, "left_semi")
        .select(DOCUMENT_ID, VERSION_COLUMN)
        .distinct()
    )
    candidates = records.only(matched_versions)
    current_ids = (
        get_latest_versions(candidates.legals)
        .join(matched_versions, [DOCUMENT_ID, VERSION_COLUMN])
        .drop(VERSION_COLUMN)
    )
    deeds = candidates.documents(*DEEDS).select(DOCUMENT_ID, "recorded_filed")
    party_versions = get_latest_versions(candidates.parties)
    matched_deeds = materialize(
        deeds.join(current_ids, DOCUMENT_ID).join(party_versions, DOCUMENT_ID)
    )
    return records.parties.filter(F.col("party_type") == GRANTEE).join(
        matched_deeds, [DOCUMENT_ID, VERSION_COLUMN]
    )


def latest_buyer_ordering() -> list[Column]:
    """Return sort columns that put the latest buyer first, with deterministic tie-breaking."""
    return [
        F.desc("recorded_filed"),
        *map(F.asc_nulls_last, (DOCUMENT_ID, *OWNER_LINKS)),
    ]


def is_linked_to_owner(owner: Row | None, *, ignore_blank: bool = False) -> Column:
    """Build a predicate matching grantees that share the owner's name or either address line.

    Empty strings compare equal, so an owner with a blank second address line matches every buyer
    whose second line is also blank. Set ``ignore_blank`` to exclude these matches.
    """
    owner_values = (
        {col_name: owner[col_name] for col_name in OWNER_LINKS} if owner else {}
    )
    ignored_values = (None, "") if ignore_blank else (None,)
    conditions = (
        F.col(col_name) == value
        for col_name, value in owner_values.items()
        if value not in ignored_values
    )
    return (F.col("party_type") == GRANTEE) & reduce(or_, conditions, F.lit(False))


def list_addresses(records: Records) -> DataFrame:
    """Return the lot count, document count and latest document for each raw street address."""
    documents = records.documents().select(DOCUMENT_ID, "doc_type", "recorded_filed")
    legals_with_address = records.legals_of(documents).filter(
        is_non_empty("street_number") & is_non_empty("street_name")
    )
    address_cols = ["borough", "street_name", "street_number"]
    totals = legals_with_address.groupBy(address_cols).agg(
        F.count_distinct("block", "lot").alias("lots"),
        F.count_distinct(DOCUMENT_ID).alias("documents"),
        F.max(F.struct("recorded_filed", DOCUMENT_ID, "doc_type")).alias("newest"),
    )
    return totals.select(
        *address_cols,
        "lots",
        "documents",
        F.col("newest.document_id").alias("newest_document_id"),
        F.col("newest.doc_type").alias("newest_doc_type"),
        F.col("newest.recorded_filed").alias("newest_recorded"),
    )


@job
def street_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    street_pattern: str = EXAMPLE_STREET,
    street_number: str = EXAMPLE_NUMBER,
) -> DataFrame:
    """List all records for a street address, newest first.

    Writes all flat table columns to CSV and returns only the main columns.
    """
    address_filter = at_address(street_pattern, street_number)
    matches = materialize(FlatSource(spark, data_dir).at_address(address_filter))
    sorted_matches = matches.orderBy(F.desc_nulls_last("doc_date"))
    write_csv(
        sorted_matches,
        Output(resolve_output_folder(spark, output_dir) / "street_lookup.csv"),
    )
    return sorted_matches.select(
        *(
            DOCUMENT_ID,
            "doc_type",
            "doc_date",
            "doc_amount",
            "recorded_filed",
            *LOT_KEYS,
        ),
        *("property_type_description", "street_number", "street_name", "unit"),
        *("party_type_string", "name", "reference_by_doc_id", "pl_ownername"),
    )


@job
def document_search(
    spark: SparkSession,
    data_dir: str,
    doc_type: str = MORTGAGE,
    first_day: date = date(2013, 1, 1),
    last_day: date = date(2013, 2, 1),
    name: str = EXAMPLE_NAME,
) -> DataFrame:
    """Search documents by type, recording period and party name."""
    flat_df = FlatSource(spark, data_dir).naming(doc_type, first_day, last_day, name)
    return find_documents_by_name(flat_df, name)


@job
def deep_ownership(
    spark: SparkSession,
    data_dir: str,
    street_pattern: str = EXAMPLE_STREET,
    street_number: str = EXAMPLE_NUMBER,
    borough: int = EXAMPLE_BOROUGH,
    ignore_blank: bool = False,
) -> DataFrame:
    """Find the latest buyer at an address, then every deed whose buyer shares a name or address.

    Landlords often hold each building through a separate company, and the mailing address links
    those companies. The owner is a single row, so its values are pushed down as scan filters.
    """
    source = FlatSource(spark, data_dir)
    buyers = source.buyers_at(street_pattern, street_number, borough)
    owner_filter = is_linked_to_owner(
        buyers.orderBy(latest_buyer_ordering()).first(), ignore_blank=ignore_blank
    )
    return source.deeds(owner_filter).select(
        F.col("pl_xcoord").alias("x"),
        F.col("pl_ycoord").alias("y"),
        *(*LOT_KEYS, "street_name", "street_number"),
        format_timestamp("recorded_filed").alias("recorded_filed"),
        *("address_1", "address_2", "name"),
        F.col("doc_amount").alias("amount"),
    )


@job
def address_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the recorded documents for every street address."""
    return list_addresses(read_records(spark, data_dir))
