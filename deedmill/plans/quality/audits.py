"""Checks that cannot be enforced at load time: referential integrity, codes and value rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.functions.text import is_non_empty
from deedmill.jobs import job
from deedmill.operators.frames import union_all
from deedmill.operators.versions import get_latest_versions
from deedmill.sources.records import Records
from deedmill.sources.schemas import DOCUMENT_ID, RECORD_GROUPS, VERSION_COLUMN
from deedmill.sources.scratch import resolve_output_folder
from deedmill.sources.store import StoredTable
from deedmill.sources.tables import read_code_lists, read_records

# Maps each coded column to the code list that defines its valid values.
CODED_COLUMNS = {
    "doc_type": "document_control",
    "collateral": "ucc_collateral",
    "property_type": "property_types",
    "state": "states",
    "country": "country",
}

# Per table, maps each rule name to a SQL predicate that matches violating rows.
VALUE_RULES = {
    "master": {
        "negative_amount": "doc_amount < 0",
        "percent_range": "percent_transferred NOT BETWEEN 0 AND 100",
        "signed_after_recording": "doc_date > recorded_filed",
    },
    "legals": {
        "borough_range": "borough NOT BETWEEN 1 AND 4",
        "no_lot": "block < 1 OR lot < 1",
        "flag_value": """easement NOT IN ('Y', 'N') OR air_rights NOT IN ('Y', 'N')
            OR subterranean_rights NOT IN ('Y', 'N') OR partial_lot NOT IN ('P', 'E')""",
    },
    "parties": {"party_role": "party_type NOT BETWEEN 1 AND 3"},
}

# Most documents have no references, so missing rows in this table are not reported.
_OPTIONAL_CHILDREN = ("references",)


def find_version_mismatches(group: str, records: Records) -> DataFrame:
    """Find documents whose latest version differs between a child table and the master table."""
    versions = union_all(
        df.select(DOCUMENT_ID, F.col(VERSION_COLUMN).alias(table))
        for table, df in records.tables.items()
    )
    latest_versions = versions.groupBy(DOCUMENT_ID).agg(
        *(F.max(table).alias(table) for table in records.tables)
    )
    master_version = F.col("master")

    def compare_to_master(table: str) -> Column:
        child_version = F.col(table)
        finding = (
            F.when(master_version.isNull() & child_version.isNotNull(), "orphan")
            .when(child_version < master_version, "child_older")
            .when(child_version > master_version, "child_newer")
        )
        if table not in _OPTIONAL_CHILDREN:
            finding = finding.when(
                master_version.isNotNull() & child_version.isNull(), "missing"
            )
        table_name = F.lit(f"{group}_{table}").alias("table_name")
        return F.struct(
            table_name, finding.alias("finding"), child_version.alias("child_date")
        )

    findings = latest_versions.select(
        DOCUMENT_ID,
        master_version.alias("master_date"),
        F.inline(F.array(*map(compare_to_master, records.children))),
    )
    return findings.filter(F.col("finding").isNotNull()).select(
        "table_name", DOCUMENT_ID, "finding", "master_date", "child_date"
    )


def find_unknown_codes(df: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Count current rows and documents for each code that is missing from its code list.

    Known codes are filtered out during the scan, so only a few rows reach the version join.
    """
    code_structs = (
        F.struct(
            F.lit(col_name).alias("column_name"),
            F.lit(CODED_COLUMNS[col_name]).alias("list_name"),
            F.col(col_name).alias("code"),
        )
        for col_name in df.columns
        if col_name in CODED_COLUMNS
    )
    return (
        df.select(DOCUMENT_ID, VERSION_COLUMN, F.inline(F.array(*code_structs)))
        .filter(is_non_empty("code"))
        .join(code_lists, ["list_name", "code"], "left_anti")
        .join(get_latest_versions(df), [DOCUMENT_ID, VERSION_COLUMN])
        .groupBy("column_name", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(DOCUMENT_ID).alias("documents"),
        )
    )


def count_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count violating rows per document and rule. Nulls do not count as violations."""
    violates_any_rule = " OR ".join(f"({condition})" for condition in rules.values())
    violated_rules = F.array(
        *(F.when(F.expr(condition), rule) for rule, condition in rules.items())
    )
    return (
        df.filter(violates_any_rule)
        .select(DOCUMENT_ID, F.explode(violated_rules).alias("rule"))
        .filter(F.col("rule").isNotNull())
        .groupBy(DOCUMENT_ID, "rule")
        .agg(F.count("*").alias("row_count"))
    )


@job
def version_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose child rows are orphaned, missing or out of sync with the master."""
    return union_all(
        find_version_mismatches(group, read_records(spark, data_dir, group))
        for group in RECORD_GROUPS
    )


@job
def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that are in use but not defined in the five code lists."""
    code_lists = read_code_lists(spark, data_dir)
    return union_all(
        find_unknown_codes(df, code_lists).select(
            F.lit(f"{group}_{table}").alias("table_name"), "*"
        )
        for group in RECORD_GROUPS
        for table, df in read_records(spark, data_dir, group).tables.items()
        if CODED_COLUMNS.keys() & df.columns
    )


@job
def value_rule_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the value rule violations in real-property documents, such as negative amounts."""
    tables = read_records(spark, data_dir).current().tables
    findings = union_all(
        count_rule_violations(tables[table], rules)
        for table, rules in VALUE_RULES.items()
    )
    return StoredTable(
        resolve_output_folder(spark, output_dir) / "value_rule_findings"
    ).replace(findings)
