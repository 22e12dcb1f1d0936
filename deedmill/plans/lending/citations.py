"""Resolve cross-references to the documents they cite.

A reference gives a document id, a filing number, a microfilm reel location or a legacy file number.
Each is normalised to a string join ``key``, so all four are matched by a single equi-join. A key
may identify several documents and be cited by many; this module avoids that many-to-many join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedmill.jobs import job
from deedmill.operators.components import with_component
from deedmill.operators.paths import find_nearest_terminals
from deedmill.operators.skew import lookup
from deedmill.operators.versions import current_rows
from deedmill.sources.records import Records
from deedmill.sources.schemas import DOCUMENT_ID, VERSION_COLUMN
from deedmill.sources.scratch import materialize
from deedmill.sources.tables import read_records, read_remarks

# Citation methods in priority order. Each maps master columns to the matching reference columns.
CITATION_METHODS = {
    "doc_id": {"document_id": "reference_by_doc_id"},
    "crfn": {"crfn": "reference_by_crfn"},
    "reel": {
        "reel_year": "reference_by_reel_year",
        "borough": "reference_by_reel_borough",
        "reel_nbr": "reference_by_reel_nbr",
        "reel_pg": "reference_by_reel_page",
    },
    "file": {"file_number": "reference_by_file_nbr"},
}
FILING_NUMBER = r"(?<![0-9])[0-9]{13}(?![0-9])"

Measure = tuple[Callable[[Column], Column], Column]


def get_citable_keys(records: Records, documents: DataFrame) -> DataFrame:
    """Return one row per ``document_id`` and ``key`` that can be used to cite it."""
    keys = [
        _key(method, list(columns))
        for method, columns in _get_citation_methods(records).items()
    ]
    return documents.select(
        DOCUMENT_ID, F.explode(F.array(*keys)).alias("key")
    ).dropna()


def get_cited_keys(records: Records, documents: DataFrame) -> DataFrame:
    """Explode ``documents`` to one row per distinct ``key`` that each currently cites."""
    references = records.references_of(documents)
    cited = references.select(
        *documents.columns, F.explode(_reference_keys(records)).alias("key")
    )
    return cited.dropna(subset=["key"]).distinct()


def resolve_citations(records: Records) -> DataFrame:
    """Resolve each distinct reference using the highest-priority method that has a match."""
    references = records.current().references.drop("record_type", VERSION_COLUMN)
    attempts = references.select(
        "*", F.posexplode(_reference_keys(records)).alias("rank", "key")
    )
    # Keep each reference's first attempt even if its key is null, so that no reference is dropped.
    # Replace null keys with a per-document placeholder that matches nothing, to avoid join skew.
    attempts = attempts.filter("key IS NOT NULL OR rank = 0").withColumn(
        "key", F.coalesce("key", F.concat(F.lit("none:"), DOCUMENT_ID))
    )
    matches = lookup(
        attempts,
        _aggregate_key_holders(get_citable_keys(records, records.documents())),
        ["key"],
        "left",
    )
    match_struct = F.struct(
        "rank", F.substring_index("key", ":", 1).alias("method"), "holders", "holder"
    )
    best_matches = matches.groupBy(references.columns).agg(
        F.min(F.when(F.col("holders").isNotNull(), match_struct)).alias("best")
    )
    return best_matches.select(
        *references.columns,
        F.coalesce("best.method", F.lit("unresolved")).alias("method"),
        F.coalesce("best.holders", F.lit(0)).alias("candidates"),
        F.when(F.col("best.holders") == 1, F.col("best.holder")).alias("target_id"),
    )


def aggregate_citing_documents(
    records: Records, cited_docs: DataFrame, citing_docs: DataFrame, **measures: Measure
) -> DataFrame:
    """Add to each master row in ``cited_docs`` aggregates over the ``citing_docs`` that cite it.

    A measure pairs ``F.sum``, ``F.min`` or ``F.max`` with an expression over ``citing_docs``. It is
    null for an uncited document. A citing document counts once even if it matches on several keys.

    A document's keys are ranked by descending frequency, and a citing document is attributed to the
    first one that it uses. Documents with the same leading keys share a partial aggregate, so a
    filing number shared by thousands of documents and cited by thousands is aggregated only once.
    """
    citations, matched_keys = _get_cited_and_matched_keys(
        records, citing_docs, cited_docs
    )
    frequency_window = Window.partitionBy(DOCUMENT_ID).orderBy(F.desc("holders"), "key")
    higher_ranked_keys = {
        f"higher_{offset}": F.lag("key", offset, "").over(frequency_window)
        for offset in range(1, len(_get_citation_methods(records)))
    }
    group_keys = ["key", *higher_ranked_keys]
    ranked = materialize(
        lookup(matched_keys, _aggregate_key_holders(matched_keys), ["key"])
        .withColumns(higher_ranked_keys)
        .select(DOCUMENT_ID, *group_keys)
    )

    attributed = citations.join(ranked.select(group_keys).distinct(), "key")
    for name in higher_ranked_keys:
        already_counted = citations.select(DOCUMENT_ID, F.col("key").alias(name))
        attributed = attributed.join(already_counted, [DOCUMENT_ID, name], "left_anti")
    partial_aggregates = attributed.groupBy(group_keys).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in measures.items())
    )
    per_document = (
        lookup(ranked, partial_aggregates, group_keys)
        .groupBy(DOCUMENT_ID)
        .agg(
            *(
                agg_func(F.col(name)).alias(name)
                for name, (agg_func, _) in measures.items()
            )
        )
    )
    return cited_docs.join(per_document, DOCUMENT_ID, "left")


def group_into_families(records: Records) -> DataFrame:
    """Assign each document a family: its connected component in the undirected citation graph."""
    documents, citations, matched_keys = _build_citation_graph(records)
    edges = lookup(
        citations.unionByName(matched_keys),
        _aggregate_key_holders(matched_keys),
        ["key"],
    ).select(DOCUMENT_ID, "holder")
    members = materialize(
        with_component(
            documents.select(DOCUMENT_ID, "recorded_filed"), DOCUMENT_ID, edges
        )
    )
    families = members.groupBy("component").agg(
        F.min(DOCUMENT_ID).alias("family_id"),
        F.count("*").alias("family_size"),
        F.min("recorded_filed").alias("first_recorded"),
        F.max("recorded_filed").alias("last_recorded"),
    )
    return lookup(members, families, ["component"]).drop("component", "recorded_filed")


def trace_to_originals(records: Records) -> DataFrame:
    """Trace each document's citations to the nearest document that cites no other."""
    documents, citations, matched_keys = _build_citation_graph(records)
    holders = _aggregate_key_holders(matched_keys)
    is_shared = F.col("holders") > 1
    # A shared key becomes an intermediate node between the citing and the cited documents.
    citation_edges = lookup(citations, holders, ["key"]).select(
        F.col(DOCUMENT_ID).alias("node"),
        F.when(is_shared, F.col("key")).otherwise(F.col("holder")).alias("target"),
        F.lit(1).alias("steps"),
    )
    shared_key_edges = lookup(matched_keys, holders.filter(is_shared), ["key"]).select(
        "key", DOCUMENT_ID, F.lit(0)
    )
    terminals = find_nearest_terminals(
        citation_edges.filter("node <> target").union(shared_key_edges)
    )
    is_original = F.col("node").isNull()
    return documents.join(
        terminals, F.col(DOCUMENT_ID) == F.col("node"), "left"
    ).select(
        DOCUMENT_ID,
        F.when(is_original, F.col(DOCUMENT_ID))
        .otherwise(F.col("end"))
        .alias("original_id"),
        F.when(is_original, 0).otherwise(F.col("distance")).alias("depth"),
    )


def extract_citations_from_remarks(remarks: DataFrame, records: Records) -> DataFrame:
    """Extract filing numbers from one group's remarks and flag those already in the references."""
    filing_numbers = F.regexp_extract_all("remark_text_line", F.lit(FILING_NUMBER), 0)
    mentions = (
        current_rows(remarks)
        .select(DOCUMENT_ID, F.explode(filing_numbers).alias("crfn"))
        .distinct()
    )
    documents_by_crfn = records.documents().groupBy("crfn")
    targets = documents_by_crfn.agg(
        F.count("*").alias("candidates"),
        F.when(F.count("*") == 1, F.min(DOCUMENT_ID)).alias("target_id"),
    )
    resolved = lookup(mentions, targets, ["crfn"], "left")
    references = records.current().references
    for join_key, reference_col in (
        ("crfn", "reference_by_crfn"),
        ("target_id", "reference_by_doc_id"),
    ):
        existing = references.select(
            DOCUMENT_ID, F.col(reference_col).alias(join_key), reference_col
        ).distinct()
        resolved = resolved.join(existing, [DOCUMENT_ID, join_key], "left")
    return resolved.select(
        DOCUMENT_ID,
        "crfn",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "target_id",
        F.coalesce("reference_by_crfn", "reference_by_doc_id")
        .isNotNull()
        .alias("in_references"),
    )


def _get_citation_methods(records: Records) -> dict[str, dict[str, str]]:
    """Return the citation methods supported by the schema of this group's references."""
    available = set(records.references.columns)
    return {
        method: columns
        for method, columns in CITATION_METHODS.items()
        if available.issuperset(columns.values())
    }


def _key(method: str, columns: list[str]) -> Column:
    """Build a ``method:value`` join key; null if the value is empty or a reel field is below 1."""
    value = F.concat_ws("/", *columns)
    is_valid_sql = (
        " AND ".join(f"{name} > 0" for name in columns) if method == "reel" else "true"
    )
    return F.when(
        F.expr(is_valid_sql) & (value != ""), F.concat(F.lit(f"{method}:"), value)
    )


def _reference_keys(records: Records) -> Column:
    methods = _get_citation_methods(records).items()
    return F.array(
        *(_key(method, list(columns.values())) for method, columns in methods)
    )


def _aggregate_key_holders(document_keys: DataFrame) -> DataFrame:
    """Return each key's document count (``holders``) and minimum document id (``holder``)."""
    return document_keys.groupBy("key").agg(
        F.count("*").alias("holders"), F.min(DOCUMENT_ID).alias("holder")
    )


def _get_cited_and_matched_keys(
    records: Records, citing_docs: DataFrame, cited_docs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the keys cited by ``citing_docs`` and the matching keys of ``cited_docs``."""
    citations = materialize(get_cited_keys(records, citing_docs))
    cited_keys = citations.select("key").distinct()
    return citations, materialize(
        lookup(get_citable_keys(records, cited_docs), cited_keys, ["key"], "left_semi")
    )


def _build_citation_graph(records: Records) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents, the keys they cite, and the documents matching those keys."""
    key_columns = {
        name for columns in _get_citation_methods(records).values() for name in columns
    }
    documents = materialize(
        records.documents().select(*sorted(key_columns), "recorded_filed")
    )
    return documents, *_get_cited_and_matched_keys(
        records, documents.select(DOCUMENT_ID), documents
    )


@job
def resolve_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each real-property cross-reference by document id, filing number or reel location."""
    return resolve_citations(read_records(spark, data_dir))


@job
def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into families, such as a loan with its assignments and its satisfaction."""
    return group_into_families(read_records(spark, data_dir))


@job
def reference_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each document back along its citations to the original instrument."""
    return trace_to_originals(read_records(spark, data_dir))


@job
def remark_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract filing numbers from clerks' remarks to find citations missing from the references."""
    remarks = read_remarks(spark, data_dir).filter(F.col("doc_group") == "real")
    return extract_citations_from_remarks(remarks, read_records(spark, data_dir))
