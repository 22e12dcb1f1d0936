"""The document tables of one record group and the common views that most jobs build on."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmill.functions.text import is_non_empty
from deedmill.operators.skew import lookup
from deedmill.operators.versions import (
    current_rows,
    get_current_rows_for_documents,
    get_latest_row_per_document,
)
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS, VERSION_COLUMN
from deedmill.sources.scratch import materialize

# Document type codes of the real-property group.
DEEDS = ("DEED", "DEEDO")
MORTGAGE = "MTGE"
ASSIGNMENT = "ASST"
SATISFACTION = "SATF"

# Document type codes of the personal-property group.
FINANCING_STATEMENT = "FINS"
CONTINUATION = "FINC"
AMENDMENT = "FINA"
TERMINATION = "FINT"
TAX_LIEN = "TAXL"
LIEN_RELEASE = "TAXR"

# Party roles: grantor (seller, borrower, assignor, debtor) and grantee (buyer, lender).
GRANTOR = 1
GRANTEE = 2


@dataclass(frozen=True)
class Records:
    """Documents with their lots (legals), parties and cross-references.

    The tables contain every delivered version, unless ``is_current`` indicates that superseded
    rows have been removed. Each table is versioned independently, so the document id is the only
    join key.
    """

    master: DataFrame
    legals: DataFrame
    parties: DataFrame
    references: DataFrame
    is_current: bool = False

    @property
    def children(self) -> dict[str, DataFrame]:
        return {
            "legals": self.legals,
            "parties": self.parties,
            "references": self.references,
        }

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {"master": self.master, **self.children}

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Records:
        """Apply the same transformation to all four tables."""
        return replace(self, **{name: func(df) for name, df in self.tables.items()})

    def current(self) -> Records:
        """Return the tables without superseded versions; see ``current_rows``."""
        if self.is_current:
            return self
        return replace(self.transform(current_rows), is_current=True)

    def only(self, documents: DataFrame, *, is_materialized: bool = False) -> Records:
        """Filter every table to the document ids in ``documents``, keeping all versions.

        The ids are materialized so a small set can be broadcast to filter tables before a shuffle.
        Set ``is_materialized`` if ``documents`` is already a materialized set of ids.
        """
        ids = documents.select(DOCUMENT_ID)
        if not is_materialized:
            ids = materialize(ids.distinct())
        return self.transform(lambda df: df.join(ids, DOCUMENT_ID, "left_semi"))

    def documents(self, *doc_types: str) -> DataFrame:
        """Return the latest master row per document, optionally filtered by ``doc_types``."""
        type_filter = F.col("doc_type").isin(*doc_types) if doc_types else F.lit(True)
        if self.is_current:
            return get_latest_row_per_document(self.master.filter(type_filter))
        # A correction can change the type, so select the latest version before filtering.
        return get_latest_row_per_document(self.master).filter(type_filter)

    def legals_of(self, documents: DataFrame) -> DataFrame:
        """Join ``documents`` to their current lot rows."""
        return self._rows_of(self.legals, documents)

    def references_of(self, documents: DataFrame) -> DataFrame:
        """Join ``documents`` to their current reference rows."""
        return self._rows_of(self.references, documents)

    def parties_of(self, documents: DataFrame, *roles: int) -> DataFrame:
        """Join ``documents`` to their current party rows, optionally filtered by ``roles``."""
        parties = self._rows_of(self.parties, documents)
        return parties.filter(F.col("party_type").isin(*roles)) if roles else parties

    def lots_of(self, documents: DataFrame) -> DataFrame:
        """Return each row of ``documents`` once per distinct lot it currently covers."""
        return (
            self.legals_of(documents).select(*documents.columns, *LOT_KEYS).distinct()
        )

    def names_of(self, documents: DataFrame, role: int) -> DataFrame:
        """Return each row of ``documents`` once per distinct non-empty party name in ``role``."""
        named_parties = self.parties_of(documents, role).filter(is_non_empty("name"))
        return named_parties.select(*documents.columns, "name").distinct()

    def buyers(self) -> DataFrame:
        """Return the current grantee rows of all deeds, with the recording date."""
        return self.parties_of(
            self.documents(*DEEDS).select(DOCUMENT_ID, "recorded_filed"), GRANTEE
        )

    def _rows_of(self, child_df: DataFrame, documents: DataFrame) -> DataFrame:
        if self.is_current:
            return lookup(child_df.drop(VERSION_COLUMN), documents, [DOCUMENT_ID])
        return get_current_rows_for_documents(child_df, documents)
