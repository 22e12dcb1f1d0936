"""Explicit schemas. Export file columns are mapped by position; schemas are never inferred.

Non-nullable fields are required columns. Spark does not enforce nullability when reading
files, so the loader validates it for each line.
"""

from functools import partial

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DOCUMENT_ID = "document_id"
VERSION_COLUMN = "good_through_date"
LOT_KEYS = ["borough", "block", "lot"]
TAX_LOT_KEYS = ["borocode", "block", "lot"]

RECORD_GROUPS = ("real", "personal")
DOCUMENT_TABLES = ("master", "legals", "parties", "references", "remarks")


def _build_fields(
    kind: DataType, *names: str, required: bool = False
) -> list[StructField]:
    return [StructField(name, kind, nullable=not required) for name in names]


_string_fields = partial(_build_fields, StringType())
_long_fields = partial(_build_fields, LongType())
_double_fields = partial(_build_fields, DoubleType())
_timestamp_fields = partial(_build_fields, TimestampNTZType())


def _table(*field_groups: list[StructField]) -> StructType:
    return StructType([field for group in field_groups for field in group])


def _build_document_schema(*field_groups: list[StructField]) -> StructType:
    leading_fields = _string_fields(DOCUMENT_ID, "record_type", required=True)
    return _table(
        leading_fields, *field_groups, _timestamp_fields(VERSION_COLUMN, required=True)
    )


# Column names, types and order of the publisher's document exports.
REAL_MASTER = _build_document_schema(
    _string_fields("crfn"),
    _long_fields("borough", required=True),
    _string_fields("doc_type", required=True),
    _timestamp_fields("doc_date"),
    _double_fields("doc_amount"),
    _timestamp_fields("recorded_filed", required=True),
    _timestamp_fields("modified_date"),
    _long_fields("reel_year", "reel_nbr", "reel_pg"),
    _double_fields("percent_transferred"),
)
PERSONAL_MASTER = _build_document_schema(
    _long_fields("crfn"),
    _long_fields("borough", required=True),
    _string_fields("doc_type", required=True),
    _double_fields("doc_amount"),
    _timestamp_fields("recorded_filed", required=True),
    _string_fields("collateral", "slid_num"),
    _timestamp_fields("assessment_date"),
    _string_fields("rptt_num"),
    _timestamp_fields("modified_date"),
    _long_fields("reel_year", "reel_nbr", "reel_pg"),
    _string_fields("file_number"),
)
LEGALS = _build_document_schema(
    _long_fields("borough", "block", "lot", required=True),
    _string_fields(
        "easement", "partial_lot", "air_rights", "subterranean_rights", required=True
    ),
    _string_fields("property_type", "street_number", "street_name", "unit"),
)
PARTIES = _build_document_schema(
    _long_fields("party_type", required=True),
    _string_fields("name", "address_1", "address_2", "country", "city", "state", "zip"),
)
REAL_REFERENCES = _build_document_schema(
    _string_fields("reference_by_crfn", "reference_by_doc_id"),
    _long_fields("reference_by_reel_year", "reference_by_reel_borough"),
    _long_fields("reference_by_reel_nbr", "reference_by_reel_page"),
)
PERSONAL_REFERENCES = _build_document_schema(
    _string_fields("reference_by_crfn", "reference_by_doc_id", "reference_by_file_nbr"),
)
REMARKS = _build_document_schema(
    _string_fields("remark_line_nbr", required=True), _string_fields("remark_text_line")
)

# Column names of the publisher's five code lookup tables.
CODE_TABLES = {
    "document_control": _table(
        _string_fields(
            "record_type", "doc_type", "doc_type_description", "class_code_description"
        ),
        _string_fields("party1_type", "party2_type", "party3_type"),
    ),
    "property_types": _table(
        _string_fields("record_type", "property_type", "description")
    ),
    "ucc_collateral": _table(
        _string_fields("record_type", "ucc_collateral_code", "description")
    ),
    "states": _table(_string_fields("record_type", "state_code", "description")),
    "country": _table(_string_fields("record_type", "country_code", "description")),
}

# Schemas of the fifteen files in a full export, keyed by landing file name.
EXPORT_FILES = {
    "real/master.csv": REAL_MASTER,
    "real/legals.csv": LEGALS,
    "real/parties.csv": PARTIES,
    "real/references.csv": REAL_REFERENCES,
    "real/remarks.csv": REMARKS,
    "personal/master.csv": PERSONAL_MASTER,
    "personal/legals.csv": LEGALS,
    "personal/parties.csv": PARTIES,
    "personal/references.csv": PERSONAL_REFERENCES,
    "personal/remarks.csv": REMARKS,
    **{f"code/{name}.csv": schema for name, schema in CODE_TABLES.items()},
}

# Column names, types and order of the tax roll, from release 13v1 on.
TAX_LOTS = _table(
    _string_fields("borough", required=True),
    _long_fields("block", "lot", required=True),
    _long_fields("cd"),
    _double_fields("ct2010"),
    _long_fields("cb2010", "schooldist", "council", "zipcode"),
    _string_fields("firecomp"),
    _long_fields("policeprct"),
    _string_fields(
        "address",
        "zonedist1",
        "zonedist2",
        "zonedist3",
        "zonedist4",
        "overlay1",
        "overlay2",
    ),
    _string_fields(
        "spdist1",
        "spdist2",
        "ltdheight",
        "allzoning1",
        "allzoning2",
        "splitzone",
        "bldgclass",
    ),
    _long_fields("landuse", "easements"),
    _string_fields("ownertype", "ownername"),
    _long_fields(
        "lotarea",
        "bldgarea",
        "comarea",
        "resarea",
        "officearea",
        "retailarea",
        "garagearea",
    ),
    _long_fields("strgearea", "factryarea", "otherarea", "areasource", "numbldgs"),
    _double_fields("numfloors"),
    _long_fields("unitsres", "unitstotal"),
    _double_fields("lotfront", "lotdepth"),
    _string_fields("bldgfront"),
    _double_fields("bldgdepth"),
    _string_fields("ext"),
    _long_fields("proxcode"),
    _string_fields("irrlotcode"),
    _long_fields("lottype", "bsmtcode"),
    _double_fields("assessland", "assesstot", "exemptland", "exempttot"),
    _long_fields("yearbuilt"),
    _string_fields("builtcode"),
    _long_fields("yearalter1", "yearalter2"),
    _string_fields("histdist", "landmark"),
    _double_fields("builtfar", "residfar", "commfar", "facilfar"),
    _long_fields("borocode"),
    _double_fields("bbl"),
    _long_fields("condono", "tract2010", "xcoord", "ycoord"),
    _string_fields("zonemap", "zmcode", "sanborn"),
    _long_fields("taxmap"),
    _string_fields("edesignum"),
    _double_fields("appbbl"),
    _string_fields("appdate"),
    _long_fields("plutomapid"),
    _string_fields("version"),
    _long_fields("mappluto_f"),
    _double_fields("shape_leng", "shape_area"),
)
# Columns present only in older releases of the tax roll.
RETIRED_TAX_LOT_COLUMNS = _table(
    _double_fields("ct2000"), _long_fields("cb2000"), _double_fields("maxallwfar")
)

# Fetched files, one row per physical line. Line 1 of a CSV file is its header.
LANDED_LINES = _table(
    _string_fields("file_name", required=True),
    _build_fields(DateType(), "fetched_on", required=True),
    _long_fields("line_no", required=True),
    _string_fields("line_text", required=True),
)


def table_name(file_name: str) -> str:
    """The table that an export file loads into: ``real_master`` for ``real/master.csv``."""
    return file_name.removesuffix(".csv").replace("/", "_")
