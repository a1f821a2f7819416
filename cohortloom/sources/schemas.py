"""Schema definitions and validation for all input tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame


class SchemaError(ValueError):
    """Raised when an input table's columns or types do not match its declared schema."""


def _build_domain_schema(**columns: str) -> dict[str, str]:
    """Combine domain-specific columns with the columns common to all domains.

    ``rec_id`` numbers records in file order and is the tie-breaker; rows with the same
    ``rec_id`` are duplicates.
    """
    return {
        "rec_id": "bigint",
        "usubjid": "string",
        **columns,
        "entered_at": "timestamp_ntz",
    }


DOMAINS = {
    "demographics": _build_domain_schema(
        studyid="string",
        rfstdtc="date",
        age="double",
        ageu="string",
        sex="string",
        ethnic="string",
        country="string",
    ),
    "microbiology": _build_domain_schema(
        mbtstdtl="string", mbtestcd="string", mbstresc="string"
    ),
    "reproductive": _build_domain_schema(rptestcd="string", rpstresc="string"),
    "vital_signs": _build_domain_schema(
        vstestcd="string",
        vscat="string",
        vsstresn="string",
        vsstresu="string",
        vso2src="string",
        vsdy="double",
    ),
    "lab_results": _build_domain_schema(
        lbdy="double", lbtestcd="string", lbcat="string", lborres="string"
    ),
    "dispositions": _build_domain_schema(
        dsterm="string",
        dscdstdy="string",
        dsdecod="string",
        dsdy="double",
        dsstdy="double",
        dsmodify="string",
    ),
    "encounters": _build_domain_schema(
        hoterm="string",
        hodecod="string",
        hooccur="string",
        hody="double",
        hostdy="double",
        hoendy="double",
        hodur="string",
        hocdstdy="string",
    ),
    "symptom_history": _build_domain_schema(
        studyid="string",
        saterm="string",
        sacat="string",
        samodify="string",
        sapresp="string",
        saoccur="string",
        sady="double",
        sastdy="double",
        sadur="string",
        satpt="string",
    ),
    "interventions": _build_domain_schema(
        studyid="string",
        intrt="string",
        inpresp="string",
        inevintx="string",
        inoccur="string",
        incat="string",
        inmodify="string",
        indur="string",
        instdy="double",
        incdstdy="string",
        inendy="double",
        indy="double",
        inindc="string",
    ),
}

LOOKUPS = {
    "country_names": {"alpha_3": "string", "name": "string", "common_name": "string"},
    "country_indicators": {"iso3c": "string", "income": "string", "region": "string"},
    "term_rules": {
        "rule_id": "bigint",
        "vocabulary": "string",
        "pass_no": "int",
        "tested": "string",
        "match_kind": "string",
        "pattern": "string",
        "label": "string",
    },
}

# Terms copied from ward charts. They are recoded like domain terms but feed no subject table.
CHARTS = {
    "chart_terms": _build_domain_schema(
        vocabulary="string", category="string", term="string"
    )
}

SCHEMAS = {**DOMAINS, **LOOKUPS, **CHARTS}

# Alternative types that other writers use for the same values. Casts are either lossless or fail.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "timestamp_ntz": {"timestamp"},
}


def ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())


def require_columns(table: str, actual_columns: Collection[str], source: str) -> None:
    """Raise ``SchemaError``, naming the extract and columns, if any declared column is missing."""
    missing = [column for column in SCHEMAS[table] if column not in actual_columns]
    if missing:
        raise SchemaError(
            f"the {table} extract at {source} lacks column {', '.join(missing)}"
        )


def require_types(table: str, actual_types: Mapping[str, str], source: str) -> None:
    """Raise ``SchemaError`` if any declared column is missing or has an incompatible type."""
    require_columns(table, actual_types, source)
    mismatches = [
        f"{column} is {actual_types[column]} instead of {dtype}"
        for column, dtype in SCHEMAS[table].items()
        if actual_types[column] != dtype
        and actual_types[column] not in _COMPATIBLE_TYPES.get(dtype, ())
    ]
    if mismatches:
        raise SchemaError(
            f"in the {table} extract at {source}, {'; '.join(mismatches)}"
        )


def conform_to_schema(df: DataFrame, table: str, source: str) -> DataFrame:
    """Validate a typed DataFrame's schema, then select and cast the declared columns."""
    require_types(table, {column.lower(): dtype for column, dtype in df.dtypes}, source)
    return df.toDF(*(column.lower() for column in df.columns)).selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in SCHEMAS[table].items()
        )
    )
