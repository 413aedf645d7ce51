"""Explicit schemas of the stored tables and the lead/answer inputs.

Tables are always read with these schemas, never inferred, so that a folder
written by another tool or an older run binds to the same types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def schema_of(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


S, L, I, B, TS, D = StringType(), LongType(), IntegerType(), BooleanType(), TimestampNTZType(), DateType()

PHONE_COLUMNS = [c for i in range(1, 8) for c in (f"area{i}", f"phone{i}")]

LEAD_ROWS = schema_of(
    ("file", S),
    ("row_idx", L),
    ("raw_tax_id", S),
    ("raw_unit_no", S),
    ("name", S),
    ("city", S),
    ("state", S),
    ("street", S),
    ("postcode", S),
    *[(c, S) for c in PHONE_COLUMNS],
)

IMPORTS = schema_of(
    ("id", L),
    ("filename", S),
    ("target", S),
    ("status", S),
    ("imported_by", S),
    ("created_at", TS),
    ("started_at", TS),
    ("finished_at", TS),
)

CUSTOMERS = schema_of(("id", L), ("tax_id", S), ("name", S), ("birth_date", D), ("created_at", TS), ("updated_at", TS))

UNITS = schema_of(("id", L), ("customer_id", L), ("unit_no", S), ("enabled", B), ("created_at", TS))

TASKS = schema_of(
    ("id", L),
    ("customer_id", L),
    ("unit_id", L),
    ("response_id", I),
    ("partner_no", S),
    ("status", S),
    ("extracted", B),
    ("created_at", TS),
    ("updated_at", TS),
    ("extracted_at", TS),
)

PHONES = schema_of(("id", L), ("customer_id", L), ("number", L), ("kind", S), ("created_at", TS))

ADDRESSES = schema_of(
    ("id", L),
    ("customer_id", L),
    ("unit_id", L),
    ("street", S),
    ("city", S),
    ("state", S),
    ("postcode", S),
    ("created_at", TS),
)

MANIFEST_RECORD = schema_of(("task_id", L), ("tax_id", S), ("unit_no", S), ("status", S))

MANIFESTS = schema_of(
    ("batch", S),
    ("generated_at", S),
    ("total", L),
    ("dry_run", B),
    ("records", ArrayType(MANIFEST_RECORD, True)),
)

ANSWERS = schema_of(
    ("file", S),
    ("row_idx", L),
    ("tax_id", S),
    ("unit_no", S),
    ("partner_no", S),
    ("flag", S),
    ("error", S),
)

SCREEN_CAPTURES = schema_of(("batch", S), ("tax_id", S), ("unit_no", S), ("cell3", S), ("cell4", S))

CUSTOMER_ORIGIN = schema_of(("customer_id", L), ("supplier", S))

RESPONSES = schema_of(("id", I), ("message", S), ("status", S))

# What the portal shows at present, one row per pair.
PORTAL_RECORDS = schema_of(("tax_id", S), ("unit_no", S), ("cell3", S), ("cell4", S))

# Lines of earlier imports with the time they were loaded.
STAGED_HISTORY = schema_of(
    ("id", L), ("import_id", L), ("row_idx", L), ("tax_key", S), ("unit_key", S), ("status", S), ("reason", S), ("processed_at", TS)
)

# Ledger rows written by the staging job (the imported-file ledger plus counts).
LEDGER = schema_of(
    ("id", L),
    ("filename", S),
    ("target", S),
    ("status", S),
    ("imported_by", S),
    ("created_at", TS),
    ("started_at", TS),
    ("finished_at", TS),
    ("total_rows", L),
    ("rows_valid", L),
    ("rows_failed", L),
    ("rows_loaded", L),
    ("content_key", S),
)

DAILY_AGG = schema_of(
    ("day", D),
    ("status", S),
    ("message", S),
    ("response_status", S),
    ("n", L),
)

FILE_AGG = schema_of(
    ("import_id", L),
    ("file", S),
    ("load_date", D),
    ("rows_in_file", L),
    ("tax_ids", L),
    ("pairs", L),
    ("processed", L),
    ("active", L),
    ("inactive", L),
)

COVERAGE_AGG = schema_of(
    ("import_id", L),
    ("file", S),
    ("load_date", D),
    ("pairs", L),
    ("processed", L),
    ("pct_coverage", DecimalType(18, 2)),
)

TABLES: dict[str, StructType] = {
    "lead_rows": LEAD_ROWS,
    "imports": IMPORTS,
    "customers": CUSTOMERS,
    "units": UNITS,
    "tasks": TASKS,
    "phones": PHONES,
    "addresses": ADDRESSES,
    "manifests": MANIFESTS,
    "answers": ANSWERS,
    "screen_captures": SCREEN_CAPTURES,
    "customer_origin": CUSTOMER_ORIGIN,
    "responses": RESPONSES,
    "portal_records": PORTAL_RECORDS,
    "staged_rows": STAGED_HISTORY,
    "daily_agg": DAILY_AGG,
    "file_agg": FILE_AGG,
    "coverage_agg": COVERAGE_AGG,
}

# Staged lead lines as written by the staging job: keys, validation and the
# cleaned payload, with the raw phone cells kept for the load.
STAGED_ROWS = schema_of(
    ("import_id", L),
    ("file", S),
    ("row_idx", L),
    ("raw_tax_id", S),
    ("tax_key", S),
    ("unit_key", S),
    ("status", S),
    ("reason", S),
    ("name", S),
    ("street", S),
    ("city", S),
    ("state", S),
    ("postcode", S),
    *[(c, S) for c in PHONE_COLUMNS],
)

# One row per loaded import: when its valid staged lines were loaded.
LOAD_MARKS = schema_of(("import_id", L), ("processed_at", TS), ("rows_loaded", L))

# One row per completed import: its valid lines, distinct tax ids and distinct pairs.
IMPORT_COUNTS = schema_of(("import_id", L), ("file", S), ("rows_valid", L), ("tax_ids", L), ("pairs", L))

# Finished tasks also name the claim that they answer.
FINISHED_TASKS = schema_of(*[(f.name, f.dataType) for f in TASKS.fields], ("answered_task", L), ("claimed_at", TS))

ARCHIVED_ANSWERS = schema_of(*[(f.name, f.dataType) for f in ANSWERS.fields], ("batch", S), ("stamp", S))
ARCHIVED_MANIFESTS = schema_of(*[(f.name, f.dataType) for f in MANIFESTS.fields], ("stamp", S))

STORE_TABLES: dict[str, StructType] = {
    **{k: v for k, v in TABLES.items() if k not in ("tasks", "imports", "lead_rows", "portal_records")},
    "imports": LEDGER,
    "tasks_open": TASKS,
    "tasks_done": FINISHED_TASKS,
    "staged_rows": STAGED_ROWS,
    "load_marks": LOAD_MARKS,
    "import_counts": IMPORT_COUNTS,
    "archived_answers": ARCHIVED_ANSWERS,
    "archived_manifests": ARCHIVED_MANIFESTS,
}

# Tables the store writes partitioned, with their partition columns.
STORE_PARTITIONS: dict[str, list[str]] = {"staged_rows": ["import_id"], "archived_answers": ["stamp"], "archived_manifests": ["stamp"]}
