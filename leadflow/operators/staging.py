"""Staging of raw lead lines: key normalisation, validation, payload cleaning.

Every operator here is a narrow projection over the lead lines except the
file-level ones (offered files, ledger checks), which first collapse lines to
one row per file with a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.keys import is_valid_lead, lead_digits, rejection_reason, tax_id_from_digits, unit_from_digits
from leadflow.functions.phones import keep_phone, phone_kind, phone_slots
from leadflow.functions.text import clean_text, normalize_state
from leadflow.schemas import PHONE_COLUMNS
from leadflow.operators.ordinal import with_ordinal
from leadflow.session import stored

RAW_TAX_ID_KEEP = 50  # characters of the raw tax id kept on a staged row

# Cleaned payload widths: name and street 255, city 100, postcode 20.
TEXT_WIDTHS = {"name": 255, "street": 255, "city": 100, "postcode": 20}


def with_lead_keys(lines: DataFrame) -> DataFrame:
    """Add ``tax_key``, ``unit_key`` and ``valid`` to raw lead lines.

    The digit strings behind the keys come out of a one-row generator, so each
    regular expression runs once per line: a filter on the keys stays above the
    generator, whereas in a plain projection the optimizer would push it below
    and re-evaluate the expressions once per reference (about five times
    slower). Filters on the raw columns, such as ``file``, still reach the scan.
    """
    d = F.struct(lead_digits("raw_tax_id").alias("_td"), lead_digits("raw_unit_no").alias("_ud"))
    k = lines.select("*", F.inline(F.array(d)))
    k = k.withColumn("tax_key", tax_id_from_digits("raw_tax_id", "_td")).withColumn("unit_key", unit_from_digits("_ud"))
    return k.drop("_td", "_ud").withColumn("valid", is_valid_lead("tax_key", "unit_key"))


def keyed(lines: DataFrame) -> DataFrame:
    """Lines with keys: staged rows already carry them (``status`` holds validity)."""
    cols = set(lines.columns)
    if {"tax_key", "unit_key", "valid"} <= cols:
        return lines
    if {"tax_key", "unit_key", "status"} <= cols:
        return lines.withColumn("valid", F.col("status") == "valid")
    return with_lead_keys(lines)


def normalize_lead_keys(lines: DataFrame) -> DataFrame:
    k = with_lead_keys(lines)
    return k.select("file", "row_idx", "tax_key", "unit_key")


def validate_rows(lines: DataFrame) -> DataFrame:
    """Every line with its keys, ``valid``/``invalid`` status and single reason."""
    k = with_lead_keys(lines)
    return k.select(
        "file",
        "row_idx",
        F.substring("raw_tax_id", 1, RAW_TAX_ID_KEEP).alias("raw_tax_id"),
        "tax_key",
        "unit_key",
        F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("invalid")).alias("status"),
        rejection_reason("tax_key", "unit_key").alias("reason"),
    )


def rejected_rows(lines: DataFrame) -> DataFrame:
    """The reject set: invalid lines with the whole raw tax id and the reason."""
    k = with_lead_keys(lines)
    return k.where(~F.col("valid")).select(
        "file", "row_idx", "raw_tax_id", rejection_reason("tax_key", "unit_key").alias("reason")
    )


def cleaned_columns(names: list[str]) -> list:
    """Cleaned name and address cells, in the stored form, for the given columns."""
    out = []
    for n in names:
        out.append((normalize_state(n) if n == "state" else clean_text(n, TEXT_WIDTHS[n])).alias(n))
    return out


def cleaned_payload_columns() -> list:
    return cleaned_columns(["name", "street", "city", "state", "postcode"])


def staged_payload(lines: DataFrame) -> DataFrame:
    """Staged rows as written: keys, status, reason, raw tax id cut to 50, the
    cleaned name and address, and the raw phone cells (for the load)."""
    k = with_lead_keys(lines)
    phones = [F.col(c) if c in lines.columns else F.lit(None).cast("string").alias(c) for c in PHONE_COLUMNS]
    return k.select(
        "file",
        "row_idx",
        F.substring("raw_tax_id", 1, RAW_TAX_ID_KEEP).alias("raw_tax_id"),
        "tax_key",
        "unit_key",
        F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("invalid")).alias("status"),
        rejection_reason("tax_key", "unit_key").alias("reason"),
        *cleaned_payload_columns(),
        *phones,
    )


def clean_payload(lines: DataFrame) -> DataFrame:
    """Valid lines with name and address cells in their stored form."""
    k = with_lead_keys(lines)
    return k.where("valid").select("file", "row_idx", *cleaned_payload_columns())


def lead_phones(lines: DataFrame) -> DataFrame:
    """One row per kept phone slot of every line: number and mobile/landline kind."""
    slots = lines.select("file", "row_idx", F.inline(phone_slots(set(lines.columns))))
    kept = slots.where(keep_phone(F.col("text")))
    return kept.select(
        "file",
        "row_idx",
        F.col("slot").cast("int").alias("slot"),
        F.col("text").cast("bigint").alias("number"),
        phone_kind(F.col("text")).alias("kind"),
    )


def offered_files(lines: DataFrame) -> DataFrame:
    """Distinct files with their line count and 1-based position in name order."""
    per_file = lines.groupBy("file").agg(F.count(F.lit(1)).alias("n_lines"))
    return with_ordinal(per_file, [F.col("file")], "file_pos").select("file", "file_pos", "n_lines")


def _ledger_by_file(imports: DataFrame) -> DataFrame:
    return imports.groupBy(F.col("filename").alias("file")).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(~F.col("status").eqNullSafe("processing")).alias("n_done"),
    )


def new_files(files: DataFrame, imports: DataFrame) -> DataFrame:
    """Offered files staging must take: unrecorded, or recorded only as stuck.

    ``files`` has a ``file`` column of distinct paths. ``stuck`` is true when
    every ledger row of the file is still ``processing``.
    """
    ledger = _ledger_by_file(imports)
    return (
        files.join(ledger, "file", "left")
        .where(F.coalesce(F.col("n_done"), F.lit(0)) == 0)
        .select("file", (F.coalesce(F.col("n_entries"), F.lit(0)) > 0).alias("stuck"))
    )


def stuck_imports(files: DataFrame, imports: DataFrame) -> DataFrame:
    """Ledger rows of offered files stuck in ``processing`` that must be dropped."""
    stuck = new_files(files, imports).where("stuck").select(F.col("file").alias("filename"))
    return (
        imports.where(F.col("status") == "processing")
        .join(stuck, "filename", "left_semi")
        .select(F.col("id").alias("import_id"), "filename", "started_at")
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """A content key per file: equal keys mean equal cells at equal line positions.

    Each line's SHA-256 covers its position and every cell by name, null apart from
    blank. A file's key holds its line count and the sums of four 60-bit parts of
    those hashes: they are partially aggregated, so no file is read whole by one task.
    """
    cells = F.to_json(F.struct(*sorted(c for c in lines.columns if c != "file")))
    hashed = lines.select("file", F.sha2(cells, 256).alias("_h"))
    parts = [F.sum(F.conv(F.substring("_h", 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)")).cast("string") for i in range(4)]
    per_file = hashed.groupBy("file").agg(F.count(F.lit(1)).alias("n_lines"), F.concat_ws(":", *parts).alias("_sums"))
    return per_file.select("file", "n_lines", F.sha2(F.concat_ws(":", "n_lines", "_sums"), 256).alias("content_key"))


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Every file with its line count and the first file by name with equal content.

    ``duplicate_of`` is null for that first file itself, so that the files without
    it hold each content once.
    """
    keys = stored(file_fingerprints(lines), "fingerprints")
    firsts = keys.groupBy("content_key").agg(F.min("file").alias("_first"))
    return keys.join(firsts, "content_key").select("file", "n_lines", F.when(F.col("_first") != F.col("file"), F.col("_first")).alias("duplicate_of"))


def distinct_files(lines: DataFrame) -> DataFrame:
    return lines.select("file").distinct()


def lines_to_stage(lines: DataFrame, imports: DataFrame) -> DataFrame:
    """Raw lines of the files that staging takes (new or stuck ones)."""
    take = new_files(distinct_files(lines), imports).select("file")
    return lines.join(take, "file", "left_semi")


def staged_rows(lines: DataFrame, imports: DataFrame) -> DataFrame:
    """Validated lines of every file not yet in the ledger."""
    return validate_rows(lines_to_stage(lines, imports))


def import_ledger(lines: DataFrame) -> DataFrame:
    """Total, valid and invalid lines per file."""
    k = keyed(lines)
    return k.groupBy("file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("valid").alias("rows_valid"),
        F.count_if(~F.col("valid")).alias("rows_invalid"),
    )
