"""Delimited lead and result files, batch exports and manifests.

Files are read with an explicit all-string schema, never inferred. Their headers may
differ: each line is joined with the header of its own file, so one plan reads any
number of layouts and no header passes through the driver. Each line
gets its 0-based position in its file without a window over the whole file:
within one scan split, ``monotonically_increasing_id`` follows line order, so
the position is the line's offset inside its split plus the number of lines in
the file's earlier splits. Only one row per split is aggregated to get those
offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from leadflow.schemas import LEAD_ROWS, MANIFEST_RECORD, MANIFESTS
from leadflow.sources import fs

# Header names of lead files and the column each one feeds.
LEAD_HEADER_ALIASES = {
    "CPF/CNPJ": "raw_tax_id",
    "Unidade (consumidora)": "raw_unit_no",
    "Nome": "name",
    "Cidade": "city",
    "Estado": "state",
    "End Logradouro": "street",
    "CEP": "postcode",
    **{f"DDD{i}": f"area{i}" for i in range(1, 8)},
    **{f"Telefone {i}": f"phone{i}" for i in range(1, 8)},
}
LEAD_REQUIRED = ("raw_tax_id", "raw_unit_no")

# Header of the robot's result files and the column each one feeds (either case).
RESULT_COLUMNS = {"CPF": "tax_id", "UC": "unit_no", "PN": "partner_no", "ATIVO": "flag", "ERRO": "error"}
RESULT_HEADER_ALIASES = {**RESULT_COLUMNS, **{k.lower(): v for k, v in RESULT_COLUMNS.items()}}
RESULT_REQUIRED = ("tax_id", "unit_no")
RESULT_DEFAULTS = ("partner_no", "flag", "error")  # missing columns read as ''

BATCH_HEADER = ("CPF", "UC")

# Cell texts read as missing in lead files: the tokens pandas' CSV reader treats
# as missing by default, which lead files were always read with.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
OVERFLOW = "_overflow"
MOST_COLUMNS = 64
"""Cells of a line that are read; a file with more columns is refused."""

# Keys of manifest files and of their records, and the column that each one feeds.
MANIFEST_KEYS = {"gerado_em": "generated_at", "total": "total", "dry_run": "dry_run", "registros": "records"}
RECORD_KEYS = {"macro_id": "task_id", "cpf": "tax_id", "uc": "unit_no", "status_atual": "status"}

# Lines appended to a result file lie beside it, in a folder that sorts after the lines before.
APPENDED = "~"


def file_headers(lines: DataFrame, aliases: dict[str, str], sep: str = ";") -> DataFrame:
    """For each file of the text ``lines`` its number of columns and the place of each column that ``aliases`` names.

    Header cells are stripped, a byte-order mark included. Places count from 0 and are
    null for columns that a file lacks.
    """
    tagged = lines.where(F.col("_metadata.file_block_start") == 0).select(
        F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("at"), "value"
    )
    first = tagged.groupBy("path").agg(F.min("at").alias("at"))
    header = tagged.join(F.broadcast(first), ["path", "at"])  # one row per file, like the file listing itself
    known = F.create_map(*(F.lit(text) for pair in aliases.items() for text in pair))
    cells = F.transform(F.split("value", sep), lambda cell: known[F.regexp_replace(cell, r"^[\s\ufeff]+|\s+$", "")])
    header = header.select("path", cells.alias("names"))
    places = [F.nullif(F.array_position("names", name) - 1, F.lit(-1)).cast("int").alias(name) for name in dict.fromkeys(aliases.values())]
    return header.select("path", F.size("names").alias("width"), F.struct(*places).alias("places"))


def with_line_index(
    df: DataFrame, file_col: str = "file", path_col: str | None = None, block_col: str | None = None
) -> DataFrame:
    """Add ``row_idx``, each line's 0-based position within its (logical) file.

    A logical file may be a folder of part files written by Spark; its splits
    are ordered by part path, then by their start offset. The physical path and
    split start come from the file metadata, or from ``path_col`` and
    ``block_col`` when a stream carried them along.
    """
    path = F.col(path_col) if path_col else F.col("_metadata.file_path")
    block = F.col(block_col) if block_col else F.col("_metadata.file_block_start")
    split = F.struct(path.alias("p"), block.alias("b"))
    tagged = df.withColumn("_split", split).withColumn("_mid", F.monotonically_increasing_id())
    splits = tagged.groupBy(file_col, "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(file_col).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(file_col, "_split", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # one row per scan split: a small side, whatever the number of lines
    return (
        tagged.join(F.broadcast(offsets), [file_col, "_split"])
        .withColumn("row_idx", (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint"))
        .drop("_split", "_mid", "_first", "_offset")
    )


def delimited_schema(header: list[str], aliases: dict[str, str]) -> StructType:
    """All-string schema binding header cells to column names, plus an overflow column."""
    names = [aliases.get(h, f"_extra{i}") for i, h in enumerate(header)]
    return StructType([StructField(n, StringType(), True) for n in names] + [StructField(OVERFLOW, StringType(), True)])


def relative_file(path_col, base: str | None):
    """Logical file name, made relative to ``base``, without the names of part files and of what was appended."""
    file = F.regexp_replace(path_col, f"({APPENDED}[0-9]+[.]csv)?(/part-[^/]*)?$", "")
    if base:
        file = F.regexp_replace(file, "^(file:)?" + base.rstrip("/").removeprefix("file:") + "/", "")
    return file


def lead_layout(df: DataFrame, null_tokens: tuple[str, ...] = ()) -> list:
    """Columns of the ``lead_rows`` layout from conformed cells (missing ones null)."""
    cells = []
    for c in LEAD_ROWS.names:
        if c not in df.columns:
            cells.append(F.lit(None).cast("string").alias(c))
        elif c in ("file", "row_idx") or not null_tokens:
            cells.append(F.col(c))
        else:
            cells.append(F.when(~F.col(c).isin(*null_tokens), F.col(c)).alias(c))
    return cells


def read_delimited(
    spark: SparkSession,
    path: str,
    aliases: dict[str, str],
    required: tuple[str, ...],
    relative_to: str | None = None,
    skip_others: bool = False,
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """All lines of the ``*.csv`` files at ``path`` with their ``file``, ``row_idx`` and the columns that ``aliases`` names.

    Columns bind by header name, and are null where a file lacks them. A file without the
    ``required`` columns is an error, or left out with ``skip_others``. A line with
    more cells than its header is skipped; a shorter one is padded with nulls.
    """
    places = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true", "encoding": encoding}
    headers = file_headers(spark.read.options(**places).text(path), aliases)
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(f"places.{name}").isNotNull()
    if skip_others:
        headers = headers.where(complete)
    else:
        missing = F.raise_error(F.concat(F.lit(f"no column for {' or '.join(required)}: "), "path")).cast("int")
        headers = headers.withColumn("width", F.when(complete, F.col("width")).otherwise(missing))
    too_wide = F.raise_error(F.concat(F.lit(f"more than {MOST_COLUMNS} columns: "), "path")).cast("int")
    headers = headers.withColumn("width", F.when(F.col("width") <= MOST_COLUMNS, F.col("width")).otherwise(too_wide))

    cells = [f"c{i}" for i in range(MOST_COLUMNS + 1)]
    raw = (
        spark.read.schema(StructType([StructField(cell, StringType(), True) for cell in cells]))
        .options(**places)
        .options(sep=";", header="true", enforceSchema="true", mode="PERMISSIVE", nullValue="", multiLine=str(multi_line).lower())
        .csv(path)
        .select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"))
    )
    lines = raw.join(F.broadcast(headers), "path").where(F.get("cells", F.col("width")).isNull())
    columns = [F.get("cells", F.col(f"places.{name}")).alias(name) for name in dict.fromkeys(aliases.values())]
    lines = lines.select(relative_file(F.col("path"), relative_to).alias("file"), *columns, "path", "block")
    return with_line_index(lines, "file", "path", "block").drop("path", "block")


def read_lead_files(
    spark: SparkSession,
    folder: str,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """Lead lines of every ``*.csv`` file in ``folder`` as the ``lead_rows`` layout.

    A file lacking the tax id or installation column is skipped. Missing optional
    columns read as null, and so do cells holding exactly one of ``null_tokens``.
    ``multi_line=True`` accepts line breaks inside quoted cells, at the price of
    reading each file in one task.
    """
    lines = read_delimited(spark, folder, LEAD_HEADER_ALIASES, LEAD_REQUIRED, folder, True, encoding, multi_line)
    return lines.select(*lead_layout(lines, null_tokens))


def read_result_files(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Robot answer lines (``CPF;UC;PN;ATIVO;ERRO``) as the ``answers`` layout.

    ``file`` is the path relative to ``base``, by default the parent of
    ``folder`` (giving ``results/<batch>.csv``); a result file written by Spark
    is a folder of part files and reads as one file, together with what was appended to it.
    So does a folder ``batch=<batch>`` that ``by_batch`` wrote.
    """
    parent = base.rstrip("/") if base else folder.rstrip("/").rsplit("/", 1)[0]
    lines = read_delimited(spark, folder, RESULT_HEADER_ALIASES, RESULT_REQUIRED, parent)
    lines = lines.withColumn("file", F.regexp_replace("file", "batch=([^/]+)$", "$1.csv"))
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in RESULT_DEFAULTS]
    return lines.select("file", "row_idx", *RESULT_REQUIRED, *texts)


def read_batch_file(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """An exported ``CPF;UC`` batch, as the lookup robot reads it (Latin-1 by default).

    Returns ``row_idx``, ``tax_id`` and ``unit_no`` in file order.
    """
    aliases = {BATCH_HEADER[0]: "tax_id", BATCH_HEADER[1]: "unit_no"}
    return read_delimited(spark, path, aliases, ("tax_id", "unit_no"), encoding=encoding).select("row_idx", "tax_id", "unit_no")


def export_batch(batch: DataFrame, path: str) -> None:
    """Write a claimed batch as ``CPF;UC`` with a header, in claim order."""
    rows = batch.orderBy("claim_pos").select(F.col("tax_id").alias(BATCH_HEADER[0]), F.col("unit_no").alias(BATCH_HEADER[1]))
    rows.coalesce(1).write.options(sep=";", header="true").mode("errorifexists").csv(path)


def by_batch(rows: DataFrame, order: str, columns: dict[str, str], path: str) -> None:
    """Write the rows of many batches in one job: ``<path>/batch=<batch>/part-*.csv``, each batch in ``order``."""
    named = [F.col(name).alias(header) for header, name in columns.items()]
    rows = rows.repartition("batch").sortWithinPartitions("batch", order).select("batch", *named)
    rows.write.options(sep=";", header="true", emptyValue="").partitionBy("batch").mode("errorifexists").csv(path)


def manifest_frame(claimed: DataFrame, generated_at: str, dry_run: bool) -> DataFrame:
    """One manifest row for each ``batch``: claim time, total and the records in claim order.

    The records list holds one entry per claimed task, so its size is bounded
    by the claim size.
    """
    record = F.struct("task_id", "tax_id", "unit_no", F.col("status_before").alias("status"))
    records = F.sort_array(F.collect_list(F.struct("claim_pos", record.alias("r"))))
    return claimed.groupBy("batch").agg(
        F.lit(generated_at).alias("generated_at"), F.count(F.lit(1)).alias("total"), F.lit(dry_run).alias("dry_run"), F.transform(records, lambda x: x["r"]).alias("records")
    )


def write_manifests(manifests: DataFrame, path: str) -> None:
    """Write each manifest as indented JSON to ``<path>/batch=<batch>/``, under the keys that lookup robots know."""
    record = F.transform("records", lambda r: F.struct(*(r[name].alias(key) for key, name in RECORD_KEYS.items())))
    keys = [(record if name == "records" else F.col(name)).alias(key) for key, name in MANIFEST_KEYS.items()]
    text = F.to_json(F.struct(*keys), {"pretty": "true", "ignoreNullFields": "false"})
    manifests.select("batch", text.alias("value")).write.partitionBy("batch").mode("errorifexists").text(path)


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Read manifests, each a file of its own, on one line or indented over several.

    Keys are those of ``write_manifests`` or the names of the table's columns. A
    manifest that does not name its batch is called by the folder it lies in.
    """
    record = StructType([*MANIFEST_RECORD.fields, *(StructField(key, MANIFEST_RECORD[name].dataType) for key, name in RECORD_KEYS.items())])
    columns = {f.name: ArrayType(record) if f.name == "records" else f.dataType for f in MANIFESTS.fields}
    schema = StructType([StructField(name, kind) for name, kind in columns.items()])
    for key, name in MANIFEST_KEYS.items():
        if key not in columns:
            schema = schema.add(key, columns[name])
    found = spark.read.schema(schema).option("multiLine", "true").json(path)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+$", 1)
    values = {name: F.coalesce(name, key) for key, name in MANIFEST_KEYS.items()} | {"batch": F.coalesce("batch", folder)}
    values["records"] = F.transform(
        values["records"], lambda r: F.struct(*(F.coalesce(r[name], r[key]).alias(name) for key, name in RECORD_KEYS.items()))
    )
    return found.select(*(values[f.name].alias(f.name) for f in MANIFESTS.fields))


def write_results(answers: DataFrame, path: str, append: bool = False) -> None:
    """Write answer lines in the robot's ``CPF;UC;PN;ATIVO;ERRO`` layout, or ``append`` them to a batch's earlier ones.

    What is appended lies beside the file and is numbered, so that lines read back in
    the order in which they were written, whoever wrote the file itself.
    """
    out = answers.orderBy("row_idx").select(*(F.col(name).alias(header) for header, name in RESULT_COLUMNS.items()))
    if append:
        folder, name = path.rsplit("/", 1)
        earlier = [n for n in fs.list_names(answers.sparkSession, folder) if n == name or n.startswith(f"{name}{APPENDED}")]
        path = f"{path}{APPENDED}{len(earlier):06d}.csv" if earlier else path
    out.coalesce(1).write.options(sep=";", header="true", emptyValue="").mode("errorifexists").csv(path)
