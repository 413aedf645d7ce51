"""Incremental load of staged lead lines into the stored tables.

Each ``new_*`` operator returns only unseen keys, as an anti-join of the
incoming keys against the stored ones. Incoming keys are always reduced with a
partial aggregation first, so a hot key (the placeholder tax id owns a large
share of all lines) collapses to one row per map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.phones import keep_phone, phone_kind, phone_slots
from leadflow.operators.ordinal import numbered_after
from leadflow.operators.scalars import highest
from leadflow.operators.staging import cleaned_columns, keyed, with_lead_keys
from leadflow.schemas import PHONE_COLUMNS

OPEN_STATUSES = ("pending", "processing")
PENDING_RESPONSE = 4


def valid_lines(lines: DataFrame) -> DataFrame:
    return keyed(lines).where("valid")


PAYLOAD_COLUMNS = ["name", "city", "state", "street", "postcode", *PHONE_COLUMNS]
NAME_COLUMNS = ["name"]
ADDRESS_COLUMNS = ["street", "city", "state", "postcode"]


def kept_lines(lines: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """First valid line (lowest ``row_idx``) of each pair within each file.

    The min of a struct led by ``row_idx`` carries the payload of that line
    through a partial aggregation, so no join back to the lines is needed. Only
    the ``payload`` columns a caller needs travel in the struct.
    """
    wanted = PAYLOAD_COLUMNS if payload is None else payload
    present = ["row_idx", *[c for c in wanted if c in lines.columns]]
    firsts = valid_lines(lines).groupBy("file", "tax_key", "unit_key").agg(F.min(F.struct(*present)).alias("_first"))
    return firsts.select("file", "tax_key", "unit_key", *[F.col(f"_first.{c}").alias(c) for c in present])


def dedupe_pairs(lines: DataFrame) -> DataFrame:
    """(file, tax_key, unit_key) with the row index of its first valid line."""
    return valid_lines(lines).groupBy("file", "tax_key", "unit_key").agg(F.min("row_idx").alias("row_idx"))


def stored_pairs(customers: DataFrame, units: DataFrame) -> DataFrame:
    """(tax_id, unit_no, unit_id, customer_id) of every stored installation."""
    return units.select(F.col("id").alias("unit_id"), "customer_id", "unit_no").join(
        customers.select(F.col("id").alias("customer_id"), "tax_id"), "customer_id"
    )


def new_customers(kept: DataFrame, customers: DataFrame) -> DataFrame:
    """Unseen tax ids with their name.

    The name is taken from the earliest file (name order) holding the tax id,
    from its kept line with the highest row index; a null name there stays null.
    Existing customers are never updated.
    """
    cleaned = kept.select("file", "tax_key", "row_idx", *cleaned_columns(NAME_COLUMNS))
    per_file = cleaned.groupBy("tax_key", "file").agg(F.max(F.struct("row_idx", "name")).alias("_last"))
    per_tax = per_file.groupBy("tax_key").agg(F.min(F.struct("file", F.col("_last.name").alias("name"))).alias("_first"))
    return per_tax.select(F.col("tax_key").alias("tax_id"), F.col("_first.name").alias("name")).join(
        customers.select("tax_id"), "tax_id", "left_anti"
    )


def incoming_pairs(lines_with_keys: DataFrame) -> DataFrame:
    return lines_with_keys.select(F.col("tax_key").alias("tax_id"), F.col("unit_key").alias("unit_no")).distinct()


def new_units(pairs: DataFrame, customers: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs not stored as an installation of the customer with that tax id."""
    stored = stored_pairs(customers, units).select("tax_id", "unit_no")
    return pairs.join(stored, ["tax_id", "unit_no"], "left_anti")


def open_pairs(customers: DataFrame, units: DataFrame, tasks: DataFrame) -> DataFrame:
    """(tax_id, unit_no) of pairs holding a pending or processing task."""
    open_tasks = (
        tasks.where(F.col("status").isin(*OPEN_STATUSES) & F.col("unit_id").isNotNull())
        .select("customer_id", "unit_id")
        .distinct()
    )
    return stored_pairs(customers, units).join(open_tasks, ["customer_id", "unit_id"], "left_semi").select(
        "tax_id", "unit_no"
    )


def enqueue(pairs: DataFrame, customers: DataFrame, units: DataFrame, tasks: DataFrame) -> DataFrame:
    """Pairs that need a new pending task because they have no open one."""
    return pairs.join(open_pairs(customers, units, tasks), ["tax_id", "unit_no"], "left_anti").select(
        "tax_id",
        "unit_no",
        F.lit(PENDING_RESPONSE).cast("int").alias("response_id"),
        F.lit("pending").alias("status"),
    )


def kept_phone_numbers(kept: DataFrame) -> DataFrame:
    """Distinct (tax_id, number) from the phone slots of kept lines."""
    slots = kept.select("tax_key", F.inline(phone_slots(set(kept.columns))))
    numbers = slots.where(keep_phone(F.col("text"))).select(
        F.col("tax_key").alias("tax_id"), F.col("text").cast("bigint").alias("number")
    )
    return numbers.distinct()


def with_phone_kind(df: DataFrame) -> DataFrame:
    """Kind from the stored number: leading zeros only pad on the left, so the
    9th digit from the right of the number equals that of the text it came from
    (or the text had fewer than 9 digits, or a padding zero there)."""
    return df.withColumn("kind", phone_kind(F.col("number").cast("string")))


def kept_phones(kept: DataFrame) -> DataFrame:
    """Distinct (tax_id, number) with kind from the phone slots of kept lines."""
    return with_phone_kind(kept_phone_numbers(kept))


def new_phones(kept: DataFrame, customers: DataFrame, phones: DataFrame) -> DataFrame:
    stored = phones.select("customer_id", "number").join(
        customers.select(F.col("id").alias("customer_id"), "tax_id"), "customer_id"
    )
    fresh = kept_phone_numbers(kept).join(stored.select("tax_id", "number"), ["tax_id", "number"], "left_anti")
    return with_phone_kind(fresh)


def kept_addresses(kept: DataFrame) -> DataFrame:
    """First address line per (pair, postcode or '') by file name, then row index."""
    cleaned = kept.select("file", "row_idx", "tax_key", "unit_key", *cleaned_columns(ADDRESS_COLUMNS)).where(
        F.col("street").isNotNull()
    )
    first = cleaned.groupBy(
        F.col("tax_key").alias("tax_id"),
        F.col("unit_key").alias("unit_no"),
        F.coalesce(F.col("postcode"), F.lit("")).alias("postcode_key"),
    ).agg(F.min(F.struct("file", "row_idx", "postcode", "street", "city", "state")).alias("_first"))
    return first.select(
        "tax_id",
        "unit_no",
        "postcode_key",
        *[F.col(f"_first.{c}").alias(c) for c in ("postcode", "street", "city", "state")],
    )


def new_addresses(kept: DataFrame, customers: DataFrame, units: DataFrame, addresses: DataFrame) -> DataFrame:
    stored = (
        addresses.where(F.col("unit_id").isNotNull())
        .select(F.col("unit_id"), F.coalesce(F.col("postcode"), F.lit("")).alias("postcode_key"))
        .join(stored_pairs(customers, units).select("unit_id", "tax_id", "unit_no"), "unit_id")
        .select("tax_id", "unit_no", "postcode_key")
    )
    return (
        kept_addresses(kept)
        .join(stored, ["tax_id", "unit_no", "postcode_key"], "left_anti")
        .select("tax_id", "unit_no", "postcode", "street", "city", "state")
    )


def mark_processed(lines: DataFrame, now) -> DataFrame:
    """Every line with ``processed_at = now`` when valid (duplicates included)."""
    k = with_lead_keys(lines)
    return k.select("file", "row_idx", F.when(F.col("valid"), now).cast("timestamp_ntz").alias("processed_at"))


def pending_imports(imports: DataFrame, staged: DataFrame) -> DataFrame:
    """Completed imports holding valid staged lines not yet processed.

    ``staged`` carries ``file``, ``valid`` and ``processed_at``.
    """
    waiting = (
        staged.where(F.col("valid") & F.col("processed_at").isNull())
        .groupBy(F.col("file").alias("filename"))
        .agg(F.count(F.lit(1)).alias("n_unprocessed"))
    )
    return (
        imports.where(F.col("status") == "completed")
        .join(waiting, "filename")
        .select(F.col("id").alias("import_id"), "filename", "created_at", "n_unprocessed")
    )


def load_counts(
    kept: DataFrame,
    customers: DataFrame,
    units: DataFrame,
    tasks: DataFrame,
    phones: DataFrame,
    addresses: DataFrame,
) -> dict[str, DataFrame]:
    """The five delta frames of one load, keyed by entity name.

    ``kept`` is the output of ``kept_lines`` (first line per pair and file);
    materialise it once when all five frames are computed.
    """
    pairs = incoming_pairs(kept)
    return {
        "customers": new_customers(kept, customers),
        "units": new_units(pairs, customers, units),
        "tasks": enqueue(pairs, customers, units, tasks),
        "phones": new_phones(kept, customers, phones),
        "addresses": new_addresses(kept, customers, units, addresses),
    }


def count_deltas(deltas: dict[str, DataFrame]) -> DataFrame:
    """One row per entity with the number of new rows (0 when none)."""
    parts = [d.agg(F.count(F.lit(1)).alias("n_new")).select(F.lit(name).alias("entity"), "n_new") for name, d in deltas.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numbered_rows(
    kept: DataFrame, customers: DataFrame, units: DataFrame, tasks: DataFrame, phones: DataFrame, addresses: DataFrame
) -> dict[str, DataFrame]:
    """The new rows of one load by table, with fresh ids and the ids that they refer to.

    Each row also carries its natural key (``tax_id``, ``unit_no``). Where a tax id
    or pair is stored more than once, the lowest id is taken. Tasks are numbered in
    the order in which their pairs first appear in the lead files.
    """
    fresh = load_counts(kept, customers, units, tasks, phones, addresses)
    new_c = numbered_after(fresh["customers"], ["tax_id"], highest(customers, "id"))
    owners = customers.select("tax_id", "id").unionByName(new_c.select("tax_id", "id"))
    owners = owners.groupBy("tax_id").agg(F.min("id").alias("customer_id"))

    new_u = numbered_after(fresh["units"].join(owners, "tax_id"), ["tax_id", "unit_no"], highest(units, "id"))
    pair = ["tax_id", "unit_no"]
    held = stored_pairs(customers, units).select(*pair, "customer_id", "unit_id")
    held = held.unionByName(new_u.select(*pair, "customer_id", F.col("id").alias("unit_id")))
    held = held.groupBy(*pair).agg(F.min(F.struct("customer_id", "unit_id")).alias("_u")).select(*pair, "_u.*")

    places = kept.groupBy(F.col("tax_key").alias("tax_id"), F.col("unit_key").alias("unit_no")).agg(
        F.min(F.struct("file", "row_idx")).alias("_place")
    )
    new_t = fresh["tasks"].join(held, pair).join(places, pair)
    new_t = numbered_after(new_t, ["_place", *pair], highest(tasks, "id")).drop("_place")
    new_p = numbered_after(fresh["phones"].join(owners, "tax_id"), ["tax_id", "number"], highest(phones, "id"))
    new_a = numbered_after(fresh["addresses"].join(held, pair), [*pair, "postcode"], highest(addresses, "id"))
    return {"customers": new_c, "units": new_u, "tasks": new_t, "phones": new_p, "addresses": new_a}


def listed_rows(new: dict[str, DataFrame]) -> DataFrame:
    """The new rows of all tables in one list: entity, ids and natural key."""
    columns = {
        "customers": ["id", "tax_id"],
        "units": ["id", "customer_id", "tax_id", "unit_no"],
        "tasks": ["id", "customer_id", "unit_id", "tax_id", "unit_no"],
        "phones": ["id", "customer_id", "tax_id", "number"],
        "addresses": ["id", "customer_id", "unit_id", "tax_id", "unit_no", "postcode"],
    }
    parts = [new[name].select(F.lit(name).alias("entity"), *wanted) for name, wanted in columns.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.select("entity", "id", "customer_id", "unit_id", "tax_id", "unit_no", "number", "postcode")
