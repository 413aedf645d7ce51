"""Reference SQL (DuckDB dialect) for the queries whose result can be stated in SQL.

Each top-level constant is one self-contained SELECT over the stored tables,
registered as views under their table names. The test suite runs them in
DuckDB and compares the results with the Spark plans; they are a second,
independent statement of what each query returns. Shared fragments (key
normalisation, stripping, exact rounding) are composed with f-strings so that
every constant is plain SQL at import time.
"""

from __future__ import annotations

NOW = "TIMESTAMP '2024-07-01 00:00:00'"

# Outer white space as stripped by the cleansing rules.
_WS = r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _digits(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9]', '', 'g')"


def _zfill(x: str, w: int) -> str:
    return f"(CASE WHEN length({x}) < {w} THEN lpad({x}, {w}, '0') ELSE {x} END)"


def _match_key(x: str, w: int) -> str:
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE {_zfill(_digits(x), w)} END)"


def _clean(x: str, n: int) -> str:
    return f"NULLIF(substring({_strip(x)}, 1, {n}), '')"


def _state(x: str) -> str:
    letters = f"regexp_replace({x}, '[^A-Za-z]', '', 'g')"
    return f"(CASE WHEN length({letters}) >= 2 THEN upper(substring({letters}, 1, 2)) END)"


def _half_even(num: str, den: str) -> str:
    q = f"(({num}) // ({den}))"
    r2 = f"(2 * (({num}) % ({den})))"
    return f"(CASE WHEN {r2} > ({den}) THEN {q} + 1 WHEN {r2} = ({den}) AND {q} % 2 = 1 THEN {q} + 1 ELSE {q} END)"


def _label(a: str, b: str, empty: str) -> str:
    t = _half_even(f"CAST({a} AS HUGEINT) * 1000", f"NULLIF(CAST({b} AS HUGEINT), 0)")
    return f"(CASE WHEN {b} = 0 THEN '{empty}' ELSE CAST({t} // 10 AS VARCHAR) || '.' || CAST({t} % 10 AS VARCHAR) || '%' END)"


def _half_up(num: str, den: str) -> str:
    return f"((2 * ({num}) + ({den})) // (2 * ({den})))"


def _alloc(share: str, total: str, amount: str) -> str:
    return f"CAST(CASE WHEN {total} = 0 THEN 0 ELSE {_half_up(f'CAST({share} AS HUGEINT) * {amount}', total)} END AS BIGINT)"


def _pct2(num: str, den: str) -> str:
    return f"CAST(CASE WHEN {den} = 0 THEN 0 ELSE CAST({_half_up(f'CAST({num} AS HUGEINT) * 10000', den)} AS DECIMAL(38,0)) / 100 END AS DECIMAL(18,2))"


_TAX_DIGITS = _digits("split_part(raw_tax_id, '.', 1)")
_UNIT_DIGITS = _digits("split_part(raw_unit_no, '.', 1)")

# Lead lines with their normalised keys and validity.
LEAD_KEYS_CTE = f"""lk AS (
  SELECT *,
    CASE WHEN raw_tax_id IS NOT NULL AND length({_TAX_DIGITS}) <= 11 THEN lpad({_TAX_DIGITS}, 11, '0') END AS tax_key,
    CASE WHEN length({_UNIT_DIGITS}) > 0 THEN {_zfill(_UNIT_DIGITS, 10)} END AS unit_key
  FROM lead_rows
), lv AS (
  SELECT *, (tax_key IS NOT NULL AND unit_key IS NOT NULL AND length(unit_key) = 10) AS valid FROM lk
)"""

KEPT_CTE = f"""{LEAD_KEYS_CTE}, kept AS (
  SELECT * FROM lv WHERE valid
  QUALIFY row_number() OVER (PARTITION BY file, tax_key, unit_key ORDER BY row_idx) = 1
)"""

_PHONE_SLOTS = " UNION ALL ".join(
    f"SELECT file, row_idx, tax_key, {i} AS slot, "
    f"{_digits(f'coalesce(area{i}, {chr(39)}{chr(39)})')} || {_digits(f'coalesce(phone{i}, {chr(39)}{chr(39)})')} AS text FROM {{src}}"
    for i in range(1, 8)
)


def _phones(src: str) -> str:
    return f"""SELECT file, row_idx, tax_key, CAST(slot AS INTEGER) AS slot, CAST(text AS BIGINT) AS number,
    CASE WHEN length(text) >= 9 AND substring(text, length(text) - 8, 1) = '9' THEN 'mobile' ELSE 'landline' END AS kind
  FROM ({_PHONE_SLOTS.format(src=src)}) s
  WHERE length(text) BETWEEN 8 AND 13 AND TRY_CAST(text AS BIGINT) <> 0"""


NORMALIZE_LEAD_KEYS = f"""WITH {LEAD_KEYS_CTE}
SELECT file, row_idx, tax_key, unit_key FROM lk"""

VALIDATE_LEAD_ROWS = f"""WITH {LEAD_KEYS_CTE}
SELECT file, row_idx, raw_tax_id, CASE WHEN tax_key IS NULL THEN 'bad_tax_id' ELSE 'bad_unit_no' END AS reason
FROM lv WHERE NOT valid"""

CLEAN_LEAD_PAYLOAD = f"""WITH {LEAD_KEYS_CTE}
SELECT file, row_idx, {_clean('name', 255)} AS name, {_clean('street', 255)} AS street, {_clean('city', 100)} AS city,
  {_state('state')} AS state, {_clean('postcode', 20)} AS postcode
FROM lv WHERE valid"""

LEAD_PHONES = f"""WITH {LEAD_KEYS_CTE}
SELECT file, row_idx, slot, number, kind FROM ({_phones('lk')}) p"""

_ANSWER_OUTCOME = f"""CASE WHEN upper({_strip('flag')}) = 'S' THEN 1
    WHEN upper({_strip('flag')}) = 'N' AND contains(lower(coalesce(error, '')), 'does not belong to the current holder') THEN 3
    WHEN upper({_strip('flag')}) = 'N' THEN 2 ELSE 4 END"""

ANSWERS_CTE = f"""ia AS (
  SELECT file, row_idx, {_match_key('tax_id', 11)} AS tax_key, {_match_key('unit_no', 10)} AS unit_key,
    CAST({_ANSWER_OUTCOME} AS INTEGER) AS response_id,
    NULLIF({_strip('partner_no')}, '') AS partner_no,
    CASE WHEN regexp_matches(file, '^results/(.+)\\.csv$') THEN regexp_extract(file, '^results/(.+)\\.csv$', 1) END AS batch
  FROM answers
), ib AS (
  SELECT *, CASE response_id WHEN 1 THEN 'active' WHEN 2 THEN 'inactive' WHEN 3 THEN 'inactive' ELSE 'pending' END AS status FROM ia
)"""

INTERPRET_ANSWERS = f"""WITH {ANSWERS_CTE}
SELECT file, row_idx, tax_key, unit_key, response_id, status, partner_no FROM ib"""

_C3 = f"coalesce({_strip('cell3')}, '')"

_CELLS = f"""CASE WHEN regexp_full_match({_C3}, '[0-9]+') THEN {_C3} ELSE '' END AS partner_no,
  CASE WHEN regexp_full_match({_C3}, '[0-9]+') THEN 'S' ELSE 'N' END AS flag,
  CASE WHEN regexp_full_match({_C3}, '[0-9]+') THEN ''
       WHEN {_C3} = '' AND contains(lower(coalesce(cell4, '')), 'inactive') THEN 'Installation inactive'
       ELSE {_C3} END AS error"""

CLASSIFY_SCREEN_CELLS = f"SELECT batch, tax_id, unit_no, {_CELLS} FROM screen_captures"

DEDUPE_LEAD_PAIRS = f"""WITH {LEAD_KEYS_CTE}
SELECT file, tax_key, unit_key, min(row_idx) AS row_idx FROM lv WHERE valid GROUP BY file, tax_key, unit_key"""

OFFERED_FILES = """SELECT file, CAST(row_number() OVER (ORDER BY file) AS BIGINT) AS file_pos, n_lines
FROM (SELECT file, count(*) AS n_lines FROM lead_rows GROUP BY file) f"""

RECORDS_CTE = f"""rec AS (
  SELECT batch, dry_run, CAST(pos - 1 AS INTEGER) AS record_pos, r.task_id AS task_id, r.tax_id AS tax_id, r.unit_no AS unit_no,
    {_match_key('r.tax_id', 11)} AS tax_key, {_match_key('r.unit_no', 10)} AS unit_key
  FROM (SELECT batch, dry_run, unnest(records) AS r, generate_subscripts(records, 1) AS pos FROM manifests) x
), midx AS (
  SELECT batch, tax_key, unit_key, task_id FROM rec
  QUALIFY row_number() OVER (PARTITION BY batch, tax_key, unit_key ORDER BY record_pos DESC) = 1
)"""

MANIFEST_INDEX = f"""WITH {RECORDS_CTE}
SELECT batch, tax_key, unit_key, task_id FROM midx"""

_LEDGER = """led AS (
  SELECT filename AS file, count(*) AS n_entries, count(*) FILTER (WHERE status IS DISTINCT FROM 'processing') AS n_done
  FROM imports GROUP BY filename
), offered AS (SELECT DISTINCT file FROM lead_rows), newf AS (
  SELECT o.file, coalesce(l.n_entries, 0) > 0 AS stuck FROM offered o LEFT JOIN led l USING (file)
  WHERE coalesce(l.n_done, 0) = 0
)"""

NEW_LEAD_FILES = f"""WITH {_LEDGER} SELECT file, stuck FROM newf"""

RECOVER_STUCK_IMPORTS = f"""WITH {_LEDGER}
SELECT id AS import_id, filename, started_at FROM imports
WHERE status = 'processing' AND filename IN (SELECT file FROM newf WHERE stuck)"""

STAGE_LEAD_FILES = f"""WITH {_LEDGER}, {LEAD_KEYS_CTE}
SELECT file, row_idx, substring(raw_tax_id, 1, 50) AS raw_tax_id, tax_key, unit_key,
  CASE WHEN valid THEN 'valid' ELSE 'invalid' END AS status,
  CASE WHEN valid THEN NULL WHEN tax_key IS NULL THEN 'bad_tax_id' ELSE 'bad_unit_no' END AS reason
FROM lv WHERE file IN (SELECT file FROM newf)"""

IMPORT_LEDGER = f"""WITH {LEAD_KEYS_CTE}
SELECT file, count(*) AS total_rows, count(*) FILTER (WHERE valid) AS rows_valid, count(*) FILTER (WHERE NOT valid) AS rows_invalid
FROM lv GROUP BY file"""

_STORED_PAIRS = """sp AS (
  SELECT c.tax_id, u.unit_no, u.id AS unit_id, u.customer_id FROM units u JOIN customers c ON c.id = u.customer_id
)"""

_NEW_CUSTOMERS_CTE = f"""nc AS (
  SELECT tax_key AS tax_id, name FROM (
    SELECT tax_key, file, {_clean('name', 255)} AS name FROM kept
    QUALIFY row_number() OVER (PARTITION BY tax_key ORDER BY file ASC, row_idx DESC) = 1
  ) f WHERE tax_key NOT IN (SELECT tax_id FROM customers WHERE tax_id IS NOT NULL)
)"""

NEW_CUSTOMERS = f"""WITH {KEPT_CTE}, {_NEW_CUSTOMERS_CTE} SELECT tax_id, name FROM nc"""

_NEW_UNITS_CTE = f"""{_STORED_PAIRS}, nu AS (
  SELECT DISTINCT tax_key AS tax_id, unit_key AS unit_no FROM lv WHERE valid
  EXCEPT SELECT tax_id, unit_no FROM sp
)"""

NEW_UNITS = f"""WITH {LEAD_KEYS_CTE}, {_NEW_UNITS_CTE} SELECT tax_id, unit_no FROM nu"""

_ENQUEUE_CTE = f"""{_STORED_PAIRS}, openp AS (
  SELECT DISTINCT sp.tax_id, sp.unit_no FROM tasks t JOIN sp ON t.unit_id = sp.unit_id AND t.customer_id = sp.customer_id
  WHERE t.status IN ('pending', 'processing')
), nq AS (
  SELECT DISTINCT tax_key AS tax_id, unit_key AS unit_no FROM lv WHERE valid
  EXCEPT SELECT tax_id, unit_no FROM openp
)"""

ENQUEUE_TASKS = f"""WITH {LEAD_KEYS_CTE}, {_ENQUEUE_CTE}
SELECT tax_id, unit_no, CAST(4 AS INTEGER) AS response_id, 'pending' AS status FROM nq"""

_NEW_PHONES_CTE = f"""kp AS (
  SELECT tax_key AS tax_id, number, min(kind) AS kind FROM ({_phones('kept')}) p GROUP BY tax_key, number
), np AS (
  SELECT * FROM kp WHERE NOT EXISTS (
    SELECT 1 FROM phones ph JOIN customers c ON c.id = ph.customer_id WHERE c.tax_id = kp.tax_id AND ph.number = kp.number)
)"""

NEW_PHONES = f"""WITH {KEPT_CTE}, {_NEW_PHONES_CTE} SELECT tax_id, number, kind FROM np"""

_NEW_ADDRESSES_CTE = f"""{_STORED_PAIRS}, ka AS (
  SELECT tax_key AS tax_id, unit_key AS unit_no, {_clean('postcode', 20)} AS postcode, {_clean('street', 255)} AS street,
    {_clean('city', 100)} AS city, {_state('state')} AS state, file, row_idx FROM kept
), ka1 AS (
  SELECT * FROM ka WHERE street IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tax_id, unit_no, coalesce(postcode, '') ORDER BY file, row_idx) = 1
), sa AS (
  SELECT sp.tax_id, sp.unit_no, coalesce(a.postcode, '') AS pk FROM addresses a JOIN sp ON sp.unit_id = a.unit_id
), na AS (
  SELECT * FROM ka1 WHERE NOT EXISTS (
    SELECT 1 FROM sa WHERE sa.tax_id = ka1.tax_id AND sa.unit_no = ka1.unit_no AND sa.pk = coalesce(ka1.postcode, ''))
)"""

NEW_ADDRESSES = f"""WITH {KEPT_CTE}, {_NEW_ADDRESSES_CTE} SELECT tax_id, unit_no, postcode, street, city, state FROM na"""

LOAD_STAGED_LEADS = f"""WITH {KEPT_CTE}, {_NEW_CUSTOMERS_CTE}, {_NEW_UNITS_CTE},
openp AS (
  SELECT DISTINCT sp.tax_id, sp.unit_no FROM tasks t JOIN sp ON t.unit_id = sp.unit_id AND t.customer_id = sp.customer_id
  WHERE t.status IN ('pending', 'processing')
), nq AS (
  SELECT DISTINCT tax_key AS tax_id, unit_key AS unit_no FROM lv WHERE valid
  EXCEPT SELECT tax_id, unit_no FROM openp
), {_NEW_PHONES_CTE},
ka AS (
  SELECT tax_key AS tax_id, unit_key AS unit_no, {_clean('postcode', 20)} AS postcode, {_clean('street', 255)} AS street, file, row_idx FROM kept
), ka1 AS (
  SELECT * FROM ka WHERE street IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tax_id, unit_no, coalesce(postcode, '') ORDER BY file, row_idx) = 1
), sa AS (
  SELECT sp.tax_id, sp.unit_no, coalesce(a.postcode, '') AS pk FROM addresses a JOIN sp ON sp.unit_id = a.unit_id
), na AS (
  SELECT * FROM ka1 WHERE NOT EXISTS (
    SELECT 1 FROM sa WHERE sa.tax_id = ka1.tax_id AND sa.unit_no = ka1.unit_no AND sa.pk = coalesce(ka1.postcode, ''))
)
SELECT 'customers' AS entity, count(*) AS n_new FROM nc
UNION ALL SELECT 'units', count(*) FROM nu
UNION ALL SELECT 'tasks', count(*) FROM nq
UNION ALL SELECT 'phones', count(*) FROM np
UNION ALL SELECT 'addresses', count(*) FROM na"""

MARK_PROCESSED = f"""WITH {LEAD_KEYS_CTE}
SELECT file, row_idx, CASE WHEN valid THEN {NOW} END AS processed_at FROM lv"""

_CANDIDATES = """cand AS (
  SELECT t.id AS task_id, c.tax_id, u.unit_no, t.updated_at, t.status
  FROM tasks t JOIN customers c ON c.id = t.customer_id JOIN units u ON u.id = t.unit_id
  WHERE t.status = 'pending'
)"""

CLAIM_BATCH = f"""WITH {_CANDIDATES}
SELECT task_id, tax_id, unit_no, 'pending' AS status_before, {NOW} AS claimed_at
FROM cand ORDER BY updated_at, task_id LIMIT 2000"""

NEXT_BATCH = f"""WITH {_CANDIDATES}
SELECT task_id, tax_id, unit_no, updated_at, CAST(row_number() OVER (ORDER BY updated_at, task_id) AS INTEGER) AS rank_no
FROM cand ORDER BY updated_at, task_id LIMIT 500"""

_LATEST_PENDING_CTE = """lp AS (
  SELECT t.id AS task_id, c.tax_id, u.unit_no, t.updated_at
  FROM tasks t JOIN customers c ON c.id = t.customer_id LEFT JOIN units u ON u.id = t.unit_id
  WHERE t.status = 'pending'
  QUALIFY row_number() OVER (PARTITION BY c.tax_id, coalesce(u.unit_no, '') ORDER BY t.updated_at DESC, t.id DESC) = 1
)"""

LATEST_PENDING = f"""WITH {_LATEST_PENDING_CTE} SELECT task_id, tax_id, unit_no, updated_at FROM lp"""

NEXT_BATCH_DISTINCT = f"""WITH {_LATEST_PENDING_CTE}
SELECT task_id, tax_id, unit_no, updated_at, CAST(row_number() OVER (ORDER BY updated_at, task_id) AS INTEGER) AS rank_no
FROM lp ORDER BY updated_at, task_id LIMIT 2000"""

QUEUE_STATUS_COUNTS = "SELECT status, count(*) AS n FROM tasks GROUP BY status"

EXPIRE_CLAIMS = f"""SELECT id AS task_id, updated_at AS old_updated_at, 'pending' AS status, {NOW} AS updated_at
FROM tasks WHERE status = 'processing' AND updated_at < {NOW} - INTERVAL 2 HOUR"""

_CORRELATED = f"""{ANSWERS_CTE}, {RECORDS_CTE}, corr AS (
  SELECT ib.*, midx.task_id FROM ib LEFT JOIN midx
    ON midx.batch = ib.batch AND midx.tax_key = ib.tax_key AND midx.unit_key = ib.unit_key
), won AS (
  SELECT corr.*, t.customer_id, t.unit_id AS t_unit_id FROM corr JOIN tasks t ON t.id = corr.task_id AND t.status = 'processing'
  QUALIFY row_number() OVER (PARTITION BY corr.task_id ORDER BY corr.row_idx, corr.file) = 1
)"""

CORRELATE_ANSWERS = f"""WITH {_CORRELATED}
SELECT file, row_idx, batch, task_id, task_id IS NOT NULL AS matched FROM corr"""

APPLY_RESULTS = f"""WITH {_CORRELATED}
SELECT task_id, customer_id, t_unit_id AS unit_id, response_id, status, partner_no, {NOW} AS recorded_at FROM won"""

RELEASE_ANSWERED = f"""WITH {_CORRELATED}
SELECT task_id, 'pending' AS status, {NOW} AS updated_at FROM won"""

APPLY_STATS = f"""WITH {_CORRELATED}
SELECT (SELECT count(*) FROM won) AS applied,
  (SELECT count(*) FROM corr WHERE task_id IS NOT NULL) - (SELECT count(*) FROM won) AS ignored,
  (SELECT count(*) FROM corr WHERE task_id IS NULL) AS unmatched"""

_ANSWERED_PAIRS = f"""{ANSWERS_CTE}, ap AS (SELECT DISTINCT batch, tax_key, unit_key FROM ib WHERE batch IS NOT NULL)"""

BATCH_PROGRESS = f"""WITH {_ANSWERED_PAIRS}, {RECORDS_CTE}, pb AS (
  SELECT rec.batch, count(*) AS total,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ap WHERE ap.batch = rec.batch AND ap.tax_key = rec.tax_key AND ap.unit_key = rec.unit_key)) AS answered
  FROM rec GROUP BY rec.batch
)
SELECT m.batch, CAST(coalesce(pb.total, 0) AS BIGINT) AS total, CAST(coalesce(pb.answered, 0) AS BIGINT) AS answered,
  {_pct2('coalesce(pb.answered, 0)', 'coalesce(pb.total, 0)')} AS pct
FROM manifests m LEFT JOIN pb USING (batch)"""

REMAINING_BATCH_PAIRS = f"""WITH {_ANSWERED_PAIRS}, {RECORDS_CTE}
SELECT batch, record_pos, task_id, tax_id, unit_no FROM rec
WHERE NOT EXISTS (SELECT 1 FROM ap WHERE ap.batch = rec.batch AND ap.tax_key = rec.tax_key AND ap.unit_key = rec.unit_key)"""

_FINISHED = "status NOT IN ('pending', 'processing')"

_DAILY_CTE = f"""da AS (
  SELECT CAST(t.updated_at AS DATE) AS day, t.status, r.message, r.status AS response_status, count(*) AS n
  FROM tasks t JOIN responses r ON r.id = t.response_id
  WHERE t.{_FINISHED}
  GROUP BY ALL
)"""

DAILY_AGG = f"""WITH {_DAILY_CTE} SELECT day, status, message, response_status, n FROM da"""

FINISHED_TASKS = f"""SELECT id AS task_id, customer_id, unit_id, response_id, status, updated_at FROM tasks WHERE {_FINISHED}"""


def _summary(source_cte: str) -> str:
    return f"""{source_cte}, pd AS (
  SELECT strftime(day, '%Y-%m-%d') AS day, CAST(sum(n) AS BIGINT) AS total,
    CAST(coalesce(sum(n) FILTER (WHERE status = 'active'), 0) AS BIGINT) AS active,
    CAST(coalesce(sum(n) FILTER (WHERE status = 'inactive'), 0) AS BIGINT) AS inactive
  FROM src GROUP BY 1
), tot AS (
  SELECT 'Total' AS day, CAST(sum(total) AS BIGINT) AS total, CAST(sum(active) AS BIGINT) AS active, CAST(sum(inactive) AS BIGINT) AS inactive
  FROM pd HAVING count(*) >= 2
), allr AS (SELECT * FROM pd UNION ALL SELECT * FROM tot)
SELECT day, total, active, {_label('active', 'total', '0%')} AS pct_active, inactive, {_label('inactive', 'total', '0%')} AS pct_inactive
FROM allr ORDER BY day = 'Total', day"""


DAILY_SUMMARY = "WITH " + _summary(f"{_DAILY_CTE}, src AS (SELECT * FROM da)")

FILTER_PERIOD_SUMMARY = "WITH " + _summary(
    f"""{_DAILY_CTE}, src AS (SELECT * FROM da WHERE strftime(day, '%Y-%m-%d') IN ('2024-03-04', '2024-03-05', '2024-06-30')
      OR strftime(day, '%Y-%m') IN ('2024-05'))"""
)

MESSAGE_DISTRIBUTION = f"""WITH {_DAILY_CTE}
SELECT {_strip('message')} AS message, CAST(sum(n) AS BIGINT) AS n FROM da
WHERE message IS NOT NULL AND response_status IS NOT NULL AND response_status <> 'pending'
GROUP BY 1 ORDER BY n DESC, message"""

PERIOD_OPTIONS = f"""WITH {_DAILY_CTE}
SELECT DISTINCT 'day' AS kind, strftime(day, '%Y-%m-%d') AS period, strftime(day, '%Y-%m-%d') AS label FROM da
UNION ALL
SELECT DISTINCT 'month', strftime(day, '%Y-%m'), strftime(day, '%m/%Y') FROM da"""

_FILE_STATS = f"""{LEAD_KEYS_CTE}, fs AS (
  SELECT file, count(DISTINCT tax_key) FILTER (WHERE valid) AS tax_ids,
    count(DISTINCT (tax_key, unit_key)) FILTER (WHERE valid) AS pairs,
    count(*) FILTER (WHERE valid) AS rows_valid
  FROM lv GROUP BY file
), imp AS (
  SELECT i.id AS import_id, i.filename AS file, CAST(i.created_at AS DATE) AS load_date,
    CAST(coalesce(fs.rows_valid, 0) AS BIGINT) AS rows_in_file, CAST(coalesce(fs.tax_ids, 0) AS BIGINT) AS tax_ids,
    CAST(coalesce(fs.pairs, 0) AS BIGINT) AS pairs
  FROM imports i LEFT JOIN fs ON fs.file = i.filename WHERE i.status = 'completed'
), gt AS (
  SELECT (SELECT CAST(coalesce(sum(pairs), 0) AS BIGINT) FROM imp) AS total_pairs,
    count(*) FILTER (WHERE {_FINISHED}) AS finished,
    count(*) FILTER (WHERE status = 'active') AS active,
    count(*) FILTER (WHERE status = 'inactive') AS inactive
  FROM tasks
), fa AS (
  SELECT import_id, file, load_date, rows_in_file, tax_ids, pairs,
    {_alloc('pairs', 'gt.total_pairs', 'gt.finished')} AS processed,
    {_alloc('pairs', 'gt.total_pairs', 'gt.active')} AS active,
    {_alloc('pairs', 'gt.total_pairs', 'gt.inactive')} AS inactive,
    CASE WHEN pairs > 0 THEN {_pct2('gt.finished', 'gt.total_pairs')} ELSE CAST(0 AS DECIMAL(18,2)) END AS pct_coverage
  FROM imp, gt
)"""

FILE_DISTINCTS = f"""WITH {_FILE_STATS} SELECT file, CAST(tax_ids AS BIGINT) AS tax_ids, CAST(pairs AS BIGINT) AS pairs FROM fs"""

GLOBAL_TOTALS = f"""WITH {_FILE_STATS} SELECT total_pairs, finished, active, inactive FROM gt"""

FILE_AGG = f"""WITH {_FILE_STATS}
SELECT import_id, file, load_date, rows_in_file, tax_ids, pairs, processed, active, inactive FROM fa"""

COVERAGE_AGG = f"""WITH {_FILE_STATS}
SELECT import_id, file, load_date, pairs, processed, pct_coverage FROM fa"""

FILE_REPORT = f"""WITH {_FILE_STATS}
SELECT import_id, file, load_date, rows_in_file, pairs, processed, CAST(greatest(pairs - processed, 0) AS BIGINT) AS pending,
  active, {_label('active', 'processed', '-')} AS pct_active, inactive, {_label('inactive', 'processed', '-')} AS pct_inactive
FROM fa"""

REFRESH_REPORTS = f"""WITH {_DAILY_CTE}, {_FILE_STATS}
SELECT 'daily_agg' AS report, count(*) AS n_rows FROM da
UNION ALL SELECT 'file_agg', count(*) FROM fa
UNION ALL SELECT 'coverage_agg', count(*) FROM fa"""

_LATEST_FILE_CTE = f"""{LEAD_KEYS_CTE}, lf AS (
  SELECT tax_key AS tax_id, file, row_idx FROM lv WHERE valid
  QUALIFY row_number() OVER (PARTITION BY tax_key ORDER BY file DESC, row_idx DESC) = 1
)"""

LATEST_FILE_PER_CUSTOMER = f"""WITH {_LATEST_FILE_CTE} SELECT tax_id, file, row_idx FROM lf"""

_ATTRIBUTED_CTE = f"""{_LATEST_FILE_CTE}, att AS (
  SELECT CAST(t.updated_at AS DATE) AS day, t.status, r.message, r.status AS response_status,
    coalesce(o.supplier, 'fornecedor2') AS supplier,
    CASE WHEN t.extracted_at IS NULL THEN 'historical' ELSE coalesce(lf.file, 'operational') END AS origin,
    count(*) AS n
  FROM tasks t JOIN responses r ON r.id = t.response_id
    LEFT JOIN customers c ON c.id = t.customer_id
    LEFT JOIN lf ON lf.tax_id = c.tax_id
    LEFT JOIN customer_origin o ON o.customer_id = t.customer_id
  WHERE t.{_FINISHED}
  GROUP BY ALL
)"""

ATTRIBUTED_AGG = f"""WITH {_ATTRIBUTED_CTE} SELECT day, status, message, response_status, supplier, origin, n FROM att"""

SUPPLIER_FILTER = f"""WITH {_ATTRIBUTED_CTE}
SELECT day, status, message, response_status, supplier, origin, n FROM att WHERE supplier = 'Norte Cadastro'"""

TOP_ORIGINS = f"""WITH {_ATTRIBUTED_CTE}
SELECT origin, CAST(sum(n) AS BIGINT) AS n, CAST(row_number() OVER (ORDER BY sum(n) DESC, origin) AS INTEGER) AS rank_no
FROM att GROUP BY origin ORDER BY n DESC, origin LIMIT 10"""

VERIFY_BATCH = f"""WITH {RECORDS_CTE}, cls AS ({CLASSIFY_SCREEN_CELLS})
SELECT DISTINCT rec.batch, rec.record_pos, rec.task_id, rec.tax_id, rec.unit_no, cls.partner_no, cls.flag, cls.error
FROM rec JOIN cls ON cls.batch = rec.batch AND cls.tax_id = rec.tax_id AND cls.unit_no = rec.unit_no"""

ACTIVE_RESULTS = """SELECT t.id AS task_id, c.tax_id, u.unit_no, t.partner_no, t.created_at, t.updated_at
FROM tasks t JOIN customers c ON c.id = t.customer_id LEFT JOIN units u ON u.id = t.unit_id
WHERE t.status = 'active'"""

ARCHIVE_BATCHES = f"""WITH {ANSWERS_CTE}
SELECT m.batch, CASE WHEN regexp_matches(m.batch, '^batch_([0-9]{{8}}_[0-9]{{6}})_[0-9]+$')
    THEN regexp_extract(m.batch, '^batch_([0-9]{{8}}_[0-9]{{6}})_[0-9]+$', 1) END AS stamp,
  CAST(coalesce(len(m.records), 0) AS BIGINT) AS n_records,
  CAST((SELECT count(*) FROM ib WHERE ib.batch = m.batch) AS BIGINT) AS n_answer_lines
FROM manifests m"""

UPSERT_RESPONSES = """WITH seed(id, message, status) AS (VALUES
  (1, 'Installation active', 'active'),
  (2, 'Installation inactive', 'inactive'),
  (3, 'Entered data does not belong to the current holder of the installation', 'inactive'),
  (4, 'Awaiting processing', 'pending'))
SELECT CAST(id AS INTEGER) AS id, message, status FROM seed
UNION ALL SELECT id, message, status FROM responses WHERE id NOT IN (SELECT id FROM seed)"""

DELETE_CUSTOMERS_CASCADE = """WITH gone AS (SELECT id FROM customers WHERE tax_id = '00000000000'),
gone_units AS (SELECT id FROM units WHERE customer_id IN (SELECT id FROM gone))
SELECT 'customers' AS table_name, (SELECT count(*) FROM gone) AS deleted, CAST(0 AS BIGINT) AS nulled
UNION ALL SELECT 'units', (SELECT count(*) FROM units WHERE customer_id IN (SELECT id FROM gone)), 0
UNION ALL SELECT 'tasks', (SELECT count(*) FROM tasks WHERE customer_id IN (SELECT id FROM gone)),
  (SELECT count(*) FROM tasks WHERE customer_id NOT IN (SELECT id FROM gone) AND unit_id IN (SELECT id FROM gone_units))
UNION ALL SELECT 'phones', (SELECT count(*) FROM phones WHERE customer_id IN (SELECT id FROM gone)), 0
UNION ALL SELECT 'addresses', (SELECT count(*) FROM addresses WHERE customer_id IN (SELECT id FROM gone)),
  (SELECT count(*) FROM addresses WHERE (customer_id IS NULL OR customer_id NOT IN (SELECT id FROM gone)) AND unit_id IN (SELECT id FROM gone_units))"""

INVALID_TASK_STATES = """SELECT id AS task_id, customer_id, status, updated_at FROM tasks
WHERE response_id IS NULL AND status <> 'pending'"""

REPAIR_TASK_STATES = """SELECT id AS task_id,
  CASE WHEN response_id IS NULL AND status <> 'pending' THEN 'pending' ELSE status END AS status, response_id
FROM tasks"""

CHECK_CONSTRAINTS = """SELECT 'customers.tax_id_unique' AS check_name,
  CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM customers WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING count(*) > 1)), 0) AS BIGINT) AS n_violations
UNION ALL SELECT 'units.pair_unique',
  coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM units WHERE customer_id IS NOT NULL AND unit_no IS NOT NULL GROUP BY customer_id, unit_no HAVING count(*) > 1)), 0)
UNION ALL SELECT 'units.customer_fk', (SELECT count(*) FROM units WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL))
UNION ALL SELECT 'tasks.customer_fk', (SELECT count(*) FROM tasks WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL))
UNION ALL SELECT 'tasks.unit_fk', (SELECT count(*) FROM tasks WHERE unit_id IS NOT NULL AND unit_id NOT IN (SELECT id FROM units WHERE id IS NOT NULL))
UNION ALL SELECT 'tasks.response_fk', (SELECT count(*) FROM tasks WHERE response_id IS NOT NULL AND response_id NOT IN (SELECT id FROM responses WHERE id IS NOT NULL))
UNION ALL SELECT 'tasks.status_domain', (SELECT count(*) FROM tasks WHERE status NOT IN ('pending', 'processing', 'active', 'inactive'))
UNION ALL SELECT 'phones.customer_fk', (SELECT count(*) FROM phones WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL))
UNION ALL SELECT 'addresses.customer_fk', (SELECT count(*) FROM addresses WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL))
UNION ALL SELECT 'addresses.unit_fk', (SELECT count(*) FROM addresses WHERE unit_id IS NOT NULL AND unit_id NOT IN (SELECT id FROM units WHERE id IS NOT NULL))
UNION ALL SELECT 'imports.status_domain', (SELECT count(*) FROM imports WHERE status NOT IN ('pending', 'processing', 'completed', 'failed'))
UNION ALL SELECT 'tasks.required', (SELECT count(*) FROM tasks WHERE customer_id IS NULL OR status IS NULL)"""

RECONCILE_REPORTS = f"""WITH {_DAILY_CTE}, rep AS (
  SELECT 'all' AS grain, 'all' AS group_value, sum(n) AS n FROM da
  UNION ALL SELECT 'status', status, sum(n) FROM da GROUP BY status
  UNION ALL SELECT 'day', strftime(day, '%Y-%m-%d'), sum(n) FROM da GROUP BY day
), base AS (
  SELECT 'all' AS grain, 'all' AS group_value, count(*) AS n FROM tasks WHERE {_FINISHED}
  UNION ALL SELECT 'status', status, count(*) FROM tasks WHERE {_FINISHED} GROUP BY status
  UNION ALL SELECT 'day', strftime(CAST(updated_at AS DATE), '%Y-%m-%d'), count(*) FROM tasks WHERE {_FINISHED} GROUP BY 2
)
SELECT grain, group_value, CAST(coalesce(rep.n, 0) AS BIGINT) AS report_n, CAST(coalesce(base.n, 0) AS BIGINT) AS base_n
FROM rep FULL OUTER JOIN base USING (grain, group_value)
WHERE coalesce(rep.n, 0) <> coalesce(base.n, 0)"""

CHECK_SUMMARY = f"""WITH {_DAILY_CTE}, md AS (
  SELECT {_strip('message')} AS message, sum(n) AS n FROM da
  WHERE message IS NOT NULL AND response_status IS NOT NULL AND response_status <> 'pending' GROUP BY 1
), pd AS (
  SELECT strftime(day, '%Y-%m-%d') AS day, sum(n) AS total, coalesce(sum(n) FILTER (WHERE status = 'active'), 0) AS active,
    coalesce(sum(n) FILTER (WHERE status = 'inactive'), 0) AS inactive FROM da GROUP BY 1
)
SELECT 'blank_message' AS check_name, message AS subject, 'blank message' AS detail FROM md WHERE message = ''
UNION ALL SELECT 'parts', day, 'parts do not add up' FROM pd WHERE active + inactive <> total
UNION ALL SELECT DISTINCT 'unmapped_status', status, 'unmapped status' FROM da WHERE status NOT IN ('active', 'inactive')"""

RESUME_BATCHES = f"""WITH {_ANSWERED_PAIRS}, {RECORDS_CTE}, shown AS (SELECT DISTINCT tax_id, unit_no, {_CELLS} FROM portal_records),
last AS (SELECT file, max(row_idx) AS n FROM answers GROUP BY file),
found AS (
  SELECT 'results/' || rec.batch || '.csv' AS file, rec.record_pos, tax_id, unit_no, shown.partner_no, shown.flag, shown.error
  FROM rec JOIN shown USING (tax_id, unit_no)
  WHERE NOT EXISTS (SELECT 1 FROM ap WHERE ap.batch = rec.batch AND ap.tax_key = rec.tax_key AND ap.unit_key = rec.unit_key)
)
SELECT file, row_idx, tax_id, unit_no, partner_no, flag, error FROM answers
UNION ALL
SELECT file, coalesce(n, -1) + row_number() OVER (PARTITION BY file ORDER BY record_pos), tax_id, unit_no, partner_no, flag, error
FROM found LEFT JOIN last USING (file)"""

_LATER = "TIMESTAMP '2024-07-01 01:00:00'"

CLAIM_THEN_APPLY_STATE = f"""WITH {_CANDIDATES}, claimed AS (SELECT * FROM cand ORDER BY updated_at, task_id LIMIT 2000),
shown AS (SELECT DISTINCT tax_id, unit_no, {_CELLS} FROM portal_records),
answered AS (
  SELECT task_id, CAST({_ANSWER_OUTCOME} AS INTEGER) AS response_id, NULLIF(partner_no, '') AS partner_no
  FROM claimed JOIN shown USING (tax_id, unit_no)
  QUALIFY row_number() OVER (PARTITION BY tax_id, unit_no ORDER BY updated_at DESC, task_id DESC) = 1
), changed AS (
  SELECT t.*, CASE WHEN a.task_id IS NOT NULL THEN 'answered' WHEN c.task_id IS NOT NULL THEN 'claimed'
    WHEN t.status = 'processing' AND t.updated_at < {_LATER} - INTERVAL 2 HOUR THEN 'expired' END AS change
  FROM tasks t LEFT JOIN claimed c ON c.task_id = t.id LEFT JOIN answered a ON a.task_id = t.id
)
SELECT id AS task_id, false AS appended, customer_id, unit_id, response_id,
  CASE WHEN change IS NULL THEN status WHEN change = 'claimed' THEN 'processing' ELSE 'pending' END AS status, partner_no, created_at,
  CASE WHEN change IS NULL THEN updated_at WHEN change = 'claimed' THEN {NOW} ELSE {_LATER} END AS updated_at, extracted_at
FROM changed
UNION ALL
SELECT task_id, true, t.customer_id, t.unit_id, a.response_id, CASE a.response_id WHEN 1 THEN 'active' WHEN 4 THEN 'pending' ELSE 'inactive' END,
  a.partner_no, {_LATER}, {_LATER}, {_LATER}
FROM answered a JOIN tasks t ON t.id = a.task_id"""

ANSWER_PERIODS = f"""WITH l AS (SELECT * FROM tasks WHERE {_FINISHED} AND unit_id IS NOT NULL AND response_id IS NOT NULL), c AS (
  SELECT *, CAST(response_id IS DISTINCT FROM lag(response_id) OVER w AS INTEGER) AS changed FROM l
  WINDOW w AS (PARTITION BY customer_id, unit_id ORDER BY updated_at, id)
), p AS (
  SELECT *, sum(changed) OVER (PARTITION BY customer_id, unit_id ORDER BY updated_at, id ROWS UNBOUNDED PRECEDING) AS period_no FROM c
), g AS (
  SELECT customer_id, unit_id, CAST(period_no AS BIGINT) AS period_no, min(response_id) AS response_id, min(updated_at) AS valid_from,
    max(updated_at) AS last_seen, count(*) AS n_lookups, last(partner_no ORDER BY updated_at, id) AS partner_no
  FROM p GROUP BY customer_id, unit_id, period_no
)
SELECT customer_id, unit_id, period_no, response_id, valid_from,
  lead(valid_from) OVER (PARTITION BY customer_id, unit_id ORDER BY period_no) AS valid_to, last_seen, n_lookups, partner_no
FROM g"""

LEAD_FILE_YIELD = f"""WITH {LEAD_KEYS_CTE}, {_STORED_PAIRS}, fp AS (SELECT DISTINCT file, tax_key, unit_key FROM lv WHERE valid),
latest AS (
  SELECT sp.tax_id, sp.unit_no, t.status FROM tasks t JOIN sp ON sp.unit_id = t.unit_id AND sp.customer_id = t.customer_id
  WHERE t.{_FINISHED}
  QUALIFY row_number() OVER (PARTITION BY sp.tax_id, sp.unit_no ORDER BY t.updated_at DESC, t.id DESC) = 1
), j AS (
  SELECT fp.*, latest.status, row_number() OVER (PARTITION BY tax_key, unit_key ORDER BY file) = 1 AS is_new
  FROM fp LEFT JOIN latest ON latest.tax_id = tax_key AND latest.unit_no = unit_key
)
SELECT f.file, count(tax_key) AS pairs, count(*) FILTER (WHERE is_new) AS new_pairs, count(status) AS processed,
  count(tax_key) - count(status) AS pending, count(*) FILTER (WHERE status = 'active') AS active, count(*) FILTER (WHERE status = 'inactive') AS inactive
FROM (SELECT DISTINCT file FROM lead_rows) f LEFT JOIN j USING (file) GROUP BY f.file"""

FILE_REPORT_BY_MONTH = f"""WITH {_FILE_STATS}, m AS (
  SELECT strftime(load_date, '%Y-%m') AS month, count(*) AS imports, CAST(sum(rows_in_file) AS BIGINT) AS rows_in_file, CAST(sum(pairs) AS BIGINT) AS pairs,
    CAST(sum(processed) AS BIGINT) AS processed, CAST(sum(active) AS BIGINT) AS active, CAST(sum(inactive) AS BIGINT) AS inactive
  FROM fa GROUP BY 1
)
SELECT month, imports, rows_in_file, pairs, processed, greatest(pairs - processed, 0) AS pending,
  active, {_label('active', 'processed', '-')} AS pct_active, inactive, {_label('inactive', 'processed', '-')} AS pct_inactive
FROM m"""

DELETE_IMPORTS_CASCADE = """SELECT i.id AS import_id, i.filename, i.status, count(s.id) AS n_rows,
  count(*) FILTER (WHERE s.status = 'valid' AND s.processed_at IS NULL) AS n_unprocessed
FROM imports i LEFT JOIN staged_rows s ON s.import_id = i.id
WHERE i.created_at < TIMESTAMP '2024-03-01 00:00:00' GROUP BY ALL"""

RECONCILE_MESSAGES = f"""WITH f AS (
  SELECT CAST(t.updated_at AS DATE) AS day, {_strip('r.message')} AS message,
    r.id IS NOT NULL AND t.updated_at < TIMESTAMP '2024-06-30 17:00:00' AS reported
  FROM tasks t LEFT JOIN responses r ON r.id = t.response_id WHERE t.{_FINISHED}
), levels AS (SELECT * FROM f UNION ALL SELECT NULL, message, reported FROM f)
SELECT day, message, count(*) FILTER (WHERE reported) AS report_n, count(*) AS base_n
FROM levels GROUP BY day, message HAVING report_n != base_n"""

HOLDER_CONTACTS = f"""WITH latest AS (
  SELECT * FROM tasks WHERE {_FINISHED} AND unit_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, unit_id ORDER BY updated_at DESC, id DESC) = 1
), place AS (
  SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY created_at DESC, id DESC) = 1
), numbers AS (
  SELECT customer_id, kind, list(DISTINCT number ORDER BY number) AS found FROM phones WHERE number IS NOT NULL GROUP BY ALL
)
SELECT l.customer_id, l.unit_id, c.tax_id, c.name, u.unit_no, l.partner_no, l.updated_at AS confirmed_at,
  coalesce(m.found, []) AS mobiles, coalesce(f.found, []) AS landlines, p.street, p.city, p.state, p.postcode
FROM latest l JOIN customers c ON c.id = l.customer_id JOIN units u ON u.id = l.unit_id
LEFT JOIN numbers m ON m.customer_id = l.customer_id AND m.kind = 'mobile'
LEFT JOIN numbers f ON f.customer_id = l.customer_id AND f.kind = 'landline'
LEFT JOIN place p ON p.unit_id = l.unit_id WHERE l.status = 'active'"""

_NAMED_ROWS = f"""SELECT 'lead_rows' AS table_name, tax_key AS tax_id FROM lk
  UNION ALL SELECT 'staged_rows', tax_key FROM staged_rows
  UNION ALL SELECT 'answers', {_match_key('tax_id', 11)} FROM answers
  UNION ALL SELECT 'screen_captures', tax_id FROM screen_captures
  UNION ALL SELECT 'portal_records', tax_id FROM portal_records
  UNION ALL SELECT 'manifests', r.tax_id FROM (SELECT unnest(records) AS r FROM manifests) x"""

ERASE_INACTIVE_PERSONS = f"""WITH {LEAD_KEYS_CTE}, doomed AS (
  SELECT id, tax_id FROM customers c WHERE updated_at < TIMESTAMP '2024-03-01 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM tasks t WHERE t.customer_id = c.id AND t.updated_at >= TIMESTAMP '2024-03-01 00:00:00')
), names AS (
  SELECT id, tax_id FROM doomed d
  WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.tax_id = d.tax_id AND c.id NOT IN (SELECT id FROM doomed))
), held AS (
  SELECT id AS customer_id, 'customers' AS table_name FROM doomed
  UNION ALL SELECT customer_id, 'units' FROM units UNION ALL SELECT customer_id, 'tasks' FROM tasks
  UNION ALL SELECT customer_id, 'phones' FROM phones UNION ALL SELECT customer_id, 'addresses' FROM addresses
  UNION ALL SELECT customer_id, 'customer_origin' FROM customer_origin
)
SELECT customer_id, table_name, count(*) AS n_removed FROM held WHERE customer_id IN (SELECT id FROM doomed) GROUP BY ALL
UNION ALL
SELECT id, table_name, count(*) FROM names JOIN ({_NAMED_ROWS}) n USING (tax_id) GROUP BY ALL"""


def _plain_name(x: str) -> str:
    return f"NULLIF(lower(regexp_replace({x}, '{_WS}', '', 'g')), '')"


RESCUE_REJECTED_LEADS = f"""WITH {LEAD_KEYS_CTE}, {_STORED_PAIRS}, fits AS (
  SELECT lv.file, lv.row_idx, sp.* FROM lv JOIN (SELECT sp.*, {_plain_name('c.name')} AS name FROM sp JOIN customers c ON c.id = sp.customer_id) sp
    ON {_plain_name('lv.name')} = sp.name
    AND (lv.tax_key = sp.tax_id OR lv.tax_key IS NULL AND length(lv.unit_key) = 10 AND lv.unit_key = sp.unit_no)
  WHERE NOT valid
), counted AS (
  SELECT file, row_idx, count(*) AS n, min(customer_id) AS customer_id, min(unit_id) AS unit_id, min(tax_id) AS tax_id, min(unit_no) AS unit_no
  FROM (SELECT DISTINCT * EXCLUDE (name) FROM fits) f GROUP BY file, row_idx
)
SELECT file, row_idx, CASE WHEN tax_key IS NULL THEN 'bad_tax_id' ELSE 'bad_unit_no' END AS reason, coalesce(n, 0) AS n_fits,
  CASE WHEN n = 1 THEN c.customer_id END AS customer_id, CASE WHEN n = 1 THEN c.unit_id END AS unit_id,
  CASE WHEN n = 1 THEN c.tax_id END AS tax_id, CASE WHEN n = 1 THEN c.unit_no END AS unit_no
FROM lv LEFT JOIN counted c USING (file, row_idx) WHERE NOT valid"""

ANSWER_NEW_LEADS = f"""WITH {_LEDGER}, {LEAD_KEYS_CTE}, {_STORED_PAIRS}, pairs AS (
  SELECT tax_key, unit_key, min(file) AS file FROM lv WHERE valid AND file IN (SELECT file FROM newf) GROUP BY ALL
), openp AS (
  SELECT sp.tax_id, sp.unit_no, bool_or(t.status = 'pending' OR t.updated_at < {NOW} - INTERVAL 2 HOUR) AS waiting
  FROM tasks t JOIN sp ON t.unit_id = sp.unit_id AND t.customer_id = sp.customer_id WHERE t.status IN ('pending', 'processing') GROUP BY ALL
), shown AS (
  SELECT DISTINCT tax_id, unit_no, CAST({_ANSWER_OUTCOME} AS INTEGER) AS response_id, NULLIF(partner_no, '') AS partner_no
  FROM (SELECT tax_id, unit_no, {_CELLS} FROM portal_records) c
)
SELECT tax_key, unit_key, file, o.tax_id IS NULL AS queued, s.response_id,
  CASE s.response_id WHEN 1 THEN 'active' WHEN 4 THEN 'pending' WHEN 2 THEN 'inactive' WHEN 3 THEN 'inactive' END AS status, s.partner_no
FROM pairs p LEFT JOIN openp o ON o.tax_id = p.tax_key AND o.unit_no = p.unit_key
LEFT JOIN shown s ON s.tax_id = p.tax_key AND s.unit_no = p.unit_key AND coalesce(o.waiting, true)"""

# Query name -> reference SQL, for every query whose result SQL can state.
ORACLE_SQL: dict[str, str] = {
    "normalize_lead_keys": NORMALIZE_LEAD_KEYS,
    "validate_lead_rows": VALIDATE_LEAD_ROWS,
    "clean_lead_payload": CLEAN_LEAD_PAYLOAD,
    "lead_phones": LEAD_PHONES,
    "interpret_answers": INTERPRET_ANSWERS,
    "classify_screen_cells": CLASSIFY_SCREEN_CELLS,
    "dedupe_lead_pairs": DEDUPE_LEAD_PAIRS,
    "offered_files": OFFERED_FILES,
    "manifest_index": MANIFEST_INDEX,
    "new_lead_files": NEW_LEAD_FILES,
    "stage_lead_files": STAGE_LEAD_FILES,
    "load_staged_leads": LOAD_STAGED_LEADS,
    "claim_batch": CLAIM_BATCH,
    "apply_results": APPLY_RESULTS,
    "refresh_reports": REFRESH_REPORTS,
    "stream_stage_leads": STAGE_LEAD_FILES,
    "stream_apply_results": APPLY_RESULTS,
    "stream_daily_agg": DAILY_AGG,
    "recover_stuck_imports": RECOVER_STUCK_IMPORTS,
    "import_ledger": IMPORT_LEDGER,
    "new_customers": NEW_CUSTOMERS,
    "new_units": NEW_UNITS,
    "enqueue_tasks": ENQUEUE_TASKS,
    "new_phones": NEW_PHONES,
    "new_addresses": NEW_ADDRESSES,
    "mark_processed": MARK_PROCESSED,
    "check_summary": CHECK_SUMMARY,
    "reconcile_reports": RECONCILE_REPORTS,
    "invalid_task_states": INVALID_TASK_STATES,
    "repair_task_states": REPAIR_TASK_STATES,
    "check_constraints": CHECK_CONSTRAINTS,
    "latest_pending": LATEST_PENDING,
    "next_batch": NEXT_BATCH,
    "next_batch_distinct": NEXT_BATCH_DISTINCT,
    "queue_status_counts": QUEUE_STATUS_COUNTS,
    "expire_claims": EXPIRE_CLAIMS,
    "correlate_answers": CORRELATE_ANSWERS,
    "release_answered": RELEASE_ANSWERED,
    "apply_stats": APPLY_STATS,
    "batch_progress": BATCH_PROGRESS,
    "remaining_batch_pairs": REMAINING_BATCH_PAIRS,
    "coverage_agg": COVERAGE_AGG,
    "message_distribution": MESSAGE_DISTRIBUTION,
    "daily_summary": DAILY_SUMMARY,
    "file_report": FILE_REPORT,
    "period_options": PERIOD_OPTIONS,
    "filter_period_summary": FILTER_PERIOD_SUMMARY,
    "latest_file_per_customer": LATEST_FILE_PER_CUSTOMER,
    "attributed_agg": ATTRIBUTED_AGG,
    "supplier_filter": SUPPLIER_FILTER,
    "top_origins": TOP_ORIGINS,
    "verify_batch": VERIFY_BATCH,
    "active_results": ACTIVE_RESULTS,
    "archive_batches": ARCHIVE_BATCHES,
    "upsert_responses": UPSERT_RESPONSES,
    "delete_customers_cascade": DELETE_CUSTOMERS_CASCADE,
    "finished_tasks": FINISHED_TASKS,
    "daily_agg": DAILY_AGG,
    "file_distincts": FILE_DISTINCTS,
    "global_totals": GLOBAL_TOTALS,
    "file_agg": FILE_AGG,
    "resume_batches": RESUME_BATCHES,
    "claim_then_apply_state": CLAIM_THEN_APPLY_STATE,
    "answer_periods": ANSWER_PERIODS,
    "lead_file_yield": LEAD_FILE_YIELD,
    "file_report_by_month": FILE_REPORT_BY_MONTH,
    "delete_imports_cascade": DELETE_IMPORTS_CASCADE,
    "reconcile_messages": RECONCILE_MESSAGES,
    "holder_contacts": HOLDER_CONTACTS,
    "erase_inactive_persons": ERASE_INACTIVE_PERSONS,
    "rescue_rejected_leads": RESCUE_REJECTED_LEADS,
    "answer_new_leads": ANSWER_NEW_LEADS,
}
