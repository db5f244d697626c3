"""The whole warehouse as one standard SQL statement, for checking the Spark jobs.

The tests run these statements on DuckDB over the same landed tables (registered as views under
their table names) and compare the results with the Spark jobs. The history here is computed
differently from the pipeline: not batch by batch with joins against stored state, but in one
pass with window functions over every batch's rows (a version opens wherever a key's tracked
values differ from its previous non-skipped batch), so agreement checks both.

``WAREHOUSE_CTES`` ends with the named intermediate results below; a query appends its SELECT:

- ``runs(batch_no, run_ts)``
- ``raw_sales``, ``raw_stores``, ``raw_features``: typed rows of every batch
- ``enriched``: the wide table of every batch
- ``batch_facts``: one row per distinct non-null-key row of a batch, with ``variants``
- ``history``: every version, with the batch that opened it (``open_batch``)
- ``date_dim``, ``store_dim``: final dimension state
- ``current``: the current facts with date attributes
- ``changes(batch_no, store_id, dept_id, date_id, status)``
"""

from __future__ import annotations

NULL_TOKENS_SQL = "('', 'NA', 'NULL', 'null')"
TRACKED_SQL = [
    "store_size", "store_weekly_sales", "fuel_price", "temperature", "unemployment", "cpi",
    "markdown1", "markdown2", "markdown3", "markdown4", "markdown5",
]
VALUES_SQL = ["store_size", "store_type"] + TRACKED_SQL[1:] + ["isholiday"]


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN {NULL_TOKENS_SQL} THEN NULL ELSE {c} END"


def _id(c: str) -> str:
    return f"CAST(CAST({_nt(c)} AS DECIMAL(38,0)) AS BIGINT)"


def _dec(c: str, p: int, s: int) -> str:
    return f"CAST({_nt(c)} AS DECIMAL({p},{s}))"


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
        f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
    )


def _flag(c: str) -> str:
    return f"coalesce({c} = 'TRUE', false)"


_KEY = "store_id, dept_id, date_id"
_lags = ",\n         ".join(f"lag({c}) OVER w AS prev_{c}" for c in TRACKED_SQL)
_changed = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in TRACKED_SQL)

WAREHOUSE_CTES = f"""
WITH m AS (
  SELECT extract_id, batch_no, file_kind, landed_at FROM extract_manifest
), runs AS (
  SELECT batch_no, max(landed_at) AS run_ts FROM m GROUP BY batch_no
), raw_sales AS (
  SELECT m.batch_no, x.extract_id,
         {_id('x.store')} AS store_id, {_id('x.dept')} AS dept_id,
         {_date(_nt('x.date'))} AS dt, {_dec('x.weekly_sales', 18, 2)} AS weekly_sales,
         {_flag('x.is_holiday')} AS isholiday, {_nt('x.date')} AS date_text
  FROM dept_sales_extract x JOIN m ON m.extract_id = x.extract_id AND m.file_kind = 'department'
), raw_stores AS (
  SELECT m.batch_no, x.extract_id, {_id('x.store')} AS store_id, {_nt('x.type')} AS store_type,
         {_id('x.size')} AS store_size
  FROM store_extract x JOIN m ON m.extract_id = x.extract_id AND m.file_kind = 'stores'
), raw_features AS (
  SELECT m.batch_no, x.extract_id, {_id('x.store')} AS store_id, {_date(_nt('x.date'))} AS dt,
         {_dec('x.temperature', 10, 2)} AS temperature, {_dec('x.fuel_price', 10, 3)} AS fuel_price,
         {_dec('x.markdown1', 10, 2)} AS markdown1, {_dec('x.markdown2', 10, 2)} AS markdown2,
         {_dec('x.markdown3', 10, 2)} AS markdown3, {_dec('x.markdown4', 10, 2)} AS markdown4,
         {_dec('x.markdown5', 10, 2)} AS markdown5, {_dec('x.cpi', 12, 6)} AS cpi,
         {_dec('x.unemployment', 10, 3)} AS unemployment, {_flag('x.is_holiday')} AS isholiday
  FROM fact_extract x JOIN m ON m.extract_id = x.extract_id AND m.file_kind = 'fact'
), enriched AS (
  SELECT s.batch_no, s.store_id, s.dept_id,
         CAST(strftime(s.dt, '%Y%m%d') AS BIGINT) AS date_id,
         st.store_size, st.store_type, s.weekly_sales AS store_weekly_sales,
         f.fuel_price, f.temperature, f.unemployment, f.cpi,
         f.markdown1, f.markdown2, f.markdown3, f.markdown4, f.markdown5,
         s.isholiday, r.run_ts AS insert_dts, r.run_ts AS update_dts
  FROM raw_sales s
  JOIN runs r ON r.batch_no = s.batch_no
  LEFT JOIN raw_features f ON f.batch_no = s.batch_no AND f.store_id = s.store_id AND f.dt = s.dt
  LEFT JOIN raw_stores st ON st.batch_no = s.batch_no AND st.store_id = s.store_id
), distinct_rows AS (
  SELECT DISTINCT batch_no, {_KEY}, {', '.join(VALUES_SQL)}
  FROM enriched
  WHERE store_id IS NOT NULL AND dept_id IS NOT NULL AND date_id IS NOT NULL
), batch_facts AS (
  SELECT *, count(*) OVER (PARTITION BY batch_no, {_KEY}) AS variants FROM distinct_rows
), present AS (
  SELECT b.*, r.run_ts FROM batch_facts b JOIN runs r USING (batch_no) WHERE variants = 1
), seq AS (
  SELECT *, lag(batch_no) OVER w AS prev_batch,
         {_lags}
  FROM present
  WINDOW w AS (PARTITION BY {_KEY} ORDER BY batch_no)
), seq_status AS (
  SELECT *, CASE WHEN prev_batch IS NULL THEN 'new'
                 WHEN {_changed} THEN 'changed' ELSE 'same' END AS status
  FROM seq
), opened AS (
  SELECT * FROM seq_status WHERE status IN ('new', 'changed')
), history AS (
  SELECT {_KEY}, {', '.join(TRACKED_SQL)}, store_type, isholiday,
         run_ts AS insert_dts, run_ts AS update_dts, run_ts AS valid_from,
         lead(run_ts) OVER (PARTITION BY {_KEY} ORDER BY batch_no) AS valid_to,
         batch_no AS open_batch,
         lead(batch_no) OVER (PARTITION BY {_KEY} ORDER BY batch_no) AS close_batch
  FROM opened
), date_attrs AS (
  SELECT batch_no, date_id, bool_or(coalesce(isholiday, false)) AS isholiday
  FROM enriched WHERE date_id IS NOT NULL GROUP BY batch_no, date_id
), date_dim AS (
  SELECT date_id, CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS date,
         arg_max(isholiday, batch_no) AS isholiday,
         min(r.run_ts) AS insert_date, max(r.run_ts) AS update_date
  FROM date_attrs JOIN runs r USING (batch_no) GROUP BY date_id
), store_attrs AS (
  SELECT batch_no, store_id, dept_id, max(store_type) AS store_type, max(store_size) AS store_size
  FROM enriched WHERE store_id IS NOT NULL AND dept_id IS NOT NULL
  GROUP BY batch_no, store_id, dept_id
), store_span AS (
  SELECT store_id, dept_id, max(batch_no) AS last_batch,
         min(r.run_ts) AS insert_date, max(r.run_ts) AS update_date
  FROM store_attrs JOIN runs r USING (batch_no) GROUP BY store_id, dept_id
), store_dim AS (
  SELECT d.store_id, d.dept_id, a.store_type, a.store_size, d.insert_date, d.update_date
  FROM store_span d JOIN store_attrs a
    ON a.store_id = d.store_id AND a.dept_id = d.dept_id AND a.batch_no = d.last_batch
), current AS (
  SELECT h.store_id, h.dept_id, h.date_id, h.store_size, h.store_weekly_sales, h.fuel_price,
         h.temperature, h.unemployment, h.cpi, h.markdown1, h.markdown2, h.markdown3,
         h.markdown4, h.markdown5, h.valid_from, d.date, d.isholiday
  FROM history h LEFT JOIN date_dim d ON d.date_id = h.date_id
  WHERE h.valid_to IS NULL
), key_batches AS (
  SELECT batch_no, {_KEY}, max(variants) > 1 AS skipped
  FROM batch_facts GROUP BY batch_no, {_KEY}
), first_present AS (
  SELECT {_KEY}, min(batch_no) AS first_batch FROM present GROUP BY {_KEY}
), change_grid AS (
  SELECT batch_no, {_KEY} FROM key_batches
  UNION
  SELECT r.batch_no, f.store_id, f.dept_id, f.date_id
  FROM first_present f JOIN runs r ON r.batch_no > f.first_batch
), changes AS (
  SELECT g.batch_no, g.store_id, g.dept_id, g.date_id,
         CASE WHEN k.skipped THEN 'skipped'
              WHEN k.batch_no IS NULL THEN 'absent'
              ELSE s.status END AS status
  FROM change_grid g
  LEFT JOIN key_batches k ON k.batch_no = g.batch_no AND k.store_id = g.store_id
       AND k.dept_id = g.dept_id AND k.date_id = g.date_id
  LEFT JOIN seq_status s ON s.batch_no = g.batch_no AND s.store_id = g.store_id
       AND s.dept_id = g.dept_id AND s.date_id = g.date_id
)
"""
