"""DuckDB reference queries for the landing-zone CSV jobs."""

from cardsieve.plans.common_sql import (
    JOIN_REPORT_CUTOFFS,
    FINITE_OR_NULL,
    UNNEST_ALL_SCORES,
    FULLY_SCORED,
    LIFT,
    ROUNDED_PRECISION,
    SAVED_WEIGHTS,
    render_per_column,
    rank_sql,
)

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_PARSE_INTEGER = "CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({0}) AS BIGINT) END"
_PARSE_DOUBLE = """CASE WHEN regexp_full_match({0}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(try_cast(trim({0}) AS DOUBLE)) THEN try_cast(trim({0}) AS DOUBLE) END"""
_FIELD_BY_NAME = "fields[list_position(names, '{0}')]"
_SCORE_COLUMNS = ["iso_score", "ae_score", "gmm_score"]
_INTEGER_COLUMNS = ["transaction_id", "is_fraud", "transaction_dt", "card1"]
_DOUBLE_COLUMNS = ["transaction_amt", "addr1", "id_01", *_SCORE_COLUMNS]
_IS_TYPE_MISMATCH = f"{_FIELD_BY_NAME} IS NOT NULL AND {{0}} IS NULL"

_PARSED_LINES_CTES = f"""
headers AS (SELECT file_name, string_split(line_text, ',') AS names FROM csv_line WHERE line_no = 1),
split_lines AS (
    SELECT file_name, line_no, line_text, names, regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1) AS written,
        [if(f IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, f) FOR f IN
            [if(q[1] = '"', replace(q[2:-2], '""', '"'), q) FOR q IN written]
        ] AS fields,
        CASE WHEN NOT regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN 'quoting'
            WHEN len(fields) > len(names) THEN 'too_many_fields' END AS flaw
    FROM csv_line JOIN headers USING (file_name) WHERE line_no > 1 AND line_text != ''
),
lines AS (
    SELECT *, {render_per_column(f"{_PARSE_INTEGER.format(_FIELD_BY_NAME)} AS {{0}}", _INTEGER_COLUMNS)},
        {render_per_column(f"{_PARSE_DOUBLE.format(_FIELD_BY_NAME)} AS {{0}}", _DOUBLE_COLUMNS)},
        {render_per_column(f"{_FIELD_BY_NAME} AS {{0}}", ["product_cd", "card4", "p_emaildomain", "device_type", "device_info"])}
    FROM split_lines
),
scored AS (FROM lines WHERE starts_with(file_name, 'scored_') AND flaw IS NULL AND {FULLY_SCORED})
"""

INGESTED_ROWS = f"""
WITH {_PARSED_LINES_CTES},
transactions AS (
    SELECT file_name, line_no, transaction_id, is_fraud, transaction_dt, transaction_amt, product_cd, card1, card4,
        addr1, p_emaildomain
    FROM lines WHERE starts_with(file_name, 'transaction_') AND flaw IS NULL
        AND true NOT IN ({render_per_column(_IS_TYPE_MISMATCH, [*_INTEGER_COLUMNS, "transaction_amt", "addr1"])})
),
identities AS (
    SELECT transaction_id, id_01, device_type, device_info
    FROM lines WHERE starts_with(file_name, 'identity_') AND flaw IS NULL AND NOT ({_IS_TYPE_MISMATCH.format("id_01")})
)
SELECT * FROM transactions LEFT JOIN identities USING (transaction_id) WHERE transaction_id IS NOT NULL
"""

REJECTED_LINES = f"""
WITH {_PARSED_LINES_CTES}
SELECT file_name, line_no,
    CASE WHEN flaw IS NOT NULL THEN flaw WHEN transaction_id IS NULL THEN 'bad_id'
        WHEN true IN ({render_per_column(_IS_TYPE_MISMATCH, _INTEGER_COLUMNS + _DOUBLE_COLUMNS)}) THEN 'bad_value' END AS reason,
    line_text
FROM lines WHERE reason IS NOT NULL
"""

INFERRED_TYPES = f"""
WITH {_PARSED_LINES_CTES},
columns AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name FROM headers
),
cells AS (
    SELECT file_name, column_no, column_name, line_no, fields[column_no] AS field
    FROM columns LEFT JOIN (FROM split_lines WHERE flaw IS NULL) USING (file_name)
)
SELECT file_name, column_no, column_name,
    CASE WHEN count(field) > 0 AND count({_PARSE_INTEGER.format("field")}) = count(line_no) THEN 'bigint'
        WHEN count({_PARSE_DOUBLE.format("field")}) = count(field) THEN 'double' ELSE 'string' END AS inferred_type,
    count(field) AS n_values, count(line_no) - count(field) AS n_missing
FROM cells GROUP BY file_name, column_no, column_name
"""

FILE_VALIDATION_RESULTS = f"""
WITH {_PARSED_LINES_CTES},
checked AS (
    SELECT file_name, [c FOR c IN ['ae_score', 'gmm_score', 'is_fraud', 'iso_score'] IF c NOT IN names] AS absent
    FROM headers WHERE starts_with(file_name, 'scored_')
)
SELECT file_name, len(absent) = 0 AS accepted, coalesce(array_to_string(absent, ','), '') AS lacking,
    (SELECT count(*) FROM lines WHERE file_name = checked.file_name) AS n_lines,
    (SELECT count(*) FROM scored WHERE file_name = checked.file_name AND is_fraud IN (0, 1)) AS n_usable
FROM checked
"""

MERGED_SCORES = f"""
WITH {_PARSED_LINES_CTES},
versions AS (
    SELECT '' AS file_name, 0 AS line_no, transaction_id, is_fraud, {render_per_column(f"{FINITE_OR_NULL} AS {{0}}", _SCORE_COLUMNS)}
    FROM scored_transaction
    UNION ALL
    SELECT file_name, line_no, transaction_id, if(is_fraud IN (0, 1), is_fraud, NULL), {render_per_column("{0}", _SCORE_COLUMNS)}
    FROM scored WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, last(is_fraud ORDER BY file_name, line_no) FILTER (is_fraud IS NOT NULL) AS is_fraud,
    {render_per_column("last({0} ORDER BY file_name, line_no) AS {0}", _SCORE_COLUMNS)}, nullif(max(file_name), '') AS source_file
FROM versions GROUP BY transaction_id
"""

PRECISION_BY_FILE = f"""
WITH {_PARSED_LINES_CTES},
weights AS (
    SELECT {render_per_column("{0} / coalesce(nullif(w_iso + w_ae + w_gmm, 0), 1) AS {0}", ["w_iso", "w_ae", "w_gmm"])}
    FROM {SAVED_WEIGHTS}
),
scores AS (SELECT file_name, line_no, is_fraud, {UNNEST_ALL_SCORES} FROM scored, weights WHERE is_fraud IN (0, 1))
SELECT file_name, detector, top_pct, rank_no AS k, hits, {ROUNDED_PRECISION} AS precision_at_k,
    n_frauds / n_rows AS fraud_rate, {LIFT} AS lift
FROM {rank_sql("scores", "file_name, detector", tiebreak="line_no")} {JOIN_REPORT_CUTOFFS}
"""
