"""DuckDB statements that state what the queries return.

They are written independently of the Spark code, with DuckDB's own string,
regex and date functions, over the archive tables registered as views under
their names (``numbered_obs``, ``unnumbered_obs``, ``orbit_catalog``, ...).
The tests run them next to the Spark queries and compare the results.

``DECODED_LINES`` is a common table expression over both logs giving
``layout, value, batch_id, received_at, packed_id, date_text, id, ts``;
``id`` and ``ts`` are null where the field does not decode.
"""

DECODED_LINES = r"""
logs AS (
    SELECT 'numbered' AS layout, value, batch_id, received_at, substr(value, 1, 5) AS packed_id
    FROM numbered_obs
    UNION ALL
    SELECT 'unnumbered' AS layout, value, batch_id, received_at, substr(value, 6, 7) AS packed_id
    FROM unnumbered_obs
),
sliced AS (
    SELECT *,
        substr(value, 16, 16) AS date_text,
        strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz', substr(packed_id, 1, 1)) - 1 AS b1,
        strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz', substr(packed_id, 5, 1)) - 1 AS b5,
        try_strptime(substr(substr(value, 16, 16), 1, 10), '%Y %m %d') AS day_ts
    FROM logs
),
decoded AS (
    SELECT layout, value, batch_id, received_at, packed_id, date_text,
        CASE
            WHEN regexp_full_match(packed_id, '[0-9A-Za-z][0-9]{4}') AND packed_id <> '00000'
                THEN CAST(b1 * 10000 + CAST(substr(packed_id, 2, 4) AS INTEGER) AS VARCHAR)
            WHEN regexp_full_match(packed_id, '[A-Z][0-9]{2}[A-Z][0-9A-Za-z][0-9][A-Z]')
                THEN CAST(b1 AS VARCHAR) || substr(packed_id, 2, 2) || ' ' || substr(packed_id, 4, 1)
                     || substr(packed_id, 7, 1)
                     || CASE WHEN b5 * 10 + CAST(substr(packed_id, 6, 1) AS INTEGER) > 0
                             THEN CAST(b5 * 10 + CAST(substr(packed_id, 6, 1) AS INTEGER) AS VARCHAR)
                             ELSE '' END
            WHEN regexp_full_match(packed_id, '(PL|T[123])S[0-9]{4}')
                THEN substr(packed_id, 4, 4) || ' ' || substr(packed_id, 1, 1) || '-' || substr(packed_id, 2, 1)
        END AS id,
        CASE
            WHEN regexp_full_match(date_text, '[0-9]{4} [0-9]{2} [0-9]{2}[. ][0-9 ]{0,5}') AND day_ts IS NOT NULL
                THEN date_diff('day', DATE '1970-01-01', CAST(day_ts AS DATE)) * 86400
                     + (CAST(replace(rpad(substr(date_text, 12, 5), 5, ' '), ' ', '0') AS BIGINT) * 864 + 500) // 1000
        END AS ts
    FROM sliced
),
usable AS (
    SELECT * FROM decoded WHERE id IS NOT NULL AND ts IS NOT NULL
)"""

CATALOG_KEYED = r"""
keyed AS (
    SELECT *,
        CASE WHEN Number IS NOT NULL
             THEN substr(Number, 2, greatest(length(Number) - 2, 0))
             ELSE Principal_desig END AS id
    FROM orbit_catalog
)"""

# Accepted feed records: one JSON object whose catalog fields hold null or a
# value of the field's type, parsed into the catalog columns as ``accepted``.
FEED_ACCEPTED = r"""
feed AS (
    SELECT *, CASE WHEN json_valid(record) THEN CAST(record AS JSON) END AS j FROM catalog_feed
),
typed AS (
    SELECT *,
        json_type(j) = 'OBJECT' AS is_object,
        list_bool_and([coalesce(json_type(j, '$.' || f), 'NULL') IN ('VARCHAR', 'NULL')
            FOR f IN ['Number', 'Name', 'Principal_desig', 'Arc_years', 'U', 'Last_obs', 'Orbit_type']]) AS strings_ok,
        list_bool_and([coalesce(json_type(j, '$.' || f), 'NULL') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
            FOR f IN ['Epoch', 'M', 'Peri', 'Node', 'i', 'e', 'n', 'a', 'H', 'G', 'rms',
                      'Perihelion_dist', 'Aphelion_dist', 'Orbital_period']]) AS doubles_ok,
        list_bool_and([coalesce(json_type(j, '$.' || f), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
                       AND coalesce(TRY_CAST(json_extract(j, '$.' || f) AS BIGINT) BETWEEN -2147483648 AND 2147483647,
                                    json_type(j, '$.' || f) = 'NULL' OR json_type(j, '$.' || f) IS NULL)
            FOR f IN ['Num_obs', 'Num_opps', 'Arc_length']]) AS ints_ok,
        coalesce(json_type(j, '$.Other_desigs'), 'NULL') = 'NULL'
            OR (json_type(j, '$.Other_desigs') = 'ARRAY'
                AND list_bool_and([coalesce(json_type(x), 'NULL') IN ('VARCHAR', 'NULL')
                                   FOR x IN CAST(json_extract(j, '$.Other_desigs') AS JSON[])])) AS desigs_ok
    FROM feed
),
accepted AS (
    SELECT feed_file, line_no, published_at,
        json_extract_string(j, '$.Number') AS Number,
        json_extract_string(j, '$.Name') AS Name,
        json_extract_string(j, '$.Principal_desig') AS Principal_desig,
        CAST(json_extract(j, '$.Other_desigs') AS VARCHAR[]) AS Other_desigs,
        CAST(json_extract(j, '$.Epoch') AS DOUBLE) AS Epoch,
        CAST(json_extract(j, '$.M') AS DOUBLE) AS M,
        CAST(json_extract(j, '$.Peri') AS DOUBLE) AS Peri,
        CAST(json_extract(j, '$.Node') AS DOUBLE) AS Node,
        CAST(json_extract(j, '$.i') AS DOUBLE) AS i,
        CAST(json_extract(j, '$.e') AS DOUBLE) AS e,
        CAST(json_extract(j, '$.n') AS DOUBLE) AS n,
        CAST(json_extract(j, '$.a') AS DOUBLE) AS a,
        CAST(json_extract(j, '$.H') AS DOUBLE) AS H,
        CAST(json_extract(j, '$.G') AS DOUBLE) AS G,
        CAST(json_extract(j, '$.Num_obs') AS INTEGER) AS Num_obs,
        CAST(json_extract(j, '$.Num_opps') AS INTEGER) AS Num_opps,
        json_extract_string(j, '$.Arc_years') AS Arc_years,
        CAST(json_extract(j, '$.Arc_length') AS INTEGER) AS Arc_length,
        CAST(json_extract(j, '$.rms') AS DOUBLE) AS rms,
        json_extract_string(j, '$.U') AS U,
        json_extract_string(j, '$.Last_obs') AS Last_obs,
        CAST(json_extract(j, '$.Perihelion_dist') AS DOUBLE) AS Perihelion_dist,
        CAST(json_extract(j, '$.Aphelion_dist') AS DOUBLE) AS Aphelion_dist,
        CAST(json_extract(j, '$.Orbital_period') AS DOUBLE) AS Orbital_period,
        json_extract_string(j, '$.Orbit_type') AS Orbit_type
    FROM typed
    WHERE is_object AND strings_ok AND doubles_ok AND ints_ok AND desigs_ok
)"""
