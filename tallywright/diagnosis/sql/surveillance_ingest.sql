WITH responses AS (
    SELECT code, if(json_valid(body), body, '{}')::JSON AS doc
    FROM lookups
    WHERE list_name = 'surveillance'
), records AS (
    SELECT code, record_no, r, nullif(@lower(r ->> 'region'), '') AS region, @int((r ->> 'epiweek')) AS epiweek
    FROM responses, unnest(doc -> '$.epidata[*]') WITH ORDINALITY t(r, record_no)
    WHERE (doc ->> 'result') = '1'
    QUALIFY bool_and((region IS NOT NULL AND epiweek BETWEEN 100000 AND 999999) IS TRUE) OVER (PARTITION BY code)
)
SELECT region, epiweek,
       @sunday(make_date(epiweek // 100, 1, 4)) + (epiweek % 100 - 1) * 7 AS week_start,
       try_cast(r ->> 'ili' AS DOUBLE) AS ili_pct,
       try_cast(r ->> 'wili' AS DOUBLE) AS wili_pct,
       ili_pct / 100 AS ili_share,
       @int((r ->> 'num_ili')) AS num_ili,
       @int((r ->> 'num_patients')) AS num_patients,
       @int((r ->> 'num_providers')) AS num_providers,
       @date((r ->> 'release_date')) AS release_date,
       @int((r ->> 'issue')) AS issue
FROM records
QUALIFY row_number() OVER (PARTITION BY region, epiweek ORDER BY issue DESC, code DESC, record_no DESC) = 1
