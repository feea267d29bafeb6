WITH facility AS (
    SELECT @upper(l.code) AS code FROM lookups l WHERE list_name = 'facility'
), diagnosis AS (
    SELECT code, category FROM lookups WHERE list_name = 'diagnosis'
), surveillance_series AS (
    SELECT * FROM surveillance_ingest WHERE region = 'zr'
), results(rule, target, rows_checked, failures) AS (
    SELECT 'unique', 'facility.code', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM facility GROUP BY code HAVING count(code) > 1))
    FROM facility
    UNION ALL
    SELECT 'not_null', 'facility.code', count(*), count(*) - count(code) FROM facility
    UNION ALL
    SELECT 'unique', 'diagnosis.code', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM diagnosis GROUP BY code HAVING count(code) > 1))
    FROM diagnosis
    UNION ALL
    SELECT 'not_null', 'diagnosis.code', count(*), count(*) - count(code) FROM diagnosis
    UNION ALL
    SELECT 'unique', 'facility_dimension.facility_id', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM facility_dimension GROUP BY facility_id HAVING count(facility_id) > 1))
    FROM facility_dimension
    UNION ALL
    SELECT 'not_null', 'facility_dimension.facility_id', count(*),
        count(*) - count(facility_id)
    FROM facility_dimension
    UNION ALL
    SELECT 'unique', 'encounter_fact.encounter_id', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM encounter_fact GROUP BY encounter_id HAVING count(encounter_id) > 1))
    FROM encounter_fact
    UNION ALL
    SELECT 'not_null', 'encounter_fact.encounter_id', count(*),
        count(*) - count(encounter_id)
    FROM encounter_fact
    UNION ALL
    SELECT 'unique', 'surveillance_series.epiweek', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM surveillance_series GROUP BY epiweek HAVING count(epiweek) > 1))
    FROM surveillance_series
    UNION ALL
    SELECT 'not_null', 'surveillance_series.epiweek', count(*),
        count(*) - count(epiweek)
    FROM surveillance_series
    UNION ALL
    SELECT 'unique', 'surveillance_series.week_start', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM surveillance_series GROUP BY week_start HAVING count(week_start) > 1))
    FROM surveillance_series
    UNION ALL
    SELECT 'not_null', 'surveillance_series.week_start', count(*),
        count(*) - count(week_start)
    FROM surveillance_series
    UNION ALL
    SELECT 'unique', 'encounter_data_quality.dq_status', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM encounter_data_quality_figures
            GROUP BY dq_status HAVING count(dq_status) > 1))
    FROM encounter_data_quality_figures
    UNION ALL
    SELECT 'not_null', 'encounter_data_quality.dq_status', count(*),
        count(*) - count(dq_status)
    FROM encounter_data_quality_figures
    UNION ALL
    SELECT 'not_null', 'diagnosis.category', count(*), count(*) - count(category) FROM diagnosis
    UNION ALL
    SELECT 'not_null', 'encounter_label_rows.dq_status', count(*),
        count(*) - count(dq_status)
    FROM encounter_label_rows
    UNION ALL
    SELECT 'not_null', 'encounter_fact.icd10_code', count(*), count(*) - count(icd10_code) FROM encounter_fact
    UNION ALL
    SELECT 'accepted', 'encounter_label_rows.dq_status', count(*),
        count(DISTINCT dq_status) FILTER (
            dq_status NOT IN ('valid', 'duplicate', 'invalid_date', 'unknown_facility', 'missing_code', 'invalid_code'))
    FROM encounter_label_rows
    UNION ALL
    SELECT 'accepted', 'diagnosis_top_ten.dx_rank', count(*),
        count(DISTINCT dx_rank) FILTER (dx_rank NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))
    FROM diagnosis_top_ten
    UNION ALL
    SELECT 'parent', 'encounter_fact.icd10_code', count(*),
        count(icd10_code) FILTER (icd10_code NOT IN (SELECT code FROM diagnosis))
    FROM encounter_fact
    UNION ALL
    SELECT 'parent', 'encounter_fact.facility_id', count(*),
        count(facility_id) FILTER (facility_id NOT IN (SELECT facility_id FROM facility_dimension))
    FROM encounter_fact
    UNION ALL
    SELECT 'range', 'diagnosis_top_ten.share_of_visits', count(*),
        count(*) FILTER (share_of_visits NOT BETWEEN 0 AND 1)
    FROM diagnosis_top_ten
    UNION ALL
    SELECT 'range', 'flu_weekly_alerts.flu_share', count(*),
        count(*) FILTER (flu_share NOT BETWEEN 0 AND 1)
    FROM flu_weekly_alerts
    UNION ALL
    SELECT 'range', 'surveillance_series.ili_share', count(*),
        count(*) FILTER (ili_share NOT BETWEEN 0 AND 1)
    FROM surveillance_series
    UNION ALL
    SELECT 'grain', 'diagnosis_monthly_counts', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM diagnosis_monthly_counts
                               GROUP BY facility_id, month_start, age_group, icd10_code HAVING count(*) > 1))
    FROM diagnosis_monthly_counts
    UNION ALL
    SELECT 'grain', 'diagnosis_top_ten', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM diagnosis_top_ten
                               GROUP BY facility_id, month_start, dx_rank HAVING count(*) > 1))
    FROM diagnosis_top_ten
    UNION ALL
    SELECT 'grain', 'flu_weekly_alerts', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM flu_weekly_alerts
                               GROUP BY facility_id, week_start HAVING count(*) > 1))
    FROM flu_weekly_alerts
    UNION ALL
    SELECT 'reject_rate', 'encounter_data_quality', count(*),
        if(sum(pct_of_rows) FILTER (dq_status <> 'valid') > 2, 1, 0)
    FROM encounter_data_quality_figures
)
SELECT *, failures = 0 AS passed FROM results
