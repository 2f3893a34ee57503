WITH counts AS (
    SELECT call_id, feature,
           count(*) FILTER (y = 'yes') OVER alike AS yes, count(*) FILTER (y = 'no') OVER alike AS nay,
           count(*) FILTER (y = 'yes') OVER everyone AS all_yes, count(*) FILTER (y = 'no') OVER everyone AS all_nay
    FROM bank_calls UNPIVOT INCLUDE NULLS (level FOR feature IN (
        job, marital, education, in_default, housing, loan, contact, contact_month, day_of_week, poutcome
    ))
    WINDOW alike AS (PARTITION BY feature, level), everyone AS (PARTITION BY feature)
)
SELECT call_id, feature, if(yes + nay < 2, 0, ln(((yes + 1) / (all_yes + 2)) / ((nay + 1) / (all_nay + 2)))) AS woe
FROM counts
