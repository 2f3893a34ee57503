WITH calls AS (
    SELECT marital, if(age <= 18, '(0, 18]', '(18, 80]') AS age_band, contact = 'mobile' AS mobile,
           duration <= (SELECT median(duration) FROM bank_calls) AS short, CAST(y = 'yes' AS INTEGER) AS accepted
    FROM bank_calls
    WHERE marital IS NOT NULL AND duration IS NOT NULL AND age > 0 AND age <= 80
      AND contact IN ('mobile', 'landline') AND y IN ('yes', 'no')
)
SELECT marital, age_band, count(*) AS n_calls,
       avg(accepted) FILTER (short AND mobile) AS short_mobile,
       avg(accepted) FILTER (short AND NOT mobile) AS short_landline,
       avg(accepted) FILTER (NOT short AND mobile) AS long_mobile,
       avg(accepted) FILTER (NOT short AND NOT mobile) AS long_landline
FROM calls GROUP BY marital, age_band
