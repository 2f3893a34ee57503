WITH parsed AS (
    SELECT staff_id, string_split(phone_number, '-') AS pieces,
           CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND date_of_birth[7:] <> '0000'
                THEN CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) END AS birth_date
    FROM staff_records
)
SELECT staff_id, birth_date, CAST(year(birth_date) AS INTEGER) AS birth_year,
       CAST(month(birth_date) AS INTEGER) AS birth_month, (year(birth_date) // 10 * 10) || 's' AS birth_decade,
       pieces[1] AS phone_area, pieces[2] AS phone_exchange, pieces[3] AS phone_line
FROM parsed
