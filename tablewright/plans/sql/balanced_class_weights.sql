SELECT pet_id, adoption_speed, count(*) OVER (PARTITION BY adoption_speed) AS class_size,
       class_size / count(*) OVER () AS class_share,
       count(*) OVER () / (count(DISTINCT adoption_speed) OVER () * class_size) AS weight
FROM pet_listings WHERE adoption_speed IS NOT NULL
