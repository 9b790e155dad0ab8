WITH accounts AS (
    SELECT user_id, signed_up_ts,
           nullif(trim(regexp_replace(lower(email), ' +', ' ', 'g'), ' '), '') AS email,
           nullif(trim(regexp_replace(lower(city), ' +', ' ', 'g'), ' '), '') AS city,
           if(year(signed_up_ts) - birth_year BETWEEN 14 AND 100, birth_year, NULL) AS own_year
    FROM shoppers
)
SELECT user_id, email, city,
       if(email IS NULL, user_id,
          first(user_id) OVER (PARTITION BY email ORDER BY signed_up_ts, user_id)) AS main_user_id,
       coalesce(own_year,
                if(city IS NULL, NULL, quantile_disc(own_year, 0.5) OVER (PARTITION BY city)),
                quantile_disc(own_year, 0.5) OVER ()) AS birth_year,
       own_year IS NULL AS year_imputed
FROM accounts
