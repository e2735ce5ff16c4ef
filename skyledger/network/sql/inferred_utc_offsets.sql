WITH flights AS (
    SELECT origin, dest,
           crs_arr_time // 100 * 60 + crs_arr_time % 100 - local_minute - round(crs_elapsed_time)::BIGINT AS shift
    FROM ${scheduled_flights}
    WHERE origin <> dest AND crs_elapsed_time > 0 AND crs_arr_time BETWEEN 0 AND 2400 AND crs_arr_time % 100 < 60
), witnesses AS (
    SELECT dest AS airport_code, utc_offset_min + shift AS minutes FROM flights JOIN airports ON airport_code = origin
    UNION ALL
    SELECT origin, utc_offset_min - shift FROM flights JOIN airports ON airport_code = dest
), votes AS (
    SELECT airport_code, (((minutes + 719) % 1440 + 1440) % 1440 - 719)::INTEGER AS inferred, count(*) AS agreeing
    FROM witnesses
    WHERE minutes IS NOT NULL
    GROUP BY ALL
)
SELECT airport_code,
       utc_offset_min AS listed_offset_min,
       inferred AS inferred_offset_min,
       (sum(agreeing) OVER (PARTITION BY airport_code))::BIGINT AS flights,
       agreeing AS agreeing_flights,
       CASE WHEN utc_offset_min IS NULL THEN 'filled'
            WHEN (utc_offset_min - inferred) % 1440 = 0 THEN 'confirmed'
            ELSE 'contradicted' END AS finding
FROM votes LEFT JOIN airports USING (airport_code)
QUALIFY row_number() OVER (PARTITION BY airport_code ORDER BY agreeing DESC, inferred) = 1
