WITH legs AS ${scheduled_flights}, paired AS (
    SELECT o.airline_code, o.origin AS airport_code, i.arr_delay AS inbound, o.dep_delay AS outbound
    FROM legs o JOIN legs i
      ON i.fl_date = o.fl_date AND i.airline_code = o.airline_code AND i.fl_number = o.fl_number
     AND i.dest = o.origin AND i.crs_dep_time < o.crs_dep_time
    QUALIFY row_number() OVER (PARTITION BY o ORDER BY i.crs_dep_time DESC, i.arr_delay DESC NULLS LAST) = 1
)
SELECT airline_code, airport_code,
       count(*) AS pairs,
       count(*) FILTER (inbound >= 15) AS late_inbound,
       count(*) FILTER (inbound >= 15 AND outbound >= 15) AS passed_on,
       avg(inbound) AS avg_inbound_delay,
       avg(outbound) AS avg_outbound_delay,
       if(count(DISTINCT inbound) > 1, regr_slope(outbound, inbound), NULL) AS slope
FROM paired
WHERE inbound IS NOT NULL AND outbound IS NOT NULL
GROUP BY ALL
