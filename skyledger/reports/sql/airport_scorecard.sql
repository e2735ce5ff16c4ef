WITH flights AS ${silver_load}, leaving AS (
    SELECT origin AS airport_code, count(*) AS departures, count(*) FILTER (cancelled = 1) AS cancelled_departures,
           avg(dep_delay) AS avg_dep_delay, count(DISTINCT dest) AS destinations,
           count(DISTINCT airline_code) AS airlines
    FROM flights
    GROUP BY ALL
), arriving AS (
    SELECT dest AS airport_code, count(*) AS arrivals, count(*) FILTER (diverted = 1) AS diverted_arrivals,
           avg(arr_delay) AS avg_arr_delay
    FROM flights
    GROUP BY ALL
)
SELECT airport_code, airport_name, state_code,
       coalesce(departures, 0) AS departures,
       coalesce(cancelled_departures, 0) AS cancelled_departures,
       avg_dep_delay,
       coalesce(destinations, 0) AS destinations,
       coalesce(airlines, 0) AS airlines,
       coalesce(arrivals, 0) AS arrivals,
       coalesce(diverted_arrivals, 0) AS diverted_arrivals,
       avg_arr_delay
FROM leaving FULL JOIN arriving USING (airport_code) LEFT JOIN airports USING (airport_code)
