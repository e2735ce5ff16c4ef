SELECT fl_date, airline_code, fl_number, origin, dest,
       scheduled_departure, scheduled_arrival, actual_departure, actual_arrival
FROM ${timed_flights}
