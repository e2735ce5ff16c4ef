SELECT fl_date, airline_code, fl_number, origin, dest, unnest(broken) AS rule_name FROM ${judged_flights}
