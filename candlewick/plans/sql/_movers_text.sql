-- Text of one movers list of the outer CTE movers (columns list, rank, ...).
printf('%12s', name) || ' ' || printf('%10.4f', last) || ' ' || printf('%14.4f', change_1h * 100) || '% '
|| printf('%14.4f', change_24h * 100) || '% ' || chr(10)
