SELECT week, start, CAST(day(start) = 1 AS INTEGER) AS is_month_start,
       CAST(start = last_day(start) AS INTEGER) AS is_month_end,
       CAST(special_events IS NOT NULL AND special_events <> '' AS INTEGER) AS has_special_event
FROM calendar
