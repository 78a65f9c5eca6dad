-- The main panel, numbered in county and week order.
SELECT row_number() OVER (ORDER BY county, week_start) AS row_no, * FROM build_panel
