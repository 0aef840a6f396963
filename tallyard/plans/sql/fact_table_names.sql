-- The names of the five fact tables.
-- uses: table_stats
SELECT table_name FROM table_stats WHERE table_name NOT IN ('employees', 'sessions')
