-- uses: roster_records
SELECT *
FROM (SELECT DISTINCT email, full_name, practice, level, location
      FROM roster_records WHERE is_complete)
QUALIFY count(*) OVER (PARTITION BY email) = 1
