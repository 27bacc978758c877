-- uses: clean_signups
SELECT volunteer_key, count(*) AS entries, count(DISTINCT c.email) AS emails,
       count(DISTINCT source_file) AS source_files
FROM clean_signups c JOIN signups USING (row_id)
GROUP BY volunteer_key
HAVING count(*) > 1
