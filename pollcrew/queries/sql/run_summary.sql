-- uses: merged_master precinct_master duplicate_volunteer_keys run_unmatched_locations
SELECT (SELECT count(*) FROM merged_master) AS volunteer_count,
       (SELECT 111 * count(*) FROM precinct_master) AS assignment_rows,
       (SELECT count(*) FROM duplicate_volunteer_keys) AS duplicates_resolved,
       (SELECT count(*) FROM run_unmatched_locations) AS unmatched_locations
