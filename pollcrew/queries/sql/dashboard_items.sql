-- uses: dashboard_tiles neediest_precincts district_health dashboard_detail
SELECT 'tiles' AS panel, unnest([1, 2, 3, 4]) AS item_no,
       unnest(['Total Precincts', 'Critical (<50%)', 'Needs Attention', 'Good Coverage']) AS label,
       unnest([total_precincts, critical, needs_attention, good])::DOUBLE AS value, NULL::VARCHAR[] AS cells
FROM dashboard_tiles
UNION ALL SELECT 'health', unnest([1, 2, 3, 4]), unnest(['0-25%', '25-50%', '50-75%', '75-100%']),
                 unnest([health_0_25, health_25_50, health_50_75, health_75_100]), NULL
          FROM dashboard_tiles
UNION ALL SELECT 'neediest', need_rank, precinct, need_score, NULL FROM neediest_precincts
UNION ALL SELECT 'districts', (row_number() OVER (ORDER BY district))::INT, district, avg_health, NULL
          FROM district_health
UNION ALL SELECT 'detail', (row_number() OVER (ORDER BY district, precinct))::INT, precinct, health_percent,
                 [priority, district, precinct, printf('%.1f%%', health_percent),
                  captain, opener, closer, equipment_drop, equipment_pickup]
          FROM dashboard_detail
