-- uses: polling_place_fits
FROM polling_place_fits QUALIFY row_number() OVER (PARTITION BY location_text ORDER BY line_no) = 1
