-- uses: precinct_master
SELECT line_no, precinct, upper(regexp_replace(number_name, $outer_space, '', 'g')) AS as_typed, polling_place, address,
       if(address <> '', 'https://www.google.com/maps/place/' || replace(url_encode(address), '%2F', '/'), '')
           AS maps_url,
       lower(polling_place).regexp_replace($outer_space, '', 'g').translate('*,', '')
           .regexp_replace($space, ' ', 'g') AS place_norm,
       lower(address).regexp_replace($outer_space, '', 'g').translate('*,', '')
           .regexp_replace($space, ' ', 'g') AS address_norm
FROM precinct_master JOIN precincts USING (line_no)
