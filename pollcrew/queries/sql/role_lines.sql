SELECT upper(district) AS district, upper(precinct) AS precinct,
       CASE role_name WHEN 'Captain' THEN 'Precinct Captain' WHEN 'Equipment_Drop' THEN 'Equipment Drop Off'
                      WHEN 'Equipment_Pickup' THEN 'Equipment Pick Up' ELSE role_name END AS role_name,
       coalesce(volunteer_key, '__') AS volunteer_key, line_no
FROM role_assignments
