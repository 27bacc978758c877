FROM (VALUES (1, 'Proposed', 'Ballot Greeter 1'), (2, 'Proposed', 'Ballot Greeter 2'),
             (3, 'Backup', 'Ballot Greeter 1'), (4, 'Backup', 'Ballot Greeter 2'))
     t(seat_rank, assignment_type, role_name)
