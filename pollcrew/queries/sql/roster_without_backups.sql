-- uses: staffed_roster
FROM staffed_roster WHERE assignment_type = 'Proposed'
