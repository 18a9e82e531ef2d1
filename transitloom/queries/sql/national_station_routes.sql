-- The station routes that win under all three rules.
-- uses: compilation_steps
SELECT * EXCLUDE (place, winner, rule) FROM compilation_steps WHERE rule = 'same_cell' AND place = winner
