-- Each library on each sequencing run that did not fail.
SELECT * EXCLUDE is_external FROM flat_sequencings WHERE NOT is_external
