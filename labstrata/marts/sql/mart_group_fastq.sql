-- The live read files of the default group's libraries and runs.
SELECT * FROM mart_fastq SEMI JOIN mart_group_lims USING (library_id, sequencing_run_id)
