-- Each library's most recent workbook row.
SELECT * FROM dated_tracking
QUALIFY 1 = row_number() OVER (
    PARTITION BY library_id
    ORDER BY load_datetime DESC, sheet_name DESC, sample_id DESC, external_sample_id DESC,
        subject_id DESC, external_subject_id DESC, experiment_id DESC, project_name DESC,
        project_owner DESC, workflow DESC, phenotype DESC, library_type DESC, assay DESC,
        quality DESC, sample_source DESC, truseq_index DESC, coverage DESC, override_cycles DESC,
        run DESC, comments DESC, r_rna DESC, sample_name DESC, samplesheet_sample_id DESC,
        qpcr_id DESC, study DESC
)
