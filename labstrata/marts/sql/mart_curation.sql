-- The libraries that the curation team reviews.
SELECT *
FROM mart_lims
WHERE library_type NOT IN ('10X', 'BiModal', 'exome', 'Exome', 'MeDIP', 'Metagenm', 'MethylSeq')
    AND NOT contains(assay, '10X')
    AND assay NOT IN ('BM-5L', 'BM-6L', 'CRISPR', 'MeDIP', 'Takara')
    AND workflow IN ('research', 'clinical', 'control', 'manual', 'germline only')
