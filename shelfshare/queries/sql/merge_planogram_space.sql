SELECT *, 'documents' AS source FROM planogram_space_job
UNION ALL
SELECT *, 'positions' FROM brand_space_share ANTI JOIN planogram_space_job USING (dbkey)
