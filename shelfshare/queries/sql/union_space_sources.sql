SELECT 'documents' AS source, s.*, file_path FROM planogram_space_job s JOIN planogram_files USING (dbkey)
UNION ALL SELECT 'positions', *, NULL FROM brand_space_share
UNION ALL SELECT 'ready', *, NULL FROM ready_space_long
