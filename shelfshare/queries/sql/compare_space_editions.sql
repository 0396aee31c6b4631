SELECT dbkey, brand,
       CASE WHEN a.space IS NULL THEN 'planned_only' WHEN b.space IS NULL THEN 'printed_only' ELSE 'both' END AS presence,
       a.space AS printed_space, a.space_share AS printed_share,
       b.space AS planned_space, b.space_share AS planned_share,
       coalesce(b.space, 0) - coalesce(a.space, 0) AS space_change
FROM planogram_space_job a FULL JOIN brand_space_share b USING (dbkey, brand)
WHERE dbkey IN (SELECT dbkey FROM planogram_space_job INTERSECT SELECT dbkey FROM brand_space_share)
