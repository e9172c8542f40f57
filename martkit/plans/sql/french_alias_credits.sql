SELECT a.titleId, a.ordering, a.title, a.region, a.language, a.types, a.attributes, a.isOriginalTitle,
       p.tconst, p.ordering AS principal_ordering, p.nconst, p.category, p.job
FROM title_akas a JOIN title_principals p ON a.titleId = p.tconst
WHERE a.region = 'FR'
ORDER BY principal_ordering, a.titleId, a.ordering, p.nconst LIMIT 10
