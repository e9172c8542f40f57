-- with: title
SELECT titleType, count(*) AS titles,
       count(*) FILTER (WHERE len(list_intersect(
           list_filter(string_split(writers, ','), lambda x: x <> '\N' AND x <> ''),
           list_filter(string_split(directors, ','), lambda x: x <> '\N' AND x <> ''))) > 0) AS overlapping
FROM title GROUP BY titleType ORDER BY titleType NULLS FIRST
