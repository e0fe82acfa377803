-- Row-level listings rules within each region.
SELECT rule_id, l2, element_count, unexpected_count, passed FROM (SELECT l2, 17 AS rule_id, 'listings' AS table_name, 'Unique' AS dq_check, 'id' AS column_name, count(*) AS element_count,
           coalesce(sum(CASE WHEN "id" IS NOT NULL AND _k > 1 THEN 1 ELSE 0 END), 0) AS unexpected_count, NULL AS observed,
           coalesce(sum(CASE WHEN "id" IS NOT NULL AND _k > 1 THEN 1 ELSE 0 END), 0) = 0 AS passed
    FROM (SELECT *, count(*) OVER (PARTITION BY l2, "id") AS _k FROM listings) GROUP BY l2)
UNION ALL
SELECT rule_id, l2, element_count, unexpected_count, passed FROM (SELECT l2, 18 AS rule_id, count(*) AS element_count, count(*) FILTER (WHERE "price" IS NULL) AS unexpected_count, count(*) FILTER (WHERE "price" IS NULL) = 0 AS passed FROM listings GROUP BY l2)
UNION ALL
SELECT rule_id, l2, element_count, unexpected_count, passed FROM (SELECT l2, 19 AS rule_id, count(*) AS element_count, count(*) FILTER (WHERE "currency" IS NOT NULL AND CAST("currency" AS VARCHAR) NOT IN ('USD', 'NVC', 'EUR')) AS unexpected_count, count(*) FILTER (WHERE "currency" IS NOT NULL AND CAST("currency" AS VARCHAR) NOT IN ('USD', 'NVC', 'EUR')) = 0 AS passed FROM listings GROUP BY l2)
UNION ALL
SELECT rule_id, l2, element_count, unexpected_count, passed FROM (SELECT l2, 20 AS rule_id, count(*) AS element_count, count(*) FILTER (WHERE "id" IS NOT NULL AND NOT (length("id") BETWEEN 22 AND 22)) AS unexpected_count, count(*) FILTER (WHERE "id" IS NOT NULL AND NOT (length("id") BETWEEN 22 AND 22)) = 0 AS passed FROM listings GROUP BY l2)
UNION ALL
SELECT rule_id, l2, element_count, unexpected_count, passed FROM (SELECT l2, 21 AS rule_id, count(*) AS element_count, count(*) FILTER (WHERE "title" IS NOT NULL AND NOT regexp_matches("title", '^[A-Z]')) AS unexpected_count, count(*) FILTER (WHERE "title" IS NOT NULL AND NOT regexp_matches("title", '^[A-Z]')) = 0 AS passed FROM listings GROUP BY l2)
UNION ALL
SELECT rule_id, l2, element_count, unexpected_count, passed FROM (SELECT l2, 22 AS rule_id, count(*) AS element_count, count(*) FILTER (WHERE "l6" IS NOT NULL) AS unexpected_count, count(*) FILTER (WHERE "l6" IS NOT NULL) = 0 AS passed FROM listings GROUP BY l2)
