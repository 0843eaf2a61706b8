-- Per fetch folder: pages announced, received and bound, and whether the fetch is complete.
WITH p AS (
    SELECT page_file, report, branch_code, page_no, page_count,
           CASE WHEN json_valid(body) THEN body END AS body,
           regexp_extract(page_file, '^(.*)/[^/]*$', 1) AS "fetch",
           CASE report WHEN 'ledger' THEN 15 WHEN 'detail' THEN 18 WHEN 'debts' THEN 13
                       WHEN 'receivables' THEN 12 WHEN 'enrolments' THEN 10 WHEN 'attendance' THEN 13 END AS width
    FROM landed_pages
),
v AS (
    SELECT *,
           coalesce(json_type(body) = 'OBJECT', false)
           AND json_type(body, '$.aaData') = 'ARRAY'
           AND NOT coalesce(list_bool_or(list_transform(json_extract(body, '$.aaData[*]'), lambda x: json_type(x) <> 'ARRAY')), false)
           AND NOT coalesce(list_bool_or(list_transform(json_extract(body, '$.aaData[*]'), lambda x: json_array_length(x) > width)), false)
           AS valid
    FROM p
),
g AS (
    SELECT "fetch", min(report) AS report, min(branch_code) AS branch_code,
           CAST(max(page_count) AS INTEGER) AS pages_announced,
           CAST(count(DISTINCT page_no) AS BIGINT) AS pages_received,
           CAST(count(DISTINCT page_no) FILTER (WHERE valid) AS BIGINT) AS pages_bound,
           min(page_no) FILTER (WHERE valid) AS lo, max(page_no) FILTER (WHERE valid) AS hi
    FROM v GROUP BY "fetch"
)
SELECT "fetch", report, branch_code, pages_announced, pages_received, pages_bound,
       CASE WHEN pages_announced <= 0 THEN pages_bound = 0
            ELSE coalesce(pages_bound = pages_announced AND lo = 1 AND hi = pages_announced, false) END AS complete
FROM g
