-- Landed deliveries whose page cannot be bound, with the first reason that applies.
WITH p AS (
    SELECT DISTINCT page_file, landed_at, report, branch_code,
           CASE WHEN json_valid(body) THEN body END AS body,
           CASE report WHEN 'ledger' THEN 15 WHEN 'detail' THEN 18 WHEN 'debts' THEN 13
                       WHEN 'receivables' THEN 12 WHEN 'enrolments' THEN 10 WHEN 'attendance' THEN 13 END AS width
    FROM landed_pages
),
checked AS (
    SELECT *,
           coalesce(json_type(body) = 'OBJECT', false) AS is_object
    FROM p
),
reasons AS (
    SELECT page_file, landed_at, report, branch_code,
           CASE WHEN NOT is_object THEN 'not_json'
                WHEN json_type(body, '$.aaData') IS DISTINCT FROM 'ARRAY'
                  OR list_bool_or(list_transform(json_extract(body, '$.aaData[*]'), lambda x: json_type(x) <> 'ARRAY')) THEN 'no_aadata'
                WHEN list_bool_or(list_transform(json_extract(body, '$.aaData[*]'), lambda x: json_array_length(x) > width)) THEN 'too_wide'
           END AS reason
    FROM checked
)
SELECT page_file, landed_at, report, branch_code, reason FROM reasons WHERE reason IS NOT NULL
