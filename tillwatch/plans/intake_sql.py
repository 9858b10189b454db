"""DuckDB reference queries for the merchant feed validation jobs."""

from tillwatch.plans.inputs_sql import json_int

_VISIBLE_FILES = """(
    SELECT file_path, TRY_CAST(file_text AS JSON) AS doc,
        CASE json_type(doc) WHEN 'ARRAY' THEN json_extract(doc, '$[*]') WHEN 'OBJECT' THEN [doc] END
            AS elements
    FROM merchant_files WHERE NOT starts_with(split_part(file_path, '/', -1), '.'))"""

_VALIDATED_RECORDS = f"""(
    SELECT file_path, (place - 1)::INTEGER AS record_index, element,
        json_type(element) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
        CASE WHEN NOT is_object THEN NULL
            WHEN json_type(element, '$.merchant') IS DISTINCT FROM 'VARCHAR' THEN 'merchant'
            WHEN {json_int("element", "risk_score")} IS NULL THEN 'risk_score'
            WHEN json_type(element, '$.is_blacklisted') IS DISTINCT FROM 'BOOLEAN'
                THEN 'is_blacklisted'
            WHEN json_type(element, '$.last_flagged_date') NOT IN ('VARCHAR', 'NULL')
                THEN 'last_flagged_date'
            WHEN json_type(element, '$.compliance_status') IS DISTINCT FROM 'VARCHAR'
                THEN 'compliance_status'
            WHEN json_type(element, '$.last_updated') IS DISTINCT FROM 'VARCHAR'
                THEN 'last_updated'
        END AS bad_field
    FROM (SELECT file_path, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
        FROM {_VISIBLE_FILES}))"""

VALID_MERCHANT_RECORDS = f"""
SELECT file_path, record_index, element ->> '$.merchant' AS merchant,
    {json_int("element", "risk_score")} AS risk_score,
    (element ->> '$.is_blacklisted') = 'true' AS is_blacklisted,
    element ->> '$.last_flagged_date' AS last_flagged_date,
    element ->> '$.compliance_status' AS compliance_status,
    element ->> '$.last_updated' AS last_updated
FROM {_VALIDATED_RECORDS} WHERE is_object AND bad_field IS NULL"""

REJECTED_MERCHANT_RECORDS = f"""
SELECT file_path, record_index, 'invalid' AS reason, bad_field
FROM {_VALIDATED_RECORDS} WHERE NOT is_object OR bad_field IS NOT NULL
UNION ALL
SELECT file_path, NULL, 'unparseable', NULL FROM {_VISIBLE_FILES} WHERE elements IS NULL"""
