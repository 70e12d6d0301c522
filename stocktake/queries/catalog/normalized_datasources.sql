WITH parsed AS (
    SELECT s.*, datasource_json,
           CASE WHEN json_valid(datasource_json) THEN datasource_json END::JSON AS document
    FROM scanned_datasets s
    JOIN datasets USING (dataset_id)
), elements AS (
    SELECT *, generate_subscripts(sources, 1) - 1 AS source_no, unnest(sources) AS source
    FROM (SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
                         ELSE [document] END AS sources
          FROM parsed WHERE document IS NOT NULL)
), typed AS (
    SELECT *, json_extract(source, '$.connectionDetails') AS details,
           CASE WHEN json_exists(source, '$.datasourceType') THEN source ->> 'datasourceType'
                ELSE 'Unknown' END AS kind
    FROM elements
)
SELECT dataset_id, source_no::INT AS source_no, dataset_name, workspace_id, workspace_name,
       true AS has_datasource, kind AS datasource_type,
       CASE WHEN kind IN ('Sql', 'Oracle', 'SAPHana', 'AnalysisServices') THEN details ->> 'server'
            WHEN kind = 'Salesforce' THEN details ->> 'loginServer' END AS server_name,
       CASE WHEN kind IN ('Sql', 'Oracle', 'SAPHana', 'AnalysisServices')
                 THEN details ->> 'database'
            WHEN kind = 'Salesforce' THEN details ->> 'classInfo'
            WHEN kind = 'File' THEN details ->> 'path'
            WHEN kind IN ('Web', 'SharePointList', 'OData') THEN details ->> 'url'
            WHEN kind = 'Exchange' THEN details ->> 'emailAddress'
            WHEN kind = 'Extension'
                 THEN [part FOR part IN details ->> ['path', 'kind'] IF part <> ''][1]
            WHEN kind = 'AzureBlobs'
                 THEN list_aggregate([part FOR part IN details ->> ['account', 'domain']
                                      IF part <> ''], 'string_agg', '.') END AS source_name,
       CASE WHEN json_exists(source, '$.datasourceId') THEN source ->> 'datasourceId' ELSE '' END
           AS datasource_id,
       CASE WHEN json_exists(source, '$.gatewayId') THEN source ->> 'gatewayId' ELSE '' END
           AS gateway_id
FROM typed
QUALIFY count(*) FILTER (
    json_type(source) IS DISTINCT FROM 'OBJECT'
    OR json_type(details) = 'NULL' AND kind IN (
        'Sql', 'Oracle', 'SAPHana', 'AnalysisServices', 'Salesforce', 'File', 'Web',
        'SharePointList', 'OData', 'Exchange', 'Extension', 'AzureBlobs')
) OVER (PARTITION BY dataset_id ORDER BY typed.source_no) = 0
UNION ALL
SELECT dataset_id, 0, dataset_name, workspace_id, workspace_name, false,
       CASE WHEN datasource_json <> '' THEN 'ERROR' END, NULL, NULL, NULL, NULL
FROM parsed
WHERE document IS NULL
