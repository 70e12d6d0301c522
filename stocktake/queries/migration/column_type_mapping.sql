SELECT dataset_id, table_name, field_name, data_type,
       CASE WHEN name = 'Int64' THEN 'BIGINT'
            WHEN name IN ('Int32', 'Integer', 'Whole Number') THEN 'INT'
            WHEN name IN ('NUMERIC', 'Fixed DECIMAL Number') THEN 'NUMERIC(18, 2)'
            WHEN name = 'Currency' THEN 'NUMERIC(19, 4)'
            WHEN name IN ('Double', 'Percentage') THEN 'NUMERIC(18,2)'
            WHEN name IN ('String', 'Variant', 'Unknown') THEN 'VARCHAR(255)'
            WHEN name = 'Text' THEN 'VARCHAR(8000)'
            WHEN name = 'Large Text' THEN 'VARCHAR(MAX)'
            WHEN name IN ('DateTime', 'DateTimeZone') THEN 'DATETIME2(6)'
            WHEN name = 'Date' THEN 'DATE'
            WHEN name = 'Time' THEN 'TIME(6)'
            WHEN name IN ('Boolean', 'True/False') THEN 'BIT'
            WHEN name = 'Binary' THEN 'VARBINARY(MAX)'
            WHEN name = 'Guid' THEN 'UNIQUEIDENTIFIER'
            WHEN name ILIKE '%int%' OR name ILIKE '%whole%' THEN 'INT'
            WHEN name ILIKE '%number%' OR name ILIKE '%currency%' THEN 'NUMERIC(18, 2)'
            WHEN name ILIKE '%double%' OR name ILIKE '%float%' THEN 'FLOAT'
            WHEN name ILIKE '%text%' OR name ILIKE '%string%' THEN 'VARCHAR(255)'
            WHEN name ILIKE '%date%' AND name ILIKE '%time%' THEN 'DATETIME2'
            WHEN name ILIKE '%date%' THEN 'DATE'
            WHEN name ILIKE '%bool%' THEN 'BIT'
            ELSE 'VARCHAR(255)' END AS sql_type
FROM (
    SELECT *, regexp_replace(data_type, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS name
    FROM model_fields
    WHERE NOT is_measure)
