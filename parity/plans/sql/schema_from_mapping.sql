-- Declared schemas as lower-cased names and sized type text.
SELECT mapping_id, tabletype AS layer, lower(columnname) AS column_name,
       CASE WHEN trim(length) = '' THEN lower(trim(datatype))
            WHEN trim(scale) = '' THEN lower(trim(datatype)) || '(' || trim(length) || ')'
            ELSE lower(trim(datatype)) || '(' || trim(length) || ',' || trim(scale) || ')' END AS data_type
FROM mapping_columns
