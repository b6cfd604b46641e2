WITH objects AS (
    SELECT row_id,
           CASE WHEN NOT json_valid(props) THEN NULL
                WHEN json_type(props) = 'OBJECT' THEN props END AS o
    FROM frame_rows
)
SELECT row_id, o IS NOT NULL AS is_object,
       CASE WHEN json_type(o, '$.plan') = 'VARCHAR' THEN o ->> '$.plan' END AS plan,
       CASE WHEN json_type(o, '$.device.os') = 'VARCHAR' THEN o ->> '$.device.os' END AS os,
       CASE WHEN json_type(o, '$.device.build') LIKE '%BIGINT'
            THEN try_cast(o ->> '$.device.build' AS BIGINT) END AS build,
       CASE WHEN json_type(o, '$.seats') LIKE '%BIGINT'
            THEN try_cast(o ->> '$.seats' AS BIGINT) END AS seats,
       CASE WHEN json_type(o, '$.flags') = 'ARRAY'
            THEN json_array_length(o, '$.flags')::INT END AS flag_count,
       CASE WHEN json_type(o, '$.flags[0]') = 'VARCHAR' THEN o ->> '$.flags[0]' END AS first_flag
FROM objects
