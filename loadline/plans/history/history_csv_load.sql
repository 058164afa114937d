WITH files AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM history_files
), numbered AS (
    SELECT file_id, lines[1] AS header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM files
), fields AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
           [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f
    FROM numbered WHERE line_no > 1 AND line <> ''
), spelled AS (
    SELECT *,
           [if(regexp_full_match(x, '[+-]?[0-9]+'), x, NULL) FOR x IN f] AS whole,
           [if(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), NULL) FOR x IN f] AS number
    FROM fields
), typed AS (
    SELECT *, {
        driver_id: try_cast(whole[1] AS BIGINT),
        work_date: if(regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[2] >= '0001',
                      try_cast(f[2] AS DATE), NULL),
        career: f[3], height: number[4], weight: number[5],
        steps: try_cast(whole[6] AS INT), avg_hr: try_cast(whole[7] AS INT),
        work_hours: number[8], deliveries: try_cast(whole[9] AS INT),
        finish1: f[10], finish2: f[11], finish3: f[12], condition_status: f[13],
        capacity_label: try_cast(whole[14] AS INT)
    } AS v
    FROM spelled
), judged AS (
    SELECT *, CASE
        WHEN header <> 'driverId,date,career,height,weight,steps,avg_hr,work_hours,deliveries,'
                    || 'finish1,finish2,finish3,conditionStatus,capacity_label' THEN 'bad_header'
        WHEN array_to_string(raw, ',') = line AND [x IS NULL FOR x IN f] = [
            v.driver_id IS NULL, v.work_date IS NULL, v.career IS NULL, v.height IS NULL,
            v.weight IS NULL, v.steps IS NULL, v.avg_hr IS NULL, v.work_hours IS NULL,
            v.deliveries IS NULL, v.finish1 IS NULL, v.finish2 IS NULL, v.finish3 IS NULL,
            v.condition_status IS NULL, v.capacity_label IS NULL] THEN 'ok'
        ELSE 'bad_line' END AS status
    FROM typed
)
SELECT file_id, line_no::INT AS line_no, status, unnest(if(status = 'ok', v, NULL)) FROM judged
