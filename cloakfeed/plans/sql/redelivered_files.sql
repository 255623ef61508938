WITH contents AS (
    SELECT file_id, arrived_at, list(line ORDER BY line_no) AS content
    FROM landing_files
    JOIN change_lines USING (file_id)
    WHERE NOT regexp_matches(file_path, '(^|/)[._]')
    GROUP BY file_id, arrived_at
)
SELECT file_id,
       first_value(file_id) OVER copies AS original_file_id,
       len(content) AS lines,
       (epoch_us(arrived_at) - epoch_us(first_value(arrived_at) OVER copies)) // 1000 AS delay_ms
FROM contents
WINDOW copies AS (PARTITION BY content ORDER BY arrived_at, file_id)
QUALIFY row_number() OVER copies > 1
