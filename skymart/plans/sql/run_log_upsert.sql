WITH opened AS (
    SELECT * FROM load_log
    UNION ALL BY NAME
    SELECT id, load_type, table_name, created_by, 'EXTRACTING' AS status,
           changed_at AS process_start_time, changed_at AS created_on
    FROM load_log_changes
    WHERE change_kind = 'OPEN' AND id NOT IN (SELECT id FROM load_log)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at, change_id) = 1
), closes AS (
    SELECT * FROM load_log_changes
    WHERE change_kind = 'CLOSE'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM opened ANTI JOIN closes USING (id)
UNION ALL
SELECT o.* REPLACE (
    c.changed_at AS process_end_time, c.status AS status,
    coalesce(c.comments, o.comments) AS comments,
    c.start_date_time AS start_date_time, c.end_date_time AS end_date_time
)
FROM opened o JOIN closes c ON o.id = c.id
