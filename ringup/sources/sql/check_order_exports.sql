-- uses: export_files
SELECT
    export_id, file_name,
    CASE
        WHEN NOT ends_with(lower(file_name), '.csv') THEN 'not_csv'
        WHEN coalesce(len(records), 0) = 0 THEN 'empty'
        WHEN len(missing) > 0 THEN 'missing_columns'
        ELSE 'accepted'
    END AS status,
    CASE WHEN status = 'missing_columns' THEN array_to_string(missing, ',') END AS missing_columns,
    CASE WHEN status = 'accepted' THEN len(records) - 1 END AS record_count
FROM (SELECT *, [name FOR name IN required IF NOT list_contains(header, name)] AS missing FROM export_files)
