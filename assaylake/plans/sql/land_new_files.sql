SELECT file_id, if(received_at < '2026-04-01', 1, 2) AS run, strlen(content) AS n_bytes,
       CASE WHEN content = '' THEN 'empty' WHEN original <> file_id THEN 'duplicate'
            ELSE 'landed' END AS status,
       if(status = 'duplicate', original, NULL) AS duplicate_of
FROM (SELECT *, first(file_id) OVER (PARTITION BY content ORDER BY received_at, file_id) AS original
      FROM sales_files)
