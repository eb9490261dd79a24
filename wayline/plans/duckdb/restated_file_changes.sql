WITH copies AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, arrival_id) AS INTEGER) AS copy_no FROM file_arrivals),
held AS (SELECT DISTINCT file_name, copy_no, trip_no, (region, origin_coord, destination_coord, datetime, datasource) AS texts
         FROM arrival_lines l JOIN copies USING (arrival_id))
SELECT c.arrival_id, c.file_name, c.copy_no,
       CASE WHEN p.copy_no IS NULL THEN NULL WHEN coalesce(c.byte_size <> p.byte_size, false) OR coalesce(c.checksum <> p.checksum, false) THEN false
            WHEN c.checksum = p.checksum THEN true END AS same_bytes,
       (SELECT count(*) FROM held n WHERE n.file_name = c.file_name AND n.copy_no = c.copy_no AND n.trip_no NOT IN
          (SELECT trip_no FROM held o WHERE o.file_name = c.file_name AND o.copy_no = c.copy_no - 1)) AS added,
       (SELECT count(*) FROM held o WHERE o.file_name = c.file_name AND o.copy_no = c.copy_no - 1 AND o.trip_no NOT IN
          (SELECT trip_no FROM held n WHERE n.file_name = c.file_name AND n.copy_no = c.copy_no)) AS withdrawn,
       (SELECT count(*) FROM held n JOIN held o USING (file_name, trip_no) WHERE n.file_name = c.file_name AND n.copy_no = c.copy_no
          AND o.copy_no = c.copy_no - 1 AND n.texts IS DISTINCT FROM o.texts) AS changed
FROM copies c LEFT JOIN copies p ON p.file_name = c.file_name AND p.copy_no = c.copy_no - 1
