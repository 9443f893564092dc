-- Files under the roots that are not part files, with their line counts.
SELECT root, dataset, file_name, count(*) AS lines FROM file_lines
WHERE NOT starts_with(file_name, 'part-') GROUP BY root, dataset, file_name
