-- Each delivered line with its unquoted fields, which are null if it is blank or badly quoted.
SELECT file_id, line_no, coalesce(line_text, '') = '' AS blank,
       CASE WHEN NOT blank AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^,"]*))+')
            THEN list_transform(regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,"]*)', 1),
                                lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f))
       END AS fields
FROM flight_csv_lines
