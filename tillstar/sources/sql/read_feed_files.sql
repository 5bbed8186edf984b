SELECT source_file, line_no, received_at, fields[1] AS f0, fields[2] AS f1, fields[3] AS f2,
       fields[4] AS f3, fields[5] AS f4, fields[6] AS f5, fields[7] AS f6
FROM feed_split
