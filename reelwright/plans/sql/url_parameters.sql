-- uses: access_log_parse
-- The decoded first value of each URL parameter of each parsed request.
SELECT line_id, split_part(uri, '?', 1) AS path, split_part(pair, '=', 1) AS name,
       arg_min(url_decode(regexp_replace(
           replace(replace(regexp_extract(pair, '=(.*)', 1), '+', ' '), '%', '%25'),
           '%25([0-9a-fA-F]{2})', '%\1', 'g')), position) AS value
FROM access_log_parse, unnest(string_split(regexp_extract(uri, '\?(.*)', 1), '&')) WITH ORDINALITY AS p(pair, position)
GROUP BY ALL
