-- How often each of the three patterns is found.
SELECT doc_id,
       len([value FOR value IN regexp_extract_all(
               translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([a-z0-9+/_.=-]+)', 2)
            IF length(value) >= 6]) AS n_assign,
       len([key FOR key IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF length(key) >= 20]) AS n_access,
       len([run FOR run IN regexp_extract_all(body, '[0-9a-f]+') IF length(run) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
