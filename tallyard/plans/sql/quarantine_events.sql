-- uses: typed_events
SELECT line_id, entry_pos, file_name, entry_id, body,
       if(is_valid, 'constraint', 'validation') AS stage, if(is_valid, broken, errors) AS reasons
FROM typed_events
WHERE reasons <> []
