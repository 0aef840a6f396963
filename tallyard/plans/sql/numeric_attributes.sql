-- The attributes that should hold numbers, and whether they do.
-- uses: log_events
WITH pairs AS (
    SELECT line_id, entry_pos, attributes, unnest(json_keys(attributes)) AS attribute
    FROM log_events
    WHERE has_body
)
SELECT line_id, entry_pos, attribute, attributes ->> ('/' || attribute) AS raw_value,
       coalesce(regexp_full_match(
           raw_value, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *'
       ), false) AS is_number
FROM pairs
WHERE attribute IN ('input_tokens', 'output_tokens', 'cache_creation_tokens', 'cache_read_tokens',
                    'duration_ms', 'cost_usd', 'prompt_length', 'attempt', 'tool_result_size_bytes')
